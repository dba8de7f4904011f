from dataclasses import replace

import pytest
from pyspark import TaskContext
from skytally.reports.curated import REPORTS
from skytally.sinks.store import replace_and_read
from skytally.sources import tables
from skytally.statements import load_sql
from skytally.zones.exports import in_browsing_order
from tests.building import message, raw_offer
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    ["offer_running_airport_income", "offer_fare_difference", "export_sorted_offers"],
)
def test_results_match_sql_after_task_retries(
    spark, odd_data, runner, no_broadcasts, name
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    job = REPORTS.get(name, in_browsing_order)
    result_df = inject_task_failures(
        job(inject_task_failures(tables.clean_offers(spark, odd_data)))
    )
    assert_matches_sql(
        replace_and_read(result_df, runner.store.table(name)), load_sql(name), odd_data
    )
