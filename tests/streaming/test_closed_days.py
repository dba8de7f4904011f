from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skytally.statements import load_sql
from skytally.streaming.closed_days import open_days, start_closed_days
from tests import odd_tables
from tests.building import FakeTopic, day, delete_last_commit, message, payload
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql

QUARANTINE_SCHEMA = (
    StructType()
    .add("msg_offset", "long")
    .add("reason", "string")
    .add("payload", "binary")
)


@pytest.fixture
def feed(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


def test_closed_day_is_emitted_and_evicted_from_state(spark, feed, runner):
    expected = [("Delta", day("2023-01-10"), 2)]
    feed.send(
        message(payload(), 0, sent="2023-01-10 07:00"),
        message(payload(), 1, sent="2023-01-11 23:59:59.999999"),
    )
    assert_rows_equal(start_closed_days(feed.topic.stream(), runner).finish(), [])
    assert_rows_equal(open_days(spark, runner, 0), expected)

    feed.send(message(payload(), 2, sent="2023-01-12 00:00"))
    assert_rows_equal(start_closed_days(feed.topic.stream(), runner).finish(), expected)
    assert_rows_equal(open_days(spark, runner, 1), [])
    assert_rows_equal(
        runner.store.log("late_messages").read(QUARANTINE_SCHEMA),
        [(2, "late", payload().encode())],
    )


@pytest.mark.parametrize(
    ("disorder_days", "counted", "overtaken"), [(0, 1, [(2, "overtaken")]), (5, 2, [])]
)
def test_out_of_order_message_is_counted_or_quarantined(
    feed, runner, disorder_days, counted, overtaken
):
    for offset, sent_at in enumerate(
        ["2023-01-10", "2023-01-14", "2023-01-10", "2023-02-01"]
    ):
        feed.send(message(payload(), offset, sent_at))
    closed_df = start_closed_days(
        feed.topic.stream(), runner, disorder=timedelta(disorder_days)
    ).finish()
    assert_rows_equal(closed_df, [("Delta", day("2023-01-10"), counted)])
    quarantined_df = (
        runner.store.log("late_messages").read(QUARANTINE_SCHEMA).drop("payload")
    )
    assert_rows_equal(quarantined_df, [(1, "late"), (3, "late"), *overtaken])


def test_no_message_is_lost_with_lagging_partitions_and_batch_replay(
    spark, feed, runner, odd_data
):
    messages = sorted(
        odd_tables.generate()["flight_messages"],
        key=lambda msg: (msg["msg_partition"], msg["sent_at"]),
    )
    batch_size = len(messages) // 4 + 1
    for start in (0, batch_size):
        feed.send(*messages[start : start + batch_size])
    closed_before_restart = collect_sorted_rows(
        start_closed_days(feed.topic.stream(), runner).finish()
    )
    delete_last_commit(Path(runner.progress_of("closed_days")))
    for start in (2 * batch_size, 3 * batch_size):
        feed.send(*messages[start : start + batch_size])
    closed_df = start_closed_days(feed.topic.stream(), runner).finish()

    daily_counts = collect_sorted_rows(closed_df.union(open_days(spark, runner, 3)))
    quarantined_df = runner.store.log("late_messages").read(QUARANTINE_SCHEMA)
    departures = run_sql(load_sql("decoded_messages"), odd_data)[
        "first_segment_departure_time_raw"
    ].drop_null()
    assert sum(count for *_, count in daily_counts) + quarantined_df.count() == len(
        departures
    )
    assert set(closed_before_restart) <= set(daily_counts) and len(
        {row[:2] for row in daily_counts}
    ) == len(daily_counts)
    assert not quarantined_df.filter(col("reason") == "overtaken").isEmpty()
