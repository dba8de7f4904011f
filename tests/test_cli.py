"""End-to-end tests for every CLI command, using small input files."""

import shlex

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from skytally import cli
from skytally.schemas import SEGMENTS_SCHEMA
from skytally.sinks.folder import FolderStore
from skytally.sources.files import OFFER_HEADER
from tests.building import payload, raw_offer
from tests.comparing import collect_sorted_rows

ZONE_ARGS = "--raw {0}/raw --clean {0}/clean"
RUNNER_ARGS = "--results {0}/results --progress {0}/progress"
PUBLISH_COMMAND = (
    "publish --segments {0}/segments.csv --segment-format csv --topic {0}/topic"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    (tmp_path / "source").mkdir()
    offers = [
        raw_offer(),
        raw_offer(travel_duration="PT2H"),
        raw_offer(total_fare="free"),
    ]
    (tmp_path / "source" / "a.csv").write_text(
        "\n".join([OFFER_HEADER, *[",".join(row.values()) for row in offers]])
    )
    (tmp_path / "segments.csv").write_text(
        "\n".join([",".join(SEGMENTS_SCHEMA.names), payload(), payload("L2")])
    )
    return lambda command: cli.main(shlex.split(command.format(tmp_path)))


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a function that returns the sorted values of a result table column, specified as "name type"."""

    def read_column(table_name: str, column_ddl: str) -> list:
        df = (
            FolderStore(spark, str(tmp_path / "results"))
            .table(table_name)
            .read(StructType.fromDDL(column_ddl))
        )
        return [value for (value,) in collect_sorted_rows(df)]

    return read_column


def test_individual_batch_commands_with_csv_zones(run, stored):
    run("land --source {0}/source --raw {0}/raw --zone-format csv")
    run(f"cleanse {ZONE_ARGS} --zone-format csv --strict-durations")
    run("report --clean {0}/clean --zone-format csv --results {0}/results")
    assert stored("airport_monthly_cumulative_income", "total_income double") == [100.0]
    run(f"quarantine {ZONE_ARGS} --zone-format csv --results {{0}}/results")
    assert stored("rejected_offers", "unreadable_columns string") == ["total_fare"]


def test_report_reads_csv_zone_written_by_external_tool(tmp_path, run, stored):
    (tmp_path / "zone.csv").write_text(
        "id,legId,flightDate,startingAirport,destinationAirport,travelDuration,elapsedDays,isNonStop,totalFare,"
        "baseFare,seatsRemaining,totalTravelDistance\n7,L1,2022-04-17,ATL,BOS,149,0,True,248.6,217.67,9,947.0\n"
    )
    run(
        "report --clean {0}/zone.csv --zone-format csv --zone-by-header --results {0}/results"
    )
    assert stored("airport_monthly_cumulative_income", "total_income double") == [248.6]


def test_loads_delivery_into_incremental_tables(tmp_path, run, stored, capsys):
    run(f"batch --source {{0}}/source {ZONE_ARGS} --results {{0}}/results")
    run("start-tables --clean {0}/clean --results {0}/results")
    for _ in range(2):
        run("update-tables --raw {0}/raw --delivery monday --results {0}/results")
    assert "already includes monday" in capsys.readouterr().out
    assert stored("monthly_income", "total_income decimal(38,2)") == [400]
    assert stored("latest_offers", "merge_action string") == ["updated"]
    run("reload-months --raw {0}/raw --delivery monday --monthly {0}/monthly")
    assert pq.read_table(tmp_path / "monthly" / "month=2023-01").num_rows == 2


def test_loads_first_delivery_into_monthly_zone_and_star_schema(run, stored):
    run(
        f"intake --source {{0}}/source {ZONE_ARGS} --delivery monday --monthly {{0}}/monthly --results {{0}}/results"
    )
    assert stored("zone_income", "decision string") == ["added"]
    run("load-star --clean {0}/clean --delivery monday --results {0}/results")
    assert stored("fact_offer", "leg_key long") == [1, 1]


def test_publish_and_topic_streaming_commands(run, stored):
    run(PUBLISH_COMMAND)
    run(
        f"stream --jobs decoded_messages airplane_type_totals --topic {{0}}/topic {RUNNER_ARGS}"
    )
    run(
        f"stream --jobs closed_days --grace-days 2 --disorder '90 minutes' --topic {{0}}/topic {RUNNER_ARGS}"
    )
    run(f"flights-since --since 2020-01-01 --topic {{0}}/topic {RUNNER_ARGS}")
    run(
        f"close-days --grace-days 2 --disorder '1 hour' --topic {{0}}/topic {RUNNER_ARGS}"
    )
    assert stored("late_messages", "first_segment_airline_name string") == [
        "Delta",
        "Delta",
    ]
    assert stored("decoded_messages", "leg_id string") == ["L1", "L2"]
    assert (
        stored("airplane_type_totals", "num_of_flights long")
        == stored("daily_flights", "flights_count long")
        == [2]
    )


def test_replay_publishes_each_file_once(tmp_path, run):
    (tmp_path / "archive").mkdir()
    for name in ("a", "b"):
        (tmp_path / "archive" / name).write_text(
            (tmp_path / "segments.csv").read_text()
        )
        run(
            "replay --segments {0}/archive --segment-format csv --files-per-batch 1 --topic {0}/topic --progress {0}/p"
        )
    assert pq.read_table(tmp_path / "topic").num_rows == 4


def test_streaming_commands_that_read_offers(run, stored):
    run(PUBLISH_COMMAND)
    run(f"all --source {{0}}/source {ZONE_ARGS} --topic {{0}}/topic {RUNNER_ARGS}")
    run(f"layovers --clean {{0}}/clean --topic {{0}}/topic {RUNNER_ARGS}")
    assert stored("layovers", "diff_in_minutes double") == [150.0, 150.0]

    run(f"grow-zone {ZONE_ARGS} --deliveries {{0}}/gained --version 2")
    run(
        f"route-layovers --clean {{0}}/clean --deliveries {{0}}/gained --topic {{0}}/topic {RUNNER_ARGS}"
    )
    assert stored("route_layovers", "zone_version int") == [2]

    run(f"route-stats --source {{0}}/source {RUNNER_ARGS}")
    run(f"recent-quotes --source {{0}}/source --topic {{0}}/topic {RUNNER_ARGS}")
    assert (
        stored("route_fare_stats", "offers long")
        == stored("../progress/seen_quotes", "copies long")
        == [2]
    )


def test_lists_and_runs_named_queries(run, stored, small_data, capsys):
    run("list")
    assert "income_rollup" in capsys.readouterr().out
    run(f"query --name income_rollup --data {small_data} --results {{0}}/results")
    run(f"show --name route_avg_base_fare --data {small_data}")
    assert "avg_base_fare: double" in capsys.readouterr().out
    assert set(stored("income_rollup", "report_level string")) == {
        "route",
        "airport",
        "network",
    }
