"""Test that streaming results match the reference SQL regardless of message order, batching, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skytally.schemas import MESSAGE_KEY, RAW_OFFERS_SCHEMA
from skytally.sources.files import stream_files
from skytally.statements import load_sql
from skytally.streaming.jobs import TOPIC_JOBS
from skytally.streaming.recent_quotes import start_recent_quotes
from tests import odd_tables
from tests.building import FakeTopic, make_arrow_table, delete_last_commit
from tests.comparing import assert_matches_sql, collect_sorted_rows

EDGE_CASE_TABLES = odd_tables.generate()


@pytest.fixture
def run_roughly(spark, tmp_path, runner):
    """Run a job over two batches, simulate a crash between the second's write and commit, then resume with a third."""

    def run_with_restart(name, start_job, messages=EDGE_CASE_TABLES["flight_messages"]):
        feed = FakeTopic(spark, tmp_path / "topic")
        batch_size = len(messages) // 3
        feed.send(*messages[:batch_size])
        feed.send(*messages[batch_size : 2 * batch_size])
        start_job(feed.topic.stream(), runner).finish()
        delete_last_commit(Path(runner.progress_of(name)))
        feed.send(*messages[2 * batch_size :])
        return start_job(feed.topic.stream(), runner).finish()

    return run_with_restart


def test_closed_days_match_sql_when_ordered_by_send_time(run_roughly, odd_data):
    sorted_messages = sorted(
        EDGE_CASE_TABLES["flight_messages"], key=lambda msg: msg["sent_at"]
    )
    closed_df = run_roughly("closed_days", TOPIC_JOBS["closed_days"], sorted_messages)
    assert_matches_sql(closed_df, load_sql("stream_daily_flights_closed"), odd_data)


def test_daily_legs_match_exact_counts(run_roughly, odd_data):
    exact_counts_sql = f"""
        SELECT
            first_segment_airline_name, first_segment_departure_time_raw::DATE AS departure_day,
            count(*) AS messages, count(DISTINCT leg_id) AS approx_legs
        FROM ({load_sql("decoded_messages")})
        WHERE leg_id <> 'NULL' AND departure_day IS NOT NULL
        GROUP BY ALL
    """
    assert_matches_sql(
        run_roughly("daily_legs", TOPIC_JOBS["daily_legs"]), exact_counts_sql, odd_data
    )


def test_every_message_is_accepted_or_quarantined_exactly_once(run_roughly, runner):
    quarantined_df = run_roughly(
        "quarantined_messages", TOPIC_JOBS["quarantined_messages"]
    ).select(*MESSAGE_KEY)
    processed_df = (
        runner.store.log("accepted_messages")
        .read(quarantined_df.schema)
        .union(quarantined_df)
    )
    assert collect_sorted_rows(processed_df) == sorted(
        (msg["msg_partition"], msg["msg_offset"])
        for msg in EDGE_CASE_TABLES["flight_messages"]
    )


def test_recent_quotes_match_sql_regardless_of_stream_arrival_order(
    spark, tmp_path, run_roughly, odd_data
):
    (tmp_path / "offers").mkdir()
    for file_index in (0, 1):
        pq.write_table(
            make_arrow_table(
                RAW_OFFERS_SCHEMA, EDGE_CASE_TABLES["raw_offers"][file_index::2]
            ),
            tmp_path / "offers" / f"{file_index}.parquet",
        )
    offers_df = stream_files(
        spark, str(tmp_path / "offers"), "parquet", RAW_OFFERS_SCHEMA, files_per_batch=1
    )
    joined_df = run_roughly(
        "recent_quotes",
        lambda messages_df, runner: start_recent_quotes(messages_df, offers_df, runner),
    )
    assert_matches_sql(
        joined_df, load_sql("stream_messages_with_recent_offers"), odd_data
    )
