"""Test streaming corrections to totals. Some messages are deliberately malformed."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from skytally.streaming.corrections import start_corrected_totals
from skytally.streaming.queries import stream_corrected_totals
from tests.building import FakeTopic, delete_last_commit, message, payload
from tests.comparing import assert_rows_equal


def test_revisions_retract_previous_leg_contributions_even_with_batch_replay(
    spark, tmp_path, runner
):
    feed = FakeTopic(spark, tmp_path / "topic")
    feed.send(
        message(payload("L1", airline="Spirit"), 0, "2023-01-02"),
        message(payload("L2"), 1, "2023-01-02"),
        message(payload("L3"), 2, "2023-01-02"),
        message(payload("L4", airline="Sun, Inc."), 3, "2023-01-02"),
        message(payload("NULL"), 4),
    )
    feed.send(
        message(payload("L1", airplane="NULL"), 5, "2023-01-03"),
        message(payload("L2", first_segment_distance="NULL"), 6, "2023-01-02"),
        message(payload("L3", first_segment_distance="NULL"), 7, "2023-01-03"),
        message(payload("L4", airline="Outdated"), 8, "2023-01-01"),
        message(payload("L4", departure="never"), 9, "2023-01-09"),
    )
    start_corrected_totals(feed.topic.stream(), runner).finish()
    delete_last_commit(Path(runner.progress_of("corrected_totals")))
    start_corrected_totals(feed.topic.stream(), runner).finish()

    expected = [
        ("Delta", "Boeing 737", 2, 240.0, None),
        ("Sun, Inc.", "Boeing 737", 1, 120.0, 600),
    ]
    assert_rows_equal(
        pq.read_table(tmp_path / "results" / "corrected_totals"), expected
    )
    rejected_df = runner.store.log("rejected_messages").read(
        StructType.fromDDL("msg_offset long, reason string")
    )
    assert_rows_equal(rejected_df, [(4, "no_leg"), (9, "bad_value")])
