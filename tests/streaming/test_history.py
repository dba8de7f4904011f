"""The amount of data a micro-batch reads and rewrites must not grow with the stored history."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skytally.schemas import RAW_OFFERS_SCHEMA
from skytally.sinks.folder import ParquetLog
from skytally.sources.files import stream_files
from skytally.streaming.recent_quotes import start_recent_quotes
from skytally.streaming.state import DailyHistory
from skytally.streaming.waves import start_departure_waves
from tests.building import (
    FakeTopic,
    make_arrow_table,
    at,
    day,
    delete_last_commit,
    message,
    payload,
    raw_offer,
)
from tests.comparing import assert_rows_equal


def test_message_batch_reads_only_quote_partitions_in_lookback_window(
    spark, tmp_path, runner, monkeypatch
):
    (tmp_path / "offers").mkdir()
    quotes = [
        raw_offer(search_date=f"2023-01-{day_of_month:02}")
        for day_of_month in range(1, 31)
    ]
    pq.write_table(
        make_arrow_table(RAW_OFFERS_SCHEMA, quotes),
        tmp_path / "offers" / "month.parquet",
    )
    offers_df = stream_files(
        spark, str(tmp_path / "offers"), "parquet", RAW_OFFERS_SCHEMA, 1
    )
    feed = FakeTopic(spark, tmp_path / "t")
    start_recent_quotes(feed.topic.stream(), offers_df, runner).finish()

    history_dfs, original_read = [], DailyHistory.read
    monkeypatch.setattr(
        DailyHistory,
        "read",
        lambda *args: history_dfs.append(original_read(*args)) or history_dfs[-1],
    )
    feed.send(message(payload(), sent="2023-01-20"))
    assert (
        start_recent_quotes(feed.topic.stream(), offers_df, runner).finish().count()
        == 8
    )
    days_read = sorted(
        int(re.search(r"day_no=(\d+)", file)[1])
        for df in history_dfs
        for file in df.inputFiles()
    )
    first_epoch_day = (day("2023-01-13") - day("1970-01-01")).days
    assert days_read == list(range(first_epoch_day, first_epoch_day + 8))


@pytest.fixture
def pair_batch(spark, tmp_path, runner):
    """Provide a function that processes messages and raw offers as one micro-batch and returns all joined rows so far."""
    (tmp_path / "offers").mkdir()
    offers_df = stream_files(
        spark, str(tmp_path / "offers"), "parquet", RAW_OFFERS_SCHEMA, 1
    )
    feed = FakeTopic(spark, tmp_path / "t")

    def run_batch(messages, quotes):
        pq.write_table(
            make_arrow_table(RAW_OFFERS_SCHEMA, quotes),
            tmp_path / "offers" / f"{len(feed.files)}.parquet",
        )
        feed.send(*messages)
        return start_recent_quotes(feed.topic.stream(), offers_df, runner).finish()

    return run_batch


def test_batch_does_not_reread_or_reaggregate_its_own_quotes(
    spark, pair_batch, monkeypatch
):
    batch_ids_read = []
    aggregate_nodes = []
    original_append = ParquetLog.append

    def inspect_and_append(log, joined_df, batch_id):
        batch_ids_read.append(
            re.findall(
                r"seen_quotes/day_no=\d+/batch_id=(\d+)",
                " ".join(joined_df.inputFiles()),
            )
        )
        aggregate_nodes.extend(
            re.findall(
                r"\bAggregate\b",
                joined_df._jdf.queryExecution().optimizedPlan().toString(),
            )
        )
        original_append(log, joined_df, batch_id)

    monkeypatch.setattr(ParquetLog, "append", inspect_and_append)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for offset in range(2):
        joined_df = pair_batch(
            [message(payload(), offset)], [raw_offer(search_date="2023-01-09")]
        )
    assert joined_df.count() == 4
    assert batch_ids_read == [[], ["0"]]
    assert not aggregate_nodes
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_join_preserves_duplicates_and_skips_missing_leg_ids_after_replay(
    pair_batch, runner, no_broadcasts
):
    # Synthetic messages and quotes, some with missing or malformed values.
    messages = [
        message(payload(), 1),
        message(payload(), 1),
        message(payload(leg=""), 2),
        message(None, 3),
    ]
    quote = raw_offer(search_date="2023-01-03")
    unmatched_quotes = [
        quote | {"leg_id": None},
        *[raw_offer(search_date=text) for text in (None, "soon", "2023-01-02")],
    ]
    pair_batch(messages, [quote, quote, *unmatched_quotes])
    pair_batch([message(payload(), 4)], [quote])
    delete_last_commit(Path(runner.progress_of("recent_quotes")))
    assert_rows_equal(
        pair_batch([], []),
        [(0, offset, "L1", day("2023-01-03"), 100, 5) for offset in (1, 1, 4)] * 3,
    )


def test_wave_extended_into_next_week_moves_without_rewriting_unrelated_partitions(
    spark, tmp_path, runner
):
    feed = FakeTopic(spark, tmp_path / "topic")
    table_path = tmp_path / "results" / "departure_waves"
    early = "2022-12-01 08:00:00"
    sunday = "2023-01-08 23:50:00"
    monday = "2023-01-09 00:10:00"
    feed.send(message(payload(departure=early)), message(payload(departure=sunday)))
    start_departure_waves(feed.topic.stream(), runner).finish()
    unaffected_files = set(table_path.glob("part=2022-11-28/*.parquet"))

    feed.send(message(payload(departure=monday)))
    waves_df = (
        start_departure_waves(feed.topic.stream(), runner)
        .finish()
        .drop("airline_name", "airport")
    )
    assert_rows_equal(
        waves_df, [(at(early), at(early), 1), (at(sunday), at(monday), 2)]
    )
    assert unaffected_files and unaffected_files <= set(table_path.rglob("*.parquet"))
