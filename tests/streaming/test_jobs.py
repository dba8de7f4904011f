"""Tests for streaming job behavior across micro-batches, using small sets of messages."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from skytally.messages.audit import offsets_at
from skytally.streaming import departures, intake
from skytally.streaming.runner import run_concurrently
from tests.building import FakeTopic, at, day, message, payload, raw_offer, utc
from tests.comparing import assert_rows_equal


@pytest.fixture
def feed(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


def test_checkpoint_takes_precedence_over_new_starting_offsets(feed, runner):
    send_dates = ["2022-12-30", "2023-01-01", "2022-11-01"]
    feed.send(
        *[message(payload(), offset, sent) for offset, sent in enumerate(send_dates)],
        message(payload(), 5, "2022-12-31", 1)
    )
    offsets = offsets_at(feed.topic.read(), utc("2023-01-01"))
    assert offsets == {0: 1}
    departures.start_daily_flights_from(feed.topic, offsets, runner).finish()

    feed.send(message(payload(), 3))
    resumed_df = departures.start_daily_flights_from(
        feed.topic, {0: 99}, runner
    ).finish()
    assert_rows_equal(resumed_df, [("Delta", day("2023-01-10"), 3)])


def test_job_failure_stops_concurrent_jobs(spark, feed, runner):
    feed.send(message(payload()))
    interval_runner = replace(runner, interval="1 second")
    failing_df = feed.topic.stream().filter(
        raise_error("made-up failure").cast("boolean")
    )
    job_starters = {
        "sound": lambda: intake.start_decoding(feed.topic.stream(), interval_runner),
        "doomed": lambda: interval_runner.append("doomed", failing_df),
    }
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_concurrently(job_starters)
    assert spark.streams.active == []
