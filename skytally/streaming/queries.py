"""Queries that run the streaming jobs on the tables in a data directory until all input is processed.

Each returns its final result table. Output tables and checkpoints are written to a temporary directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.messages.audit import offsets_at
from skytally.messages.publishing import publish
from skytally.messages.repair import extract_known_names
from skytally.messages.screening import ERROR_COLUMNS
from skytally.schemas import MESSAGE_KEY
from skytally.sources import tables
from skytally.sources.topic import FolderTopic
from skytally.storage import create_temp_dir
from skytally.streaming import (
    closed_days,
    corrections,
    departures,
    intake,
    recent_quotes,
    schedules,
    waves,
)
from skytally.streaming.runner import create_temp_runner

NEW_YEAR_2023 = datetime(2023, 1, 1, tzinfo=UTC)


def decode_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into 21 typed fields."""
    return intake.start_decoding(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def publish_decode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment table to a topic, then stream and decode it as a consumer would."""
    topic = FolderTopic(spark, f"{create_temp_dir(spark)}/topic")
    publish(tables.flight_segments(spark, data_dir), topic)
    return (
        intake.start_decoding(topic.stream(), create_temp_runner(spark))
        .finish()
        .drop(*MESSAGE_KEY)
    )


def quarantine_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed messages with their rejection reasons."""
    job = intake.start_quarantine(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    )
    return job.finish().select(*MESSAGE_KEY, *ERROR_COLUMNS)


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published records with duplicates removed."""
    return intake.start_deduplication(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per airline and airplane type from repaired messages, using the latest message per leg."""
    topic = tables.flight_messages(spark, data_dir)
    return corrections.start_corrected_totals(
        topic.stream(), create_temp_runner(spark), extract_known_names(topic.read())
    ).finish()


def stream_daily_airline_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline and departure day."""
    return departures.start_daily_airline_flights(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def stream_daily_flights_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline for closed days. Messages marked ``late`` or ``overtaken`` go to a separate table."""
    return closed_days.start_closed_days(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def stream_daily_flights_from_offsets(
    spark: SparkSession, data_dir: str, since: datetime = NEW_YEAR_2023
) -> DataFrame:
    """Count flights per airline and day, consuming the topic from the offsets at timestamp ``since``."""
    topic = tables.flight_messages(spark, data_dir)
    return departures.start_daily_flights_from(
        topic, offsets_at(topic.read(), since), create_temp_runner(spark)
    ).finish()


def stream_approx_daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct legs per airline and day."""
    return departures.start_daily_legs(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def stream_airport_sliding_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per airport over three-hour windows that slide every hour."""
    return departures.start_airport_load(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def stream_departure_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely spaced departures into waves per airline and airport."""
    return waves.start_departure_waves(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def stream_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's current schedule and the change in its departure time."""
    return schedules.start_schedule_changes(
        _read_message_stream(spark, data_dir), create_temp_runner(spark)
    ).finish()


def stream_messages_with_recent_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to its leg's quotes from the preceding week, reading both inputs as streams."""
    offers_df = tables.raw_offer_stream(spark, data_dir)
    return recent_quotes.start_recent_quotes(
        _read_message_stream(spark, data_dir), offers_df, create_temp_runner(spark)
    ).finish()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_messages(spark, data_dir).stream()
