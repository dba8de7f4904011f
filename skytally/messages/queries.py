"""Batch message jobs over the tables in a data directory. Any files they write go to a temporary directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.messages import audit, local_times, matching, publishing, repair
from skytally.sources import tables
from skytally.sources.topic import FolderTopic
from skytally.storage import create_temp_dir
from skytally.zones.cleansing import quotes


def publish_segment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment table to a temporary topic and return the payloads as strings."""
    topic = FolderTopic(spark, f"{create_temp_dir(spark)}/topic")
    publishing.publish(tables.flight_segments(spark, data_dir), topic)
    return topic.read().select(col("payload").cast("string").alias("message"))


def repair_shifted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages, realigning fields shifted by unquoted commas."""
    return repair.repair_shifted(tables.flight_messages(spark, data_dir).read())


def audit_topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, offset gaps and out-of-order timestamps per topic partition and day."""
    return audit.partition_health(tables.flight_messages(spark, data_dir).read())


def fare_at_message_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its leg's last known fare before the message was sent."""
    messages = tables.flight_messages(spark, data_dir).read()
    return matching.last_known_fares(
        messages, quotes(tables.raw_offers(spark, data_dir))
    )


def reconcile_offers_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each leg is present and consistent in both offers and segments."""
    return matching.reconcile_legs(
        tables.clean_offers(spark, data_dir), tables.flight_segments(spark, data_dir)
    )


def airport_local_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per airport by local weekday and hour, using the UTC offsets found in the messages."""
    messages = tables.flight_messages(spark, data_dir).read()
    return local_times.local_departure_hours(
        messages, tables.flight_segments(spark, data_dir)
    )
