"""Publish segment files to a topic, one message per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from skytally.messages.codec import encode, parse_value
from skytally.schemas import SEGMENTS_SCHEMA
from skytally.sources.files import stream_files
from skytally.sources.topic import Topic

_CSV_SCHEMA = StructType(
    [StructField(name, StringType()) for name in SEGMENTS_SCHEMA.names]
)
_CSV_OPTIONS = {"header": True, "escape": '"'}


def read_segment_file(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read segments from Parquet, or from CSV files with a header and the 21 fields in message order."""
    if file_format == "csv":
        return _parse_segment_columns(spark.read.csv(path, _CSV_SCHEMA, **_CSV_OPTIONS))
    return spark.read.load(path, file_format, SEGMENTS_SCHEMA)


def stream_segment_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the same formats as ``read_segment_file`` as a stream, processing each file once."""
    if file_format == "csv":
        return _parse_segment_columns(
            stream_files(
                spark, path, "csv", _CSV_SCHEMA, files_per_batch, **_CSV_OPTIONS
            )
        )
    return stream_files(spark, path, file_format, SEGMENTS_SCHEMA, files_per_batch)


def publish(segments: DataFrame, topic: Topic) -> None:
    """Publish the rows from the executors in parallel, blocking until every message is stored."""
    topic.publish(encode(segments))


def _parse_segment_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        *[parse_value(name, raw_df[name]).alias(name) for name in SEGMENTS_SCHEMA.names]
    )
