"""Readers for the Parquet tables in a data directory, each stored as ``NAME.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import CLEAN_OFFERS_SCHEMA, RAW_OFFERS_SCHEMA, SEGMENTS_SCHEMA
from skytally.sources.files import stream_files
from skytally.sources.topic import FolderTopic


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def raw_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RAW_OFFERS_SCHEMA).parquet(
        table_path(data_dir, "raw_offers")
    )


def raw_offer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark,
        table_path(data_dir, "raw_offers"),
        "parquet",
        RAW_OFFERS_SCHEMA,
        files_per_batch=None,
    )


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CLEAN_OFFERS_SCHEMA).parquet(
        table_path(data_dir, "clean_offers")
    )


def flight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(
        table_path(data_dir, "flight_segments")
    )


def flight_messages(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "flight_messages"))
