"""A content-addressed store of web records, backed by two Parquet tables.

``payloads`` stores deduplicated payloads keyed by SHA-256. ``headers`` stores the exact bytes that precede each
record's payload, along with the payload digest. Joining the tables reconstructs the records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)

from skytally.operators.salting import salted_join
from skytally.storage import exists

_SCHEMAS = {
    "headers": "header binary, address binary, holds_payload boolean",
    "payloads": "address binary, payload binary",
}

# Small row groups keep reader and writer memory usage low regardless of file size.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2**24)}


def content_address(payload: Column) -> Column:
    """Return the SHA-256 digest used as a payload's key. SHA-1, the WARC convention, has known collisions."""
    return unhex(sha2(payload, 256))


class ContentArchive:
    """Append-only archive in a directory on any Hadoop file system. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory

    def add_records(self, records: DataFrame) -> None:
        """Store records with a binary ``header`` and ``payload``, including duplicates. Nulls are treated as empty."""
        header, payload = (
            coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")
        )
        headers = records.select(
            header,
            content_address(payload).alias("address"),
            lit(True).alias("holds_payload"),
        )
        self.add(headers, records.select(payload))

    def add(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Append each new ``payload`` and then the headers, so that a failure cannot leave orphaned headers.

        A header row has the ``header``, its payload's ``address``, and ``holds_payload``, which is false for a record
        that only references the payload. Payloads are deduplicated map-side before the shuffle.
        """
        keyed_payloads = payloads.select(
            content_address(col("payload")).alias("address"), "payload"
        )
        new_payloads = keyed_payloads.dropDuplicates(["address"])
        if exists(self._spark, f"{self._folder}/payloads"):
            new_payloads = new_payloads.join(self.table("payloads"), "address", "anti")
        self._append("payloads", new_payloads)
        self._append("headers", headers.select("header", "address", "holds_payload"))

    def records(self) -> DataFrame:
        """Return each stored record's ``header``, full ``payload`` and original ``record`` bytes.

        Every payload is verified against its address, and reading a missing or corrupt one fails the job.
        The join is salted to spread the headers of very common payloads across tasks.
        """
        joined = salted_join(
            self.table("headers"), self.table("payloads"), ["address"], "left"
        )
        error_msg = concat(
            lit("The archive's payload is missing or damaged: "), F.hex("address")
        )
        is_valid = content_address(col("payload")) == col("address")
        verified = joined.withColumn(
            "payload", when(is_valid, col("payload")).otherwise(raise_error(error_msg))
        )
        record = when(col("holds_payload"), concat("header", "payload")).otherwise(
            col("header")
        )
        return verified.select("header", "payload", record.alias("record"))

    def table(self, name: str) -> DataFrame:
        """Read the ``headers`` or ``payloads`` table, or return an empty DataFrame if it does not exist yet."""
        if not exists(self._spark, f"{self._folder}/{name}"):
            return self._spark.createDataFrame([], _SCHEMAS[name])
        return self._spark.read.schema(_SCHEMAS[name]).parquet(f"{self._folder}/{name}")

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.options(**_PARQUET_OPTIONS).parquet(
            f"{self._folder}/{name}", mode="append"
        )
