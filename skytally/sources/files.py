"""Readers for incoming CSV files: offers for the raw zone, and segments to publish."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim
from pyspark.sql.types import StructType

from skytally import storage
from skytally.functions.csv_line import field_at, split_fields
from skytally.operators.projection import select_once
from skytally.schemas import RAW_OFFERS_SCHEMA

OFFER_HEADER = ",".join(RAW_OFFERS_SCHEMA.names)

_LINES_SCHEMA = StructType().add("value", "string")


def read_offer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files under ``path`` into the 15 string columns of ``RAW_OFFERS_SCHEMA``; see ``parse_offer_lines``."""
    return parse_offer_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_offer_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_offer_files``. Each file is processed once."""
    return parse_offer_lines(
        stream_files(spark, path, "text", _LINES_SCHEMA, files_per_batch)
    )


def parse_offer_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the CSV lines in column ``value`` using the declared schema, skipping headers and blank lines.

    Values are kept verbatim. Empty and missing fields become null, and extra fields are ignored. Headers are
    detected by content rather than position: Spark's ``header`` option would keep headers inside concatenated
    files, and would drop the first offer of a file with no header.
    """
    line = col("value")
    records_df = lines_df.filter((trim(line) != "") & (line != OFFER_HEADER))
    fields_df = select_once(records_df, [], {"fields": split_fields(line)})
    return fields_df.select(
        *[
            field_at(col("fields"), index).alias(name)
            for index, name in enumerate(RAW_OFFERS_SCHEMA.names)
        ]
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    optional: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read ``columns`` as strings from a CSV export by header name, ignoring column order and extra columns.

    Headers may be camelCase (``legId`` for ``leg_id``). Missing ``optional`` columns are filled with null. With
    ``multi_line``, quoted values may contain line breaks, but each file is then read by a single task.
    """
    read_csv = partial(
        spark.read.csv,
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    # Set lineSep explicitly: with auto-detection, the parser would normalize line endings inside values.
    df = read_csv(multiLine=True, lineSep="\n") if multi_line else read_csv()
    if df.columns and df.columns[-1].endswith("\r"):
        df = read_csv(multiLine=True, lineSep="\r\n")
    df = df.toDF(
        *[re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower() for name in df.columns]
    )
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_required := [name for name in missing_columns if name not in optional]:
        raise ValueError(f"The header of {path} lacks: {', '.join(missing_required)}")
    return df.withColumns(
        {name: lit(None).cast("string") for name in missing_columns}
    ).select(*columns)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    files_per_batch: int | None,
    **options,
) -> DataFrame:
    """Stream files as they arrive under ``path``, which may also point to a single file."""
    # By default Spark skips files over a week older than the newest one, which could drop late-arriving files.
    options |= {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = files_per_batch
    if storage.is_file(spark, path):
        # The file stream source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(path, file_format, schema, **options)
