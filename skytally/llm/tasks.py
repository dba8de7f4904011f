"""Helpers for running Arrow functions in Spark tasks on size-bounded chunks of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from skytally.llm.arrays import chunk_slices

Columns = Mapping[str, pa.Array | np.ndarray | list]

CHUNK_BYTES = 2**21


def make_array_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to an array of the same length."""
    _share_import_path(SparkSession.active())
    return arrow_udf(func, DataType.fromDDL(result_type))


def make_text_udf(
    func: Callable[..., Columns | list], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk of a text column and any additional columns.

    ``func`` returns a list with one value per text or, for a struct type, a mapping from field names to values.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def to_array(result: Columns | list) -> pa.Array:
        if isinstance(result, Mapping):
            return _to_record_batch(result, pa.schema(arrow_type)).to_struct_array()
        return pa.array(result, arrow_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0], CHUNK_BYTES)
        results = [
            to_array(func(*[column[chunk_slice] for column in columns]))
            for chunk_slice in slices
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return make_array_udf(apply_in_chunks, result_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of chunks split by ``text`` size."""
    _share_import_path(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"], CHUNK_BYTES)
        )
        for result in func(chunks):
            yield _to_record_batch(result, arrow_schema)

    return df.mapInArrow(apply_in_chunks, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk of rows to any number of output rows. ``df`` must have a ``text`` column."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and map each group to any number of output rows. The caller must keep group sizes bounded."""
    _share_import_path(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(apply_to_group, schema)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, replacing invalid UTF-8 with U+FFFD and treating null as empty."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema)


def _share_import_path(spark: SparkSession) -> None:
    """Add the library's import root to the ``PYTHONPATH`` of local workers. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, import_root])
