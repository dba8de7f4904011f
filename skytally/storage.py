"""Hadoop file system helpers, and temporary storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skytally.session import temporary_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Temporary directories created during the active ``materialize_step`` call, if any.
_step_temp_dirs: ContextVar[list[str]] = ContextVar("made_by_step")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path such as ``hdfs://...``, ``s3a://...`` or ``/data``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the Spark job that wrote the directory has committed."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partition directories in ``path``."""
    return [
        name.partition("=")[2]
        for name in list_child_names(spark, path)
        if name.startswith(f"{column}=")
    ]


def check_committed(spark: SparkSession, path: str) -> None:
    """Raise if the directory holds an incomplete Spark write, which would otherwise be read as an empty table."""
    if is_committed(spark, path) or not exists(spark, path):
        return
    names = list_child_names(spark, path)
    if not names or "_temporary" in names:
        raise OSError(f"The last write of {path} has not committed.")


def materialize_before_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Return ``df``, checkpointing it first if ``path`` is not empty.

    Spark clears the target directory before running an overwrite job. Checkpointing first means that bad input or a
    failed computation leaves the existing data intact; only a plain copy can still fail after the target is cleared.
    """
    return checkpoint_df(df) if list_child_names(df.sparkSession, path) else df


def check_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target overlaps the source, as Spark would delete the source or read the old target as input."""
    resolved_paths = [resolve_hadoop_path(spark, path) for path in (source, target)]
    outer, inner = sorted(
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in resolved_paths
    )
    if inner.startswith(outer):
        raise ValueError(
            f"{target} can't be replaced from {source}, because one lies within the other."
        )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = _register_exit_cleanup(
            spark, "file:" + tempfile.mkdtemp(prefix="skytally-")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory under the shared directory. It is deleted when the application exits."""
    temp_dir = _register_exit_cleanup(
        spark, f"{get_shared_dir(spark).rstrip('/')}/skytally-{uuid.uuid4().hex}"
    )
    _step_temp_dirs.get([]).append(temp_dir)
    return temp_dir


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_df``, but write Parquet, which enables column pruning and accurate size statistics."""
    path = f"{create_temp_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for large shuffles: delete shuffle files immediately rather than on garbage collection."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Store a step's result with ``materialize_and_clean_shuffle``, then delete the step's temporary directories."""
    temp_dirs = []
    token = _step_temp_dirs.set(temp_dirs)
    try:
        df = step()
    finally:
        _step_temp_dirs.reset(token)
    result_df = materialize_and_clean_shuffle(df)
    for temp_dir in temp_dirs:
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, temp_dir)
        fs.delete(hadoop_path, True)
    return result_df


def _register_exit_cleanup(spark: SparkSession, temp_dir: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
