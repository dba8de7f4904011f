"""Spark session settings tuned for the jobs. They don't affect results, so the jobs work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# These take effect only if set before the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Capturing the call site of a column expression costs several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # Many concurrent streams exceed the default of 100 entries, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": 1_000,
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Sketch aggregates fall back to sorting above this many groups per task, and there are thousands of routes.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}

# Prevents other threads from mistaking a temporary override for a user-configured value.
_settings_lock = RLock()


def build_session(app_name: str = "skytally", web_ui: bool = False) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit``, whose SQL settings take precedence.

    The Spark UI opens a port, so it is disabled by default.
    """
    settings = STARTUP_SETTINGS | {"spark.ui.enabled": web_ui}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in filter_unset_settings(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``settings`` that the user has not explicitly configured."""
    with _settings_lock:
        return {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the original values on exit."""
    with _settings_lock:
        original_values = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
