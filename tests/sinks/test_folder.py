from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from skytally.session import temporary_settings
from skytally.sinks.folder import KeyedParquetTable, ParquetTable
from skytally.sinks.store import PartitionLayout
from tests.building import at, with_failing_task, make_df
from tests.comparing import assert_rows_equal, assert_tables_equal


def make_range_df(spark, start, end, label):
    return spark.range(start, end, numPartitions=2).withColumn("label", lit(label))


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_all_readers_see_current_rows_after_upserts_failure_and_restart(
    spark, tmp_path
):
    def open_table():
        return KeyedParquetTable(
            spark, str(tmp_path), ["id"], PartitionLayout(is_large=True)
        )

    initial_df = make_range_df(spark, 0, 1_000, "first")
    open_table().upsert(initial_df)
    open_table().upsert(make_range_df(spark, 0, 10, "second"))
    with pytest.raises(Exception, match="made-up failure"):
        open_table().upsert(with_failing_task(make_range_df(spark, 0, 500, "lost")))
    files_before = list_parquet_files(tmp_path)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        open_table().upsert(make_range_df(spark, 7, 8, "third"))

    assert (
        len(files_before) == 8 and len(files_before - list_parquet_files(tmp_path)) == 1
    )
    stored_df = open_table().read(initial_df.schema)
    assert_rows_equal(
        stored_df.groupBy("label").count(),
        [("first", 990), ("second", 9), ("third", 1)],
    )
    assert_tables_equal(spark.read.parquet(str(tmp_path)).drop("part"), stored_df)
    assert_tables_equal(pq.read_table(tmp_path, columns=stored_df.columns), stored_df)


def test_upsert_rewrites_only_changed_weekly_partitions(spark, tmp_path):
    def make_events_df(*days):
        return make_df(
            spark, "time timestamp", [(at(f"2023-01-{day}"),) for day in days]
        )

    table = KeyedParquetTable(
        spark, str(tmp_path), ["time"], PartitionLayout(week_of="time")
    )
    table.upsert(make_events_df("02", "10", "17"))
    first_week_files = list_parquet_files(tmp_path / "part=2023-01-02")
    table.upsert(make_events_df("18"), removed=make_events_df("10"))
    assert len(first_week_files) == 1 and first_week_files <= list_parquet_files(
        tmp_path
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)).drop("part"), make_events_df("02", "17", "18")
    )


def test_reading_uncommitted_table_raises_instead_of_returning_empty(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"))
    df = make_range_df(spark, 0, 5, "lost")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_failing_task(df))
    with pytest.raises(OSError, match="not committed"):
        table.read(df.schema)
