"""Compare Spark results against expected rows or reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "offer_file_lines",
    "raw_offers",
    "clean_offers",
    "flight_segments",
    "flight_messages",
)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps regardless of the system time zone."""
    return list(
        zip(*[column.to_pylist() for column in _to_sorted_table(result).columns])
    )


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a relative ``tolerance``."""
    actual = _to_sorted_table(result)
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(actual, pa.Table.from_pylist(records, actual.schema), tolerance)


def assert_tables_equal(
    result: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the schemas and rows match, ignoring row order."""
    actual, expected = _to_sorted_table(result), _to_sorted_table(expected)
    assert actual.schema == expected.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"differing rows: {set(collect_sorted_rows(actual)) ^ set(collect_sorted_rows(expected))}"
    for name in [
        name for name in actual.column_names if not actual[name].equals(expected[name])
    ]:
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            are_doubles = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_equal = (
                math.isclose(actual_value, expected_value, rel_tol=tolerance)
                if are_doubles
                else actual_value == expected_value
            )
            assert (
                is_equal
            ), f"got {collect_sorted_rows(actual.slice(i, 1))}, expected {collect_sorted_rows(expected.slice(i, 1))}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(result, run_sql(sql, data_dir))


def assert_query_matches_sql(
    query: Callable[[str], DataFrame], sql: str, data_dirs: Iterable[str]
) -> None:
    """Check a query against SQL on several datasets, concurrently because one small dataset leaves most cores idle."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(data_dir), sql, data_dir)
        except Exception as exc:
            exc.add_note(f"on {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, data_dirs))


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table sorted by non-float columns first, so floating-point error can't reorder rows."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.cast(
        pa.schema(
            [(field.name, _normalize_arrow_type(field.type)) for field in table.schema]
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}.get(
        data_type, data_type
    )
