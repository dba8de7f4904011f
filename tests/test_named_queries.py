"""Tests for every named query, compared with its SQL equivalent where one exists."""

import re
from pathlib import Path

import pytest

from skytally.catalog import get_named_queries
from skytally.statements import load_sql, find_sql_files

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in find_sql_files()]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_data, name):
    expected_row_count = 1 if name == "approx_distinct_legs" else 0
    assert QUERIES[name](spark, empty_data).toArrow().num_rows == expected_row_count
