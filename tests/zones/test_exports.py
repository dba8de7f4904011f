import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, when

from skytally.schemas import ROUTE_COLUMNS
from skytally.sources import tables
from skytally.zones.exports import in_browsing_order, sample_by_route
from tests.comparing import assert_tables_equal, collect_sorted_rows


def test_exported_files_preserve_row_order(spark, tmp_path, odd_data):
    offers_df = tables.clean_offers(spark, odd_data).repartition(5)
    in_browsing_order(offers_df).write.parquet(str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["row_position"].to_pylist()
    ]
    assert positions == list(range(1, offers_df.count() + 1))


def test_sample_is_stratified_by_route_without_replacement(spark, odd_data):
    offers_df = tables.clean_offers(spark, odd_data).select(
        *ROUTE_COLUMNS, "leg_id", "flight_date", "total_fare"
    )
    all_rows = collect_sorted_rows(offers_df)
    sampled_rows = collect_sorted_rows(sample_by_route(offers_df, one_in=10))
    route_sizes = Counter(row[:2] for row in all_rows)
    sample_sizes = {route: math.ceil(size / 10) for route, size in route_sizes.items()}

    assert Counter(row[:2] for row in sampled_rows) == sample_sizes
    assert Counter(row[:5] for row in sampled_rows) <= Counter(all_rows)
    assert all(
        row[5:] == (route_sizes[row[:2]], route_sizes[row[:2]] / sample_sizes[row[:2]])
        for row in sampled_rows
    )


def test_sample_is_independent_of_partitioning(spark, odd_data):
    offers_df = tables.clean_offers(spark, odd_data)
    assert_tables_equal(
        sample_by_route(offers_df.repartition(7, "seats_remaining"), 10),
        sample_by_route(offers_df, 10),
    )


def test_sample_is_unbiased_when_one_third_of_route_offers_are_duplicates(spark):
    fare = when(col("id") % 3 == 0, 45_000).otherwise(col("id"))
    constant_columns = {
        name: lit("same") for name in (*ROUTE_COLUMNS, "leg_id", "flight_date")
    }
    offers_df = spark.range(90_000).withColumns(constant_columns | {"total_fare": fare})
    all_fares, sampled_fares = [
        df.toArrow()["total_fare"].to_numpy()
        for df in (offers_df, sample_by_route(offers_df))
    ]
    cdf_diffs = [
        abs(np.mean(sampled_fares <= threshold) - np.mean(all_fares <= threshold))
        for threshold in range(0, 90_000, 1_000)
    ]
    assert max(cdf_diffs) < 2 / math.sqrt(len(sampled_fares))
