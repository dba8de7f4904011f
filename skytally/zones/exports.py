"""Exports of the clean zone: deduplicated, sorted for browsing, and sampled for a dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from skytally.functions.exact import integer_divide
from skytally.operators.copies import count_duplicates, expand_duplicates
from skytally.operators.lookup import Lookup
from skytally.operators.ordered import with_global_row_number
from skytally.schemas import CLEAN_OFFERS_SCHEMA, ROUTE_COLUMNS
from skytally.session import get_shuffle_partitions


def compact_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate offers, counting occurrences in ``copies``. Without the search date, many offers are identical."""
    return count_duplicates(offers.select(*CLEAN_OFFERS_SCHEMA.names))


def in_browsing_order(offers: DataFrame) -> DataFrame:
    """Sort offers by airport, date and descending fare, adding a global row number as ``row_position``.

    Writing the result directly preserves this order in the files, so a page is a contiguous range of one file.
    """
    projected = offers.select(
        "starting_airport", "flight_date", "total_fare", "destination_airport", "leg_id"
    )
    sort_keys = [
        "starting_airport",
        "flight_date",
        -col("total_fare"),
        "destination_airport",
        "leg_id",
    ]
    return with_global_row_number(projected, sort_keys, "row_position")


def sample_by_route(offers: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each route's n offers, with a ``sample_weight`` that scales back to n.

    Uses circular systematic sampling, stratified by route: offers are ordered by a hash of their values, and every
    ``one_in``-th is selected from a hashed start offset. Each offer has the same inclusion probability, duplicates
    are sampled proportionally, and the result is independent of the storage layout. Offers are bucketed by the
    leading bits of the hash, and cumulative counts give each bucket's offset, which avoids sorting a whole route
    in one task or materializing the rows.
    """
    output_columns = [*ROUTE_COLUMNS, "leg_id", "flight_date", "total_fare"]
    row_hash = xxhash64(lit(seed), *output_columns)
    bucket_bits = get_shuffle_partitions(offers.sparkSession).bit_length()
    bucketed = offers.select(
        *output_columns, shiftright(row_hash, 64 - bucket_bits).alias("arc")
    )
    bucket_key = [*ROUTE_COLUMNS, "arc"]
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    route_size = col("route_offers")
    offsets = {
        "before": F.sum("count").over(route_window.orderBy("arc")) - col("count")
    }
    buckets = (
        bucketed.groupBy(*bucket_key)
        .count()
        .withColumns(offsets | {"route_offers": F.sum("count").over(route_window)})
    )
    buckets = Lookup(buckets, bucket_key, greatest_of="count")

    cumulative_count = col("before") + F.sum("copies").over(
        Window.partitionBy(*bucket_key).orderBy(row_hash, *output_columns[2:])
    )
    end_position = cumulative_count + pmod(
        xxhash64(lit(seed), *ROUTE_COLUMNS), route_size
    )
    sample_size = integer_divide(route_size + one_in - 1, one_in)

    def count_samples_before(position: Column) -> Column:
        return integer_divide(position, route_size) * sample_size + integer_divide(
            position % route_size + one_in - 1, one_in
        )

    positioned = buckets.join(count_duplicates(bucketed)).withColumn(
        "end", end_position
    )
    sampled_copies = count_samples_before(col("end")) - count_samples_before(
        col("end") - col("copies")
    )
    sampled = positioned.select(
        *output_columns,
        "route_offers",
        (route_size / sample_size).alias("sample_weight"),
        sampled_copies.alias("copies")
    )
    return expand_duplicates(
        sampled.filter(col("copies") > 0), buckets.greatest // one_in + 1
    )
