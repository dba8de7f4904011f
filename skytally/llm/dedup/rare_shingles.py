"""Exact fallback for MinHash LSH using prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008).

With shingles sorted rarest first, the overlap of two sets is bounded by each set's suffix from their first common
shingle. Similar sets must therefore share one of their rarest shingles, so boilerplate does not generate candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    log2,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from skytally.llm.columns import materialize_lookup
from skytally.llm.dedup.minhash import MinHash, words_of
from skytally.llm.tasks import Columns, to_byte_strings, map_chunks
from skytally.operators.salting import salted_join
from skytally.storage import materialize_and_clean_shuffle


def select_rare_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the rarest shingles each text shares with another, as ``shingle``, ``doc_id``, ``size`` and ``reach``.

    ``reach`` is the maximum size of a shingle set that could match the text, assuming they share no rarer shingle.
    """
    shingle_sets = materialize_and_clean_shuffle(
        map_chunks(
            texts, partial(_hash_shingle_sets, minhash), "doc_id long, set array<long>"
        )
    )
    sets_with_size = shingle_sets.withColumn("size", size("set").cast("long"))
    shingles = sets_with_size.select(explode("set").alias("shingle"), "doc_id", "size")
    shared_shingles = materialize_lookup(
        shingles.groupBy("shingle").count().filter(col("count") > 1), "shingle"
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    max_match_size = floor(
        max_overlap * (100 + minhash.percent) / minhash.percent
    ) - col("size")
    ranked = shared_shingles.join(shingles).select(
        *shingles.columns, max_match_size.alias("reach")
    )
    return ranked.filter(100 * col("reach") >= minhash.percent * col("size"))


def find_cross_component_buckets(rare_shingles: DataFrame) -> DataFrame:
    """Filter ``select_rare_shingles`` output, with ``component`` added, to rows that could connect two components.

    Rows are bucketed by shingle. Adds ``members``, the bucket size, and ``is_outsider``, which is true for rows
    outside the bucket's largest component.
    """
    component_stats = rare_shingles.groupBy("shingle", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    bucket_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.sum("members").alias("members"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    passes_size_filter = (col("reach") >= col("least_size")) & (
        col("size") <= col("most_reach")
    )
    candidates = (
        materialize_lookup(bucket_stats.filter(col("components") > 1), "shingle")
        .join(rare_shingles)
        .filter(passes_size_filter)
    )
    return candidates.select(
        *rare_shingles.columns,
        "members",
        (col("component") != col("largest")).alias("is_outsider")
    )


def build_candidate_edges(buckets: DataFrame, num_candidates: int) -> DataFrame:
    """Pair each ``is_outsider`` row, as ``centre``, with about ``num_candidates`` possible matches in its bucket.

    For buckets with at most ``num_candidates`` members, the result includes every similar cross-component pair.
    """
    num_sub_buckets = F.pow(2, ceil(log2(ceil(col("members") / num_candidates)))).cast(
        "long"
    )
    member = struct("doc_id", "component", "size", "reach", "is_outsider")
    leaves = buckets.select(
        "shingle",
        pmod(xxhash64("doc_id"), num_sub_buckets).alias("part"),
        member.alias("tip"),
    )
    centre, leaf = col("centre"), col("tip")
    return (
        salted_join(
            leaves.filter(leaf["is_outsider"]).withColumnRenamed("tip", "centre"),
            leaves,
            ["shingle", "part"],
        )
        .filter(~leaf["is_outsider"] | (centre["component"] < leaf["component"]))
        .filter((leaf["size"] <= centre["reach"]) & (centre["size"] <= leaf["reach"]))
        .select(centre["doc_id"].alias("centre"), leaf["doc_id"].alias("doc_id"))
        .distinct()
    )


def _hash_shingle_sets(minhash: MinHash, portion: pa.RecordBatch) -> Columns:
    shingle_sets = [
        minhash.permuted(words_of(text)).view(np.int64)
        for text in to_byte_strings(portion["text"])
    ]
    return {"doc_id": portion["doc_id"], "set": shingle_sets}
