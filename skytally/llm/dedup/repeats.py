"""Exact substring deduplication: use suffix arrays to find passages that also occur in an earlier document.

A suffix array of the whole corpus would not fit in memory, so minimum-length windows are sharded by anchor
(see ``anchors``), which co-locates identical windows:

1. Shuffle only the anchors. Excerpts whose anchor occurs in no other document cannot be duplicates and are pruned.
2. Shuffle the remaining excerpts with their content. Each shard groups identical windows using a suffix array and a
   Burrows-Wheeler transform. A window is a duplicate unless it belongs to its group's earliest document.
3. Merge each document's duplicate windows into spans.

Anchors are used only for partitioning and matches are compared by bytes, so the result is exact. The shard count scales
with corpus size. Among identical documents only the first is indexed, since each later one is a single duplicate span.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, size, struct

from skytally.llm.columns import (
    select_id_and_text,
    materialize_lookup,
    text_digest,
    with_lookup_columns,
)
from skytally.llm.dedup.anchors import ByteWindows
from skytally.llm.dedup.shared_excerpts import hot_keys, find_shared_excerpts
from skytally.llm.dedup.spans import SPANS_TYPE
from skytally.llm.dedup.suffix_search import repeated_spans
from skytally.llm.sieve import bloom_semi_join, bloom_anti_join
from skytally.session import get_shuffle_partitions
from skytally.storage import materialize_and_clean_shuffle

_ANCHORS_PER_SHARD = 2**19
_EXCERPTS_PER_SHARD = 2**13


def with_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add ``repeated_spans``: the maximal ranges of duplicate UTF-8 bytes, from ``start`` to ``end`` (exclusive).

    A byte is a duplicate if it is part of a ``min_bytes``-byte substring that also occurs in a document with a smaller
    ``doc_id``. Repetition within a document is ignored, and matches never cross document boundaries. Null, empty and
    short texts have no spans. Rows with a null id are excluded from matching and have no spans. Rows with the same id
    are evaluated independently and are not compared with each other.
    """
    windows = ByteWindows(min_bytes)
    spark = docs.sparkSession
    version = F.hash("text")
    texts = select_id_and_text(docs).filter(
        col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    texts = texts.withColumn("version", version)
    digests = materialize_and_clean_shuffle(
        texts.select(
            "doc_id", "version", text_digest(), octet_length("text").alias("bytes")
        )
    )
    texts = _deduplicate_rows(texts, digests)
    exact_duplicates = _find_exact_duplicates(digests)

    def get_shard_count(num_records: int | None, records_per_shard: int) -> int:
        return max(
            (num_records or 0) // records_per_shard, get_shuffle_partitions(spark)
        )

    num_blocks = get_shard_count(
        digests.agg(F.sum("bytes")).first()[0],
        _ANCHORS_PER_SHARD * windows.most_per_excerpt // 2,
    )
    unique_texts = bloom_anti_join(texts, exact_duplicates.drop("spans"))
    shared_excerpts = materialize_and_clean_shuffle(
        find_shared_excerpts(unique_texts, windows, num_blocks, _EXCERPTS_PER_SHARD)
    )

    num_shards = get_shard_count(
        shared_excerpts.agg(F.sum(size("windows"))).first()[0], _EXCERPTS_PER_SHARD
    )
    candidates = texts.join(
        shared_excerpts.select("doc_id", "start", "windows"), "doc_id"
    )
    spans = repeated_spans(
        candidates, windows, hot_keys(shared_excerpts), num_shards, num_blocks
    ).union(exact_duplicates)
    new_columns = {"repeated_spans": coalesce("spans", array().cast(SPANS_TYPE))}
    return with_lookup_columns(
        docs,
        {"doc_id": col("doc_id").cast("long"), "version": version},
        spans,
        new_columns,
    )


def _deduplicate_rows(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, but shuffle only the rows that have duplicates."""
    duplicate_keys = materialize_and_clean_shuffle(
        digests.groupBy("doc_id", "version")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    if duplicate_keys.isEmpty():
        return texts
    return bloom_anti_join(texts, duplicate_keys).unionByName(
        bloom_semi_join(texts, duplicate_keys).distinct()
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return the exact duplicates of earlier documents, each with one span covering its full text."""
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = materialize_lookup(
        id_ranges.filter(col("first") < col("last")), "digest"
    ).join(digests)
    full_span = array(struct(lit(0).alias("start"), col("bytes").alias("end"))).alias(
        "spans"
    )
    return materialize_and_clean_shuffle(
        duplicates.filter(col("doc_id") > col("first"))
        .select("doc_id", "version", full_span)
        .distinct()
    )
