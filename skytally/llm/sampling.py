"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

_HASH_BUCKETS = 2**40


def deterministic_uniform(*keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``keys``, so it is stable across task retries."""
    return pmod(xxhash64(*keys), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its ID as a string, modulo ``num_folds``."""
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and 0/1 ``label`` of at most ``max_examples`` labelled documents.

    The sample is drawn from the labels to avoid shuffling the corpus. Labels other than 0 and 1 are ignored,
    conflicting labels resolve to 0, and rows with the same ID are deduplicated by taking the maximum text.
    """
    valid = labels.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    deduplicated = (
        valid.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = deduplicated.orderBy(
        deterministic_uniform("doc_id"), "doc_id"
    ).limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
