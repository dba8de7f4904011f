"""Group near-duplicate documents using MinHash LSH.

1. Documents with identical word sequences are deduplicated to the smallest id, so even a huge group becomes one row.
2. Each signature band hashes to a bucket. Each bucket generates a star graph, with an edge from its smallest id to
   every other document, so n documents produce n - 1 candidate pairs.
3. Candidates are verified against the full shingle sets, and the verified edges form connected components.
4. A star never compares its leaves, so similar ones may end up in different components. Documents in such buckets are
   compared exactly, using prefix filtering on their rarest shingles, so no match within a bucket is missed.
"""

import hashlib
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    struct,
    when,
)

from skytally.llm.columns import select_id_and_text, other_columns, materialize_lookup
from skytally.llm.dedup.minhash import MinHash, words_of
from skytally.llm.dedup.rare_shingles import (
    find_cross_component_buckets,
    build_candidate_edges,
    select_rare_shingles,
)
from skytally.llm.sieve import bloom_semi_join
from skytally.llm.tasks import Columns, to_byte_strings, map_chunks
from skytally.operators.graphs.components import find_min_reachable_nodes
from skytally.operators.lookup import Lookup
from skytally.storage import materialize_and_clean_shuffle

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
_PARTNER_GROWTH = 64


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row. Other columns are ignored.

    ``component_id`` is the smallest id in a connected component of similar documents, and the document with that id is
    marked ``kept``. Texts that are null or have no words have no shingles and never match. Rows with a null id are
    not compared and are kept with a null component. Duplicate rows get identical results, and different texts with
    the same id are treated as one node in the graph.
    """
    texts = select_id_and_text(docs)
    sketches = materialize_and_clean_shuffle(
        map_chunks(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sketches = materialize_and_clean_shuffle(
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    groups = _with_component_ids(
        distinct_sketches, _find_components(distinct_sketches, texts, minhash)
    )
    groups = groups.filter((col("copies") > 1) | (col("component") != col("doc_id")))
    joined = materialize_lookup(groups.select("digest", "component"), "digest").join(
        sketches.drop("buckets"), "left"
    )
    component = coalesce(when(is_comparable, col("component")), "doc_id")
    is_canonical = component.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, with all columns and one row per non-null id."""
    duplicate_ids = materialize_and_clean_shuffle(
        find_near_duplicate_groups(docs, minhash)
        .filter(~col("kept"))
        .select("doc_id")
        .distinct()
    )
    rows = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct(*other_columns(docs, [])).alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row.text").desc())
    )
    deduplicated = rows.withColumn("repeat", row_number).filter(col("repeat") == 1)
    return (
        deduplicated.join(duplicate_ids, "doc_id", "anti")
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _find_components(
    distinct_sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``component`` of each ``node`` connected, directly or transitively, to a document with a smaller id."""
    members = distinct_sketches.select(explode("buckets").alias("bucket"), "doc_id")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("members")
    )
    centres = materialize_lookup(
        buckets.filter(col("members") > 1).drop("members"), "bucket"
    )
    leaves = materialize_and_clean_shuffle(
        centres.join(members).filter(col("doc_id") != col("centre"))
    )

    edges = materialize_and_clean_shuffle(leaves.select("centre", "doc_id").distinct())
    candidate_ids = materialize_and_clean_shuffle(
        edges.select(explode(array("centre", "doc_id")).alias("doc_id")).distinct()
    )
    candidate_texts = materialize_lookup(
        bloom_semi_join(texts, candidate_ids).distinct(), "doc_id"
    )
    components = find_min_reachable_nodes(_confirmed(edges, candidate_texts, minhash))

    labelled_leaves = materialize_and_clean_shuffle(
        _with_component_ids(leaves, components)
    )
    mixed_buckets = labelled_leaves.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    unresolved_buckets = materialize_lookup(
        mixed_buckets.filter("is_mixed").select("bucket"), "bucket"
    )
    if unresolved_buckets.is_empty:
        return components
    unresolved_texts = candidate_texts.table.join(
        unresolved_buckets.join(labelled_leaves, "semi").select("doc_id").distinct(),
        "doc_id",
    )
    return _merge_components_exact(
        materialize_and_clean_shuffle(select_rare_shingles(unresolved_texts, minhash)),
        components,
        candidate_texts,
        minhash,
    )


def _merge_components_exact(
    rare_shingles: DataFrame, components: DataFrame, texts: Lookup, minhash: MinHash
) -> DataFrame:
    """Merge all components connected by a pair of similar documents in ``rare_shingles``.

    One edge is enough to merge, so each document starts with a few candidates and tries more only while still unmerged.
    """
    num_candidates = 1
    while not rare_shingles.isEmpty():
        buckets = materialize_and_clean_shuffle(
            find_cross_component_buckets(_with_component_ids(rare_shingles, components))
        )
        num_candidates = num_candidates * _PARTNER_GROWTH
        if buckets.filter("is_outsider").isEmpty():
            break
        verified_edges = materialize_and_clean_shuffle(
            _confirmed(
                materialize_and_clean_shuffle(
                    build_candidate_edges(buckets, num_candidates)
                ),
                texts,
                minhash,
            )
        )
        if not verified_edges.isEmpty():
            components = find_min_reachable_nodes(verified_edges.union(components))
        rare_shingles = buckets.filter(col("members") > num_candidates).select(
            *rare_shingles.columns
        )
    return components


def _compute_sketches(minhash: MinHash, portion: pa.RecordBatch) -> Columns:
    shingle_counts, digests, buckets = [], [], []
    for words in map(words_of, to_byte_strings(portion["text"])):
        sorted_hashes = minhash.permuted(words)
        shingle_counts.append(len(sorted_hashes))
        digests.append(hashlib.sha256(b" ".join(words)).digest())
        buckets.append(minhash.buckets(minhash.signature(sorted_hashes))[0])
    return {
        "doc_id": portion["doc_id"],
        "n_shingles": shingle_counts,
        "digest": digests,
        "buckets": buckets,
    }


def _confirmed(edges: DataFrame, texts: Lookup, minhash: MinHash) -> DataFrame:
    """Return the (``centre``, ``doc_id``) edges that pass the exact Jaccard check, as ``src`` and ``dst``."""

    def verify_pairs(pairs: pa.RecordBatch) -> Columns:
        get_shingles = lru_cache(maxsize=2)(
            lambda text: minhash.shingles(words_of(text))
        )
        text_pairs = zip(
            to_byte_strings(pairs["centre_text"]), to_byte_strings(pairs["text"])
        )
        verified = pairs.filter(
            [
                minhash.are_similar(get_shingles(centre), get_shingles(leaf))
                for centre, leaf in text_pairs
            ]
        )
        return {"src": verified["centre"], "dst": verified["tip"]}

    edges_with_text = texts.join(
        edges.select(col("centre").alias("doc_id"), col("doc_id").alias("tip")), "left"
    )
    renamed = edges_with_text.select(
        col("doc_id").alias("centre"), col("text").alias("centre_text"), "tip"
    )
    pairs = renamed.join(texts.table.withColumnRenamed("doc_id", "tip"), "tip")
    return map_chunks(pairs, verify_pairs, "src long, dst long")


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
