"""Find candidate duplicate excerpts by shuffling their anchors instead of their content.

Each shard counts the documents per anchor. Excerpts that the map task already knows are shared are flagged
``is_settled``: they bypass the count and are partitioned by document. This limits skew, since each task emits only
a logarithmic number of count updates for even the hottest anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, arrays_zip, col, desc, inline

from skytally.llm.arrays import is_run_start, to_utf8_buffers
from skytally.llm.dedup.anchors import ByteWindows, anchor_shuffle_key
from skytally.llm.dedup.bundles import pack_records, assign_buckets, unpack_records
from skytally.llm.dedup.sightings import OccurrenceCache
from skytally.llm.hashing import mix64
from skytally.llm.tasks import Columns, map_groups, map_partitions

# Broadcast only the most frequent anchors. Any other anchor accounts for at most a few millionths of all excerpts.
_MAX_HOT_ANCHORS = 2**20

_ANCHORS_SCHEMA = (
    "shard int, doc_id array<long>, start array<int>, windows array<int>, "
    "key array<int>, documents array<int>, is_settled array<boolean>"
)
_SHARED_EXCERPTS_SCHEMA = "start array<int>, windows array<int>, hot_key array<int>, hot_documents array<long>"


def find_shared_excerpts(
    texts: DataFrame, windows: ByteWindows, shards: int, hot_documents: int
) -> DataFrame:
    """Return, per ``doc_id``, the ``start`` and ``windows`` count of each excerpt whose anchor is in another document.

    Additional columns, read by ``hot_keys``, list the anchors found in more than roughly ``hot_documents`` documents.
    """
    anchors = map_partitions(
        texts, partial(_partition_anchors, windows, shards), _ANCHORS_SCHEMA
    )
    find_shared = partial(_find_shared_in_shard, hot_documents, shards)
    shard_results = map_groups(
        anchors,
        "shard",
        find_shared,
        f"block int, doc_id array<long>, {_SHARED_EXCERPTS_SCHEMA}",
    )
    return map_groups(
        shard_results,
        "block",
        _group_by_document,
        f"doc_id long, {_SHARED_EXCERPTS_SCHEMA}",
    )


def hot_keys(shared: DataFrame) -> np.ndarray:
    """Collect the shuffle keys of the hot anchors."""
    docs_with_hot_keys = shared.filter(array_max("hot_documents") > 0)
    key_counts = docs_with_hot_keys.select(
        inline(arrays_zip("hot_key", "hot_documents"))
    ).filter(col("hot_documents") > 0)
    top_keys = (
        key_counts.distinct().orderBy(desc("hot_documents")).limit(_MAX_HOT_ANCHORS)
    )
    return top_keys.toArrow()["hot_key"].to_numpy()


def _partition_anchors(
    windows: ByteWindows, shards: int, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    cache = OccurrenceCache(pa.uint64())
    for batch in portions:
        data, bounds = to_utf8_buffers(batch["text"])
        anchors, starts, counts = windows.excerpts(data, bounds)
        rows = np.searchsorted(bounds, starts, "right") - 1
        doc_ids = batch["doc_id"].to_numpy()[rows]
        doc_counts, is_settled = _report_anchor_counts(anchors, doc_ids, cache)
        fields = {
            "doc_id": doc_ids,
            "start": starts - bounds[rows],
            "windows": counts,
            "key": anchor_shuffle_key(anchors) * ~is_settled,
            "documents": doc_counts,
            "is_settled": is_settled,
        }
        yield pack_records(
            {
                "shard": assign_buckets(
                    np.where(is_settled, mix64(doc_ids), anchors), shards
                )
            },
            fields,
        )


def _report_anchor_counts(
    anchors: np.ndarray, doc_ids: np.ndarray, cache: OccurrenceCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return each excerpt's increment to its anchor's document count, and its ``is_settled`` flag.

    A task's increments sum to its count, rounded down to a power of two. Each is emitted with one document's excerpts.
    """
    order = anchors.argsort(kind="stable")
    anchors, doc_ids = anchors[order], doc_ids[order]
    is_new_anchor = is_run_start(anchors)
    is_new_document = is_run_start(anchors, doc_ids)
    group_ids = np.cumsum(is_new_anchor) - 1
    previous_counts = cache.add(
        pa.array(anchors[is_new_document]), doc_ids[is_new_document]
    )[0][is_new_anchor[is_new_document]]
    increments = (
        _floor_power_of_two(previous_counts + np.bincount(group_ids[is_new_document]))
        - _floor_power_of_two(previous_counts)
    )[group_ids]

    doc_counts = np.empty(len(order), np.int64)
    is_settled = np.empty(len(order), bool)
    doc_counts[order] = increments * is_new_anchor
    is_settled[order] = (increments == 0) | (
        doc_ids != doc_ids[is_new_anchor][group_ids]
    )
    return doc_counts, is_settled


def _floor_power_of_two(counts: np.ndarray) -> np.ndarray:
    return np.int64(1) << np.frexp(counts)[1] >> 1


def _find_shared_in_shard(hot_documents: int, blocks: int, shard: pa.Table) -> Columns:
    """Return excerpts whose anchor occurs in multiple documents, with hot anchor counts, grouped by document block."""
    doc_ids, starts, counts, keys, doc_counts, is_settled = unpack_records(
        shard, "doc_id", "start", "windows", "key", "documents", "is_settled"
    )
    group_ids = np.unique(keys, return_inverse=True)[1]
    total_docs = np.bincount(group_ids, doc_counts).astype(np.int64)[group_ids]
    emits_hot_key = (doc_counts > 0) & (total_docs > hot_documents)
    fields = {
        "start": starts,
        "windows": counts,
        "hot_key": keys * emits_hot_key,
        "hot_documents": total_docs * emits_hot_key,
    }
    shared_indices = np.flatnonzero(is_settled | (total_docs > 1))
    fields = {
        name: values[shared_indices]
        for name, values in ({"doc_id": doc_ids} | fields).items()
    }
    return pack_records(
        {"block": assign_buckets(mix64(fields["doc_id"]), blocks)}, fields
    )


def _group_by_document(block: pa.Table) -> Columns:
    field_names = ["start", "windows", "hot_key", "hot_documents"]
    doc_ids, *fields = unpack_records(block, "doc_id", *field_names)
    return pack_records({"doc_id": doc_ids}, dict(zip(field_names, fields)))
