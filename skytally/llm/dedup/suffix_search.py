"""Partition excerpts into shards by anchor, and find each shard's duplicate windows with a suffix array.

To keep shards small, each task shuffles the content of identical excerpts only once, and excerpts with a hot anchor
are split into individual windows, which are partitioned by a hash of their full content.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip

from skytally.llm.arrays import (
    min_per_group,
    is_run_start,
    concat_ranges,
    to_utf8_buffers,
)
from skytally.llm.dedup.anchors import ByteWindows, anchor_shuffle_key, split
from skytally.llm.dedup.bundles import pack_records, assign_buckets, unpack_records
from skytally.llm.dedup.burrows_wheeler import prefix_classes
from skytally.llm.dedup.sightings import OccurrenceCache
from skytally.llm.dedup.spans import merge_spans
from skytally.llm.hashing import mix64
from skytally.llm.tasks import Columns, map_groups, map_partitions

_EXCERPT_BATCH_SIZE = 2**17

_EXCERPTS_SCHEMA = "shard int, doc_id array<long>, version array<int>, start array<int>, length array<int>, content array<binary>"
_REPEATS_SCHEMA = "block int, doc_id array<long>, version array<int>, start array<int>, end array<int>"
_MERGED_SPANS_SCHEMA = "doc_id long, version int, start array<int>, end array<int>"


def repeated_spans(
    texts: DataFrame,
    windows: ByteWindows,
    hot_keys: np.ndarray,
    shards: int,
    blocks: int,
) -> DataFrame:
    """Return, per ``doc_id`` and ``version``, the merged ``spans`` of windows that also occur in an earlier document.

    Only the excerpts of ``text`` listed in the ``start`` and ``windows`` columns are searched. Results are
    hash-partitioned by document into ``blocks`` groups for merging.
    """
    partition_excerpts = partial(
        _partition_excerpts,
        windows,
        shards,
        texts.sparkSession.sparkContext.broadcast(hot_keys),
    )
    duplicates = map_groups(
        map_partitions(texts, partition_excerpts, _EXCERPTS_SCHEMA),
        "shard",
        partial(_find_repeated_spans, windows, blocks),
        _REPEATS_SCHEMA,
    )
    spans = map_groups(
        duplicates, "block", _merge_spans_by_document, _MERGED_SPANS_SCHEMA
    )
    return spans.select("doc_id", "version", arrays_zip("start", "end").alias("spans"))


def _partition_excerpts(
    windows: ByteWindows,
    shards: int,
    hot_keys: Broadcast,
    portions: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Assign excerpts to shards, omitting content that this task has also seen in an earlier document."""
    cache = OccurrenceCache(pa.binary())
    for batch in portions:
        data, bounds = to_utf8_buffers(batch["text"])
        for starts, counts, partition_keys in _batch_with_partition_keys(
            windows, hot_keys.value, data, *_select_excerpts(windows, batch, bounds)
        ):
            rows = np.searchsorted(bounds, starts, "right") - 1
            doc_ids = batch["doc_id"].to_numpy()[rows]
            contents = windows.contents(data, starts, counts)
            is_known_duplicate = doc_ids > cache.add(contents, doc_ids)[1]
            fields = {
                "doc_id": doc_ids,
                "version": batch["version"].to_numpy()[rows],
                "start": starts - bounds[rows],
                "length": counts + windows.size - 1,
                "content": pc.if_else(is_known_duplicate, b"", contents),
            }
            yield pack_records(
                {
                    "shard": assign_buckets(
                        np.where(is_known_duplicate, mix64(doc_ids), partition_keys),
                        shards,
                    )
                },
                fields,
            )


def _select_excerpts(
    windows: ByteWindows, batch: pa.RecordBatch, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct, in-bounds excerpts. Texts with the same id get each other's excerpts, which may not fit."""
    starts, counts = (
        values.astype(np.int64) for values in unpack_records(batch, "start", "windows")
    )
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["start"]).to_numpy()
    )
    starts += bounds[rows]
    order = np.lexsort([counts, starts])
    starts = starts[order]
    counts = counts[order]
    text_ends = bounds[rows + 1][order]
    is_selected = is_run_start(starts, counts) & (
        starts + counts + windows.size - 1 <= text_ends
    )
    return starts[is_selected], counts[is_selected]


def _batch_with_partition_keys(
    windows: ByteWindows,
    hot_keys: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield excerpts and their partition keys in batches of bounded size."""
    anchors = windows.anchors_at(data, starts)
    is_hot = np.isin(anchor_shuffle_key(anchors), hot_keys)
    source_indices, starts, counts = split(starts, counts, np.where(is_hot, 1, counts))
    partition_keys = anchors[source_indices]
    partition_keys[is_hot[source_indices]] = windows.hashes_at(
        data, starts[is_hot[source_indices]]
    )
    for batch_start in range(0, len(starts), _EXCERPT_BATCH_SIZE):
        yield tuple(
            values[batch_start : batch_start + _EXCERPT_BATCH_SIZE]
            for values in (starts, counts, partition_keys)
        )


def _find_repeated_spans(windows: ByteWindows, blocks: int, shard: pa.Table) -> Columns:
    """Return the spans of a shard's windows that also occur in an earlier document, grouped by document block."""
    doc_ids, versions, starts, lengths = unpack_records(
        shard, "doc_id", "version", "start", "length"
    )
    encoded = pc.list_flatten(shard["content"]).combine_chunks().dictionary_encode()
    data, bounds = to_utf8_buffers(encoded.dictionary)
    content_ids = encoded.indices.to_numpy()

    # Search each distinct content only in its earliest document. All other excerpts are full duplicates.
    is_full_duplicate = (np.diff(bounds)[content_ids] == 0) | (
        doc_ids > min_per_group(content_ids, doc_ids)[content_ids]
    )
    duplicate_indices = np.flatnonzero(is_full_duplicate)
    search_indices = np.flatnonzero(~is_full_duplicate)
    counts = lengths[search_indices] - windows.size + 1
    excerpts = np.repeat(search_indices, counts)
    offsets = concat_ranges(0, counts)
    if len(search_indices):
        class_ids = prefix_classes(data, windows.size)[
            bounds[content_ids[excerpts]] + offsets
        ]
        is_duplicate = (
            doc_ids[excerpts] > min_per_group(class_ids, doc_ids[excerpts])[class_ids]
        )
        excerpts = excerpts[is_duplicate]
        offsets = offsets[is_duplicate]

    run_starts = np.flatnonzero(
        is_run_start(excerpts, offsets - np.arange(len(offsets)))
    )
    source_indices = np.concatenate([duplicate_indices, excerpts[run_starts]])
    span_starts = np.concatenate(
        [starts[duplicate_indices], starts[excerpts[run_starts]] + offsets[run_starts]]
    )
    span_ends = span_starts + np.concatenate(
        [
            lengths[duplicate_indices],
            np.diff(run_starts, append=len(offsets)) + windows.size - 1,
        ]
    )
    fields = {
        "doc_id": doc_ids[source_indices],
        "version": versions[source_indices],
        "start": span_starts,
        "end": span_ends,
    }
    return pack_records(
        {"block": assign_buckets(mix64(fields["doc_id"]), blocks)}, fields
    )


def _merge_spans_by_document(block: pa.Table) -> Columns:
    doc_ids, versions, starts, ends = unpack_records(
        block, "doc_id", "version", "start", "end"
    )
    first_indices, ends = merge_spans([doc_ids, versions], starts, ends)
    return pack_records(
        {"doc_id": doc_ids[first_indices], "version": versions[first_indices]},
        {"start": starts[first_indices], "end": ends},
    )
