"""Detect benchmark contamination: documents containing test items that a model could memorize during training.

Each sliding window of roughly a benchmark item's length gets a SimHash fingerprint. An index of the items'
fingerprints returns all candidates within a Hamming radius, which are then verified by word shingle overlap.

An item's window size never exceeds its shortest matching substring, and every window of that size in the item is
indexed, so contiguous matches are never missed. Sizes are rounded down to a few fixed values (at least three quarters
of the original), so the cost per word barely grows with the number of distinct item lengths.

The index is broadcast so that texts are searched without a shuffle. A benchmark too large for one index is
split into several, each requiring a separate pass over the texts.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from skytally.llm.arrays import sizes_to_offsets
from skytally.llm.columns import text_digest, with_lookup_columns
from skytally.llm.dedup.simhash import HammingIndex, SlidingFingerprints
from skytally.llm.hashing import hash_slots, hash_words
from skytally.llm.tasks import Columns, map_chunks, to_strings
from skytally.storage import materialize_and_clean_shuffle

_MAX_WINDOW_WORDS = 512
_WINDOW_BATCH_SIZE = 2**13
_WEIGHT_SLOT_BITS = 20
_MAX_WORD_WEIGHT = 8

_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: a Hamming distance within ``radius`` and a weighted shingle overlap of ``min_similarity`` or more."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "Shingles need a word, the radius can't be negative, and the similarity is in (0, 1]."
            )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    bytes_per_index: int = 2**22,
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``item_ids`` of matching benchmark items, and the maximum ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation and weights words by
    IDF across items. Items with a null id or shorter than one shingle are ignored. Results depend only on a row's
    text. Uncontaminated, null and empty texts get an empty ``item_ids`` array and a similarity of 0.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), col("text").alias("text")
    )
    items = materialize_and_clean_shuffle(items.dropna().distinct())
    item_count, total_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    weights = _build_idf_table(items, item_count)
    num_indexes = math.ceil((total_bytes or 1) / bytes_per_index)

    texts = docs.select(text_digest(), col("text").alias("text"))
    match_dfs = []
    for shard_id in range(num_indexes):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_indexes)) == shard_id
        ).toArrow()
        index = _BenchmarkIndex(
            shard["item_id"].to_pylist(),
            to_strings(shard["text"].combine_chunks()),
            weights,
            config,
        )
        search = partial(_find_matches, docs.sparkSession.sparkContext.broadcast(index))
        match_dfs.append(
            map_chunks(texts, search, "digest binary, item_id long, similarity double")
        )

    matches = reduce(DataFrame.union, match_dfs).groupBy("digest")
    matches_by_digest = matches.agg(
        sort_array(collect_set("item_id")).alias("ids"),
        F.max("similarity").alias("best"),
    )
    new_columns = {
        "contaminated": col("ids").isNotNull(),
        "item_ids": coalesce("ids", array().cast("array<long>")),
        "similarity": coalesce("best", lit(0.0)),
    }
    return with_lookup_columns(
        docs, {"digest": text_digest()}, matches_by_digest, new_columns
    )


def words_of(text: str) -> list[bytes]:
    """Tokenize the text into case-folded words, dropping punctuation."""
    normalized = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_PUNCTUATION.sub(" ", text.casefold())
    )
    return normalized.encode().translate(_ASCII_PUNCTUATION).split()


class _BenchmarkIndex:
    def __init__(
        self,
        item_ids: Sequence[int],
        texts: Sequence[str],
        weights: np.ndarray,
        config: MatchConfig,
    ):
        self._item_ids = item_ids
        self._texts = texts
        self._weight_table = weights
        self._matching = config
        entries_by_size = defaultdict(list)
        for item_idx, words in enumerate(map(words_of, texts)):
            if len(words) >= config.shingle_words:
                size = _window_size(self._shortest_match(words))
                fingerprints, offsets = np.unique(
                    self._sliding(hash_words(words)).of_size(size), return_index=True
                )
                entries_by_size[size].append(
                    (fingerprints, np.full(len(fingerprints), item_idx), offsets)
                )
        self._stretches = {}
        for size, entries in entries_by_size.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*entries))
            self._stretches[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )

    def matches(self, texts: Sequence[str]) -> dict[tuple[int, int], float]:
        """Return the maximum similarity for each matching (index in ``texts``, item id) pair."""
        words = [words_of(text) for text in texts]
        best_scores = {}
        for row, item_idx, start in set(self._candidates(words)):
            key = row, self._item_ids[item_idx]
            if best_scores.get(key, 0.0) < 1.0:
                best_scores[key] = max(
                    best_scores.get(key, 0.0),
                    self._similarity(
                        words_of(self._texts[item_idx]), words[row], start
                    ),
                )
        return {
            key: similarity
            for key, similarity in best_scores.items()
            if similarity >= self._matching.min_similarity
        }

    def _candidates(self, words: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset where the item would start) for each fingerprint match."""
        hashes = hash_words(list(chain.from_iterable(words)))
        bounds = sizes_to_offsets(list(map(len, words)))
        max_window_size = max(self._stretches, default=1)
        for batch_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            fingerprints = self._sliding(
                hashes[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + max_window_size - 1
                ]
            )
            for size, (index, item_indices, offsets) in self._stretches.items():
                window_indices, entry_indices = index.near(
                    fingerprints.of_size(size)[:_WINDOW_BATCH_SIZE]
                )
                starts = batch_start + window_indices
                rows = bounds.searchsorted(starts, "right") - 1
                candidates = np.stack(
                    [
                        rows,
                        item_indices[entry_indices],
                        starts - bounds[rows] - offsets[entry_indices],
                    ],
                    axis=1,
                )
                yield from map(
                    tuple, candidates[starts + size <= bounds[rows + 1]].tolist()
                )

    def _similarity(
        self, item_words: list[bytes], text: list[bytes], start: int
    ) -> float:
        """Return the weighted fraction of the item's shingles in the window at ``start``, padded to allow insertions."""
        size = self._matching.shingle_words
        window = text[max(start - size, 0) : start + len(item_words) + size]
        weights = self._shingle_weights(item_words)
        return sum(
            weights.get(shingle, 0) for shingle in set(_shingles(window, size))
        ) / sum(weights.values())

    def _shortest_match(self, item_words: list[bytes]) -> int:
        """Return a lower bound on the word count of any substring of the item that meets the similarity threshold."""
        size = self._matching.shingle_words
        weights = self._shingle_weights(item_words)
        min_weight = max(
            math.floor(self._matching.min_similarity * sum(weights.values())), 1
        )
        prefix_sums = sizes_to_offsets(
            [weights[shingle] for shingle in _shingles(item_words, size)]
        )
        ends = prefix_sums.searchsorted(
            prefix_sums[prefix_sums + min_weight <= prefix_sums[-1]] + min_weight
        )
        return int((ends - np.arange(len(ends))).min()) + size - 1

    def _shingle_weights(self, item_words: list[bytes]) -> dict[tuple[bytes, ...], int]:
        size = self._matching.shingle_words
        prefix_sums = sizes_to_offsets(self._weights(hash_words(item_words)))
        return dict(
            zip(
                _shingles(item_words, size),
                (prefix_sums[size:] - prefix_sums[:-size]).tolist(),
            )
        )

    def _sliding(self, hashes: np.ndarray) -> SlidingFingerprints:
        return SlidingFingerprints(hashes, self._weights(hashes))

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        return self._weight_table[hash_slots(hashes, _WEIGHT_SLOT_BITS)]


def _find_matches(index: Broadcast, portion: pa.RecordBatch) -> Columns:
    matches = index.value.matches(to_strings(portion["text"]))
    rows, item_ids = np.array(list(matches), np.int64).reshape(-1, 2).T
    return {
        "digest": portion["digest"].take(rows),
        "item_id": item_ids,
        "similarity": list(matches.values()),
    }


def _build_idf_table(items: DataFrame, item_count: int) -> np.ndarray:
    """Build a hash table of each word's inverse document frequency across items, rounded to whole bits."""

    def extract_word_slots(portion: pa.RecordBatch) -> Columns:
        hashes = (hash_words(words_of(text)) for text in to_strings(portion["text"]))
        return {
            "slot": np.concatenate(
                [
                    np.unique(hash_slots(word_hashes, _WEIGHT_SLOT_BITS))
                    for word_hashes in hashes
                ]
            )
        }

    slot_counts = (
        map_chunks(items, extract_word_slots, "slot long")
        .groupBy("slot")
        .count()
        .toArrow()
    )
    frequencies = np.ones(2**_WEIGHT_SLOT_BITS)
    frequencies[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    return (
        np.log2((item_count + 1) / frequencies)
        .round()
        .clip(1, _MAX_WORD_WEIGHT)
        .astype(np.uint8)
    )


def _window_size(num_words: int) -> int:
    size = 1
    while (next_size := max(size + 1, size * 4 // 3)) <= min(
        num_words, _MAX_WINDOW_WORDS
    ):
        size = next_size
    return size


def _shingles(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*[words[start:] for start in range(size)])
