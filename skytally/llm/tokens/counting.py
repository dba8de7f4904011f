"""Exact token counts using a map-side, two-tier lookup, so pre-tokens are never shuffled.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back to the encoder
and its per-worker cache. The table is only an optimization: its contents do not affect the counts.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytally.llm.arrays import sizes_to_offsets, sliding_uint64, to_utf8_buffers
from skytally.llm.columns import with_struct_fields
from skytally.llm.hashing import extend_hashes, hash_slots
from skytally.llm.tasks import Columns, to_byte_strings, map_partitions, make_text_udf
from skytally.llm.tokens.encoding import load_encoder

_MAX_KEY_BYTES = 15
_SLOTS_PER_ENTRY = 4
_MAX_SAMPLED_CHUNKS = 8
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenCountTable:
    """Hash table of token counts for short pre-tokens, using 17 bytes per slot.

    Keys are the raw bytes, so lookups have no false positives. On a slot collision, the first pre-token is kept.
    """

    def __init__(self, pre_tokens: pa.Array, token_counts: np.ndarray):
        self._bits = max(1, len(pre_tokens) * _SLOTS_PER_ENTRY - 1).bit_length()
        self._heads, self._tails = np.zeros((2, 2**self._bits), np.uint64)
        self._lengths = np.zeros(2**self._bits, np.uint8)
        heads, tails, slots = self._keys(pre_tokens)
        used_slots, first_indices = np.unique(slots, return_index=True)
        self._heads[used_slots], self._tails[used_slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        self._lengths[used_slots] = token_counts[first_indices]

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        heads, tails, slots = self._keys(pre_tokens)
        return self._lengths[slots] * (
            (self._heads[slots] == heads) & (self._tails[slots] == tails)
        )

    def _keys(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's head (first eight bytes), tail (next seven bytes plus the size) and hash slot.

        Including the size ensures that oversized pre-tokens never match an entry.
        """
        data, offsets = to_utf8_buffers(pre_tokens)
        words = sliding_uint64(data)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), _MAX_KEY_BYTES + 1)
        heads = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        tails = (
            words[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
            | sizes.view(np.uint64) << 56
        )
        return heads, tails, hash_slots(extend_hashes(heads, tails), self._bits)


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    max_table_entries: int = 2**16,
    sample_size: int = 4_000,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, matching the tokenizer library's counts.

    No special tokens are added, and any that appear literally in a text are handled by the library. Both counts are
    0 for null and empty texts. Only ``text`` is read, so null ids and duplicate rows need no special handling. The
    lookup table holds up to ``max_table_entries`` of the most frequent pre-tokens in a sample capped at
    ``sample_size`` texts and 16 MB.
    """
    sc = docs.sparkSession.sparkContext
    encoder = sc.broadcast(load_encoder(tokenizer_file))

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        frequencies = Counter()
        for batch in islice(batches, _MAX_SAMPLED_CHUNKS):
            values, counts = (
                encoder.value.pre_tokens(batch["text"])[0].value_counts().flatten()
            )
            frequencies.update(
                dict(zip(to_byte_strings(values), counts.to_numpy().tolist()))
            )
        candidates = [
            pre_token
            for pre_token, _ in frequencies.most_common()
            if len(pre_token) <= _MAX_KEY_BYTES
        ]
        top_pre_tokens = pa.array(candidates[:max_table_entries], pa.binary())
        yield {
            "pre_token": top_pre_tokens,
            "length": np.diff(encoder.value.encode_pre_tokens(top_pre_tokens)[1]),
        }

    entries = map_partitions(
        _sample_texts(docs, sample_size),
        find_frequent_pre_tokens,
        "pre_token binary, length long",
    ).toArrow()
    table = sc.broadcast(
        TokenCountTable(
            entries["pre_token"].combine_chunks(), entries["length"].to_numpy()
        )
    )

    def count_tokens(texts: pa.Array) -> Columns:
        pre_tokens, text_offsets = encoder.value.pre_tokens(texts)
        counts = table.value.lengths(pre_tokens).astype(np.int64)
        miss_indices = np.flatnonzero(counts == 0)
        counts[miss_indices] = np.diff(
            encoder.value.encode_pre_tokens(pre_tokens.take(miss_indices))[1]
        )
        return {
            "n_bytes": np.diff(to_utf8_buffers(texts)[1]),
            "n_tokens": np.diff(sizes_to_offsets(counts)[text_offsets]),
        }

    return with_struct_fields(
        docs, make_text_udf(count_tokens, "n_bytes long, n_tokens long")("text")
    )


def _sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    return (
        docs.sample(fraction, seed=0)
        .select(col("text").alias("text"))
        .limit(sample_size)
        .coalesce(1)
    )
