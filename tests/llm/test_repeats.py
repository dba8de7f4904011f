import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, concat_ws, transform

from skytally.llm.arrays import to_utf8_buffers
from skytally.llm.dedup import repeats, shared_excerpts, suffix_search
from skytally.llm.dedup.anchors import ByteWindows
from skytally.llm.dedup.burrows_wheeler import lcp_array, suffix_array
from skytally.llm.dedup.repeats import with_repeated_spans
from skytally.llm.dedup.spans import remove_spans_as_bytes, remove_spans_as_text
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_docs_with_ids,
    prose,
    with_conflicting_columns,
)


def brute_force(
    rows: list[tuple[int | None, str | None]], window_size: int
) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[offset : offset + window_size], doc_id)
    expected = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(0 if doc_id is None else len(data) - window_size + 1):
            if first_doc_by_window[data[offset : offset + window_size]] < doc_id:
                removal_mask[offset : offset + window_size] = b"\1" * window_size
        spans = " ".join(
            f"{run.start()}-{run.end()}" for run in re.finditer(b"\1+", removal_mask)
        )
        expected.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return expected


def assert_matches_brute_force(spark, rows, window_size):
    spans_df = with_repeated_spans(make_docs_with_ids(spark, rows), window_size)
    spans = col("repeated_spans")
    formatted_spans = array_join(
        transform(spans, lambda span: concat_ws("-", span["start"], span["end"])), " "
    )
    deduped_bytes = remove_spans_as_bytes(col("text"), spans)
    assert_rows_equal(
        spans_df.select(
            "doc_id", formatted_spans.alias("spans"), deduped_bytes.alias("kept")
        ),
        brute_force(rows, window_size),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=80),
    st.integers(1, 60),
)
def test_lcp_array_matches_sorted_rotations(symbols, depth):
    text = np.array(symbols, np.uint8)
    suffixes = suffix_array(text, depth)
    prefixes = [np.resize(np.roll(text, -start), depth).tolist() for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        np.cumprod(np.equal(left, right)).sum()
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert lcp_array(text[suffixes - 1], depth).tolist() == [0, *expected_lcp]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé", max_size=90), max_size=5), st.integers(2, 40))
def test_excerpts_cover_each_window_once_with_matching_anchor(texts, window_size):
    (data, bounds), windows = to_utf8_buffers(
        pa.array(texts, pa.string())
    ), ByteWindows(window_size)
    anchors, starts, counts = windows.excerpts(data, bounds)
    window_offsets = [
        offset
        for start, count in zip(starts, counts)
        for offset in range(start, start + count)
    ]
    assert window_offsets == [
        offset
        for begin, end in zip(bounds, bounds[1:])
        for offset in range(begin, end - window_size + 1)
    ]
    assert (
        windows.anchors_at(data, np.array(window_offsets, int)).tolist()
        == anchors.repeat(counts).tolist()
    )


def test_repeated_spans_match_brute_force(spark):
    passage = prose(0, 80)
    texts = [
        prose(1),
        replace_random_words(prose(1), 6, 0),
        prose(1),
        passage[:49],
        passage[:50],
        passage[:50],
        passage + passage,
    ]
    texts += [
        f"{prose(seed, 20)}{passage[seed : 90 + 3 * seed]}{prose(-seed - 99, 20)}"
        for seed in range(2, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 40_000,
        "ba" * 30,
        prose(50, 40_000),
        prose(50, 40_000)[100_000:],
    ]
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    assert_matches_brute_force(spark, list(zip(ids, texts)), 50)


@pytest.mark.parametrize("size", [2, 14])
def test_redistributing_hot_anchors_preserves_results(
    spark, monkeypatch, no_broadcasts, size
):
    captured_keys = []
    original_hot_keys = repeats.hot_keys
    monkeypatch.setattr(repeats, "_EXCERPTS_PER_SHARD", 30)
    monkeypatch.setattr(
        repeats,
        "hot_keys",
        lambda shared: captured_keys.append(original_hot_keys(shared))
        or captured_keys[0],
    )
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)]
    assert_matches_brute_force(spark, list(enumerate(texts)), size)
    assert len(captured_keys[0]) > 0


def test_task_limits_shuffle_output_for_passage_repeated_across_batches():
    excerpt = {"text": ["x" * 50], "version": [0], "start": [[0]], "windows": [[1]]}
    batches = [pa.record_batch({"doc_id": [doc_id]} | excerpt) for doc_id in range(100)]
    doc_counts = [
        batch["documents"].values[0].as_py()
        for batch in shared_excerpts._partition_anchors(ByteWindows(50), 9, batches)
    ]
    assert [count for count in doc_counts if count] == [1, 1, 2, 4, 8, 16, 32]
    partitioned_batches = suffix_search._partition_excerpts(
        ByteWindows(50), 9, SimpleNamespace(value=[]), batches
    )
    assert [batch["content"].values[0].as_py() for batch in partitioned_batches] == [
        b"x" * 50
    ] + [b""] * 99


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a[200:] + text_b),
        (2, text_b + text_a[:300]),
        (3, text_b),
        (3, text_b),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_span_removal_drops_partially_covered_multibyte_characters(spark):
    # The two accented letters share the same leading UTF-8 byte.
    docs = documents(spark, ["x" * 50 + "é", "start " + "x" * 50 + "è end", None])
    spans_df = with_repeated_spans(
        with_conflicting_columns(
            docs, "repeated_spans", "version", "spans", "start", "passed"
        )
    )
    deduped_text = remove_spans_as_text(col("text"), col("repeated_spans")).alias(
        "rest"
    )
    assert_rows_equal(
        spans_df.select(deduped_text, "version"),
        [(text, "given") for text in ("x" * 50 + "é", "start  end", None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(documents(spark, [])).collect() == []
