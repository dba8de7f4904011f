from itertools import combinations

import numpy as np
import pytest

from skytally.llm.dedup.contamination import MatchConfig, with_benchmark_matches
from skytally.llm.dedup.simhash import HammingIndex, SlidingFingerprints
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_docs_with_ids,
    prose,
    with_conflicting_columns,
)

# Synthetic benchmark items of varying lengths.
BENCHMARK_ITEMS = [
    prose(1_000 + num_words, num_words)
    for num_words in (5, 9, 14, 23, 37, 58, 120, 700)
]


def benchmark(spark, rows=tuple(enumerate(BENCHMARK_ITEMS))):
    return make_df(spark, "item_id long, text string", rows)


def find_matching_item_ids(spark, texts, **options):
    result = with_benchmark_matches(
        documents(spark, texts), benchmark(spark), **options
    )
    return [
        row.item_ids for row in sorted(result.select("doc_id", "item_ids").collect())
    ]


@pytest.mark.parametrize(
    "bytes_per_index", [2**22, 3_000], ids=["one_index", "several"]
)
def test_matches_items_regardless_of_position_case_and_punctuation(
    spark, bytes_per_index
):
    cases = [
        (f"{prose(i, 30 * i)} {item} {prose(-i - 50, 40)}", [i])
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    cases += [
        (BENCHMARK_ITEMS[2], [2]),
        (f"“{BENCHMARK_ITEMS[3].upper().replace(' ', ' — ')}”!!", [3]),
        (f"{prose(20, 100_000)}\n{BENCHMARK_ITEMS[4]}\n{BENCHMARK_ITEMS[1]}", [1, 4]),
        *((text, []) for text in [*EDGE_CASE_TEXTS, *map(prose, range(30, 60))]),
    ]
    texts, expected = zip(*cases)
    assert find_matching_item_ids(
        spark, texts, bytes_per_index=bytes_per_index
    ) == list(expected)


def test_matches_lightly_edited_but_not_reordered_or_split_items(spark):
    words = BENCHMARK_ITEMS[6].split()
    lightly_edited = [
        replace_random_words(BENCHMARK_ITEMS[6], 1, seed) for seed in range(5)
    ] + [" ".join([*words[:90], "added", *words[90:]])]
    non_matching = [" ".join(sorted(words)), " ".join(words[:60]), " ".join(words[60:])]
    assert find_matching_item_ids(spark, lightly_edited + non_matching) == [[6]] * len(
        lightly_edited
    ) + [[]] * len(non_matching)


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 1.0])
def test_matches_every_contiguous_excerpt_meeting_min_similarity(spark, min_similarity):
    # Items share no words, so all shingles have equal weight. The last item contains a repeated phrase.
    items = [
        [f"w{length}x{i}" for i in range(length)] for length in (6, 13, 22, 29, 38)
    ]
    items.append([*"abcdefgh", *"ijk", *"abcdefgh", *"lmnopq"])

    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    excerpts = [
        (item, item[start:end])
        for item in items
        for start, end in combinations(range(len(item) + 1), 2)
    ]
    similarities = [
        len(get_shingles(excerpt)) / len(get_shingles(item))
        for item, excerpt in excerpts
    ]
    docs = documents(
        spark,
        [f"{prose(1, 9)} {' '.join(excerpt)} {prose(2, 9)}" for _, excerpt in excerpts],
    )
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    result = with_benchmark_matches(
        docs, benchmark_df, MatchConfig(min_similarity=min_similarity)
    ).filter("contaminated")
    assert_rows_equal(
        result.select("doc_id", "similarity"),
        [row for row in enumerate(similarities) if row[1] >= min_similarity],
    )


def test_similarity_is_weighted_shingle_containment(spark):
    # "the" appears in all three items and has weight 1. Every other word has weight 2.
    benchmark_df = benchmark(
        spark, enumerate(["the a b c d e f g h i j", "the k", "the l"])
    )
    result = with_benchmark_matches(
        documents(spark, ["x a b c d e f g h i j"]),
        benchmark_df,
        MatchConfig(shingle_words=2),
    )
    assert_rows_equal(result.select("contaminated", "similarity"), [(True, 36 / 39)])


def test_handles_nulls_duplicates_and_conflicting_columns(spark, no_broadcasts):
    docs = make_docs_with_ids(
        spark,
        [
            (None, BENCHMARK_ITEMS[2]),
            (1, BENCHMARK_ITEMS[2]),
            (1, BENCHMARK_ITEMS[2]),
            (1, BENCHMARK_ITEMS[3]),
            (2, None),
            (3, "yes"),
        ],
    )
    benchmark_df = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEMS[2]),
            (7, BENCHMARK_ITEMS[2]),
            (None, BENCHMARK_ITEMS[3]),
            (8, None),
            (9, ""),
            (10, "yes"),
        ],
    )
    result = with_benchmark_matches(
        with_conflicting_columns(docs, "digest", "ids", "Similarity"), benchmark_df
    )
    expected = [(None, 1.0), (1, 1.0), (1, 1.0), (1, 0.0), (2, 0.0), (3, 0.0)]
    assert_rows_equal(
        result.select("doc_id", "similarity", "digest"),
        [(*row, "given") for row in expected],
    )


def test_empty_tables(spark):
    assert (
        with_benchmark_matches(documents(spark, []), benchmark(spark)).collect() == []
    )
    result = with_benchmark_matches(
        documents(spark, [BENCHMARK_ITEMS[2]]), benchmark(spark, [])
    )
    assert_rows_equal(result.select("contaminated"), [(False,)])


def test_sliding_fingerprints_match_per_window_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=40_000, dtype=np.uint64)
    weights = rng.integers(1, 9, 40_000)
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    fingerprints = SlidingFingerprints(hashes, weights).of_size(13)
    for start in range(0, len(fingerprints), 997):
        weighted_sums = weights[start : start + 13] @ signs[start : start + 13]
        assert fingerprints[start] == np.packbits(weighted_sums > 0).view(np.uint64)[0]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((3_000, 64)) < rng.random((3_000, 1)) / 5).view(
        np.uint64
    )
    queries = rng.choice(indexed, 3_000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).near(queries))) == set(zip(*expected))
