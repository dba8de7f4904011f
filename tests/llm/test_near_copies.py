import math
import re
import string
from itertools import combinations

import numpy as np
import pytest

from skytally.llm.dedup import near_copies
from skytally.llm.dedup.minhash import MinHash, words_of
from skytally.llm.dedup.near_copies import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_docs_with_ids,
    prose,
    with_conflicting_columns,
)


class SingleBucketHasher(MinHash):
    def buckets(self, signatures):
        return np.zeros((1, 1), np.int64)


def brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        lowercased = (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, size):
    variants = [
        replace_random_words(prose(1, 200), 1 + seed % 14, seed) for seed in range(60)
    ]
    sliding_windows = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in (40, 0, 32, 8, 24, 16, 48)
    ]
    long_texts = [prose(3, 60_000), replace_random_words(prose(3, 60_000), 300, 0)]
    texts = [
        *variants,
        *EDGE_CASE_TEXTS,
        *sliding_windows,
        *EDGE_CASE_TEXTS,
        "TWO\nWords",
        *long_texts,
        *[prose(4)] * 40,
        "école",
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts), MinHash(size)),
        brute_force(texts, size),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    expected = [(0, 4, 0, True), (1, 5, 0, False), (2, 3, 2, True), (3, 4, 3, True)]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts), MinHash(2)), expected
    )


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record the number of candidate edges verified by each call to ``_confirmed``."""
    edge_counts = []
    original_confirmed = near_copies._confirmed

    def confirmed_spy(edges, *args):
        edge_counts.append(edges.count())
        return original_confirmed(edges, *args)

    monkeypatch.setattr(near_copies, "_confirmed", confirmed_spy)
    return edge_counts


def test_finds_sparse_component_without_comparing_all_pairs(
    spark, monkeypatch, candidates
):
    """All texts hash to a single bucket whose representative is not similar to any other member."""
    monkeypatch.setattr(near_copies, "_PARTNER_GROWTH", 8)
    vocabulary = [f"w{i}" for i in range(100)]
    rng = np.random.default_rng(0)
    texts = [
        "unrelated",
        *(" ".join(rng.choice(vocabulary, 87, replace=False)) for _ in range(400)),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts), SingleBucketHasher(1)),
        brute_force(texts, 1),
    )
    assert len(candidates) > 2 and sum(candidates) < math.comb(len(texts), 2) / 3


def test_boilerplate_causes_no_missed_matches_or_candidate_explosion(
    spark, candidates, no_broadcasts
):
    """Nearly all buckets come from the shared boilerplate, and their representative matches no other text."""
    boilerplate = prose(0, 200)
    texts = [f"{boilerplate} {prose(seed, 60)}" for seed in range(1, 150)]
    texts += [f"{boilerplate} {prose(seed, 22)}" for seed in (200, 201)]
    expected = brute_force(texts, 2)
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts), MinHash(2)), expected
    )
    assert [row[0] for row in expected if not row[3]] == [len(texts) - 1]
    assert sum(candidates) < 15 * len(texts)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, prose(1)),
        (None, prose(1)),
        (5, prose(1)),
        (5, prose(1)),
        (-3, prose(2)),
        (7, prose(2)),
        (8, None),
    ]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, rows), "kept", "digest", "row", "repeat", "component"
    )
    groups = find_near_duplicate_groups(docs).drop("n_shingles")
    assert_rows_equal(
        groups,
        [(None, None, True)] * 2
        + [(5, 5, True)] * 2
        + [(-3, -3, True), (7, -3, False), (8, 8, True)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "given") for doc_id in (None, None, 5, -3, 8)],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


@pytest.mark.parametrize("words", [10, 100, 3_000])
def test_signature_agreement_estimates_jaccard_similarity(words):
    minhash, errors = MinHash(1), []
    for seed in range(30):
        pair = [
            words_of(text.encode())
            for text in (
                prose(seed, words),
                replace_random_words(prose(seed, words), words // 5, seed),
            )
        ]
        left, right = map(minhash.shingles, pair)
        signatures = [minhash.signature(minhash.permuted(tokens)) for tokens in pair]
        assert set(signatures[0]) <= set(minhash.permuted(pair[0]))
        errors.append(
            np.mean(signatures[0] == signatures[1])
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05
