import struct
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.tokens.genetic import GeneticPacker, best_fit_decreasing
from skytally.llm.tokens.packing import (
    EvolutionConfig,
    evolve_packing,
    pack_documents,
    sequences,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    prose,
    with_conflicting_columns,
)

CAPACITY = 64
FAST_EVOLUTION = EvolutionConfig(islands=2, population=4, epochs=2, generations=2)

piece_lengths = st.lists(st.integers(1, 30), max_size=60)


def assert_packing_matches_demand(packing, demand):
    packed_counts = np.zeros_like(demand)
    for lengths, num_bins in packing.items():
        assert num_bins > 0 and 0 < sum(lengths) < len(demand)
        np.add.at(packed_counts, list(lengths), num_bins)
    assert packed_counts.tolist() == demand.tolist()


@settings(deadline=None, database=None)
@given(piece_lengths)
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    packing = best_fit_decreasing({}, np.bincount(np.array(lengths, int), minlength=31))
    assert sorted(map(sum, Counter(packing).elements())) == sorted(bin_loads)


@settings(deadline=None, database=None)
@given(piece_lengths, st.integers(0, 99))
def test_offspring_contain_each_piece_exactly_once(lengths, seed):
    demand = np.bincount(np.array(lengths, int), minlength=31)
    packer = GeneticPacker(demand, np.random.default_rng(seed))
    population = packer.founders(3)
    for packing in [
        *population,
        packer.crossover(*population[:2]),
        *packer.evolved(population, 3, 2),
    ]:
        assert_packing_matches_demand(packing, demand)


def test_island_model_beats_best_fit_on_large_triplet_instance(spark):
    rng = np.random.default_rng(0)
    pairs = rng.integers(52, 74, size=(60, 2))
    demand = (
        np.bincount([*pairs.ravel(), *(200 - pairs.sum(axis=1))], minlength=201)
        * 10**10
    )
    packing = evolve_packing(spark, demand)
    assert_packing_matches_demand(packing, demand)
    assert sum(packing.values()) <= 62 * 10**10
    assert sum(best_fit_decreasing({}, demand).values()) == 65 * 10**10


def test_packing_preserves_tokens_and_splits_only_long_documents(
    spark, tokenizer_file, token_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed) for seed in range(50)),
        prose(0, 5_000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]
    expected = []
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        ends = range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, piece, start, tuple(ids[start:end])))

    docs = with_conflicting_columns(
        make_docs_with_ids(spark, rows), "length", "offset", "position"
    )
    pieces_df = pack_documents(
        docs, tokenizer_file, CAPACITY, 2, FAST_EVOLUTION, with_ids=True
    )
    expected_metadata = [
        (*key, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *key, ids in expected
    ]
    assert_rows_equal(
        pieces_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        expected_metadata,
    )

    packed = sorted(sequences(pieces_df).collect())
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    assert all(len(row.ids) <= CAPACITY and row.offsets[0] == 0 for row in packed)
    assert len(packed) <= sum(len(row.ids) for row in packed) // CAPACITY + 2
    unpacked = Counter(
        (doc_id, tuple(row.ids[start:end]))
        for row in packed
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )
    assert unpacked == Counter((doc_id, ids) for doc_id, _, _, ids in expected)


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_file, CAPACITY, 2, FAST_EVOLUTION
        ).collect()
        == []
    )
