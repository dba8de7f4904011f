"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Spark tokenizes the documents and builds a histogram of piece lengths. An island-model genetic algorithm packs that
histogram, with one task per island and ring migration of elites between epochs. Spark then ranks the pieces by
length and assigns each a position in the best packing. The whole corpus is solved as one bin packing problem, and
only aggregate counts are collected to the driver.
"""

import zlib
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    xxhash64,
)

from skytally.llm.arrays import sizes_to_offsets, concat_ranges
from skytally.llm.columns import select_id_and_text, with_struct_fields
from skytally.llm.tasks import Columns, make_array_udf, map_groups, map_chunks
from skytally.llm.tokens.encoding import load_encoder
from skytally.llm.tokens.genetic import GeneticPacker, Packing, packing_cost
from skytally.operators.ordered import with_global_row_number
from skytally.storage import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_INDIVIDUAL_SCHEMA = "island int, sequences long, evenness double, bins array<array<int>>, counts array<long>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. Each island runs ``generations`` generations in each of ``epochs`` epochs."""

    islands: int = 4
    population: int = 8
    epochs: int = 3
    generations: int = 5
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    evolution: EvolutionConfig = EvolutionConfig(),
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and its ``offset`` in that sequence.

    Each document is encoded as its token ids followed by ``eos_id``; a null or empty text yields only ``eos_id``.
    A document longer than ``capacity`` is split into full-length pieces, with any remainder as the first piece.
    Each row has the ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length``, ``ids_crc32``
    (a checksum of the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, the ``ids``.

    All rows are packed, including duplicates and rows with a null id; other columns are ignored. Sequences are
    numbered from 0 and have no gaps. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for at least one token.")
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_file))
    pieces = materialize(
        map_chunks(
            select_id_and_text(docs),
            lambda batch: _split_documents(
                batch["doc_id"], *encoder.value.encode(batch["text"]), capacity, eos_id
            ),
            _PIECE_SCHEMA + ", ids array<int>" * with_ids,
        )
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        demand[length] = count
    packing = evolve_packing(docs.sparkSession, demand, evolution)
    ranked = with_global_row_number(
        pieces, ["length", xxhash64("doc_id", "piece", "ids_crc32")], "position"
    )
    return with_struct_fields(
        ranked,
        _assign_sequence_position(docs.sparkSession, packing, col("position") - 1),
    ).drop("position")


def sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``.

    The pieces must have been packed using ``with_ids=True``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def evolve_packing(
    spark: SparkSession,
    demand: np.ndarray,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> Packing:
    """Return the best packing found on any island for ``demand[length]`` pieces of each length, up to the capacity.

    Each epoch is a Spark stage, and migration happens in the shuffle between stages.
    """
    if min(evolution.islands, evolution.population, evolution.epochs) < 1:
        raise ValueError(
            "The search needs at least one island, one individual and one epoch."
        )
    individuals = spark.range(evolution.islands, numPartitions=1).select(
        col("id").cast("int").alias("island")
    )
    for epoch in range(evolution.epochs):
        partitioned = individuals.repartitionById(evolution.islands, "island")
        individuals = map_groups(
            partitioned,
            "island",
            partial(_evolve_island, demand, evolution, epoch),
            _INDIVIDUAL_SCHEMA,
        )
    best = individuals.orderBy("sequences", "evenness", "bins", "counts").first()
    return dict(zip(map(tuple, best.bins), best.counts))


def _evolve_island(
    demand: np.ndarray, evolution: EvolutionConfig, epoch: int, settlers: pa.Table
) -> Columns:
    """Evolve one island's population and emit a copy of its best packing for migration to the next island."""
    island = settlers["island"][0].as_py()
    packer = GeneticPacker(
        demand, np.random.default_rng([evolution.seed, island, epoch])
    )
    if epoch == 0:
        population = packer.founders(evolution.population)
    else:
        genomes = sorted(
            zip(settlers["bins"].to_pylist(), settlers["counts"].to_pylist())
        )
        population = [dict(zip(map(tuple, bins), counts)) for bins, counts in genomes]
    population = packer.evolved(population, evolution.population, evolution.generations)
    output_packings = [population[0], *population]
    return {
        "island": [(island + 1) % evolution.islands] + [island] * len(population),
        "sequences": [packing_cost(packing)[0] for packing in output_packings],
        "evenness": [float(packing_cost(packing)[1]) for packing in output_packings],
        "bins": [list(packing) for packing in output_packings],
        "counts": [list(packing.values()) for packing in output_packings],
    }


def _split_documents(
    doc_ids: pa.Array,
    ids: np.ndarray,
    text_offsets: np.ndarray,
    capacity: int,
    eos_id: int,
) -> Columns:
    ids, doc_lengths = (
        np.insert(ids, text_offsets[1:], eos_id),
        np.diff(text_offsets) + 1,
    )
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    piece_offsets = sizes_to_offsets(ends - starts)
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx,
        "start": starts,
        "length": ends - starts,
        "ids_crc32": [
            zlib.crc32(token_ids) for token_ids in np.split(ids, piece_offsets[1:-1])
        ],
        "ids": pa.ListArray.from_arrays(piece_offsets, ids.view(np.int32)),
    }


def _assign_sequence_position(
    spark: SparkSession, packing: Packing, rank: Column
) -> Column:
    """Map a piece's zero-based rank by length to its ``sequence_id`` and ``offset``.

    Each position in a bin pattern represents a range of slots, one per sequence that uses the pattern. Sorted by
    piece length and concatenated, these ranges contain exactly one slot per piece.
    """
    slot_ranges = [
        (length, n_bins, first_sequence_id, offset)
        for (pattern, n_bins), first_sequence_id in zip(
            packing.items(), accumulate(packing.values(), initial=0)
        )
        for length, offset in zip(pattern, accumulate(pattern, initial=0))
    ]
    _, slot_counts, first_sequence_ids, offsets = (
        np.array(sorted(slot_ranges), np.int64).reshape(-1, 4).T
    )
    slot_lookup = spark.sparkContext.broadcast(
        (sizes_to_offsets(slot_counts), first_sequence_ids, offsets)
    )

    def assign_slots(ranks: pa.Array) -> pa.Array:
        (first_ranks, sequence_ids, slot_offsets), ranks = (
            slot_lookup.value,
            ranks.to_numpy(),
        )
        range_idx = np.searchsorted(first_ranks, ranks, "right") - 1
        fields = [
            sequence_ids[range_idx] + ranks - first_ranks[range_idx],
            slot_offsets[range_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return make_array_udf(assign_slots, "sequence_id long, offset long")(rank)
