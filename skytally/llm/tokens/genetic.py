"""A grouping genetic algorithm for bin packing, based on Falkenauer (1996).

Pieces of equal length are interchangeable, so a gene is a bin pattern (the piece lengths in a bin) and the number
of bins that use it. A packing's size and processing cost depend on the capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict

import numpy as np

Bin = tuple[int, ...]
Packing = dict[Bin, int]

_MAX_INJECTED_FRACTION = 0.3
_MAX_EMPTIED_GENES = 40


class GeneticPacker:
    """Bin packer for ``demand[length]`` pieces of each length. The last index of ``demand`` is the bin capacity."""

    def __init__(self, demand: np.ndarray, rng: np.random.Generator):
        self._demand = demand
        self._capacity = len(demand) - 1
        self._random = rng

    def founders(self, size: int) -> list[Packing]:
        """Build the initial population from one best-fit-decreasing packing and randomized exact-fit packings.

        With elitism, this guarantees that the result is never worse than best-fit-decreasing.
        """
        return [
            best_fit_decreasing({}, self._demand),
            *(self._completed({}, self._demand.copy()) for _ in range(size - 1)),
        ]

    def evolved(
        self, population: list[Packing], size: int, generations: int
    ) -> list[Packing]:
        """Evolve the population and return the fittest ``size`` packings, best first.

        Each generation selects its survivors from both parents and offspring.
        """
        survivors = {packing_cost(packing): packing for packing in population}
        for _ in range(generations):
            ranked = [survivors[cost] for cost in sorted(survivors)]
            # Choose each parent by binary tournament selection.
            for donor_idx, receiver_idx in self._random.integers(
                len(ranked), size=(size, 2, 2)
            ).min(axis=2):
                child = self.crossover(ranked[donor_idx], ranked[receiver_idx])
                survivors[packing_cost(child)] = child
            survivors = {cost: survivors[cost] for cost in sorted(survivors)[:size]}
        return [survivors[cost] for cost in sorted(survivors)[:size]]

    def crossover(self, donor: Packing, receiver: Packing) -> Packing:
        """Inject well-filled donor bins, drop conflicting receiver bins, and repack the displaced pieces.

        As a mutation, the pieces in the receiver's least-filled bins are also repacked.
        """
        well_filled = sorted(donor, key=sum, reverse=True)[: (len(donor) + 1) // 2]
        is_injected = self._random.random(len(well_filled)) < self._random.uniform(
            0, _MAX_INJECTED_FRACTION
        )
        injected = [
            (pattern, donor[pattern])
            for pattern, is_selected in zip(well_filled, is_injected)
            if is_selected
        ]
        retained = sorted(receiver, key=sum)[
            self._random.integers(min(_MAX_EMPTIED_GENES, len(receiver)) + 1) :
        ]

        child, unplaced = Counter(), self._demand.tolist()
        for pattern, n_bins in [
            *injected,
            *((pattern, receiver[pattern]) for pattern in reversed(retained)),
        ]:
            if n_bins := min(
                n_bins,
                *(unplaced[length] // pattern.count(length) for length in set(pattern)),
            ):
                child[pattern] += n_bins
                for length in pattern:
                    unplaced[length] -= n_bins
        displaced = np.array(unplaced)
        return (
            best_fit_decreasing(child, displaced)
            if self._random.random() < 0.5
            else self._completed(child, displaced)
        )

    def _completed(self, packing: Packing, unplaced: np.ndarray) -> Packing:
        """Fill bins exactly with two or three unplaced pieces, longest first, then pack the rest by best fit."""
        packing = Counter(packing)
        for longest in np.flatnonzero(unplaced)[::-1].tolist():
            while unplaced[longest] and (
                fill_lengths := self._filling(self._capacity - longest, unplaced)
            ):
                pattern = tuple(sorted((longest, *fill_lengths), reverse=True))
                if not (
                    n_bins := int(
                        min(
                            unplaced[length] // pattern.count(length)
                            for length in pattern
                        )
                    )
                ):
                    break
                packing[pattern] += n_bins
                np.subtract.at(unplaced, list(pattern), n_bins)
        return best_fit_decreasing(packing, unplaced)

    def _filling(self, free_space: int, unplaced: np.ndarray) -> Bin:
        """Return one or two unplaced lengths that sum to ``free_space``, or an empty tuple if there are none.

        A single length is preferred. Otherwise a pair is sampled, weighted by the number of pieces available.
        """
        if unplaced[free_space]:
            return (free_space,)
        cum_weights = np.minimum(
            unplaced[: free_space + 1], unplaced[free_space::-1]
        ).cumsum()
        if not cum_weights[-1]:
            return ()
        first_length = int(
            cum_weights.searchsorted(self._random.integers(cum_weights[-1]), "right")
        )
        return first_length, free_space - first_length


def packing_cost(packing: Packing) -> tuple[int, int]:
    """Return the cost to minimize: the bin count, then the negated sum of squared bin loads.

    The tiebreaker favors uneven loads because a nearly empty bin is the easiest to eliminate.
    """
    return sum(packing.values()), -sum(
        sum(pattern) ** 2 * n_bins for pattern, n_bins in packing.items()
    )


def best_fit_decreasing(packing: Packing, unplaced: np.ndarray) -> Packing:
    """Add each unplaced piece, longest first, to the fullest bin it fits in. Identical bins are filled in bulk."""
    capacity = len(unplaced) - 1
    bins_by_free_space: dict[int, list[tuple[Bin, int]]] = defaultdict(list)
    bucket_has_bins = bytearray(capacity + 1)

    def add_bins(pattern: Bin, n_bins: int, free_space: int) -> None:
        bins_by_free_space[free_space].append((pattern, n_bins))
        bucket_has_bins[free_space] = True

    for pattern, n_bins in packing.items():
        add_bins(pattern, n_bins, capacity - sum(pattern))
    add_bins((), int(unplaced.sum()), capacity)
    for length in np.flatnonzero(unplaced)[::-1].tolist():
        remaining = int(unplaced[length])
        while remaining:
            free_space = bucket_has_bins.index(True, length)
            pattern, n_bins = bins_by_free_space[free_space].pop()
            bucket_has_bins[free_space] = bool(bins_by_free_space[free_space])
            pieces_per_bin = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // pieces_per_bin)
            add_bins(
                pattern + (length,) * pieces_per_bin,
                n_filled,
                free_space - length * pieces_per_bin,
            )
            if n_bins > n_filled:
                add_bins(pattern, n_bins - n_filled, free_space)
            remaining -= n_filled * pieces_per_bin

    del bins_by_free_space[capacity]
    result = Counter()
    for bucket in bins_by_free_space.values():
        for pattern, n_bins in bucket:
            result[tuple(sorted(pattern, reverse=True))] += n_bins
    return result
