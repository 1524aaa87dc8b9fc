"""A single island of a grouping genetic algorithm for bin packing.

See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Each gene is a whole
bin. A packing is an array that maps each item to its bin id. Bin ids are consecutive from 0.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from airtally.llm.arrays import sizes_to_offsets

POPULATION_SIZE = 4

_MAX_INJECTED_BINS = 48
_MAX_REMOVED_BINS = 96
_MAX_PARTNER_ATTEMPTS = 24


class Island:
    """Evolves packings of items with positive `sizes`. Deterministic for a given `seed`."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven loads.

        Uneven loads are preferred because a nearly empty bin is easy to eliminate.
        """
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def offsets(self, packing: np.ndarray) -> np.ndarray:
        """Return each item's start offset within its bin."""
        order = np.argsort(packing, kind="stable")
        starts = np.empty_like(self._sizes)
        starts[order] = sizes_to_offsets(self._sizes[order])[:-1]
        return starts - sizes_to_offsets(self.loads(packing))[packing]

    def founders(self) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, with and without exact fills first.

        Including plain best-fit decreasing guarantees that the result is never worse than it.
        """
        empty_packing = np.full(len(self._sizes), -1)
        return [
            self._best_fit(empty_packing),
            self._best_fit(self._fill_exactly(empty_packing)),
        ]

    def evolve(
        self, population: list[np.ndarray], num_offspring: int
    ) -> list[np.ndarray]:
        """Return the population, best first, after replacing worse packings with offspring."""
        min_bins = -(-self._sizes.sum() // self._capacity)
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            best_costs = sorted(packings_by_cost)[:POPULATION_SIZE]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in best_costs}
            if best_costs[0][0] == min_bins:
                break
            donor_rank, *tournament = self._random.integers(len(best_costs), size=3)
            child = self.crossover(
                packings_by_cost[best_costs[min(tournament)]],
                packings_by_cost[best_costs[donor_rank]],
            )
            for packing in (
                child,
                self.mutate(child),
                self.mutate(packings_by_cost[best_costs[0]]),
            ):
                packings_by_cost[self.cost(packing)] = packing
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:POPULATION_SIZE]
        ]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from `donor`, remove the `recipient` bins that share an item with
        them, and reinsert the displaced items using best fit."""
        loads = self.loads(donor)
        well_filled_bins = np.flatnonzero(loads >= loads.mean())
        is_injected = self._members(
            donor, self._some(well_filled_bins, _MAX_INJECTED_BINS)
        )
        child = np.where(
            self._members(recipient, recipient[is_injected]), -1, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a sample of underfilled bins and a few random bins, then repack their items."""
        loads = self.loads(packing)
        underfilled_bins = self._some(
            np.flatnonzero(loads <= loads.mean()), _MAX_REMOVED_BINS
        )
        random_bins = self._some(np.arange(len(loads)), _MAX_REMOVED_BINS // 4)
        partial_packing = np.where(
            self._members(packing, np.append(underfilled_bins, random_bins)),
            -1,
            packing,
        )
        return self._best_fit(self._fill_exactly(partial_packing))

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.choice(
            bins, self._random.integers(min(max_count, len(bins))) + 1, False
        )

    @staticmethod
    def _members(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
        is_selected = np.zeros(len(packing), bool)
        is_selected[bins] = True
        return is_selected.take(packing)

    def _loose(self, packing: np.ndarray) -> np.ndarray:
        """Return the indices of unassigned items, largest item first."""
        unassigned = np.flatnonzero(packing < 0)
        return unassigned[np.argsort(-self._sizes[unassigned], kind="stable")]

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item in the fullest bin it fits in, then renumber the bins."""
        unassigned = self._loose(packing)
        packing = packing.copy()
        min_size = self._sizes[unassigned].min(initial=self._capacity)
        free_space = self._capacity - self.loads(packing + 1)[1:]
        candidate_bins = np.flatnonzero(
            (free_space >= min_size) & (free_space < self._capacity)
        )
        # Encode each bin's free space and id as one integer, so binary search finds the best fit.
        max_bins = len(free_space) + len(unassigned)
        next_bin_id = len(free_space)
        assignments = []
        bin_keys = np.sort(
            free_space[candidate_bins] * max_bins + candidate_bins
        ).tolist()
        for size_key in (self._sizes[unassigned] * max_bins).tolist():
            if (index := bisect_left(bin_keys, size_key)) < len(bin_keys):
                bin_key = bin_keys.pop(index)
            else:
                bin_key = self._capacity * max_bins + next_bin_id
                next_bin_id = next_bin_id + 1
            assignments.append(bin_key % max_bins)
            insort(bin_keys, bin_key - size_key)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1).take(packing)

    def _fill_exactly(self, packing: np.ndarray) -> np.ndarray:
        """Fill new bins exactly with two or three unassigned items. The rest stay unassigned."""
        unassigned = self._loose(packing)
        packing = packing.copy()
        items_by_size = defaultdict(list)
        next_bin_id = packing.max() + 1
        for item, size in zip(unassigned.tolist(), self._sizes[unassigned].tolist()):
            items_by_size[size].append(item)
        sizes = sorted(items_by_size)
        for size in reversed(sizes):
            while items_by_size[size] and (
                parts := self._completion(size, sizes, items_by_size)
            ):
                packing[[items_by_size[part].pop() for part in parts]] = next_bin_id
                next_bin_id += 1
        return packing

    def _completion(
        self, size: int, sizes: list[int], items_by_size: dict
    ) -> tuple[int, ...]:
        free_space = self._capacity - size
        if len(items_by_size[free_space]) > (free_space == size):
            return size, free_space
        if free_space >= size:
            midpoint = bisect_right(sizes, free_space // 2)
            for partner_size in reversed(
                sizes[max(0, midpoint - _MAX_PARTNER_ATTEMPTS * 8) : midpoint]
            ):
                parts = size, partner_size, free_space - partner_size
                if items_by_size[partner_size] and all(
                    len(items_by_size[part]) >= parts.count(part) for part in parts
                ):
                    return parts
        return ()
