"""Depth-limited blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover is a set of residues such that any two positions can be advanced by the same
shift, smaller than the period, to positions whose residues are both in the set. The suffixes at
those positions are ranked once. Two suffixes that match for one period can then be ordered by
comparing two ranks, regardless of their common prefix length, so each bucket of suffixes can be
sorted independently and then discarded.
"""

from collections.abc import Callable, Iterator

import numpy as np

from rosterloom.llm.arrays import sliding_uint64

# A perfect difference set: every nonzero residue is the difference of exactly one pair of members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
SUFFIXES_PER_BUCKET = 1 << 15
_SAMPLES_PER_BUCKET = 32

_SHIFTS = np.array(
    [
        min(
            s
            for s in range(PERIOD)
            if (i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER
        )
        for i in range(PERIOD)
        for j in range(PERIOD)
    ]
)


class _SortState:
    """A partial sort: ``order`` holds the positions and ``heads`` marks where each tied run starts."""

    def __init__(self, positions: np.ndarray):
        self.order = positions.copy()
        self.heads = np.zeros(len(positions), bool)
        self.heads[:1] = True
        self.tied = np.arange(len(positions))

    def split(self, keys: np.ndarray) -> np.ndarray:
        """Sort each run of ties by ``keys``, one per tied entry, and return the reordered keys."""
        is_run_start = self.heads[self.tied]
        differs = (keys[1:] != keys[:-1]) & ~is_run_start[1:]
        if differs.any():
            run_ids = np.cumsum(is_run_start)
            needs_sort = np.zeros(run_ids[-1] + 1, bool)
            needs_sort[run_ids[1:][differs]] = True
            indices = np.flatnonzero(needs_sort[run_ids])
            key_order = indices[np.argsort(keys[indices])]
            key_order = key_order[
                np.sort(run_ids[key_order] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
            ]
            self.order[self.tied[indices]] = self.order[self.tied[key_order]]
            keys[indices] = keys[key_order]
            self.heads[self.tied[1:][keys[1:] != keys[:-1]]] = True
        return keys

    def settle(self, finished: np.ndarray | bool = False) -> None:
        """Remove singleton runs and ``finished`` entries from ``tied``."""
        is_run_start = self.heads[self.tied]
        self.tied = self.tied[~(is_run_start & np.roll(is_run_start, -1) | finished)]

    def refine(self, key_func: Callable[[np.ndarray], np.ndarray]) -> None:
        """Break ties by applying ``key_func`` to the tied positions."""
        self.split(key_func(self.order[self.tied]))
        self.settle()


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes, which must be in bounds."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        self._eights = sliding_uint64(
            np.concatenate([data, np.zeros(depth + PERIOD, np.uint8)]), ">"
        )
        # Rank samples on a whole number of periods that stays within the depth after any shift.
        self._ranked = max(depth - PERIOD + 1, 0) // PERIOD * PERIOD
        self._ranks = self._rank_samples(len(data)) if self._ranked else None

    def buckets(
        self, positions: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array in consecutive buckets of about ``size`` suffixes.

        Each bucket is paired with a mask of the suffixes that differ from their predecessor within
        the first ``depth`` bytes.
        """
        prefixes = self._bytes(positions, 0, self.depth)
        sample = np.sort(prefixes[:: max(size // _SAMPLES_PER_BUCKET, 1)])
        splitters = np.unique(sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET])
        bucket_ids = np.searchsorted(splitters, prefixes, "right")
        for bucket in range(len(splitters) + 1):
            suffixes = positions[bucket_ids == bucket]
            state = self._by_bytes(suffixes, PERIOD if self._ranked else self.depth)
            if self._ranked:
                self._resolve_long_ties(state)
            yield state.order, state.heads

    def _bytes(self, positions: np.ndarray, start: int, end: int) -> np.ndarray:
        """Read up to eight bytes at offset ``start`` of each suffix as an order-preserving integer."""
        return self._eights[start:][positions] >> np.uint64(8 * max(start + 8 - end, 0))

    def _by_bytes(self, positions: np.ndarray, num_bytes: int) -> _SortState:
        state = _SortState(positions)
        for start in range(0, num_bytes, 8):
            state.refine(lambda tied: self._bytes(tied, start, num_bytes))
        return state

    def _rank_samples(self, size: int) -> np.ndarray:
        """Rank the difference-cover suffixes by prefix doubling.

        This works because a sampled position advanced by a whole period is also sampled.
        """
        samples = np.add.outer(np.arange(0, size, PERIOD), COVER).ravel()
        state = self._by_bytes(samples, PERIOD)
        ranks = np.zeros(size + self.depth + PERIOD, np.int32)
        sorted_depth = PERIOD
        while True:
            ranks[state.order] = np.cumsum(state.heads, dtype=np.int32)
            step = min(sorted_depth, self._ranked - sorted_depth)
            if not step:
                return ranks
            state.refine(ranks[step:].take)
            sorted_depth += step

    def _compare(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compare suffix pairs already known to match for one period, returning -1, 0 or 1."""
        shift = _SHIFTS[first % PERIOD * PERIOD + second % PERIOD]
        signs = np.sign(self._ranks[first + shift] - self._ranks[second + shift])
        tied = np.flatnonzero((signs == 0) & (first != second))
        for start in range(self._ranked, self.depth, 8):
            first_keys, second_keys = (
                self._bytes(pos[tied], start, self.depth) for pos in (first, second)
            )
            differs = first_keys != second_keys
            signs[tied[differs]] = np.where(
                first_keys[differs] > second_keys[differs], 1, -1
            )
            tied = tied[~differs]
        return signs

    def _resolve_long_ties(self, state: _SortState) -> None:
        """Apply three-way quicksort to all tied runs at once. Entries equal to a pivot are final."""
        rng = np.random.default_rng(0)
        while len(state.tied):
            suffixes = state.order[state.tied]
            starts = np.flatnonzero(state.heads[state.tied])
            sizes = np.diff(starts, append=len(suffixes))
            pivots = np.repeat(suffixes[starts + rng.integers(sizes)], sizes)
            state.settle(state.split(self._compare(suffixes, pivots)) == 0)
