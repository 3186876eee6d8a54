"""SetSketch (Ertl, 2021): a mergeable and locality-sensitive summary of a set.

Each element is hashed to one exponentially distributed value per register. A register stores the
minimum, rounded to a power of ``BASE`` and truncated to 16 bits. The sketch of a union is the
element-wise maximum, and the probability that two sets match in a register approximates their
Jaccard similarity.
"""

import numpy as np

from rosterloom.llm.arrays import GOLDEN_RATIO_64, PackedTexts, mix64

# The paper's 16-bit configuration, which supports sets of up to 10^18 elements.
BASE, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
# A pair is pruned when its estimate is more than five standard deviations below the threshold.
_MAX_STD_DEVIATIONS = 5
_SIMILARITY_GRID = np.linspace(0, 1, 101)
_EPSILON = 1e-300


def compute_sketches(sets: PackedTexts, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets produce all zeros."""
    nonempty = np.flatnonzero(np.diff(sets.offsets))
    starts = sets.offsets[nonempty]
    elements = sets.data.astype(np.uint32) | np.uint32(1)
    seeds = mix64(np.arange(1, num_registers + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    min_hashes = np.empty((num_registers, len(nonempty)), np.uint32)
    hashes = np.empty_like(elements)
    for register, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
        np.multiply(elements, multiplier, out=hashes)
        np.minimum.reduceat(hashes, starts, out=min_hashes[register])
    # The uniform-to-exponential transform is monotonic, so apply it only to the minima.
    exponential = -np.log1p(-(min_hashes.T / 2**32)) / RATE
    sketches = np.zeros((len(sets.offsets) - 1, num_registers), np.uint16)
    sketches[nonempty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST
    )
    return sketches


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of their union."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood of a Jaccard similarity, given pairs of sketches and their known set sizes."""

    def __init__(self, first: np.ndarray, second: np.ndarray, first_size, second_size):
        self._above = (first > second).sum(axis=1, keepdims=True)
        self._below = (first < second).sum(axis=1, keepdims=True)
        self._equal = first.shape[1] - self._above - self._below
        self._share = (first_size / (first_size + second_size))[:, None]
        self._ceiling = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def at(self, similarity) -> np.ndarray:
        """Evaluate the log-likelihood for one row of candidate similarities per pair."""

        def prob_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return np.maximum(
                -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE),
                _EPSILON,
            )

        p_above = prob_greater(self._share)
        p_below = prob_greater(1 - self._share)
        p_equal = np.maximum(1 - p_above - p_below, _EPSILON)
        unequal_log_likelihood = self._above * np.log(p_above) + self._below * np.log(
            p_below
        )
        return unequal_log_likelihood + self._equal * np.log(p_equal)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity of each pair, to within 0.01."""
        return (
            self._ceiling
            * _SIMILARITY_GRID[
                self.at(self._ceiling[:, None] * _SIMILARITY_GRID).argmax(axis=1)
            ]
        )


def may_reach(
    sketches: np.ndarray,
    sizes: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Flag row pairs whose similarity may reach ``threshold``, using a likelihood-ratio test."""
    num_registers = sketches.shape[1]
    left, right = sketches[first], sketches[second]
    left_size = sizes[first]
    right_size = sizes[second]
    # Prefilter on set sizes and matching register counts to avoid computing logarithms.
    std_dev = np.sqrt(num_registers * threshold * (1 - threshold))
    min_matches = num_registers * threshold - (_MAX_STD_DEVIATIONS + 2) * (std_dev + 1)
    is_candidate = np.count_nonzero(left == right, axis=1) >= min_matches
    is_candidate &= np.minimum(left_size, right_size) + 1 > threshold * np.maximum(
        left_size, right_size
    )
    if is_candidate.any():
        joint = JointLikelihood(
            *(values[is_candidate] for values in (left, right, left_size, right_size))
        )
        estimates = joint.estimate()
        log_likelihoods = joint.at(
            np.column_stack([estimates, np.maximum(estimates, threshold)])
        )
        is_candidate[is_candidate] = (
            log_likelihoods[:, 0] - log_likelihoods[:, 1] <= _MAX_STD_DEVIATIONS**2 / 2
        )
    return is_candidate
