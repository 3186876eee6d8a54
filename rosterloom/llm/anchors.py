"""Byte-level and word-level winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each fixed-length window selects its minimum-hash n-gram as its anchor, taking the leftmost on
ties. Identical windows select identical anchors, and adjacent windows usually select the same
one. Consecutive windows that share an anchor form a segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rosterloom.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_ngrams,
    hash_ranges,
    run_start_mask,
    split_words,
    unpack_column,
)

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)


class ByteUnits:
    """Texts as sequences of UTF-8 bytes, indexed across the whole batch."""

    def __init__(self, column: pa.Array):
        self.texts = unpack_column(column)
        self.offsets = self.texts.offsets

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit ranges to byte ranges."""
        return start, end

    def grams(self, width: int):
        """Return two n-gram hash functions: a cheap one for a slice, a full one for given starts."""
        data = self.texts.data
        view = sliding_uint64(data)
        mask = LOW_BYTE_MASKS[min(width, 8)]
        return (
            lambda chunk: (view[chunk] & mask) * GOLDEN_RATIO_64,
            lambda starts: hash_ranges(data, starts, starts + width),
        )


class WordUnits:
    """Texts as sequences of words delimited by ASCII whitespace. See :class:`ByteUnits`."""

    def __init__(self, column: pa.Array):
        self.texts = unpack_column(column)
        self.words = split_words(self.texts)
        self.offsets = self.words.offsets

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.starts[start], self.words.ends[end - 1]

    def grams(self, width: int):
        word_hashes = hash_ranges(self.texts.data, self.words.starts, self.words.ends)
        ngram_hashes = hash_ngrams(word_hashes, width)
        return ngram_hashes.__getitem__, ngram_hashes.__getitem__


Units = ByteUnits | WordUnits


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays.

    Each segment has ``windows`` windows and begins at offset ``start`` in text ``row``. ``anchor``
    is the anchor's fingerprint, and ``lead`` is its offset from ``start``, in units.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def winnow(units: Units, window_size: int, span: int) -> Segments:
    """Group all windows of ``window_size`` units into segments of at most ``span`` windows."""
    cheap_hash, full_hash = units.grams(window_size - span + 1)
    num_windows = units.offsets[-1] - window_size + 1
    change_points = [np.zeros(0, np.int64)]
    anchor_positions = [np.zeros(0, np.int64)]
    for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, num_windows)
        selected = _sliding_argmin(
            cheap_hash(slice(chunk_start, chunk_end + span - 1)), span
        )
        run_starts = np.flatnonzero(run_start_mask(selected))
        change_points.append(run_starts + chunk_start)
        anchor_positions.append(selected[run_starts] + chunk_start)
    change_points = np.concatenate(change_points)
    anchor_positions = np.concatenate(anchor_positions)
    is_new_anchor = run_start_mask(anchor_positions)
    change_points = change_points[is_new_anchor]
    anchor_positions = anchor_positions[is_new_anchor]

    # Windows were computed over the whole batch, so drop those that cross a text boundary.
    text_starts = units.offsets[:-1]
    window_limits = np.maximum(units.offsets[1:] - window_size + 1, text_starts)
    boundaries = np.sort(np.concatenate([change_points, text_starts, window_limits]))
    boundaries = boundaries[run_start_mask(boundaries)]
    row = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < window_limits[row]
    row = row[is_valid]
    start = boundaries[:-1][is_valid]
    end = boundaries[1:][is_valid]
    selected = anchor_positions[np.searchsorted(change_points, start, "right") - 1]
    anchor = full_hash(selected).view(np.int64)
    return Segments(
        row, start - text_starts[row], end - start, selected - start, anchor
    )
