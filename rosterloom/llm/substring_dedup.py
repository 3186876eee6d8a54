"""Word-level substring deduplication using seed-and-extend matching.

:mod:`repeats` joins documents on their winnowed anchors. This module matches each occurrence of an
anchor against the earliest one and extends the match word by word in both directions. A match that
reaches the minimum length is a repeat, and repeats from adjacent anchors merge into maximal ones.

Two later occurrences may match each other where both differ from the earliest. They then share the
same mismatch, so occurrences are regrouped by mismatch position and word, and matched against the
earliest in their new group. This finds every repeat without an all-pairs comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterloom.llm.anchors import WordUnits
from rosterloom.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    pack_column,
    expand_ranges,
    run_start_mask,
)
from rosterloom.llm.batches import to_int64_arrays
from rosterloom.llm.repeats import SEGMENTS_PER_BUCKET, RepeatMatcher, remove_repeats

_NO_WORD = -1


def _assign_word_ids(units: WordUnits) -> np.ndarray:
    """Dictionary-encode words so that two words share an ID if and only if they are equal."""
    bounds = np.column_stack([units.words.starts, units.words.ends]).ravel()
    words = pack_column(units.texts.data, bounds).take(np.arange(0, len(bounds), 2))
    return words.dictionary_encode().indices.to_numpy()


def _find_match_bounds(
    words: np.ndarray, reference: np.ndarray, anchor_col: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest mismatching column on each side of the anchor for each pair of rows."""
    differs = (words != reference) | (words == _NO_WORD)
    left = anchor_col - 1 - differs[:, anchor_col - 1 :: -1].argmax(axis=1)
    return left, anchor_col + differs[:, anchor_col:].argmax(axis=1)


def _extend_seeds(
    length: int, block: pa.RecordBatch, units: WordUnits
) -> tuple[np.ndarray, np.ndarray]:
    group, anchor_offset = to_int64_arrays(block, "bucket", "lead")
    sizes = np.diff(units.offsets)
    # One row of word IDs per seed, with every anchor aligned at column ``length``.
    words = np.full((len(block), 2 * length + 1), _NO_WORD, np.int32)
    words[parent_indices(sizes), expand_ranges(length - anchor_offset, sizes)] = (
        _assign_word_ids(units)
    )

    # Each seed's unresolved windows start in the column range [low, high).
    seed, low, high = (
        np.arange(len(block)),
        length - anchor_offset,
        sizes - anchor_offset + 1,
    )
    offsets = counts_to_offsets(high - low)
    window_base = offsets[:-1] - low
    is_repeat = np.zeros(offsets[-1], bool)
    while len(seed):
        order = np.lexsort((seed, group))
        seed, low, high, is_first = (
            seed[order],
            low[order],
            high[order],
            run_start_mask(group[order]),
        )
        group = (np.cumsum(is_first) - 1)[~is_first]
        earliest, seed, low, high = (
            seed[is_first][group],
            seed[~is_first],
            low[~is_first],
            high[~is_first],
        )
        left, right = _find_match_bounds(words[seed], words[earliest], length)

        start = np.clip(left + 1, low, high)
        end = np.clip(right - length + 1, start, high)
        is_repeat[expand_ranges(window_base[seed] + start, end - start)] = True

        # Windows before the match contain its left mismatch; those after it contain the right one.
        seed, group, mismatch = np.tile(seed, 2), np.tile(group, 2), np.r_[left, right]
        low, high = np.r_[low, end], np.r_[start, high]
        group = (group * words.shape[1] + mismatch << 32) + words[seed, mismatch]
        unresolved = low < high
        seed, group, low, high = (
            column[unresolved] for column in (seed, group, low, high)
        )
    return is_repeat, ~is_repeat


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    anchor_words: int = 5,
    report: str | None = None,
    bucket_segments: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_words`` words that occurred earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts earlier in the same
    document. Words are split on ASCII whitespace and compared without normalization; whitespace
    around a removed span is preserved. ``anchor_words`` affects only performance. See
    :func:`repeats.remove_repeats` for the other arguments and the result.

    Every row is returned. Null text becomes empty, and null IDs sort last. Rows with the same ID
    and text count as one document, and different texts with the same ID are ordered by checksum.
    """
    compare = partial(_extend_seeds, min_words)
    matcher = RepeatMatcher(WordUnits, min_words, min(anchor_words, min_words), compare)
    return remove_repeats(docs, matcher, report, bucket_segments=bucket_segments)
