"""Byte-level substring deduplication using a suffix array (based on Lee et al., 2022).

The full array is never materialized. :mod:`repeats` partitions the corpus's suffixes into blocks so
that suffixes with the same prefix share a block. :mod:`suffix_sort` then sorts each block one bucket
at a time, breaking long ties with the ranks of a difference-cover sample. Adjacent suffixes that
match to the full sort depth are repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterloom.llm.anchors import ByteUnits, Segments
from rosterloom.llm.arrays import expand_ranges, run_start_mask, unpack_column
from rosterloom.llm.repeats import SEGMENTS_PER_BUCKET, RepeatMatcher, remove_repeats
from rosterloom.llm.suffix_sort import SuffixSorter

# Longer anchors produce fewer chance matches, while shorter ones produce fewer segments.
_ANCHORS_PER_WINDOW = 6
_MAX_MERGED_WINDOWS = 2048


def _merge_periodic(segments: Segments, span: int) -> Segments:
    """Merge adjacent segments that share an anchor.

    Otherwise, a run of one repeated character would produce a segment per byte.
    """
    chunk_ids = segments.start // max(span, _MAX_MERGED_WINDOWS)
    is_run_start = run_start_mask(segments.row, segments.anchor, chunk_ids)
    # Keep each run's first segment separate so that the anchor still counts as repeated.
    starts = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    merged = Segments(*(field[starts] for field in segments))
    return merged._replace(windows=np.add.reduceat(segments.windows, starts))


def _find_repeats_by_suffix_sort(
    length: int, keep_first: bool, block: pa.RecordBatch, units: ByteUnits
) -> tuple[np.ndarray, np.ndarray]:
    # Identical segments have identical suffixes, so deduplicate them before sorting.
    encoded = block["text"].dictionary_encode()
    data, offsets = unpack_column(encoded.dictionary)
    suffixes = expand_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    group_by_position = np.zeros(len(data), np.int64)
    num_groups = 0
    for order, is_run_start in SuffixSorter(data, length).buckets(suffixes):
        group_by_position[order] = num_groups + np.cumsum(is_run_start) - 1
        num_groups += np.count_nonzero(is_run_start)

    starts = offsets[encoded.indices.to_numpy()]
    group_ids = group_by_position[
        expand_ranges(starts, np.diff(units.offsets) - length + 1)
    ]
    first_indices = np.full(num_groups, len(group_ids))
    np.minimum.at(first_indices, group_ids, np.arange(len(group_ids)))
    is_first = np.zeros(len(group_ids), bool)
    is_first[first_indices] = True
    return (
        ~is_first if keep_first else (np.bincount(group_ids) > 1)[group_ids]
    ), is_first


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = False,
    report: str | None = None,
    whole_characters: bool = True,
    bucket_segments: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that occurs elsewhere.

    Occurrences may be in the same document and may overlap, but never span documents. With
    ``keep_first``, the occurrence with the smallest ``doc_id`` and position does not count as a
    repeat. See :func:`repeats.remove_repeats` for the other arguments and the result.

    Every row is returned. Null text becomes empty, and null IDs sort last. Rows with the same ID
    and text count as one document: they are not repeats of each other, and get the same result.
    """
    compare = partial(_find_repeats_by_suffix_sort, min_bytes, keep_first)
    anchor_bytes = max(min_bytes // _ANCHORS_PER_WINDOW, 1)
    matcher = RepeatMatcher(
        ByteUnits, min_bytes, anchor_bytes, compare, _merge_periodic
    )
    return remove_repeats(docs, matcher, report, whole_characters, bucket_segments)
