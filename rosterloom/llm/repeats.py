"""Find duplicate passages across a corpus and remove them from their documents.

Windows from all documents are bucketed by their winnowed anchor, which co-locates identical
windows. Only anchors are shuffled at first: a segment that is alone in its bucket cannot be a
duplicate, so its text is never shuffled. A :class:`RepeatMatcher` then compares the actual text
within each bucket.

Oversized buckets are salted into sub-buckets that are compared separately. The first occurrence of
each distinct window in a sub-bucket moves on to another pass with longer, more selective anchors.
Each pass shrinks the input, so no task processes a whole oversized bucket and no repeat is missed.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rosterloom.llm.anchors import Segments, Units, winnow
from rosterloom.llm.arrays import (
    PackedTexts,
    to_list_array,
    counts_to_offsets,
    parent_indices,
    pack_column,
    expand_ranges,
    find_true_runs,
)
from rosterloom.llm.batches import (
    MAX_BATCH_BYTES,
    Batches,
    slice_by_size,
    map_batches,
    to_int64_arrays,
    split_batches,
    split_batches_by_key,
)
from rosterloom.llm.frames import (
    KEY,
    document_key,
    materialize,
    stored_briefly,
    text_or_empty,
)
from rosterloom.operators.skew import salted_join

SEGMENTS_PER_BUCKET = 1000
_BLOCK_BYTES = 1 << 20
_SPAN_SHRINK_FACTOR = 16
# A source is a document or, in later passes, a document fragment starting at unit offset ``base``.
_SOURCE_KEY = ["doc", "tag"]
_SEEDS_SCHEMA = "doc bigint, tag int, start int, windows int, lead int, anchor bigint"
_SEGMENTS_SCHEMA = "doc bigint, version int, start bigint, lead int, bucket bigint, crowded boolean, text binary"
_MATCHES_SCHEMA = "doc bigint, version int, start bigint, end bigint, text binary"
_REMOVAL_SCHEMA = "text binary, size bigint, removed bigint, spans array<struct<start: bigint, end: bigint>>"


class RepeatMatcher(NamedTuple):
    """Strategy that defines a repeat and detects repeats among bucketed segments.

    The window ``length`` and ``anchor_length`` are measured in ``units``. ``compare`` takes a batch
    of segments in corpus order and their units. It returns two flags per window: whether to remove
    it, and whether it is a first occurrence. ``merge`` optionally combines segments.
    """

    units: Callable[[pa.Array], Units]
    length: int
    anchor_length: int
    compare: Callable[[pa.RecordBatch, Units], tuple[np.ndarray, np.ndarray]]
    merge: Callable[[Segments, int], Segments] | None = None


def _slice_texts(texts: PackedTexts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data = texts.data.tobytes()
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _find_seeds(matcher: RepeatMatcher, span: int, batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        segments = winnow(matcher.units(batch["text"]), matcher.length, span)
        if matcher.merge:
            segments = matcher.merge(segments, span)
        yield [*batch.select(_SOURCE_KEY).take(segments.row).columns, *segments[1:]]


def _extract_segments(matcher: RepeatMatcher, batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        units = matcher.units(batch["text"])
        row_idx = parent_indices(batch["seeds"].value_lengths().to_numpy())
        seeds = pa.RecordBatch.from_struct_array(batch["seeds"].flatten())
        starts, window_counts = to_int64_arrays(seeds, "start", "windows")
        unit_starts = units.offsets[row_idx] + starts
        byte_starts, byte_ends = units.byte_range(
            unit_starts, unit_starts + window_counts + matcher.length - 1
        )
        for chunk in slice_by_size(byte_ends - byte_starts, 8 * MAX_BATCH_BYTES):
            yield [
                *batch.select(KEY).take(row_idx[chunk]).columns,
                batch["base"].to_numpy()[row_idx[chunk]] + starts[chunk],
                *seeds[chunk].select(["lead", "bucket", "crowded"]).columns,
                _slice_texts(units.texts, byte_starts[chunk], byte_ends[chunk]),
            ]


def _compare(matcher: RepeatMatcher, batches: Batches) -> Iterator[list]:
    """Yield spans to remove (null text) and oversized buckets' spans for the next pass (with text)."""
    for block in split_batches_by_key(batches, "bucket", "text", _BLOCK_BYTES):
        block = block.sort_by([(name, "ascending") for name in [*KEY, "start"]])
        units = matcher.units(block["text"])
        window_counts = np.diff(units.offsets) - matcher.length + 1
        offsets = counts_to_offsets(window_counts)
        is_repeat, is_first = matcher.compare(block, units)
        is_unresolved = is_first & np.repeat(
            block["crowded"].to_numpy(zero_copy_only=False), window_counts
        )
        for mask in (is_repeat, is_unresolved):
            runs = find_true_runs(mask, offsets)
            row_idx = parent_indices(np.diff(runs.offsets))
            starts = runs.starts - offsets[row_idx]
            ends = runs.ends - offsets[row_idx] + matcher.length - 1
            text = pa.nulls(len(row_idx), pa.binary())
            if mask is is_unresolved:
                bounds = units.byte_range(
                    units.offsets[row_idx] + starts, units.offsets[row_idx] + ends
                )
                text = _slice_texts(units.texts, *bounds)
            segment_starts = block["start"].to_numpy()[row_idx]
            yield [
                *block.select(KEY).take(row_idx).columns,
                segment_starts + starts,
                segment_starts + ends,
                text,
            ]


def _find_shared_seeds(seeds: DataFrame, bucket_segments: int) -> DataFrame:
    """Return each source's ``seeds`` whose anchor occurs more than once, with their buckets."""
    anchor_counts = seeds.groupBy("anchor").count().filter("count > 1")
    num_salts = ceil(col("count") / bucket_segments)
    salt = pmod(xxhash64(*_SOURCE_KEY, "start"), num_salts)
    bucket = col("anchor").bitwiseXOR(salt).alias("bucket")
    seed = struct("start", "windows", "lead", bucket, (num_salts > 1).alias("crowded"))
    shared_seeds = salted_join(
        seeds, anchor_counts, ["anchor"], [*_SOURCE_KEY, "start"]
    )
    # Repartition first, since map-side aggregation into lists would not reduce the shuffle size.
    repartitioned = shared_seeds.select(*_SOURCE_KEY, seed.alias("seed")).repartition(
        *_SOURCE_KEY
    )
    return repartitioned.groupBy(_SOURCE_KEY).agg(collect_set("seed").alias("seeds"))


def find_repeated_spans(
    docs: DataFrame, matcher: RepeatMatcher, bucket_segments: int
) -> DataFrame:
    """Return the spans to remove by document key, with ``start`` and ``end`` in the matcher's units.

    A task compares at most about ``bucket_segments`` segments per bucket. This setting determines
    how many passes an oversized bucket needs and never affects the result.
    """
    if not 1 <= matcher.anchor_length <= matcher.length or bucket_segments < 2:
        raise ValueError(
            "an anchor must fit into a window, and a bucket must hold two segments"
        )
    base = lit(0).cast("bigint").alias("base")
    sources = docs.select(
        *document_key(), base, text_or_empty().cast("binary").alias("text")
    )
    span = matcher.length - matcher.anchor_length + 1
    span_dfs = []
    while True:
        sources = sources.withColumn("tag", F.hash("version", "base", F.length("text")))
        with ExitStack() as stack:
            seeds = map_batches(
                sources, partial(_find_seeds, matcher, span), _SEEDS_SCHEMA
            )
            with stored_briefly(seeds) as seeds:
                shared_seeds = _find_shared_seeds(seeds, bucket_segments)
                shared_seeds = stack.enter_context(stored_briefly(shared_seeds))
            candidates = sources.join(shared_seeds, _SOURCE_KEY).dropDuplicates(
                _SOURCE_KEY
            )
            segments = map_batches(
                candidates, partial(_extract_segments, matcher), _SEGMENTS_SCHEMA
            )
            buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
            matches = materialize(
                map_batches(buckets, partial(_compare, matcher), _MATCHES_SCHEMA)
            )
        span_dfs.append(matches.filter(col("text").isNull()).drop("text"))
        unresolved = matches.filter(col("text").isNotNull())
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        sources = unresolved.select(*KEY, col("start").alias("base"), "text")
        span = max(span // _SPAN_SHRINK_FACTOR, 1)


def _merge_ranges(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent ranges within each row. Positions are relative to the batch."""
    order = np.argsort(starts)
    row_idx = row_idx[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(row_idx), bool)
    is_range_start[1:] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    return [
        row_idx[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    ]


def _remove_byte_ranges(
    texts: PackedTexts, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
) -> pa.Array:
    """Remove sorted byte ranges. With ``whole_characters``, keep partially covered characters."""
    if whole_characters:
        is_continuation = np.r_[(texts.data & 0xC0) == 0x80, False]
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        starts, ends = starts[starts < ends], ends[starts < ends]
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[expand_ranges(starts, ends - starts)] = False
    bytes_removed_before = counts_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return pack_column(texts.data[keep_mask], texts.offsets - bytes_removed_before)


def _remove_spans(
    matcher: RepeatMatcher, whole_characters: bool, batches: Batches
) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        units = matcher.units(batch["text"])
        row_idx = parent_indices(batch["spans"].value_lengths().fill_null(0).to_numpy())
        low, high = (bound.to_numpy() for bound in batch["spans"].flatten().flatten())
        row_idx, starts, ends = _merge_ranges(
            row_idx, units.offsets[row_idx] + low, units.offsets[row_idx] + high
        )
        offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        bounds = [starts - units.offsets[row_idx], ends - units.offsets[row_idx]]
        yield [
            batch["rest"],
            _remove_byte_ranges(
                units.texts, *units.byte_range(starts, ends), whole_characters
            ),
            np.diff(units.offsets),
            np.diff(counts_to_offsets(ends - starts)[offsets]),
            to_list_array(
                pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets
            ),
        ]


def remove_repeats(
    docs: DataFrame,
    matcher: RepeatMatcher,
    report: str | None = None,
    whole_characters: bool = True,
    bucket_segments: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Return every row of ``docs`` with the matcher's repeats removed from ``text``.

    ``report`` names a struct column to add or replace, holding the original ``size``, the amount
    ``removed`` and the merged ``spans``, all in the matcher's units. If ``whole_characters`` is
    false, a removal may split a UTF-8 character, so ``text`` is returned as binary.
    """
    spans = (
        find_repeated_spans(docs, matcher, bucket_segments)
        .repartition(*KEY)
        .groupBy(KEY)
    )
    spans = spans.agg(collect_list(struct("start", "end")).alias("spans"))
    passthrough = struct("*").withField("text", lit("")).alias("rest")
    rows = (
        docs.select(*document_key(), passthrough, text_or_empty())
        .join(spans, KEY, "left")
        .drop(*KEY)
    )
    schema = StructType([rows.schema["rest"], *StructType.fromDDL(_REMOVAL_SCHEMA)])
    deduplicated = map_batches(
        rows, partial(_remove_spans, matcher, whole_characters), schema
    )
    row = col("rest").withField(
        "text", deduplicated.text.cast("string" if whole_characters else "binary")
    )
    if report:
        row = row.withField(report, struct("size", "removed", "spans"))
    return deduplicated.select(row.alias("row")).select("row.*")
