"""Vectorized byte access, tokenization and hashing for Arrow text columns."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


class PackedTexts(NamedTuple):
    """Texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of words: ``offsets[i]:offsets[i + 1]`` selects the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def counts_to_offsets(counts) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(counts) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(starts, counts) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values in ``mask``, splitting them at ``offsets``."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def unpack_column(column: pa.Array, dtype=np.uint8) -> PackedTexts:
    """View a string or binary column as ``dtype`` values and offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return PackedTexts(values, (offsets - offsets[0]) // values.itemsize)


def pack_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and offsets. Inverse of :func:`unpack_column`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each range."""
    view = sliding_uint64(data)
    lengths = ends - starts
    prefixes = view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    long_ranges = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_ranges] - 1) // 8
    parent = np.repeat(long_ranges, chunk_counts)
    offset = 8 * expand_ranges(1, chunk_counts)
    chunks = (
        view[starts[parent] + offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[parent] - offset, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + offset.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_ranges] += np.add.reduceat(
        chunk_hashes, counts_to_offsets(chunk_counts)[:-1]
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine every ``width`` consecutive hashes into an n-gram hash, indexed by start position."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def split_words(texts: PackedTexts) -> WordSpans:
    """Split texts on ASCII whitespace and return the byte range of each word."""
    return find_true_runs(
        (texts.data != 32) & (texts.data - np.uint8(9) >= 5), texts.offsets
    )


def term_hashes(column: pa.Array) -> PackedTexts:
    """Tokenize each text into lowercase runs of letters, marks and digits, and hash each term."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    data, offsets = unpack_column(normalized)
    term_mask = (
        (data >= 128)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    terms = find_true_runs(term_mask, offsets)
    return PackedTexts(hash_ranges(data, terms.starts, terms.ends), terms.offsets)
