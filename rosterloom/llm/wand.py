"""Top-k BM25 search of one inverted index shard using block-max WAND (Ding and Suel, 2011).

A document is fully scored only if its score upper bound reaches the query's threshold, the k-th
best score so far. Instead of advancing cursors one posting at a time, each step is vectorized over
all documents and a batch of queries:

1. Short posting lists, which belong to rare, high-IDF terms, are scanned and their scores summed.
2. Long lists are not scanned. Each contributes only its maximum score in the document's block.
3. Documents whose upper bound reaches the threshold are the pivots. Those with the highest bounds
   are scored first, by direct lookup in the long lists, which raises the threshold for the rest.

Term scores are integer multiples of ``SCORE_QUANTUM``, so sums are exact in any order and identical
documents tie exactly, even across shards.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rosterloom.llm.arrays import (
    PackedTexts,
    counts_to_offsets,
    parent_indices,
    pack_column,
    expand_ranges,
    run_start_mask,
)

SCORE_QUANTUM = 2.0**-28
DOCS_PER_BLOCK = 4
# A posting list is long if it contains more than this fraction of the shard's documents.
_LONG_LIST_FRACTION = 1 / 10
_SHORT, _ABSENT = -1, -2
_QUERIES_AT_ONCE, _SKIPS_AT_ONCE = 32, 1 << 15


class IndexShard(NamedTuple):
    """One shard of an inverted index. ``postings`` holds indices into ``docs``, grouped by term."""

    docs: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    postings: np.ndarray
    counts: np.ndarray


class Queries(NamedTuple):
    """Packed queries. For query ``i``, ``slots[offsets[i]:offsets[i + 1]]`` indexes the sorted ``terms``."""

    ids: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    terms: np.ndarray
    idf: np.ndarray


class Bm25Params(NamedTuple):
    """The corpus-wide mean document length and the BM25 parameters ``k1`` and ``b``."""

    mean_length: float
    k1: float
    b: float


def build_shard(docs: np.ndarray, texts: PackedTexts) -> IndexShard:
    """Build a shard from term hashes, sorting documents by length for tighter block-max bounds."""
    lengths = np.diff(texts.offsets)
    doc_order = np.lexsort((docs, lengths))
    hashes = texts.data.view(np.int64)
    term_order = np.argsort(hashes)
    hashes = hashes[term_order]
    is_new_term = run_start_mask(hashes)
    pairs = np.sort(
        np.cumsum(is_new_term) << 32
        | np.repeat(np.argsort(doc_order), lengths)[term_order]
    )
    run_starts = np.flatnonzero(run_start_mask(pairs))
    frequencies = np.diff(
        np.flatnonzero(is_new_term[run_starts]), append=len(run_starts)
    )
    postings = pairs[run_starts] & 0xFFFFFFFF
    counts = np.diff(run_starts, append=len(pairs))
    return IndexShard(
        docs[doc_order],
        lengths[doc_order],
        hashes[is_new_term],
        frequencies,
        postings,
        counts,
    )


class TopK:
    """The current top-k hits per query, by descending score. A score of 0 marks an empty entry."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.zeros((num_queries, k))
        self.docs = np.zeros((num_queries, k), np.int64)
        self.scored = 0

    def thresholds(self, query_slice: slice) -> np.ndarray:
        """Return the minimum score needed to enter each top k. A tie qualifies with a smaller ID."""
        return np.maximum(self.scores[query_slice, -1], 1)

    def offer(
        self, query_idx: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge fully scored documents into the top k. Inputs must be sorted by query index."""
        self.scored += len(query_idx)
        qualifies = scores >= np.maximum(self.scores[query_idx, -1], 1)
        query_idx = query_idx[qualifies]
        k = self.scores.shape[1]
        changed = query_idx[run_start_mask(query_idx)]
        query_idx = np.concatenate([query_idx, np.repeat(changed, k)])
        docs = np.concatenate([docs[qualifies], self.docs[changed].ravel()])
        scores = np.concatenate([scores[qualifies], self.scores[changed].ravel()])
        order = np.lexsort((docs, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.docs[changed] = scores[top_idx], docs[top_idx]


class _PostingLists:
    """A shard's posting lists and their BM25 scores, indexed by query term slot."""

    def __init__(self, shard: IndexShard, queries: Queries, bm25: Bm25Params):
        term_idx = np.minimum(
            np.searchsorted(shard.terms, queries.terms), len(shard.terms) - 1
        )
        sizes = np.where(
            shard.terms[term_idx] == queries.terms, shard.frequencies[term_idx], 0
        )
        entries = expand_ranges(counts_to_offsets(shard.frequencies)[term_idx], sizes)
        doc_idx = shard.postings[entries].astype(np.int64)
        term_freqs = shard.counts[entries]
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * shard.lengths / bm25.mean_length)
        saturated_tf = term_freqs * (bm25.k1 + 1) / (term_freqs + length_norm[doc_idx])
        scores = np.ceil(np.repeat(queries.idf, sizes) * saturated_tf / SCORE_QUANTUM)

        is_long = sizes > max(len(shard.docs) * _LONG_LIST_FRACTION, 1)
        offsets = counts_to_offsets(sizes)
        self.sizes = sizes
        # Store lists as rows of a binary column so that they can be gathered with contiguous copies.
        self.places = pack_column(doc_idx, offsets)
        self.scores = pack_column(scores, offsets)
        # Store long lists densely by document so that skipping to a document is a single lookup.
        self.column = np.where(sizes > 0, _SHORT, _ABSENT).astype(np.int32)
        self.column[is_long] = np.arange(np.count_nonzero(is_long))
        num_blocks = -(-len(shard.docs) // DOCS_PER_BLOCK)
        entries = expand_ranges(offsets[:-1][is_long], sizes[is_long])
        self.long_scores = np.zeros(
            (num_blocks * DOCS_PER_BLOCK, np.count_nonzero(is_long))
        )
        self.long_scores[doc_idx[entries], parent_indices(sizes[is_long])] = scores[
            entries
        ]
        block_scores = self.long_scores.reshape(
            num_blocks, DOCS_PER_BLOCK, self.long_scores.shape[1]
        )
        self.block_maxima = block_scores.max(axis=1)

    def walk_short(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum each document's scores from the short posting lists, returning one row per query."""
        short_idx = np.flatnonzero(self.column[slots] == _SHORT)
        short_slots = pa.array(slots[short_idx])
        width = len(self.long_scores)
        sums = np.zeros((len(offsets) - 1, width))
        posting_offsets = counts_to_offsets(self.sizes[slots[short_idx]])
        for row, (start, end) in zip(
            sums, pairwise(np.searchsorted(short_idx, offsets).tolist())
        ):
            if count := posting_offsets[end] - posting_offsets[start]:
                query_slots = short_slots[start:end]
                doc_idx = np.frombuffer(
                    self.places.take(query_slots).buffers()[2], np.int64, count
                )
                scores = np.frombuffer(
                    self.scores.take(query_slots).buffers()[2], np.float64, count
                )
                row[:] = np.bincount(doc_idx, scores, width)
        return sums

    def long_terms(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an indicator matrix of the long posting lists used by each query."""
        column = self.column[slots]
        term_mask = np.zeros((len(offsets) - 1, self.long_scores.shape[1]))
        term_mask[
            parent_indices(np.diff(offsets))[column >= 0], column[column >= 0]
        ] = 1
        return term_mask

    def skip_to(
        self, term_mask: np.ndarray, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Sum the scores from the long posting lists for each query-document pair."""
        sums = np.zeros(len(query_idx))
        batch_size = max(_SKIPS_AT_ONCE // (term_mask.shape[1] + 1), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            sums[batch] = np.einsum(
                "pt,pt->p",
                term_mask[query_idx[batch]],
                self.long_scores[doc_idx[batch]],
            )
        return sums


def search_shard(
    shard: IndexShard, queries: Queries, bm25: Bm25Params, top_k: TopK
) -> None:
    """Update ``top_k`` with the shard's hits, pruning documents whose upper bound is too low."""
    if not len(shard.terms):
        return
    posting_lists = _PostingLists(shard, queries, bm25)
    k = top_k.scores.shape[1]
    for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        query_slice = slice(start, start + _QUERIES_AT_ONCE)
        offsets = queries.offsets[start : query_slice.stop + 1]
        terms = queries.slots[offsets[0] : offsets[-1]], offsets - offsets[0]
        short_scores = posting_lists.walk_short(*terms)
        term_mask = posting_lists.long_terms(*terms)
        bounds = np.repeat(
            term_mask @ posting_lists.block_maxima.T, DOCS_PER_BLOCK, axis=1
        )
        bounds += short_scores

        pivot_limit, has_more = 2 * k, True
        while has_more:
            pivots = bounds >= top_k.thresholds(query_slice)[:, None]
            if has_more := np.count_nonzero(pivots) > 2 * pivot_limit * len(term_mask):
                pivots &= (
                    bounds
                    >= np.partition(bounds, -pivot_limit, axis=1)[:, -pivot_limit, None]
                )
            query_idx, doc_idx = np.divmod(np.flatnonzero(pivots), bounds.shape[1])
            scores = short_scores[query_idx, doc_idx] + posting_lists.skip_to(
                term_mask, query_idx, doc_idx
            )
            top_k.offer(
                start + query_idx, shard.docs.take(doc_idx, mode="clip"), scores
            )
            bounds[query_idx, doc_idx], pivot_limit = 0, 4 * pivot_limit
