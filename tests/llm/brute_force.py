"""Brute-force reference implementations of the operators, over (id, text) rows."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import regex


def words_of(text):
    return (text or "").encode().split()


def find_repeated_positions(sequences, length, keep_first):
    """Return the set of positions covered by a repeated window for each sequence, in input order."""
    windows = [
        [tuple(s[i : i + length]) for i in range(len(s) - length + 1)]
        for s in sequences
    ]
    counts = Counter(w for seq_windows in windows for w in seq_windows)
    seen = set()
    result = []
    for seq_windows in windows:
        result.append(set())
        for i, window in enumerate(seq_windows):
            if window in seen if keep_first else counts[window] > 1:
                result[-1].update(range(i, i + length))
            seen.add(window)
    return result


def remove_repeats(rows, split, length, keep_first):
    """Map each id to (remaining units, original unit count, removed unit count, removed span count)."""
    ids, sequences = zip(*((doc_id, split(text)) for doc_id, text in sorted(rows)))
    return {
        doc_id: (
            [unit for i, unit in enumerate(units) if i not in removed],
            len(units),
            len(removed),
            sum(i - 1 not in removed for i in removed),
        )
        for doc_id, units, removed in zip(
            ids, sequences, find_repeated_positions(sequences, length, keep_first)
        )
    }


def shingles(text, width):
    words = [word.lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicate_groups(rows, width, similarity):
    """Map each id to (shingle count, minimum id in its connected component, whether it is that id)."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    threshold = Fraction(str(similarity))
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        a: (len(shingle_sets[a]), min(components[a]), a == min(components[a]))
        for a in shingle_sets
    }


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def bm25(rows, queries, k, k1=1.2, b=0.75):
    """Score every document and return each query's top ``k`` as (query_id, rank, doc_id, score)."""

    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower()))

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(terms.total() for _, terms in docs) / len(docs)
    hits = []
    for query_id, text in queries:
        query_terms, scores = count_terms(text).keys(), []
        for doc_id, terms in docs:
            length_norm = k1 * (1 - b + b * terms.total() / avg_doc_length)
            term_scores = [
                idf[t] * terms[t] * (k1 + 1) / (terms[t] + length_norm)
                for t in query_terms & terms
            ]
            if term_scores:
                scores.append((-math.fsum(term_scores), doc_id))
        hits += [
            (query_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)
