import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from rosterloom.llm import queries, suffix_sort
from rosterloom.llm.anchors import ByteUnits, winnow
from rosterloom.llm.substring_dedup import remove_repeated_words
from rosterloom.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_repetitive_corpus,
    words,
)
from tests.llm.samples import read_document_rows, query_documents


def collect_reports(df, split):
    rows = collect_by_id(df, "text", "cut.size", "cut.removed", size("cut.spans"))
    return {doc_id: (split(text), *counts) for doc_id, (text, *counts) in rows.items()}


def test_difference_cover_generates_all_residues():
    cover = suffix_sort.COVER
    period = suffix_sort.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("depth", [1, 7, 40, 41, 62, 130, 400])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    pattern = bytes(rng.choices(b"\x00a\xff", k=450))
    data = b"".join(
        pattern[rng.randrange(30) : 450 - rng.randrange(30)] for _ in range(8)
    )
    data += b"a" * 600
    positions = np.arange(len(data) - depth + 1)
    sorter = suffix_sort.SuffixSorter(np.frombuffer(data, np.uint8), depth)
    buckets, group_starts = zip(*sorter.buckets(positions, size=300))
    suffixes = [data[i : i + depth] for i in np.concatenate(buckets)]
    assert len(buckets) > 1 and sorted(np.concatenate(buckets)) == list(positions)
    assert suffixes == sorted(suffixes)
    assert list(np.concatenate(group_starts)) == [
        a != b for a, b in zip([None, *suffixes], suffixes)
    ]


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [(text or "").encode() for _, text in make_repetitive_corpus()]
    anchor_by_window, seen = {}, []
    for row, start, num_windows, _, anchor in zip(
        *winnow(ByteUnits(pa.array(texts)), 50, 30)
    ):
        for i in range(start, start + num_windows):
            assert anchor_by_window.setdefault(texts[row][i : i + 50], anchor) == anchor
            seen.append((row, i))
    assert seen == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 49)
    ]


@pytest.mark.parametrize(("length", "keep_first"), [(400, False), (100, True)])
def test_repeated_bytes_in_oversized_buckets_match_brute_force(
    spark, as_if_large, length, keep_first
):
    rows = make_repetitive_corpus(length)
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), length, keep_first, "cut", False, 5
    )
    expected = brute_force.remove_repeats(
        rows, lambda text: (text or "").encode(), length, keep_first
    )
    assert collect_reports(result, list) == expected


@pytest.mark.parametrize(
    ("length", "anchor", "bucket"), [(20, 5, 5), (12, 1, 1000), (1, 1, 10**4)]
)
def test_repeated_words_match_brute_force(spark, as_if_large, length, anchor, bucket):
    rows = make_repetitive_corpus(length)
    result = remove_repeated_words(
        make_documents_df(spark, rows), length, anchor, "cut", bucket
    )
    expected = brute_force.remove_repeats(
        rows, brute_force.words_of, length, keep_first=True
    )
    assert collect_reports(result, brute_force.words_of) == expected


def test_repeated_words_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, queries.REPEATED_WORDS_SQL)
    assert_rows(queries.repeated_words(spark, sample_dir), expected)


def test_repeated_bytes_query_matches_exhaustive_window_count(spark, sample_dir):
    texts = {doc_id: text.encode() for doc_id, text in read_document_rows(sample_dir)}
    window_hashes = [
        np.array([hash(text[i : i + 400]) for i in range(len(text) - 399)], np.int64)
        for text in texts.values()
    ]
    _, inverse, counts = np.unique(
        np.concatenate(window_hashes), return_inverse=True, return_counts=True
    )
    repeated = np.split(counts[inverse] > 1, np.cumsum(list(map(len, window_hashes))))
    expected = []
    for (doc_id, text), flags in zip(texts.items(), repeated):
        removed_mask = np.zeros(len(text), bool)
        for i in np.flatnonzero(flags):
            removed_mask[i : i + 400] = True
        num_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        digest = sha256(np.frombuffer(text, np.uint8)[~removed_mask]).hexdigest()
        expected.append(
            (doc_id, len(text), int(removed_mask.sum()), int(num_spans), digest)
        )
    assert_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_byte_removal_preserves_utf8_boundaries_and_other_columns(spark):
    # In UTF-8, é and © share their last byte, and ä and ö share their first byte.
    docs_df = make_documents_df(
        spark, [(1, "é0123456789ä"), (2, "©0123456789ö"), (3, None)]
    )
    result = remove_repeated_bytes(docs_df, 10, keep_first=True)
    assert result.columns == docs_df.columns
    expected = {1: ("é0123456789ä", "extra"), 2: ("©ö", "extra"), 3: ("", "extra")}
    assert collect_by_id(result, "text", "spans") == expected


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs_df = make_documents_df(
        spark, [(7, "a b c"), (7, "a b c"), (None, "a b c d"), (7, "x y z")]
    )
    expected = [(7, "a b c"), (7, "a b c"), (None, " d"), (7, "x y z")]
    assert_rows(remove_repeated_words(docs_df, 3).select("doc_id", "text"), expected)
    assert_rows(
        remove_repeated_bytes(docs_df, 5, keep_first=True).select("doc_id", "text"),
        expected,
    )


def test_very_long_texts_are_fully_scanned(spark):
    text = " ".join(words(random.Random(1), 300_000))
    suffix = " ".join(text.split()[-100:])
    docs_df = make_documents_df(spark, [(1, text), (2, suffix), (3, "z" * 1_000_000)])
    suffix_size = len(suffix.encode())
    removed = collect_by_id(remove_repeated_bytes(docs_df, report="cut"), "cut.removed")
    assert removed == {1: suffix_size, 2: suffix_size, 3: 1_000_000}
    assert collect_by_id(
        remove_repeated_words(docs_df, report="cut"), "cut.removed"
    ) == {1: 0, 2: 100, 3: 0}
