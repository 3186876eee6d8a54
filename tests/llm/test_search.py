import random

import numpy as np
import pyarrow as pa
import pytest

from rosterloom.llm import queries, wand
from rosterloom.llm.arrays import term_hashes
from rosterloom.llm.frames import materialize
from rosterloom.llm.search import build_index, search
from tests.llm.brute_force import bm25
from tests.llm.corpora import make_documents_df
from tests.llm.samples import read_document_rows

QUERIES_SCHEMA = "query_id bigint, text string"


def zipf_texts(count):
    rng = random.Random(count)
    terms = [f"t{rank}" for rank in range(1, 400)]
    weights = [1 / rank for rank in range(1, 400)]
    return [
        " ".join(rng.choices(terms, weights, k=rng.randrange(1, 60)))
        for _ in range(count)
    ]


def assert_hits(result, expected):
    hits = sorted(result.collect())
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit.score for hit in hits] == pytest.approx([hit[3] for hit in expected])


def test_related_documents_query_matches_brute_force_bm25(spark, sample_dir):
    rows = read_document_rows(sample_dir)
    expected = bm25(rows, [row for row in rows if row[0] % 50 == 0], 10)
    assert_hits(queries.related_documents(spark, sample_dir), expected)


def test_top_k_is_exact_across_shards_and_query_blocks_with_ties(spark, as_if_large):
    texts = zipf_texts(300) * 3 + [None, "", "...", "T1, “Größe”!"]
    texts.append("t2 " * 200_000 + "needle")
    random.Random(0).shuffle(texts)
    rows = [(-i, text) for i, text in enumerate(texts)]
    query_rows = list(
        enumerate(zipf_texts(25) + [None, "", "absent", "t1", "größe", "NEEDLE"])
    )
    index_df = materialize(
        build_index(make_documents_df(spark, rows), shard_bytes=8000)
    )
    assert index_df.count() > 8
    result = search(
        index_df,
        make_documents_df(spark, query_rows, QUERIES_SCHEMA),
        k=5,
        block_terms=300,
    )
    assert_hits(result, bm25(rows, query_rows, 5))


def test_wand_prunes_most_documents():
    shard = wand.build_shard(np.arange(3000), term_hashes(pa.array(zipf_texts(3000))))
    by_frequency = np.argsort(shard.frequencies)
    term_indices = np.r_[by_frequency[:3], by_frequency[-3:]]
    idf = np.log(3001 / shard.frequencies)
    query_block = wand.Queries(
        np.array([0]), np.array([0, 6]), term_indices, shard.terms, idf
    )
    top_k = wand.TopK(1, 5)
    wand.search_shard(shard, query_block, wand.Bm25Params(30, 1.2, 0.75), top_k)
    assert top_k.scores.all() and top_k.scored < 150


def test_duplicate_rows_are_separate_documents_and_null_ids_sort_last(spark):
    index_df = materialize(
        build_index(
            make_documents_df(spark, [(None, "a"), (4, "a"), (4, "a"), (5, "b c")])
        )
    )
    hits = search(
        index_df, make_documents_df(spark, [(None, "a"), (None, "a b")], QUERIES_SCHEMA)
    ).collect()
    assert sorted(hit[1:3] for hit in hits) == [(1, 5), (2, 4), (3, 4), (4, None)]
    assert {hit.query_id for hit in hits} == {None}
