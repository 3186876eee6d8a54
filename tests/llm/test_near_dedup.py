import random
from itertools import pairwise

import numpy as np
import pytest

from rosterloom.llm import frames, linking, queries, setsketch
from rosterloom.llm.arrays import PackedTexts, counts_to_offsets
from rosterloom.llm.components import find_connected_components
from rosterloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_rows, make_df, get_physical_plan
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    make_repetitive_corpus,
    words,
)
from tests.llm.samples import read_document_rows

RESULT_COLUMNS = "n_shingles", "component_id", "kept"


def build_sketches(sets):
    return setsketch.compute_sketches(
        PackedTexts(np.concatenate(sets), counts_to_offsets(list(map(len, sets)))), 160
    )


def random_sets(count, size):
    return np.random.default_rng(size).integers(0, 2**64, (count, size), np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    [union] = random_sets(1, 900)
    first, second, union_sketch, empty = build_sketches(
        [union[:600], union[400:], union, union[:0]]
    )
    assert (setsketch.merge(first, second) == union_sketch).all()
    assert (setsketch.merge(first, empty) == first).all()


@pytest.mark.parametrize(("own", "similarity"), [(15, 0.85), (50, 0.5), (100, 0.0)])
def test_joint_estimate_is_unbiased_and_filters_candidates_correctly(own, similarity):
    unions = random_sets(2000, 200)
    sizes = np.full(4000, 200 - own)
    sketches = build_sketches([*unions[:, own:], *unions[:, :-own]])
    pairs = np.arange(2000)
    joint = setsketch.JointLikelihood(*np.split(sketches, 2), *np.split(sizes, 2))
    assert joint.estimate().mean() == pytest.approx(similarity, abs=0.005)
    assert joint.estimate().std() < 0.045
    is_candidate = setsketch.may_reach(sketches, sizes, pairs, pairs + 2000, 0.85)
    assert is_candidate.all() if similarity == 0.85 else not is_candidate.any()


def test_connected_components_of_long_chain_and_large_star(spark, as_if_large):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(500, 900)),
        (-1, 2**62),
    ]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    labels = collect_by_id(
        find_connected_components(edges_df, tile_links=100), "component"
    )
    groups = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert groups == set(
        map(frozenset, [range(300), [1000, *range(500, 900)], [-1, 2**62]])
    )


def test_near_copies_query_matches_brute_force(spark, sample_dir):
    expected = find_near_duplicate_groups(read_document_rows(sample_dir), 3, 0.85)
    assert (
        collect_by_id(queries.near_copies(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )


def test_finds_all_matches_at_threshold_in_oversized_buckets(spark, as_if_large):
    rng = random.Random(4)
    base = words(rng, 150)
    chain = words(rng, 400)
    long_doc = words(rng, 100_000)
    texts = [apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(60)]
    texts += [chain[i : i + 100] for i in range(0, 300, 10)]
    # Nested sets of 100, 80 and 63 shingles give Jaccard similarities of 0.8 and just below.
    texts += [
        long_doc[:104],
        long_doc[:84],
        long_doc[:67],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    rows = make_repetitive_corpus() + [
        (1000 + i, " ".join(text)) for i, text in enumerate(texts)
    ]
    result = find_near_duplicates(make_documents_df(spark, rows), tile_size=4)
    assert collect_by_id(result, *RESULT_COLUMNS) == find_near_duplicate_groups(
        rows, 5, 0.8
    )


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    passage = words(rng, 100)
    texts = [passage + words(rng, 40) for _ in range(400)]
    texts += [
        apply_random_edits(rng, text, 1 + i % 5) for i, text in enumerate(texts[:40])
    ]
    rows = list(enumerate(map(" ".join, texts)))
    original_labelled = linking._labelled
    row_counts = []

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_labelled(df, *args)

    monkeypatch.setattr(linking, "_labelled", record_row_count)
    # With one register per band, the shared passage puts most documents in the same LSH bucket.
    result = find_near_duplicates(
        make_documents_df(spark, rows), bands=8, band_width=1, tile_size=4
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == find_near_duplicate_groups(
        rows, 5, 0.8
    )
    assert sum(row_counts) < 40 * len(rows)


def test_handles_edge_case_ids_and_texts(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "A  b"),
        (1, "c"),
        (2, None),
        (3, " "),
        (None, "d"),
    ]
    expected = [(1, 1, 1, True)] * 3 + [(None, 1, 1, False), (None, 1, None, True)]
    expected += [(2, 0, 2, True), (3, 0, 3, True)]
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows)).drop("version"), expected
    )


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, monkeypatch):
    plans, original_write = [], frames._written

    def record_plan(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(frames, "_written", record_plan)
    rng = random.Random(0)
    base = words(rng, 300)
    texts = map(" ".join, [base, apply_random_edits(rng, base, 1), words(rng, 300)])
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", *enumerate(texts))
    )
    assert plans and not any(
        "BroadcastExchange" in plan for plan in [*plans, get_physical_plan(deduped_df)]
    )
    assert_rows(deduped_df.select("doc_id"), [(0,), (2,)])
