"""Tests for the generic operators against pure Python reference results and under key skew."""

import operator
import random
from collections import Counter
from itertools import accumulate, groupby, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rosterloom.operators import entities, frontier, graph, ordering
from rosterloom.operators.skew import salted_join
from rosterloom.operators.spelling import build_blocking_keys, find_fuzzy_matches
from tests.brute_force import edit_distance
from tests.helpers import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[-1] for row in collect_rows(df.select("*", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_page_frontier_adds_extra_page_when_last_page_is_full(spark):
    totals = make_df(spark, "total bigint", 0, 10, 11, 22, 30_000, -1, None)
    pages = frontier.build_page_frontier(
        totals, "/a%20b?of={total}&page={page_no}", page_size=11
    )
    page_counts = {0: 1, 10: 1, 11: 2, 22: 3, 30_000: 2728}
    assert_rows(
        pages,
        [
            (total, page_no, f"/a%20b?of={total}&page={page_no}")
            for total in page_counts
            for page_no in range(page_counts[total])
        ],
    )


@pytest.mark.parametrize(
    "limit, join", [(100, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_rules_apply_once_and_are_broadcast_only_within_limit(spark, limit, join):
    schema = "slug string, nick string"
    cards = make_df(spark, schema, ("a", "Big X"), ("a", "big x"), ("b", "Big X"))
    rules = make_df(spark, schema, ("a", "Big X"), ("a", "Big X"), ("a-big x", "Big X"))
    with patch.object(entities, "_MAX_BROADCAST_RULES", limit):
        disambiguated = entities.disambiguate_keys(cards, "slug", "nick", rules)
    assert join in get_physical_plan(disambiguated)
    assert_rows(disambiguated, [("a-big x", "Big X"), ("a", "big x"), ("b", "Big X")])


def test_row_index_is_contiguous_for_skewed_unordered_keys(spark, many_partitions):
    keys = [(0, i) for i in range(700)] + [(7**i, 0) for i in range(20)]
    shuffled = make_df(
        spark, "a bigint, b int", *random.Random(0).sample(keys, len(keys))
    )
    indexed = ordering.with_row_index(shuffled, ["a", "b"], "row_no")
    assert collect_rows(indexed) == [(*key, i) for i, key in enumerate(keys)]
    assert get_max_partition_fraction(indexed) < 0.2


@pytest.fixture
def series():
    rng = random.Random(1)
    lengths = {"a": 3, "hot": 900, "y": 1, "z": 60}
    values = {
        key: [rng.choice([1, 1, 1, 1, 2]) for _ in range(size)]
        for key, size in lengths.items()
    }
    values["hot"][200:600] = [1] * 400
    return values


def series_to_dataframe(spark, series):
    rows = [
        (key, i, value)
        for key, values in series.items()
        for i, value in enumerate(values)
    ]
    return make_df(spark, "key string, at int, value int", *rows)


def test_running_totals_span_partitions_of_a_hot_key(spark, many_partitions, series):
    totals = ordering.with_running_aggregate(
        series_to_dataframe(spark, series), ["key"], ["at"], F.sum, col("value"), "sum"
    )
    expected = [
        (key, *total)
        for key, values in series.items()
        for total in enumerate(accumulate(values))
    ]
    assert_rows(totals.drop("value"), expected)
    assert get_max_partition_fraction(totals) < 0.2


def test_sessions_span_partitions_of_a_hot_key(spark, many_partitions, series):
    sessionized = ordering.sessionize(
        series_to_dataframe(spark, series), ["key"], ["at"], "value", operator.ne, "no"
    )
    expected = []
    for key, values in series.items():
        session_ids = [
            session_id
            for session_id, (_, run) in enumerate(groupby(values), 1)
            for _ in run
        ]
        expected += [(key, i, session_id) for i, session_id in enumerate(session_ids)]
    assert_rows(sessionized.drop("value"), expected)
    assert get_max_partition_fraction(sessionized) < 0.2


def test_salted_join_reduces_skew_and_preserves_rows(spark, many_partitions):
    skewed_df = spark.range(200_000).selectExpr(
        "if(id < 120000, 0, id % 1000) AS key", "id"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    keys = [0 if i < 120_000 else i % 1000 for i in range(200_000)]
    expected = [(key, i, key * 2 if key < 900 else None) for i, key in enumerate(keys)]
    assert sorted(collect_rows(joined_df), key=operator.itemgetter(1)) == expected
    assert (
        get_max_partition_fraction(joined_df)
        < 0.25
        < 0.6
        <= get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left"))
    )
    with pytest.raises(ValueError):
        salted_join(skewed_df, lookup_df, ["key"], ["id"], "full")


def test_breadth_first_search_has_no_depth_limit(spark):
    chain = list(pairwise(range(19)))
    edges = make_df(
        spark, "src int, dst int", *chain, (18, 0), (0, 50), (50, 2), (70, 3)
    )
    visited = graph.breadth_first_search(edges, make_df(spark, "node int", 0, 0))
    assert_rows(visited, [(dst, src, dst) for src, dst in chain] + [(50, 0, 1)])


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(120), 120)
    star = [(999, leaf) for leaf in range(500, 900)]
    edges = make_df(spark, "src int, dst int", *pairwise(chain), *star, (2000, 2000))
    expected = [(node, 0) for node in range(1, 120)]
    expected += [(node, 500) for node in [*range(501, 900), 999]]
    assert_rows(graph.connected_components(edges), expected)


def test_resolve_pointers_stops_at_hop_limit(spark):
    pointers = make_df(
        spark, "src int, dst int", *pairwise(range(13)), (20, 21), (21, 20), (30, 30)
    )
    expected_chain = [(src, min(src + 10, 12), min(10, 12 - src)) for src in range(12)]
    assert_rows(
        graph.resolve_pointers(pointers, 10),
        expected_chain + [(node, node, 10) for node in (20, 21, 30)],
    )


def test_finds_all_fuzzy_matches_at_any_string_length(spark):
    rng = random.Random(3)

    def apply_random_edits(word):
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, rng.randint(0, len(word)), len(word)])
            word = (
                word[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    seeds = [
        "".join(rng.choices("abé😀", k=size))
        for size in (0, 2, 5, 17, 47, 48, 49, 51, 90)
    ]
    words, candidates = (
        {apply_random_edits(seed) for seed in seeds for _ in range(8)} for _ in range(2)
    )
    expected = [
        (word, candidate, distance)
        for word in words
        for candidate in candidates
        if abs(len(word) - len(candidate)) <= 2
        and (distance := edit_distance(word, candidate)) <= 2
    ]
    input_dfs = make_df(spark, "word string", *words), make_df(
        spark, "candidate string", *candidates
    )
    assert_rows(find_fuzzy_matches(*input_dfs), expected)


def test_blocking_keys_stay_selective_with_long_common_prefix(spark):
    rng = random.Random(4)
    prefix = "".join(rng.choices("abcdef", k=56))
    suffixes = ["".join(rng.choices("ghijklmnop", k=8)) for _ in range(30)]
    words = make_df(
        spark, "word string", "a" * 40, *(prefix[1:] + suffix for suffix in suffixes)
    )
    candidates = make_df(
        spark, "candidate string", *(prefix + suffix + "x" for suffix in suffixes)
    )
    keys = collect_rows(build_blocking_keys(words, candidates))
    assert max(Counter(key for _, _, key in keys).values()) <= 4
    assert sum(text == "a" * 40 for text, _, _ in keys) == 3
    expected = [(prefix[1:] + suffix, prefix + suffix + "x", 2) for suffix in suffixes]
    assert_rows(find_fuzzy_matches(words, candidates), expected)
