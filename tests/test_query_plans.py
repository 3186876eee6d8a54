"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import datetime

import pytest

from rosterloom.analytics import divisions
from rosterloom.crawl import selectors
from rosterloom.history import careers, visits
from rosterloom.operators import attributes, frontier
from rosterloom.operators.attributes import with_cells
from rosterloom.operators.frontier import is_successful_fetch, latest_pages
from rosterloom.plans import cards, exports, stats
from rosterloom.sites import RINGSIDE
from rosterloom.sources.inputs import SCHEMAS, read_input
from tests.helpers import (
    assert_rows,
    assert_scalable,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "job, logs",
    [
        (cards.card_extract, 1),
        (stats.section_extract, 1),
        (selectors.selector_drift, 2),
    ],
)
def test_pages_are_parsed_once_in_arrow_batches(spark, sample_dir, job, logs):
    plan = get_physical_plan(job(spark, sample_dir))
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"] * logs


def test_cell_extraction_uses_one_shuffle_with_partial_aggregation(spark, sample_dir):
    fetches = read_input(spark, sample_dir, "profile_fetches").filter(
        is_successful_fetch()
    )
    plan = get_physical_plan(
        with_cells(latest_pages(fetches, ["url"]), RINGSIDE.sections)
    )
    assert re.findall("ArrowEvalPython|Exchange|partial_max_by", plan) == [
        "ArrowEvalPython",
        "Exchange",
        "partial_max_by",
    ]
    assert "EqualTo(status,200)" in plan and "elapsed_ms" not in plan


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_load_page_bodies_uses_hash_join_without_sort(
    spark, sample_dir, monkeypatch, limit, join
):
    monkeypatch.setattr(frontier, "_MAX_BROADCAST_IDS", limit)
    fetches = read_input(spark, sample_dir, "profile_fetches")
    plan = get_physical_plan(
        frontier.load_page_bodies(fetches, spark.range(9).toDF("fetch_id"))
    )
    assert re.findall(r"\w+Join|Sort", plan) == [join]


def test_well_formed_visit_containers_are_shuffled_once(spark, sample_dir):
    # The other shuffle only contains malformed sections.
    for job in (visits.visit_cells, visits.discarded_pairs):
        assert (
            get_physical_plan(
                job(read_input(spark, sample_dir, "block_archive"))
            ).count("Exchange")
            == 2
        )


def test_block_filter_keeps_only_containers_affecting_requested_labels(spark):
    relevant_rows = [(["Reach", "\u00a0Age "],), ([],)]
    blocks = make_df(
        spark, "label_texts array<string>", *relevant_rows, ["Reach"], ["age"], [""]
    )
    assert_rows(visits.filter_blocks_for_labels(blocks, ["Age"]), relevant_rows)


def test_windows_by_slug_share_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(careers.win_streaks(spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(divisions.division_leaderboard(spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "img" not in plan


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(10)
    for unscalable_df in (df.crossJoin(df), df.selectExpr("rank() OVER (ORDER BY id)")):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)


def test_declared_label_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert re.search(
        r"PushedFilters: .*In\(label",
        get_physical_plan(exports.attributes_widen(spark, sample_dir)),
    )


@pytest.mark.parametrize("slugs, tasks", [(500, 10), (1000, 20)])
def test_partition_count_scales_with_container_count(spark, monkeypatch, slugs, tasks):
    monkeypatch.setattr(attributes, "CONTAINERS_PER_TASK", 100, raising=False)
    section_keys = [(str(slug), datetime(2024, 1, 1), 4) for slug in range(slugs)]
    rows = [(*key, pos, ["Age"], [str(pos)]) for key in section_keys for pos in (0, 1)]
    discarded = visits.discarded_pairs(make_df(spark, SCHEMAS["block_archive"], *rows))
    assert len(set(collect_rows(discarded.selectExpr("spark_partition_id()")))) == tasks
    assert_rows(
        discarded, [(*key, 0, 0, "Age", "0", "overwritten") for key in section_keys]
    )


@pytest.mark.parametrize(
    "pages, copies, tasks", [(1000, 2, 10), (2000, 2, 20), (1000, 500, 1)]
)
def test_partition_count_scales_with_page_count_unless_duplicates_cause_skew(
    spark, monkeypatch, pages, copies, tasks
):
    monkeypatch.setattr(frontier, "_BODIES_PER_TASK", 100, raising=False)
    rows = [(i, f"<p>{i}</p>") for i in range(pages)]
    fetches = make_df(
        spark, "fetch_id bigint, html string", *rows, *rows[:1] * copies, (-1, "<p>")
    )
    bodies = frontier.load_page_bodies(fetches, spark.range(pages).toDF("fetch_id"))
    assert bodies.rdd.getNumPartitions() == tasks
    assert_rows(bodies, rows)
