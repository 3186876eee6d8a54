"""Tests that each task sorts and parses a bounded number of latest pages for any fetch log size."""

import re
from datetime import datetime

import pytest

from rosterloom.functions import markup
from rosterloom.jobs import JOBS
from rosterloom.operators import frontier
from tests import brute_force
from tests.helpers import assert_rows, make_df, get_physical_plan, run_job, write_inputs
from tests.made_up import make_edge_case_tables

FETCH_LOG_SCHEMA = "url string, fetched_at timestamp_ntz, fetch_id bigint, html string"
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
READING_JOBS = [
    "stats_upsert",
    "roster_build",
    "opponent_rank",
    "crawl_gaps",
    "roster_upsert",
    "curated_republish",
    "full_refresh",
    "refresh_resume",
]


@pytest.fixture(autouse=True)
def ten_pages_per_task(monkeypatch):
    monkeypatch.setattr(frontier, "_BODIES_PER_TASK", 10)


def make_duplicate_fetches(num_urls):
    return [
        (str(url), fetched_at, 2 * url + i, html)
        for url in range(num_urls)
        for i, (fetched_at, html) in enumerate([(LATE, "new"), (EARLY, "old")])
    ]


def get_dedup_plan_operators(pages):
    return re.findall(r"Sort \[|Exchange hash|LeftSemi", get_physical_plan(pages))


@pytest.mark.parametrize("urls, tasks", [(100, 10), (200, 20)])
def test_shuffles_only_latest_pages_and_scales_partition_count(spark, urls, tasks):
    pages = frontier.latest_pages(
        make_df(spark, FETCH_LOG_SCHEMA, *make_duplicate_fetches(urls)), ["url"]
    )
    assert get_dedup_plan_operators(pages)[:3] == [
        "Sort [",
        "Exchange hash",
        "LeftSemi",
    ]
    assert pages.rdd.getNumPartitions() == tasks
    assert_rows(pages, [(str(url), "new") for url in range(urls)])


def test_skewed_duplicates_are_removed_before_shuffle(spark):
    rows = make_duplicate_fetches(100)
    pages = frontier.latest_pages(
        make_df(spark, FETCH_LOG_SCHEMA, *rows, *rows[:1] * 50), ["url"]
    )
    assert get_dedup_plan_operators(pages)[:4] == [
        "Sort [",
        "Exchange hash",
        "Sort [",
        "LeftSemi",
    ]
    assert_rows(pages, [(str(url), "new") for url in range(100)])


@pytest.mark.parametrize("urls, broadcast_ids", [(0, 1000), (100, 1000), (100, 1)])
def test_handles_nulls_ties_and_duplicate_ids_consistently_across_log_sizes(
    spark, monkeypatch, urls, broadcast_ids
):
    monkeypatch.setattr(frontier, "_MAX_BROADCAST_IDS", broadcast_ids)
    latest = [
        (None, LATE, -1, "no url"),
        ("no id", LATE, None, "kept"),
        ("no time", None, -2, "kept"),
        ("tie", LATE, -3, "greater id"),
        ("failed", EARLY, -3, "last body"),
    ]
    dropped = [
        ("tie", LATE, -4, "lesser id"),
        ("tie", EARLY, -1, "old"),
        ("failed", LATE, -5, None),
    ]
    rows = make_duplicate_fetches(urls)
    fetches = make_df(spark, FETCH_LOG_SCHEMA, *rows, *dropped, *latest, latest[0])
    assert_rows(
        frontier.latest_pages(fetches, ["url"], *frontier.FETCH_ORDER),
        rows[::2] + latest,
    )


@pytest.fixture(scope="module")
def uncrowded_dir(tmp_path_factory):
    """Directory of synthetic input tables with fetch logs deduplicated by fetch_id."""
    tables = make_edge_case_tables(seed=1)
    for name in ("listing_fetches", "profile_fetches"):
        tables[name] = list({row["fetch_id"]: row for row in tables[name]}.values())
    return write_inputs(tmp_path_factory.mktemp("uncrowded"), **tables)


@pytest.mark.parametrize("job", READING_JOBS)
def test_jobs_limit_pages_per_task(spark, uncrowded_dir, monkeypatch, job):
    def enforce_batch_limit(pages):
        if len(pages) > 12:
            raise MemoryError(f"a task with {len(pages)} pages")
        return [pages]

    monkeypatch.setattr(frontier, "_BODIES_PER_TASK", 3)
    monkeypatch.setattr(markup, "_portions", enforce_batch_limit)
    result = run_job(JOBS[job], spark, uncrowded_dir)
    assert_rows(result, getattr(brute_force, job)(uncrowded_dir))
