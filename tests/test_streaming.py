"""Streams produce the same tables regardless of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from rosterloom.sources.inputs import SCHEMAS
from rosterloom.streaming import (
    column_types,
    duckdb_sql,
    health,
    ingest,
    live_tables,
    matching,
)
from rosterloom.streaming.runner import Streams, await_queries
from tests import brute_force
from tests.helpers import (
    add_input_file,
    assert_matches_sql,
    assert_rows,
    make_df,
    load,
    collect_rows,
    stop_before_commit,
    write_inputs,
)
from tests.made_up import (
    START_TIME,
    card,
    make_listing_html,
    make_listing_fetch,
    make_profile_fetch,
)

LOG_TABLES = ("listing_fetches", "profile_fetches", "block_archive")

# Each entry is (job, function that starts its stream, last table committed in a micro-batch).
STREAMS = [
    (live_tables.stream_roster, live_tables.start_roster, "live_roster"),
    (live_tables.stream_stats_upsert, live_tables.start_stats, "live_stats"),
    (health.stream_fetch_health, health.start_health, "fetch_health"),
    (health.stream_outages, health.start_outages, "failure_bursts"),
    (matching.stream_card_profile_join, matching.start_matching, "card_matches"),
    (
        column_types.stream_type_inference,
        column_types.start_column_types,
        "latest_containers",
    ),
]


@pytest.fixture(scope="module")
def scattered_dir(awkward_dir, tmp_path_factory):
    """Split edge-case rows across three files so duplicates and adjacent rows arrive separately."""
    input_dir = write_inputs(
        tmp_path_factory.mktemp("scattered"), slug_rules=load(awkward_dir, "slug_rules")
    )
    for table_name in LOG_TABLES:
        for file_index in range(3):
            add_input_file(
                input_dir, table_name, load(awkward_dir, table_name)[file_index::3]
            )
    return input_dir


@pytest.mark.parametrize(
    "job, start, table", STREAMS, ids=[table for *_, table in STREAMS]
)
def test_restart_after_second_batch_failure_does_not_lose_or_duplicate_rows(
    spark, store, scattered_dir, job, start, table
):
    runner = Streams(scattered_dir, store, files_per_batch=1)
    with stop_before_commit(table, skip=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        await_queries(start(runner))
    result_df = job(spark, scattered_dir, store.path)
    assert store.table(table).version() == 3
    if sql := getattr(duckdb_sql, job.__name__.upper(), None):
        assert_matches_sql(result_df, scattered_dir, sql)
    else:
        assert_rows(result_df, getattr(brute_force, job.__name__)(scattered_dir))


def test_ingest_deduplicates_across_restarts(spark, store, awkward_dir, tmp_path):
    fetches = load(awkward_dir, "profile_fetches")
    for batch in (fetches[:200], fetches[100:]):
        input_dir = write_inputs(tmp_path / "in", profile_fetches=batch)
        ingested_df = ingest.stream_fetch_ingest(spark, input_dir, store.path)
        assert_matches_sql(ingested_df, input_dir, duckdb_sql.STREAM_FETCH_INGEST)
    assert (tmp_path / "out/pages/run_date=2024-03-03").is_dir()


@pytest.mark.parametrize("max_lateness, requests", [(None, 4), ("1 hour", 3)])
def test_drops_late_rows_only_when_max_lateness_is_set(
    store, tmp_path, max_lateness, requests
):
    input_dir = write_inputs(tmp_path / "in", listing_fetches=[])
    # The second file contains a very late fetch, a slightly late fetch, and a duplicate.
    for minutes in ([0, 600], [1, 570, 600]):
        add_input_file(
            input_dir,
            "profile_fetches",
            [make_profile_fetch(minute, "a", "", minute) for minute in minutes],
        )
        await_queries(
            health.start_health(Streams(input_dir, store, max_lateness=max_lateness))
        )
    assert_rows(
        health.fetch_health(store).read().groupBy().sum("requests"), [(requests,)]
    )


def test_late_failure_merges_adjacent_bursts_and_leaves_others_unchanged(
    spark, store, tmp_path
):
    def process_failures(*minutes):
        failures = [
            make_profile_fetch(minute, "a", None, minute, status=None)
            for minute in minutes
        ]
        input_dir = write_inputs(tmp_path / "in", profile_fetches=failures)
        bursts_df = health.stream_outages(spark, input_dir, store.path)
        return bursts_df.selectExpr("minute(started_at)", "failures")

    assert_rows(
        process_failures(1, 2, 3, 4, 5, 15, 16, 17, 18, 19, 29, 30, 31, 32, 33),
        [(1, 5), (15, 5), (29, 5)],
    )
    assert_rows(process_failures(10, 3), [(1, 11), (29, 5)])


def test_late_profile_matches_earlier_card_and_preserves_existing_match(
    spark, store, tmp_path
):
    def process_fetches(card_minutes, profile_minutes):
        input_dir = write_inputs(
            tmp_path / "in",
            listing_fetches=[
                make_listing_fetch(
                    minute, 0, make_listing_html(None, card("A")), minute
                )
                for minute in card_minutes
            ],
            profile_fetches=[
                make_profile_fetch(minute, "a", "", minute)
                for minute in profile_minutes
            ],
            slug_rules=[],
        )
        matches_df = matching.stream_card_profile_join(spark, input_dir, store.path)
        return matches_df.select("listing_fetch_id", "profile_fetch_id")

    assert_rows(
        process_fetches(card_minutes=[0, 100], profile_minutes=[61, 150]),
        [(0, None), (100, 150)],
    )
    assert_rows(
        process_fetches(card_minutes=[], profile_minutes=[60]), [(0, 60), (100, 150)]
    )


def test_inferred_type_narrows_when_non_numeric_values_are_removed(
    spark, store, tmp_path
):
    def process_containers(*containers):
        columns = ("slug", "block_pos", "label_texts", "value_texts")
        blocks = [
            dict(zip(columns, values), seen_at=START_TIME, section_no=4)
            for values in containers
        ]
        input_dir = write_inputs(tmp_path / "in", block_archive=blocks)
        return column_types.stream_type_inference(spark, input_dir, store.path)

    assert_rows(
        process_containers(("a", 0, ["Age"], ["old"]), ("b", 0, ["Age"], ["3"])),
        [("Age", 2, 1, 1, "string")],
    )
    assert_rows(process_containers(("a", 1, [], [])), [("Age", 1, 1, 0, "bigint")])


@pytest.mark.parametrize("slugs, tasks", [(500, 10), (1000, 20)])
def test_latest_visits_partition_count_scales_with_batch_size(
    spark, monkeypatch, slugs, tasks
):
    monkeypatch.setattr(column_types, "CONTAINERS_PER_TASK", 100, raising=False)
    older_rows, newer_rows = (
        [
            (str(slug), START_TIME.replace(year=year), 4, 0, ["Age"], ["30"])
            for slug in range(slugs)
        ]
        for year in (2022, 2023)
    )
    latest_df = column_types.get_latest_visits(
        make_df(spark, SCHEMAS["block_archive"], *older_rows, *newer_rows)
    )
    assert len(set(collect_rows(latest_df.selectExpr("spark_partition_id()")))) == tasks
    assert_rows(latest_df, newer_rows)
