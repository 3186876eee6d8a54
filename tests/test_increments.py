"""Check that incremental jobs are idempotent and resume after interruption without data loss."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import create_map, explode, lit, map_values, sha2

from rosterloom.history import duckdb_sql, snapshots
from rosterloom.operators.calendar import split_runs
from rosterloom.plans import incremental, merge
from rosterloom.quality import validation
from tests import brute_force
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    make_df,
    load,
    collect_rows,
    stop_before_commit,
    write_inputs,
)
from tests.made_up import (
    PROFILE_BASE_URL,
    make_athlete,
    card,
    make_listing_html,
    make_listing_fetch,
    make_profile_html,
    make_profile_fetch,
    stats,
)

MINUTES_PER_DAY = 1440


def test_roster_upsert_is_idempotent(spark, store, tmp_path):
    listing_html = make_listing_html(
        "3", card("A", record="1-0-0"), card("B", record="2-0-0"), card("D")
    )
    data_dir = write_inputs(
        tmp_path,
        stored_roster=[
            make_athlete(name.lower(), 0, name=name, record="1-0-0") for name in "ABC"
        ],
        listing_fetches=[make_listing_fetch(1, 0, listing_html)],
        slug_rules=[],
    )
    first_run_df = merge.roster_upsert(spark, data_dir, store.path)
    expected_actions = [
        ("a", "unchanged"),
        ("b", "updated"),
        ("c", "kept"),
        ("d", "inserted"),
    ]
    assert_rows(first_run_df.select("slug", "action"), expected_actions)
    assert_rows(
        merge.roster_upsert(spark, data_dir, store.path).drop("action"),
        collect_rows(first_run_df.drop("action")),
    )
    assert store.table("merged_roster").marks() == {
        "actions": {"unchanged": 3, "kept": 1}
    }


def test_upsert_preserves_stats_for_failed_and_empty_pages(spark, store, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stored_stats=[cell for slug in "abc" for cell in stats(slug, {"Age": 30})],
        profile_fetches=[
            make_profile_fetch(1, "a", make_profile_html((4, "Never seen", "1"))),
            make_profile_fetch(2, "b", make_profile_html((4, "Age", "0")), status=500),
            make_profile_fetch(3, "c", ""),
        ],
    )
    expected = [
        ("a", "Never seen", "replaced", 1.0, None),
        *((slug, "Age", "kept", 30.0, None) for slug in "bc"),
    ]
    for _ in range(2):
        assert_rows(merge.stats_upsert(spark, data_dir, store.path), expected)


def test_incremental_stats_handle_restarts_and_late_data(spark, store, tmp_path):
    old_html = make_profile_html((4, "Age", "30"), (4, "Gone", "x"))
    new_html = make_profile_html((4, "Age", "31"))
    fetches = [
        make_profile_fetch(1, "a", old_html, MINUTES_PER_DAY),
        make_profile_fetch(2, "b", old_html, MINUTES_PER_DAY),
    ]
    fetches += [
        make_profile_fetch(fetch_id, slug, new_html, 2 * MINUTES_PER_DAY)
        for fetch_id, slug in enumerate("ac", 3)
    ]
    data_dir = write_inputs(tmp_path, profile_fetches=fetches)

    def run_and_assert_cells(**expected_cells):
        changes_df = incremental.stats_incremental(spark, data_dir, store.path)
        assert_rows(changes_df, brute_force.stats_incremental(data_dir))
        stored_df = (
            incremental.get_current_cells_table(store)
            .read()
            .select("url", map_values("cells"))
        )
        assert_rows(
            stored_df,
            [
                (PROFILE_BASE_URL + slug, values)
                for slug, values in expected_cells.items()
            ],
        )
        return (
            store.table("profile_cells").version(),
            store.table("profile_changes").version(),
        )

    with stop_before_commit("profile_cells", skip=1), pytest.raises(Stopped):
        incremental.stats_incremental(spark, data_dir, store.path)
    restart_versions, rerun_versions = (
        run_and_assert_cells(a=["31"], b=["30", "x"], c=["31"]) for _ in range(2)
    )
    assert restart_versions == rerun_versions and restart_versions[0] == 2

    write_inputs(data_dir, profile_fetches=fetches[:1])
    assert run_and_assert_cells(a=["31"], b=["30", "x"], c=["31"]) == rerun_versions

    write_inputs(
        data_dir,
        profile_fetches=[make_profile_fetch(5, "b", new_html, 2 * MINUTES_PER_DAY)],
    )
    with patch.object(
        incremental, "compare_pages", wraps=incremental.compare_pages
    ) as compare_spy:
        run_and_assert_cells(a=["31"], b=["31"], c=["31"])
    reprocessed_urls = {
        row.url for call in compare_spy.mock_calls for row in call.args[0].collect()
    }
    assert reprocessed_urls == {PROFILE_BASE_URL + "b"}

    late_fetches = [
        make_profile_fetch(6, "c", old_html, MINUTES_PER_DAY),
        make_profile_fetch(7, "d", new_html),
    ]
    write_inputs(data_dir, profile_fetches=late_fetches)
    with stop_before_commit("profile_changes"), pytest.raises(Stopped):
        incremental.stats_incremental(spark, data_dir, store.path)
    run_and_assert_cells(a=["31"], b=["31"], c=["31"], d=["31"])


def test_corrected_run_with_same_row_count_is_reprocessed(spark, store, tmp_path):
    key_columns = {
        "listing_id": 1,
        "run_date": date(2024, 3, 3),
        "page_no": 0,
        "card_pos": 0,
    }
    for name in ("Old", "New"):
        data_dir = write_inputs(
            tmp_path / name,
            card_archive=[key_columns | {"name": name}],
            profile_fetches=[
                make_profile_fetch(1, "a", make_profile_html((4, "Status", name)))
            ],
        )
        for job in (snapshots.roster_history, snapshots.roster_backfill):
            assert_rows(job(spark, data_dir, store.path).select("name"), [(name,)])
        incremental.stats_incremental(spark, data_dir, store.path)
        assert_rows(
            incremental.get_current_cells_table(store).read().select("cells.Status"),
            [(name,)],
        )


def test_late_data_is_rejected_when_later_runs_are_missing():
    first_run = date(2024, 3, 3)
    second_run = date(2024, 3, 7)
    assert split_runs({first_run: 5, second_run: 5}, {second_run: 6}) == (
        {first_run: 5},
        {second_run: 6},
    )
    with pytest.raises(ValueError, match="gone"):
        split_runs({first_run: 5, second_run: 5}, {first_run: 6})


def test_unchanged_page_is_not_reparsed(spark):
    pages_df = make_df(
        spark, "url string, html string", ("a", make_profile_html((4, "Age", "30")))
    )
    stored_df = pages_df.select(
        "url", sha2("html", 256), create_map(lit("Stored"), lit("1"))
    )
    compared_df = incremental.compare_pages(pages_df, stored_df)
    assert_rows(
        compared_df.select("action", explode("cells")), [("skipped", "Stored", "1")]
    )


def test_backfill_resumes_and_reprocesses_only_requested_runs(
    spark, store, awkward_dir
):
    table = store.table("roster_snapshots")
    archive = snapshots.read_archive(spark, awkward_dir)
    with stop_before_commit("roster_snapshots", skip=1), pytest.raises(Stopped):
        snapshots.backfill(*archive, table, runs_per_commit=4)
    initial_partitions = set(table.folders())
    snapshots.roster_backfill(spark, awkward_dir, store.path)
    all_partitions = set(table.folders())
    assert (
        len(initial_partitions) == 4
        and len(all_partitions) == 7
        and initial_partitions < all_partitions
    )

    run_date = load(awkward_dir, "card_archive")[0]["run_date"]
    snapshots.backfill(*archive, table, redo=[run_date])
    assert [Path(folder).name for folder in all_partitions - set(table.folders())] == [
        f"run_date={run_date}"
    ]
    assert_matches_sql(table.read(), awkward_dir, duckdb_sql.ROSTER_BACKFILL)


def test_history_and_backfill_handle_out_of_order_runs_and_cards(
    spark, store, awkward_dir, tmp_path
):
    cards = load(awkward_dir, "card_archive")
    run_dates = sorted({row["run_date"] for row in cards})
    data_dir = write_inputs(tmp_path, slug_rules=load(awkward_dir, "slug_rules"))
    on_time_cards = cards[:-40]
    late_cards = cards[-40:]
    run_groups = (run_dates[:1], run_dates[2:4], run_dates[4:], run_dates[1:2])
    batches = [
        [row for row in on_time_cards if row["run_date"] in group]
        for group in run_groups
    ]
    for batch in [
        *batches,
        [row for row in late_cards if row["run_date"] >= run_dates[3]],
        [],
    ]:
        write_inputs(data_dir, card_archive=batch)
        history_df = snapshots.roster_history(spark, data_dir, store.path)
        assert_matches_sql(history_df, data_dir, duckdb_sql.ROSTER_HISTORY)
        backfilled_df = snapshots.roster_backfill(spark, data_dir, store.path)
        assert_matches_sql(backfilled_df, data_dir, duckdb_sql.ROSTER_BACKFILL)
    assert (
        store.table("roster_history").version()
        == store.table("roster_snapshots").version()
        == 5
    )


def test_validation_counts_include_rules_with_no_violations(spark, store, tmp_path):
    data_dir = write_inputs(
        tmp_path, stored_roster=[make_athlete("a", 0, record="1-0-0")], stored_stats=[]
    )
    validation.stage_validation(spark, data_dir, store.path)
    counts = store.table("stage_quarantine").marks()["violations"]
    assert counts == dict.fromkeys(validation.RULES, 0) | {"no_stats_row": 1}
