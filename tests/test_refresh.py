"""Tests for the three refresh stages on a handwritten crawl: output, retry, resume, validation."""

import shutil
from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from rosterloom import cli
from rosterloom.plans import refresh, roster
from rosterloom.plans.refresh import Refresh
from rosterloom.sites import RINGSIDE
from rosterloom.sources.formats import INDEXED_CSV
from rosterloom.sources.tables import Store
from tests import brute_force
from tests.helpers import (
    Stopped,
    assert_rows,
    make_df,
    load,
    stop_before_commit,
    write_inputs,
)
from tests.made_up import (
    PROFILE_BASE_URL,
    card,
    container,
    make_listing_html,
    make_listing_fetch,
    make_profile_html,
    make_profile_fetch,
    stats,
)

OUTPUT_TABLES = ("roster", "stats", "curated", "curated_csv")

# The athletes and their stats are synthetic.
FIRST_PAGE = make_listing_html(
    "12 Athletes",
    card("Ana Reyes", '"The Storm"', "Flyweight", "10-2-0 (W-L-D)", "/i/a0.png"),
    card("Bo Vance", '"Anvil"', "Flyweight", "7-1-2 (W-L-D)", "/i/b.png"),
    card("Bo Vance", '"Plated"', "Middleweight", "9-4-0 (W-L-D)", "/i/c.png"),
)
SECOND_PAGE = make_listing_html(
    None,
    card("Kit O'Dell", record="0-0"),
    card("Ana Reyes", '"The Storm"', "Bantamweight", "11-2-0 (W-L-D)", "/i/a1.png"),
)
PROFILES = {
    "bo-vance": make_profile_html(
        (2, "Sig. Str. Landed", "3.50"), (2, "Sig. Str. Defense", "57%")
    )
    + make_profile_html(
        (3, "KO/TKO", "4 (57%)"), (4, "Age", "32"), (4, "Hometown", "Northport")
    ),
    "bo-vance-plated": make_profile_html(
        (2, "Sig. Str. Landed", "4.25"), (2, "Sig. Str. Defense", "100%")
    )
    + make_profile_html((1, "Takedowns Landed", "6"), (4, "Age", "33.00")),
    "ana-reyes": make_profile_html(
        (2, "Sig. Str. Defense", "5%"), (3, "KO/TKO", "3 (27%)")
    )
    + container(3, [], [])
    + make_profile_html((4, "Age", "28"), (4, "Age", "29")),
}
EXPECTED_CURATED = {
    ("age", "bigint"): [32, 33, -1, 29],
    ("draws", "bigint"): [2, 0, -1, 0],
    ("hometown", "string"): ["Northport", "-", "-", "-"],
    ("img", "string"): ["/i/b.png", "/i/c.png", "-", "/i/a1.png"],
    ("ko-tko", "bigint"): [4, -1, -1, -1],
    ("losses", "bigint"): [1, 4, -1, 2],
    ("name", "string"): ["Bo Vance", "Bo Vance", "Kit ODell", "Ana Reyes"],
    ("nick-name", "string"): ["Anvil", "Plated", "-", "The Storm"],
    ("sig-str-defense", "double"): [0.57, 1.0, -1.0, 0.05],
    ("sig-str-landed-pm", "double"): [3.5, 4.25, -1.0, -1.0],
    ("slug", "string"): ["bo-vance", "bo-vance-plated", "kit-odell", "ana-reyes"],
    ("takedowns-landed", "bigint"): [-1, 6, -1, -1],
    ("weight-class", "string"): ["Flyweight", "Middleweight", "-", "Bantamweight"],
    ("wins", "bigint"): [7, 9, -1, 11],
}


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("crawl"),
        listing_fetches=[
            make_listing_fetch(1, 0, FIRST_PAGE),
            make_listing_fetch(2, 1, SECOND_PAGE),
        ],
        profile_fetches=[
            make_profile_fetch(i, *page) for i, page in enumerate(PROFILES.items())
        ],
        slug_rules=[{"slug": "bo-vance", "nick_name": "Plated"}],
    )


@pytest.fixture(scope="module")
def first_run(spark, crawl, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("first_run"))
    cli.main(["refresh", "--data", crawl, "--out", output_dir])
    return output_dir


@pytest.fixture
def published(spark, first_run, tmp_path):
    """Per-test copy of the store after one completed refresh."""
    return Store(spark, shutil.copytree(first_run, tmp_path / "published"))


def versions(store):
    return [store.table(name).version() for name in OUTPUT_TABLES]


def get_stage_outcomes(journal):
    entries = map(journal.read, range(len(journal)))
    return [
        (entry["stage"], entry["outcome"])
        for entry in entries
        if entry["outcome"] != "started"
    ]


def assert_published(store):
    curated = store.table("curated").read()
    rows = list(zip(*EXPECTED_CURATED.values()))
    assert curated.dtypes == list(EXPECTED_CURATED)
    assert_rows(curated, rows)
    assert_rows(pq.read_table(f"{store.path}/curated"), rows)
    assert_rows(
        store.table("curated_csv", INDEXED_CSV).read(),
        [(i, *row) for i, row in enumerate(rows)],
    )


def test_refresh_publishes_curated_table_and_reports(published):
    assert_published(published)
    assert_rows(published.table("listing_gaps").read(), [])
    assert_rows(
        published.table("profile_gaps").read(),
        [("kit-odell", PROFILE_BASE_URL + "kit-odell")],
    )
    assert_rows(published.table("unreadable_records").read(), [(2, "kit-odell", "0-0")])


def test_run_resumed_twice_matches_uninterrupted_run(spark, crawl, store):
    pipeline = Refresh(crawl, store)
    with stop_before_commit("stats", error=SystemExit), pytest.raises(SystemExit):
        pipeline.run()
    assert versions(store) == [1, 0, 0, 0] and store.table("stats").unused_folders()
    with stop_before_commit("curated_csv", error=SystemExit), pytest.raises(SystemExit):
        pipeline.run(resume=True)
    assert versions(store) == [1, 1, 1, 0]

    assert_rows(
        refresh.refresh_resume(spark, crawl, store.path),
        brute_force.refresh_resume(crawl),
    )
    assert_published(store)
    pipeline.run(resume=True)
    assert versions(store) == [1, 1, 2, 1]


def test_roster_and_stats_retry_three_times_and_curate_does_not_retry(store):
    pipeline = Refresh("unused", store)
    with (
        patch.object(Refresh, "roster", side_effect=[Stopped] * 3 + [None, None]),
        patch.object(Refresh, "stats", side_effect=[Stopped] * 4 + [None]),
        patch.object(Refresh, "curate", side_effect=Stopped),
    ):
        for _ in range(2):
            with pytest.raises(Stopped):
                pipeline.run()
    failures = [("roster", "failed")] * 3, [("stats", "failed")] * 4
    assert get_stage_outcomes(pipeline.journal(0)) == [
        *failures[0],
        ("roster", "finished"),
        *failures[1],
    ]
    assert get_stage_outcomes(pipeline.journal(1)) == [
        ("roster", "finished"),
        ("stats", "finished"),
        ("curate", "failed"),
    ]
    assert pipeline.journal(0).read(1).keys() == {
        "stage",
        "attempt",
        "outcome",
        "seconds",
        "error",
    }


def test_empty_roster_skips_overwrite_and_reports_listing_gaps(
    spark, published, tmp_path
):
    fetches = [
        make_listing_fetch(
            1, 0, make_listing_html("1,200 Athletes", card("Ana Reyes"))
        ),
        make_listing_fetch(2, 3, None, listing_id=2),
        make_listing_fetch(3, 0, make_listing_html("11 Athletes"), listing_id=3),
    ]
    invalid_dir = write_inputs(
        tmp_path / "broken", listing_fetches=fetches, slug_rules=[]
    )
    assert_rows(refresh.full_refresh(spark, invalid_dir, published.path), [])
    assert roster.roster_build(spark, invalid_dir, published.path).count() == 4
    assert versions(published) == [1, 1, 1, 1]
    expected = [("unreadable_counter", 1, 0, 0), ("unreadable_counter", 2, 0, 0)]
    expected.append(("missing_listing_pages", 3, 1, 1))
    assert_rows(published.table("listing_gaps").read(), expected)


def test_large_listing_total_reports_missing_pages_as_ranges(spark, store, tmp_path):
    pages = {
        0: make_listing_html("999999999 Athletes", card("A")),
        4: card("B"),
        5: "",
        2**40: card("C"),
    }
    fetches = [
        make_listing_fetch(page_no, page_no, html) for page_no, html in pages.items()
    ]
    roster_df = roster.roster_build(
        spark, write_inputs(tmp_path, listing_fetches=fetches), store.path
    )
    assert_rows(roster_df.select("slug", "row_no"), [("a", 0), ("b", 1)])
    gaps = store.table("listing_gaps").read().select("first_page", "last_page")
    assert_rows(gaps, [(1, 3), (6, 90_909_090)])


def test_resume_reuses_original_options_and_rejects_mismatches(spark, crawl, store):
    with stop_before_commit("stats", error=SystemExit), pytest.raises(SystemExit):
        Refresh(crawl, store, replace(RINGSIDE, page_size=13), compat=True).run()
    with pytest.raises(refresh.OptionMismatchError, match="strict"):
        Refresh(crawl, store, strict=True).run(resume=True)
    refresh.refresh_resume(spark, crawl, store.path)
    defenses = store.table("curated").read().select("sig-str-defense")
    assert_rows(defenses, [(0.57,), (0.1,), (-1.0,)])


def test_strict_mode_requires_complete_crawl(spark, crawl, published, tmp_path):
    with pytest.raises(refresh.IncompleteCrawlError, match="profile_gaps"):
        refresh.full_refresh(spark, crawl, published.path, strict=True)
    with pytest.raises(refresh.IncompleteCrawlError):
        refresh.refresh_resume(spark, crawl, published.path)
    assert versions(published) == [1, 1, 1, 1]

    complete_dir = shutil.copytree(crawl, tmp_path / "mended")
    write_inputs(complete_dir, profile_fetches=[make_profile_fetch(9, "kit-odell", "")])
    cli.main(
        [
            "refresh",
            "--only",
            "roster",
            "--strict",
            "--data",
            str(complete_dir),
            "--out",
            published.path,
        ]
    )
    assert versions(published) == [2, 1, 1, 1]


@pytest.mark.parametrize("slugs", [["a"], ["a", "b", "c"], ["a", "b", "b"]])
def test_slug_mismatch_between_stages_raises(spark, slugs):
    with pytest.raises(refresh.StageMismatchError):
        refresh.check_same_slugs(
            make_df(spark, "slug string", "a", "b"),
            make_df(spark, "slug string", *slugs),
        )


def test_cli_exports_refresh_output_and_runs_downstream_jobs(
    published, tmp_path, capsys
):
    export_dir = str(tmp_path / "exported")
    cli.main(["export", "--out", published.path, "--to", export_dir])
    assert {"slug": "kit-odell", "label": None, "val": None} in load(
        export_dir, "stored_stats"
    )
    cli.main(
        [
            "run",
            "division_leaderboard",
            "--save",
            "--data",
            export_dir,
            "--out",
            published.path,
        ]
    )
    assert "bo-vance-plated" in capsys.readouterr().out
    cli.main(["locate", "results/division_leaderboard", "--out", published.path])
    assert published.spark.read.parquet(capsys.readouterr().out.strip()).count() == 3
    cli.main(["jobs"])
    assert "The ten best records" in capsys.readouterr().out
