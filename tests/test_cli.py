"""Tests for CLI commands not already covered by the refresh tests."""

import pyarrow.parquet as pq

from rosterloom import cli
from rosterloom.streaming.health import fetch_health
from rosterloom.streaming.live_tables import live_roster
from tests.helpers import assert_rows, write_inputs
from tests.made_up import card, make_listing_html, make_profile_html


def test_streams_consume_crawl_logs(store, tmp_path):
    (tmp_path / "0").write_text(make_listing_html("1 Athletes", card("Kit")))
    (tmp_path / "kit").write_text("<h1>Kit</h1>")
    data_dir = str(tmp_path / "in")
    base_url = tmp_path.as_uri() + "/"
    site_args = ["--listing-url", base_url + "{page_no}", "--profile-base", base_url]
    cli.main(["crawl", "1", "--data", data_dir, *site_args])
    cli.main(
        [
            "follow",
            "live_roster",
            "fetch_health",
            "--data",
            data_dir,
            "--out",
            store.path,
        ]
    )
    assert_rows(live_roster(store).read().select("slug", "sightings"), [("kit", 1)])
    requests_df = fetch_health(store).read().select("kind", "requests")
    assert_rows(requests_df, [("listing", 1), ("profile", 1)])


def test_backfill_reprocesses_run_only_with_redo(store, awkward_dir):
    command = ["backfill", "--data", awkward_dir, "--out", store.path]
    for options, expected_version in ([], 1), ([], 1), (["--redo", "2023-04-09"], 2):
        cli.main(command + options)
        assert store.table("roster_snapshots").version() == expected_version


def test_publish_crawls_site_and_writes_to_given_path(store, tmp_path):
    (tmp_path / "0").write_text(make_listing_html("1 Athletes", card("Kit")))
    (tmp_path / "kit").write_text(make_profile_html((4, "Age", "25")))
    base_url = tmp_path.as_uri() + "/"
    output_path = str(tmp_path / "www" / "athletes")
    data_dir = write_inputs(
        tmp_path / "in", site_listings=[{"listing_id": 1, "page_url": base_url}]
    )
    path_args = [
        "--data",
        data_dir,
        "--out",
        store.path,
        "--at",
        "curated",
        output_path,
    ]
    cli.main(["publish", *path_args, "--profile-base", base_url])
    assert_rows(pq.read_table(output_path, columns=["slug", "age"]), [("kit", 25)])
