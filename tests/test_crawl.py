"""Tests for fetching and selector repair, using stub fetchers and local files instead of a server."""

import hashlib
import time
from dataclasses import replace
from datetime import date
from itertools import accumulate
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql.functions import map_values, substring_index

from rosterloom.crawl import links, live, page_store, publishing, selectors
from rosterloom.operators import fetch
from rosterloom.operators.attributes import with_cells
from rosterloom.operators.fetch import RetryPolicy, fetch_pages, iter_pending_batches
from rosterloom.plans.cards import extract_cards
from rosterloom.sites import RINGSIDE
from tests.helpers import (
    Stopped,
    assert_rows,
    make_df,
    load,
    collect_rows,
    stop_before_commit,
    write_inputs,
)
from tests.made_up import (
    PROFILE_BASE_URL,
    card,
    make_listing_html,
    make_listing_fetch,
    make_profile_html,
    make_profile_fetch,
)

MINUTES_PER_DAY = 1440
NO_BACKOFF = RetryPolicy(backoff_seconds=0)


def test_retries_only_transient_failures(spark):
    def fetcher(url, attempt):
        if url == "dead" or (url == "slow" and attempt < 3):
            raise TimeoutError
        return {"gone": 404, "busy": 503}.get(url, 200), url

    urls_df = make_df(spark, "url string", "ok", "slow", "dead", "gone", "busy")
    attempts_df = fetch_pages(
        urls_df, fetcher, retries=RetryPolicy(backoff_seconds=0.05)
    ).checkpoint()
    fetch_times = sorted(
        fetched_at
        for (fetched_at,) in collect_rows(
            attempts_df.filter("url = 'busy'").select("fetched_at")
        )
    )
    assert (fetch_times[-1] - fetch_times[0]).total_seconds() >= 0.05 + 0.1 + 0.2
    assert attempts_df.count() == 13
    assert_rows(
        attempts_df.filter("is_last").select(
            "url", "attempt", "status", "html", "error"
        ),
        [
            ("ok", 1, 200, "ok", None),
            ("slow", 3, 200, "slow", None),
            ("dead", 4, None, None, "TimeoutError"),
            ("gone", 1, 404, "gone", None),
            ("busy", 4, 503, "busy", None),
        ],
    )


@pytest.mark.parametrize("cap", [2, 10])
def test_concurrency_limit_applies_across_tasks(spark, cap):
    def fetcher(url, attempt):
        start_ns = time.time_ns()
        time.sleep(0.05)
        return 200, f"{start_ns} {time.time_ns()}"

    pages_df = fetch_pages(
        make_df(spark, "url string", *map(str, range(12 * cap))), fetcher, cap
    )
    intervals = [
        map(int, html.split()) for (html,) in collect_rows(pages_df.select("html"))
    ]
    events = sorted(event for interval in intervals for event in zip(interval, (1, -1)))
    assert cap // 4 < max(accumulate(delta for _, delta in events)) <= cap


def test_threaded_flat_map_batches_rows_without_blocking_on_slow_row():
    last_row_done = Event()
    executor_cls = fetch.ThreadPoolExecutor

    def process_row(row):
        if row["at"] == 999:
            last_row_done.set()
        assert row["at"] or last_row_done.wait(30)
        return [row, row]

    with patch.object(
        executor_cls, "submit", autospec=True, side_effect=executor_cls.submit
    ) as submit:
        results = fetch._flat_map_threaded(
            process_row, ({"at": i} for i in range(1000)), 4
        )
        assert sorted(row["at"] for row in results) == sorted([*range(1000)] * 2)
    assert submit.call_count < 100


def test_threaded_flat_map_applies_backpressure():
    rows = iter([{"at": i} for i in range(1000)])
    results = fetch._flat_map_threaded(lambda row: [row], rows, 4)
    next(results)
    results.close()
    assert len(list(rows)) >= 900


def test_restart_fetches_only_missing_pages(spark, store):
    table = store.table("pages")
    urls_df = make_df(spark, "url string", "0", *map(str, range(20)))
    with stop_before_commit("pages", skip=1), pytest.raises(Stopped):
        live.fetch_missing_pages(
            urls_df, table, lambda url, attempt: (200, "first"), wave_size=10
        )
    committed_urls = {url for (url,) in collect_rows(table.read().select("url"))}
    pages_df = live.fetch_missing_pages(
        urls_df, table, lambda url, attempt: (200, "second")
    )
    assert 0 < len(committed_urls) < 20
    expected = [
        (url, "first" if url in committed_urls else "second")
        for url in map(str, range(20))
    ]
    assert_rows(pages_df.select("url", "html"), expected)


def test_crawl_logs_every_request_and_retries_failures_on_rerun(spark, tmp_path):
    pages = {
        "7-0": make_listing_html("11 Athletes", card("José Lima")),
        "7-1": make_listing_html(None, card("Kit")),
        "josé-lima": "é",
    }
    for name, html in pages.items():
        (tmp_path / name).write_text(html, encoding="utf-8")
    base_url = tmp_path.as_uri()
    site = replace(
        RINGSIDE,
        listing_url=base_url + "/{listing_id}-{page_no}",
        profile_base=base_url + "/",
    )
    crawl = live.Crawl(
        spark, f"{tmp_path}/logs", date(2024, 3, 3), site=site, retries=NO_BACKOFF
    )

    def run_crawl():
        requests_df = crawl.run(
            make_df(spark, "listing_id bigint", 7),
            make_df(spark, "slug string, nick_name string"),
        )
        return requests_df.select(
            "kind", substring_index("url", "/", -1), "attempt", "status"
        )

    expected_requests = [
        ("listing", "7-0", 1, 200),
        ("listing", "7-1", 1, 200),
        ("profile", "josé-lima", 1, 200),
    ]
    expected_requests += [("profile", "kit", attempt, None) for attempt in (1, 2, 3, 4)]
    assert_rows(run_crawl(), expected_requests)
    (tmp_path / "kit").write_text("back")
    assert_rows(run_crawl(), [*expected_requests, ("profile", "kit", 1, 200)])
    profiles = load(crawl.data_dir, "profile_fetches")
    assert len({row["fetch_id"] for row in profiles}) == 6
    assert {row["html"] for row in profiles} == {"é", "back", None}


def test_pending_batches_read_disjoint_files(spark):
    urls_df = make_df(spark, "url string", *map(str, range(30)))
    files = [
        set(batch_df.inputFiles())
        for batch_df in iter_pending_batches(urls_df, urls_df.limit(0), wave_size=10)
    ]
    assert len(files) == 3 and sum(map(len, files)) == len(set.union(*files))


def test_crawl_publishes_curated_stats_end_to_end(spark, store, tmp_path):
    # Fake site with listing and profile redirects, a redirect loop and an unreachable profile.
    responses = {
        "list/0": (301, card("Decoy"), "new/0"),
        "new/0": (
            200,
            make_listing_html("11 Athletes", card("Ana"), card("Loop")),
            None,
        ),
        "list/1": (500, make_listing_html(None, card("Kit"), card("Dead")), None),
        PROFILE_BASE_URL + "ana": (302, "", PROFILE_BASE_URL + "ana-b"),
        PROFILE_BASE_URL + "ana-b": (200, make_profile_html((4, "Age", "30")), None),
        PROFILE_BASE_URL
        + "loop": (301, make_profile_html((4, "Age", "99")), PROFILE_BASE_URL + "loop"),
    }
    data_dir = write_inputs(
        tmp_path, site_listings=[{"listing_id": 1, "page_url": "list/"}]
    )
    crawl_options = {
        "retries": RetryPolicy(1, 0, when_busy=False),
        "run_date": date(2024, 3, 17),
    }

    def crawl_ages(responses):
        cells_df = publishing.crawl_to_publish(
            spark,
            data_dir,
            store.path,
            fetcher=lambda url, _: responses[url],
            **crawl_options,
        )
        return dict(
            collect_rows(
                cells_df.filter("column_name = 'age'").select("slug", "number_value")
            )
        )

    assert crawl_ages(responses) == {"ana": 30, "loop": -1, "kit": -1, "dead": -1}
    # The other pages are now unreachable, but a same-day rerun only requests URLs that got no response.
    assert (
        crawl_ages(
            {PROFILE_BASE_URL + "kit": (200, make_profile_html((4, "Age", "25")))}
        )["kit"]
        == 25
    )
    assert_rows(
        store.table("profile_gaps").read().select("slug"), [("loop",), ("dead",)]
    )
    redirects_df = links.redirect_resolve(spark, f"{store.path}/fetch_logs").filter(
        "hops > 0"
    )
    expected = [
        (PROFILE_BASE_URL + "ana", "resolved", PROFILE_BASE_URL + "ana-b"),
        (PROFILE_BASE_URL + "loop", "too_many", None),
    ]
    assert_rows(redirects_df.select("url", "outcome", "final_url"), expected)


def test_page_store_preserves_html_of_each_version(spark, store, awkward_dir):
    page_store.page_store_compact(spark, awkward_dir, store.path)
    versions = collect_rows(
        store.table("page_versions").read().select("html", "html_sha256")
    )
    assert versions and all(
        hashlib.sha256(html.encode()).hexdigest() == digest for html, digest in versions
    )


def test_repaired_selectors_generalize_to_unseen_pages(spark, tmp_path):
    def rename_css_classes(html):
        return html.replace("c-bio__text", "bio-value wide").replace(
            "image-style-teaser", "portrait"
        )

    def make_bio_html(index):
        return f'<h1 class="town">Town {index}</h1>' + make_profile_html(
            (4, "Age", index), (4, "Hometown", f"Town {index}")
        )

    listing_html = make_listing_html(
        "6", *(card(f"Name {i}", img=f"/{i}.png") for i in range(6))
    )
    data_dir = write_inputs(
        tmp_path,
        listing_fetches=[
            make_listing_fetch(1, 0, listing_html),
            make_listing_fetch(2, 0, rename_css_classes(listing_html), MINUTES_PER_DAY),
        ],
        profile_fetches=[
            make_profile_fetch(i, f"a{i}", make_bio_html(i)) for i in range(9)
        ]
        + [
            make_profile_fetch(
                10 + i, f"a{i}", rename_css_classes(make_bio_html(i)), MINUTES_PER_DAY
            )
            for i in range(8)
        ]
        + [make_profile_fetch(20, "a8", "<p>cut off", MINUTES_PER_DAY)],
    )
    proposals_df = selectors.selector_repair(spark, data_dir).checkpoint()
    assert_rows(
        proposals_df.select("selector", "tag", "classes", "score", "accepted"),
        [
            ("img", "img", "portrait", 1.0, True),
            ("meta_value", "div", "bio-value wide", 1.0, True),
        ],
    )

    recovered_df = selectors.stats_recovered(spark, data_dir).filter("label = 'Age'")
    assert_rows(recovered_df.select("number_value"), [(float(i),) for i in range(8)])

    site = selectors.apply_selector_proposals(proposals_df)
    unseen_html = make_bio_html(50) + card("New", img="/new.png")
    pages_df = make_df(
        spark, "html string", unseen_html, rename_css_classes(unseen_html)
    )
    assert_rows(
        with_cells(pages_df, site.sections).select(map_values("cells")),
        [(["50", "Town 50"],)] * 2,
    )
    assert_rows(extract_cards(pages_df, site).select("img"), [("/new.png",)] * 2)
