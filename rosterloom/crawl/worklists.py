"""Crawler worklists: listing pages, profiles and persistently failing requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from rosterloom.operators.extract import extract_total
from rosterloom.operators.frontier import (
    FETCH_ORDER,
    is_failure,
    build_key_frontier,
    latest_pages,
    build_page_frontier,
)
from rosterloom.operators.skew import salted_join
from rosterloom.plans.roster import find_unreadable_counters
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input, read_inputs
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store

_LAST_ATTEMPT = 4


def union_fetch_logs(
    listing_fetches: DataFrame, profile_fetches: DataFrame
) -> DataFrame:
    """Union the two fetch logs, tagged by ``kind``. Fetch IDs are scoped to each log."""
    listings = listing_fetches.withColumn("kind", lit("listing"))
    profiles = profile_fetches.withColumn("kind", lit("profile"))
    return listings.unionByName(profiles, allowMissingColumns=True)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both fetch logs from a data directory."""
    return union_fetch_logs(
        *read_inputs(spark, data_dir, "listing_fetches", "profile_fetches")
    )


def get_listing_totals(fetches: DataFrame, site: Site = RINGSIDE) -> DataFrame:
    """Extract the ``total`` from each listing's latest first page, or null if it cannot be parsed."""
    return extract_total(
        latest_pages(fetches.filter("page_no = 0"), ["listing_id"]), site.counter
    )


def look_up_profiles(
    roster: DataFrame, fetches: DataFrame, site: Site = RINGSIDE
) -> DataFrame:
    """Return each athlete's profile URL, fetch count and latest fetch with a response body."""
    digest = sha2("html", 256).alias("html_sha256")
    page_metadata = struct("fetch_id", "status", "fetched_at", "html_sha256")
    sort_key = when(col("html_sha256").isNotNull(), struct(*FETCH_ORDER))
    fetch_summary = (
        fetches.select("url", "fetch_id", "status", "fetched_at", digest)
        .distinct()
        .groupBy("url")
        .agg(count("*").alias("fetches"), max_by(page_metadata, sort_key).alias("page"))
    )
    outcome = (
        when(col("fetches").isNull(), "unfetched")
        .when(col("page").isNull(), "failed")
        .otherwise("found")
    )
    return (
        build_key_frontier(roster.select("slug"), "slug", site.profile_base)
        .join(fetch_summary, "url", "left")
        .select("slug", "url", outcome.alias("outcome"), "fetches", "page.*")
        .fillna({"fetches": 0})
    )


def find_failing_urls(requests: DataFrame) -> DataFrame:
    """Find URLs whose latest request failed and summarize their current consecutive failures."""
    url_keys = ["kind", "url"]
    requests = requests.withColumns(
        {"order": struct(*FETCH_ORDER), "failed": is_failure()}
    )
    failing_urls = materialize(
        requests.groupBy(*url_keys)
        .agg(
            max_by(struct("failed", "status", "error", "attempt"), "order").alias(
                "last"
            ),
            F.max(when(~col("failed"), col("order"))).alias("answer"),
        )
        .filter("last.failed")
    )
    failed_requests = materialize(
        requests.filter("failed").select(*url_keys, "order").distinct()
    )
    return (
        salted_join(failed_requests, failing_urls, url_keys, ["order"])
        .filter(col("answer").isNull() | (col("order") > col("answer")))
        .groupBy(*url_keys, "last", "answer")
        .agg(
            count("*").alias("failures"),
            F.min("order.fetched_at").alias("failing_since"),
        )
        .select(
            *url_keys,
            "failures",
            "failing_since",
            col("last.status").alias("last_status"),
            col("last.error").alias("last_error"),
            col("answer.fetched_at").alias("last_answer_at"),
            (col("last.attempt") >= _LAST_ATTEMPT).alias("exhausted"),
        )
    )


def listing_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``listing_frontier``: every page implied by each listing's counter, fetched or not.

    Listings with an unparseable counter get no pages and are reported in ``unreadable_counters``.
    """
    store = Store(spark, out_dir)
    fetches = read_input(spark, data_dir, "listing_fetches")
    totals = materialize(get_listing_totals(fetches))
    store.report("unreadable_counters", find_unreadable_counters(fetches, totals))
    page_keys = ["listing_id", "page_no"]
    fetch_status = fetches.groupBy(*page_keys).agg(
        bool_or(isnotnull("html")).alias("has_page")
    )
    return store.table("listing_frontier").replace(
        build_page_frontier(totals, RINGSIDE.listing_url, RINGSIDE.page_size)
        .join(fetch_status, page_keys, "left")
        .fillna({"has_page": False})
    )


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each roster athlete's profile as found, failed or unfetched."""
    return look_up_profiles(
        *read_inputs(spark, data_dir, "stored_roster", "profile_fetches")
    )


def refetch_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``refetch_worklist``: the URLs to retry to repair a crawl without a full recrawl."""
    worklist = find_failing_urls(read_requests(spark, data_dir))
    return Store(spark, out_dir).table("refetch_worklist").replace(worklist)
