"""Crawl monitoring: listing completeness checks and request concurrency metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    nullif,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from rosterloom.crawl.worklists import read_requests
from rosterloom.functions.markup import MatchCount, FirstMatch, extract_html_fields
from rosterloom.functions.numbers import parse_leading_count
from rosterloom.operators.frontier import latest_pages
from rosterloom.operators.ordering import with_running_aggregate
from rosterloom.operators.skew import salted_join
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from rosterloom.sources.scratch import materialize


def check_listing_completeness(fetches: DataFrame, site: Site = RINGSIDE) -> DataFrame:
    """Compare expected and fetched page and card counts per listing and run, and add a verdict."""
    crawl_keys = ["listing_id", "run_date"]
    fields = extract_html_fields(
        "html", {"counter": FirstMatch(site.counter), "cards": MatchCount(site.card)}
    )
    pages = materialize(
        latest_pages(fetches, [*crawl_keys, "page_no"], "status")
        .withColumn("found", fields)
        .drop("html")
    )
    first_pages = pages.filter("page_no = 0")
    totals = first_pages.select(
        *crawl_keys, parse_leading_count("found.counter").alias("total")
    )
    metrics = (
        salted_join(pages, totals, crawl_keys, ["page_no"])
        .withColumn("pages_expected", expr(f"total div {site.page_size} + 1"))
        .filter("page_no >= 0 AND page_no < pages_expected")
        .groupBy(*crawl_keys, "total", "pages_expected")
        .agg(
            (col("pages_expected") - count("*")).alias("pages_missing"),
            count_if(~col("status").eqNullSafe(200)).alias("pages_not_ok"),
            F.sum("found.cards").alias("cards"),
        )
    )
    verdict = (
        when(col("total").isNull(), "no_counter")
        .when(col("pages_missing") > 0, "missing_pages")
        .when(col("pages_not_ok") > 0, "error_pages")
        .when(col("cards") != col("total"), "count_mismatch")
        .otherwise("complete")
    )
    crawls = fetches.select(*crawl_keys).distinct()
    return crawls.join(metrics, crawl_keys, "left").withColumn("verdict", verdict)


def measure_concurrency(requests: DataFrame, site: Site = RINGSIDE) -> DataFrame:
    """Compute total request time, wall-clock time and peak concurrency per kind, listing and run.

    Each request yields a start (+1) and an end (-1) event. Their running sum is the number of
    in-flight requests, and wall-clock time covers only the intervals where that sum is positive.
    """
    crawl_keys = ["kind", "listing_id", "run_date"]
    busy_ms = greatest("elapsed_ms", lit(0))
    ended_at = col("fetched_at") + lit(timedelta(milliseconds=1)) * busy_ms
    events = stack(lit(2), "fetched_at", lit(1), busy_ms, ended_at, lit(-1), lit(0))
    timeline = (
        requests.select(*crawl_keys, "fetch_id", "fetched_at", "elapsed_ms")
        .distinct()
        .select(*crawl_keys, events.alias("instant", "change", "busy_ms"))
        .groupBy(*crawl_keys, "instant")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("requests"),
            F.sum("busy_ms").alias("busy_ms"),
        )
    )
    epoch_ms = expr(
        "CAST(instant - TIMESTAMP_NTZ'1970-01-01' AS decimal(18, 6)) * 1000"
    )
    was_running = expr("int(open - change > 0)")
    is_running = expr("int(open > 0)")
    is_listing = col("kind") == "listing"
    max_concurrency = when(is_listing, site.max_open_listings).otherwise(
        site.max_open_profiles
    )
    return (
        with_running_aggregate(
            timeline, crawl_keys, ["instant"], F.sum, col("change"), "open"
        )
        .withColumn("stops", nullif(was_running - is_running, lit(0)))
        .groupBy(*crawl_keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("busy_ms").alias("busy_ms"),
            zeroifnull(F.sum(col("stops") * epoch_ms).cast("bigint")).alias("wall_ms"),
            F.max("open").alias("peak_open"),
        )
        .select(
            *crawl_keys,
            "requests",
            "busy_ms",
            "wall_ms",
            try_divide("busy_ms", "wall_ms").alias("speedup"),
            "peak_open",
            (col("peak_open") > max_concurrency).alias("over_cap"),
        )
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the crawl of each listing in each run is complete enough to publish."""
    return check_listing_completeness(read_input(spark, data_dir, "listing_fetches"))


def crawl_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's speedup over sequential fetching and flag concurrency limit violations."""
    return measure_concurrency(read_requests(spark, data_dir))
