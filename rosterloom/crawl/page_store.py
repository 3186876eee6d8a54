"""Compact the fetch log to one row per page version."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from rosterloom.operators.frontier import FETCH_ORDER, is_successful_fetch
from rosterloom.operators.ordering import sessionize
from rosterloom.operators.skew import salted_join
from rosterloom.sources.inputs import read_input
from rosterloom.sources.scratch import spill
from rosterloom.sources.tables import Store


def page_versions(fetches: DataFrame) -> DataFrame:
    """Collapse consecutive identical fetches of each URL into one version row with its HTML.

    Versions are derived from content hashes. The HTML bodies are joined back by hash only at the
    end, and are deduplicated before they are shuffled.
    """
    pages = fetches.filter(is_successful_fetch()).withColumn(
        "html_sha256", sha2("html", 256)
    )
    hashes = pages.select("url", *FETCH_ORDER, "html_sha256").distinct()
    versioned_fetches = sessionize(
        hashes, ["url"], FETCH_ORDER, "html_sha256", operator.ne, "version"
    )
    versions = spill(
        versioned_fetches.groupBy("url", col("version").cast("int"), "html_sha256")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("fetches"),
        )
        .select("url", "version", "first_seen", "last_seen", "fetches", "html_sha256")
    )
    superseded = versions.selectExpr(
        "url", "version - 1 AS version", "false AS is_current"
    )
    flagged = spill(
        versions.join(superseded.filter("version > 0"), ["url", "version"], "left")
    )
    bodies = pages.select("html_sha256", "html").dropDuplicates(["html_sha256"])
    with_html = salted_join(
        flagged, bodies.hint("merge"), ["html_sha256"], ["url", "version"]
    )
    return with_html.select(*flagged.columns, "html").fillna({"is_current": True})


def page_store_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``page_versions`` with all profile versions and return them without the HTML."""
    versions = page_versions(read_input(spark, data_dir, "profile_fetches"))
    return Store(spark, out_dir).table("page_versions").replace(versions).drop("html")
