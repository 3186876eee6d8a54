"""Upsert a new crawl into the stored tables, so that a partial crawl causes no data loss.

These jobs write to their own merged tables. The first merge uses the stored input as its base,
and later merges use the previously merged table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, size, struct, when

from rosterloom.operators.attributes import split_value_by_type, with_cells
from rosterloom.operators.frontier import is_successful_fetch, latest_pages
from rosterloom.plans.roster import read_listings, deduplicate_cards
from rosterloom.sites import CARD_FIELDS, RINGSIDE, Site
from rosterloom.sources.inputs import read_inputs
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store

log = logging.getLogger(__name__)


def merge_roster(existing: DataFrame, crawled: DataFrame) -> DataFrame:
    """Upsert cards by slug without deleting any. ``action`` records the outcome for each row."""
    old = existing.select("slug", struct(*CARD_FIELDS).alias("old"))
    new = crawled.select("slug", struct(*CARD_FIELDS).alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    return (
        old.join(new, "slug", "full")
        .select("slug", action.alias("action"), coalesce("new", "old").alias("card"))
        .select("slug", "action", "card.*")
    )


def merge_stats(
    existing: DataFrame, fetches: DataFrame, site: Site = RINGSIDE
) -> DataFrame:
    """Replace all of a slug's cells if its latest successful fetch has any; otherwise keep them."""
    profiles = fetches.withColumn("slug", site.slug_of()).dropna(subset="slug")
    parsed = with_cells(
        latest_pages(profiles.filter(is_successful_fetch()), ["slug"]), site.sections
    )
    crawled = materialize(parsed).filter(size("cells") > 0)
    existing_slugs = existing.select("slug", lit("replaced").alias("action")).distinct()
    upserts = (
        crawled.join(existing_slugs, "slug", "left")
        .fillna({"action": "inserted"})
        .select("slug", explode("cells").alias("label", "val"), "action")
    )
    unmatched = existing.join(crawled.select("slug"), "slug", "left_anti")
    return upserts.union(unmatched.select("slug", "label", "val", lit("kept")))


def roster_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled cards into ``merged_roster``; the commit records row counts per action."""
    stored_roster, fetches, rules = read_inputs(
        spark, data_dir, "stored_roster", "listing_fetches", "slug_rules"
    )
    table = Store(spark, out_dir).table("merged_roster")
    crawled = deduplicate_cards(read_listings(fetches).cards, rules)
    staged = table.stage(
        merge_roster(table.read() if table.exists() else stored_roster, crawled)
    )
    merged = staged.read()
    action_counts = dict(merged.groupBy("action").count().collect())
    staged.commit(actions=action_counts)
    log.info("merged the roster: %s", action_counts)
    return merged


def stats_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled profiles into ``merged_stats`` and return its non-null cells."""
    stored_stats, fetches = read_inputs(
        spark, data_dir, "stored_stats", "profile_fetches"
    )
    table = Store(spark, out_dir).table("merged_stats")
    merged = table.replace(
        merge_stats(table.read() if table.exists() else stored_stats, fetches)
    )
    return split_value_by_type(merged.dropna(subset=["label", "val"]), "val")
