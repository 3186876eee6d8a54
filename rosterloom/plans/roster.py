"""Roster stage: parse fetched listing pages into one athlete per slug, in listing order."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit

from rosterloom.functions.markup import FirstMatch, extract_html_fields
from rosterloom.functions.numbers import parse_leading_count
from rosterloom.operators.entities import dedup_keep_last
from rosterloom.operators.extract import explode_records, build_record_query
from rosterloom.operators.frontier import latest_pages
from rosterloom.operators.ordering import with_row_index
from rosterloom.operators.skew import salted_join
from rosterloom.plans.cards import CARD_ORDER, clean_cards, with_slugs
from rosterloom.plans.overlap import run_concurrently
from rosterloom.sites import CARD_FIELDS, RINGSIDE, Site
from rosterloom.sources.inputs import SCHEMAS, read_inputs
from rosterloom.sources.scratch import spill
from rosterloom.sources.tables import Store

log = logging.getLogger(__name__)

_PAGE_KEYS = ["listing_id", "page_no"]
_GAP_COLUMNS = ["problem", "listing_id", "first_page", "last_page"]


class EmptyRosterError(RuntimeError):
    """No athletes were found, so the crawl is invalid and must not overwrite the stored roster."""


def find_unreadable_counters(fetches: DataFrame, totals: DataFrame) -> DataFrame:
    """Return a report row for each listing in the fetch log that has no parseable total."""
    valid_listings = totals.filter("total IS NOT NULL").select("listing_id")
    invalid_listings = (
        fetches.select("listing_id")
        .distinct()
        .join(valid_listings, "listing_id", "left_anti")
    )
    return invalid_listings.selectExpr(
        "'unreadable_counter'", "listing_id", "0L", "0L"
    ).toDF(*_GAP_COLUMNS)


def missing_pages(pages: DataFrame) -> DataFrame:
    """Return a report row for each range of missing pages in a listing, up to ``final_page``.

    Requires page 0. Each page emits a gap end (-1) at its own number and a gap start (+1) at the
    next. These cancel out for consecutive pages, so the window only sees actual gap boundaries.
    """
    end_markers = pages.filter("page_no = 0").selectExpr(
        "listing_id", "final_page + 1", "-1"
    )
    boundaries = pages.selectExpr(
        "listing_id", "stack(2, page_no, -1, page_no + 1, 1) AS (at, step)"
    )
    next_boundary = lead("at").over(Window.partitionBy("listing_id").orderBy("at"))
    return (
        boundaries.union(end_markers)
        .groupBy("listing_id", "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("last_page", next_boundary - 1)
        .filter("step > 0")
        .select(lit("missing_listing_pages"), "listing_id", "at", "last_page")
        .toDF(*_GAP_COLUMNS)
    )


@dataclass(frozen=True)
class Listings:
    """Parsed ``cards`` and ``gaps`` within the page range implied by each listing's counter."""

    cards: DataFrame
    gaps: DataFrame


def read_listings(fetches: DataFrame, site: Site = RINGSIDE) -> Listings:
    """Parse the counter and cards from the latest version of each listing page in a single pass.

    Cost scales with the number of pages in the fetch log, not with the total a counter reports.
    """
    queries = {
        "counter": FirstMatch(site.counter),
        "cards": build_record_query(site.card, site.card_fields),
    }
    parsed = spill(
        latest_pages(fetches, _PAGE_KEYS)
        .withColumn("found", extract_html_fields("html", queries))
        .select(
            *_PAGE_KEYS,
            parse_leading_count("found.counter").alias("total"),
            "found.cards",
        )
    )
    totals = parsed.filter("page_no = 0").select("listing_id", "total")
    page_limits = totals.selectExpr(
        "listing_id", f"total div {int(site.page_size)} AS final_page"
    )
    pages = salted_join(parsed, page_limits, ["listing_id"], ["page_no"])
    pages = pages.filter("page_no BETWEEN 0 AND final_page")
    return Listings(
        cards=clean_cards(
            explode_records(pages.select(*_PAGE_KEYS, "cards"), "cards", "card_pos")
        ),
        gaps=find_unreadable_counters(fetches, totals).union(missing_pages(pages)),
    )


def deduplicate_cards(
    cards: DataFrame, rules: DataFrame, *extra_keys: str
) -> DataFrame:
    """Deduplicate cleaned cards by slug and any ``extra_keys``, keeping the last occurrence."""
    return dedup_keep_last(with_slugs(cards, rules), ["slug", *extra_keys], CARD_ORDER)


def build_roster(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate cards by slug, then assign ``row_no`` in listing order."""
    roster = with_row_index(deduplicate_cards(cards, rules), CARD_ORDER, "row_no")
    return roster.select("slug", "row_no", *CARD_FIELDS)


def prepare_roster(
    fetches: DataFrame, rules: DataFrame, store: Store, site: Site = RINGSIDE
) -> DataFrame:
    """Write the ``listing_gaps`` report and return the roster, raising if the roster is empty."""
    listings = read_listings(fetches, site)
    roster, _ = run_concurrently(
        store.spark,
        lambda: build_roster(listings.cards, rules),
        lambda: store.report("listing_gaps", listings.gaps),
    )
    if roster.isEmpty():
        raise EmptyRosterError("the listing pages hold no athletes")
    return roster


def roster_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored ``roster`` from the listing fetch log, unless the result is empty."""
    store = Store(spark, out_dir)
    fetches, rules = read_inputs(spark, data_dir, "listing_fetches", "slug_rules")
    try:
        return store.table("roster").replace(prepare_roster(fetches, rules, store))
    except EmptyRosterError as error:
        log.error("the stored roster stays as it was: %s", error)
        return store.table("roster").read(if_absent=SCHEMAS["stored_roster"])
