"""Extraction, cleaning and slug generation for the athlete cards on listing pages."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.functions.text import clean_text, null_to_empty, slugify
from rosterloom.operators.entities import disambiguate_keys
from rosterloom.operators.extract import extract_records, repartition_if_needed
from rosterloom.sites import CARD_FIELDS, RINGSIDE, Site
from rosterloom.sources.inputs import read_input

CARD_ORDER = ("listing_id", "page_no", "card_pos")
_CLEANED_FIELDS = ("nick_name", "name", "weight_class")


def clean_cards(cards: DataFrame) -> DataFrame:
    """Replace nulls with ``''`` and clean the text of all fields except ``img`` and ``record``."""
    return cards.withColumns(
        {
            field: null_to_empty(
                clean_text(field) if field in _CLEANED_FIELDS else field
            )
            for field in CARD_FIELDS
        }
    )


def with_slugs(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``slug`` to cleaned cards, using the nickname to disambiguate names in ``rules``."""
    return disambiguate_keys(
        cards.withColumn("slug", slugify("name")), "slug", "nick_name", rules
    )


def extract_cards(pages: DataFrame, site: Site = RINGSIDE) -> DataFrame:
    """Extract and clean the cards on listing pages, each with its ``card_pos`` on the page."""
    bodies = pages.filter("html IS NOT NULL")
    return clean_cards(extract_records(bodies, site.card, site.card_fields, "card_pos"))


def card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards from all fetched listing pages, with their source fetch and position."""
    page_cols = ["listing_id", "page_no", "run_date"]
    fetches = read_input(spark, data_dir, "listing_fetches").select(
        "fetch_id", *page_cols, "html"
    )
    cards = extract_cards(repartition_if_needed(fetches, "fetch_id"))
    return cards.select("fetch_id", "card_pos", *page_cols, *CARD_FIELDS).distinct()
