"""Apply the extraction operators to generic web pages outside the athlete directory."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.functions.markup import Selector
from rosterloom.operators.extract import (
    extract_first_fields,
    select_blocks,
    repartition_if_needed,
)
from rosterloom.sources.inputs import read_input

BLOCK_SELECTORS = {
    "paragraph": Selector("p"),
    "menu": Selector("li"),
    "advert": Selector("div", "ad"),
}
FIELD_SELECTORS = {
    "headline": Selector("h1"),
    "advert": Selector("div", "ad"),
    "footer": Selector("footer"),
    "lang": Selector("html", attr="lang"),
    "first_link": Selector("a", attr="href"),
    "first_image": Selector("img", attr="src"),
}


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_input(spark, data_dir, "pages").select("page_id", "html"), "page_id"
    )


def html_select_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every paragraph, menu entry and advert from each page."""
    return select_blocks(_read_pages(spark, data_dir), BLOCK_SELECTORS)


def html_first_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per page: headline, advert, footer, language, first link and first image."""
    return extract_first_fields(_read_pages(spark, data_dir), FIELD_SELECTORS)
