"""Stats stage: parse athlete profile pages into a sparse table with one column per label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, map_keys, map_zip_with

from rosterloom.functions.text import null_to_empty
from rosterloom.operators.attributes import (
    collect_labels,
    unpivot_attributes,
    build_cell_map,
    split_value_by_type,
    expand_cell_map,
    with_cells,
)
from rosterloom.operators.extract import (
    extract_sections,
    parse_sections,
    repartition_if_needed,
)
from rosterloom.operators.frontier import (
    load_page_bodies,
    build_key_frontier,
    resolve_pages,
)
from rosterloom.operators.skew import salted_join
from rosterloom.plans.overlap import run_concurrently
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input, read_inputs
from rosterloom.sources.scratch import spill
from rosterloom.sources.tables import Store


def resolve_profile_pages(
    athletes: DataFrame, fetches: DataFrame, site: Site = RINGSIDE
) -> DataFrame:
    """Add each ``slug``'s profile ``url`` and the ``fetch_id`` of the page it resolves to."""
    return resolve_pages(
        build_key_frontier(athletes, "slug", site.profile_base), fetches
    )


def _join_parsed_pages(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    # Salt the join to handle skew: many profiles may redirect to one page, which is parsed once.
    return salted_join(pages, parsed, ["fetch_id"], ["slug"], "left")


def find_unfetched_profiles(
    athletes: DataFrame, fetches: DataFrame, site: Site = RINGSIDE
) -> DataFrame:
    """Return athletes whose profile ``url`` resolves to no fetched page, without parsing HTML."""
    return (
        resolve_profile_pages(athletes, fetches, site)
        .filter("fetch_id IS NULL")
        .drop("fetch_id")
    )


def build_stats(
    pages: DataFrame, fetches: DataFrame, site: Site = RINGSIDE, compat: bool = False
) -> DataFrame:
    """Build one row per slug from :func:`resolve_profile_pages`, with a string column per label."""
    parsed = spill(with_cells(load_page_bodies(fetches, pages), site.sections, compat))
    # Every parsed page belongs to a slug, so labels can be collected independently of the join.
    profiles, labels = run_concurrently(
        pages.sparkSession,
        lambda: _join_parsed_pages(pages, parsed),
        lambda: collect_labels(
            parsed.select(explode(map_keys("cells")).alias("label"))
        ),
    )
    return expand_cell_map(profiles, "slug", labels)


def store_stats(
    roster: DataFrame,
    fetches: DataFrame,
    store: Store,
    site: Site = RINGSIDE,
    compat: bool = False,
) -> DataFrame:
    """Overwrite the ``stats`` table and the ``profile_gaps`` report of athletes without a page."""
    pages = resolve_profile_pages(roster.select("slug"), fetches, site)
    stats, _ = run_concurrently(
        store.spark,
        lambda: build_stats(pages, fetches, site, compat),
        lambda: store.report(
            "profile_gaps", pages.filter("fetch_id IS NULL").drop("fetch_id")
        ),
    )
    return store.table("stats").replace(stats)


def stats_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """Rebuild the ``stats`` table for the stored roster and return it, one cell per row.

    An athlete without stats gets a single row with an empty label.
    """
    roster, fetches = read_inputs(spark, data_dir, "stored_roster", "profile_fetches")
    stats = store_stats(roster, fetches, Store(spark, out_dir), compat=compat)
    return split_value_by_type(
        unpivot_attributes(stats).withColumn("label", null_to_empty("label"))
    )


def stats_build_compat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the stats, truncating percentages to two characters to match legacy tables."""
    return stats_build(spark, data_dir, out_dir, compat=True)


def percent_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between full and legacy two-character percentage parsing."""
    roster, fetches = read_inputs(spark, data_dir, "stored_roster", "profile_fetches")
    pages = resolve_profile_pages(roster.select("slug"), fetches)
    parsed = load_page_bodies(fetches, pages).withColumn(
        "found", parse_sections("html", RINGSIDE.sections)
    )
    compat_cells, full_cells = (
        build_cell_map(col("found"), RINGSIDE.sections, compat)
        for compat in (True, False)
    )
    value_pairs = map_zip_with(
        compat_cells, full_cells, lambda _, before, after: array(before, after)
    )
    return (
        _join_parsed_pages(
            pages, spill(parsed.select("fetch_id", value_pairs.alias("both")))
        )
        .select("slug", explode("both").alias("label", "cell"))
        .selectExpr("slug", "label", "cell[0] AS compat_value", "cell[1] AS full_value")
        .filter("compat_value IS DISTINCT FROM full_value")
    )


def section_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw labels and values from every section container of every fetched profile."""
    fetches = read_input(spark, data_dir, "profile_fetches").filter("html IS NOT NULL")
    pages = repartition_if_needed(fetches.select("fetch_id", "url", "html"), "fetch_id")
    blocks = extract_sections(pages, RINGSIDE.sections, distinct_by=["fetch_id"])
    return blocks.select(
        "fetch_id", "section_no", "block_pos", "url", "label_texts", "value_texts"
    )
