"""Detect selectors broken by a site redesign and infer replacements."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lag,
    levenshtein,
    lit,
    map_zip_with,
    regexp_replace,
    size,
    substr,
    when,
    xxhash64,
)

from rosterloom.functions.markup import (
    MatchCount,
    ElementSummaries,
    Selector,
    extract_html_fields,
)
from rosterloom.functions.text import strip
from rosterloom.operators.attributes import build_cell_map, split_value_by_type
from rosterloom.operators.entities import dedup_keep_last
from rosterloom.operators.extract import (
    parse_sections,
    select_blocks,
    repartition_if_needed,
)
from rosterloom.operators.frontier import (
    FETCH_ORDER,
    load_page_bodies,
    is_successful_fetch,
    latest_pages,
)
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from rosterloom.sources.scratch import spill
from rosterloom.sources.tables import create_small_df

PAGE_KINDS = ("listing", "profile")

# Thresholds for accepting a replacement. Values change between runs, so even the correct
# selector does not reach a score of 1.
MIN_SCORE = 0.6
MIN_VALUES = 5


def compute_selector_hit_rates(
    fetches: DataFrame, kind: str, site: Site = RINGSIDE
) -> DataFrame:
    """Compute each selector's hit rate on successful fetches per run, with the previous run's rate."""
    selectors = site.selectors(kind)
    pages = repartition_if_needed(
        fetches.filter(is_successful_fetch()).select("fetch_id", "run_date", "html"),
        "fetch_id",
    )
    counts = extract_html_fields(
        "html", {name: MatchCount(selector) for name, selector in selectors.items()}
    )
    run_window = Window.partitionBy("selector").orderBy("run_date")
    return (
        pages.withColumn("counts", counts)
        .select("fetch_id", "run_date", "counts.*")
        .distinct()
        .unpivot("run_date", list(selectors), "selector", "matches")
        .groupBy(lit(kind).alias("kind"), "run_date", "selector")
        .agg(
            count("*").alias("pages"),
            count_if(col("matches") > 0).alias("pages_hit"),
            F.sum("matches").alias("matches"),
        )
        .withColumn("hit_rate", col("pages_hit") / col("pages"))
        .withColumn("previous_rate", lag("hit_rate").over(run_window))
    )


def _fingerprint(text: str) -> Column:
    return when(strip(text) != "", xxhash64(strip(text)))


def find_lost_values(
    successful_fetches: DataFrame, latest: DataFrame, selectors: dict[str, Selector]
) -> DataFrame:
    """Return the last known values for each URL and selector with no match on the latest page.

    Earlier pages are loaded from ``successful_fetches``, and only for the affected URLs.
    """
    counts = extract_html_fields(
        "html", {name: MatchCount(selector) for name, selector in selectors.items()}
    )
    unmatched_selectors = spill(
        latest.withColumn("counts", counts)
        .select("url", "run_date", "counts.*")
        .unpivot(["url", "run_date"], list(selectors), "selector", "matches")
        .filter("matches = 0")
    )
    affected_urls = unmatched_selectors.selectExpr(
        "url", "run_date AS latest_run"
    ).distinct()
    page_keys = ["url", "run_date"]
    latest_per_run = dedup_keep_last(
        successful_fetches.select(*page_keys, *FETCH_ORDER), page_keys, FETCH_ORDER
    )
    earlier_fetches = spill(
        latest_per_run.join(affected_urls, "url").filter("run_date < latest_run")
    )
    earlier_pages = load_page_bodies(
        successful_fetches, earlier_fetches, *page_keys
    ).drop("fetch_id")
    return (
        select_blocks(earlier_pages, selectors)
        .join(unmatched_selectors, ["url", "selector"], "left_semi")
        .groupBy("url", "selector", "run_date")
        .agg(collect_set(_fingerprint("text")).alias("known"))
        .filter("size(known) > 0")
        .transform(dedup_keep_last, ["url", "selector"], ["run_date"])
    )


def extract_candidate_values(pages: DataFrame, attrs: set[str]) -> DataFrame:
    """Collect the hashed element values for each of ``attrs``, grouped by URL, tag and class list.

    An empty ``attr`` selects the element's text.
    """
    fields = {
        f"@{attr}": ElementSummaries(Selector("*", r"\S", "regex", attr))
        for attr in sorted(attrs)
    }
    classes = regexp_replace(strip("classes"), r"\s+", " ").alias("classes")
    return (
        pages.select(
            "url", extract_html_fields("html", fields, bulky=True).alias("found")
        )
        .select("url", "found.*")
        .unpivot("url", list(fields), "attr", "elements")
        .select("url", substr("attr", lit(2)).alias("attr"), inline("elements"))
        .groupBy("url", "tag", classes, "attr")
        .agg(collect_set(_fingerprint("value")).alias("held"))
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    recovered_count = F.sum(size(array_intersect("held", "known")))
    score = 2 * recovered_count / F.sum(size("held") + size("known"))
    scored = candidates.groupBy("selector", "old_classes", "tag", "classes").agg(
        count("*").alias("pages"),
        recovered_count.alias("values_recovered"),
        score.alias("score"),
        ((score >= MIN_SCORE) & (recovered_count >= MIN_VALUES)).alias("accepted"),
    )
    weighted_score = col("score") * col("values_recovered")
    class_similarity = -levenshtein("classes", "old_classes")
    order_by = ["accepted", weighted_score, class_similarity, "tag", "classes"]
    return dedup_keep_last(
        scored.filter("values_recovered > 0"), ["selector"], order_by
    )


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest successfully fetched page and its run date, materialized for reuse."""
    return spill(
        latest_pages(fetches.filter(is_successful_fetch()), ["url"], "run_date")
    )


def propose_selectors(
    fetches: DataFrame, latest: DataFrame, kind: str, site: Site = RINGSIDE
) -> DataFrame:
    """Propose the best replacement for each selector that no longer matches some ``latest`` pages.

    Every tag and class list on an affected page is a candidate. Its ``score`` is the overlap (Dice
    coefficient) between its values and those the old selector last extracted from the same URL.
    Ties are broken by the smallest edit distance to the old classes.
    """
    selectors = site.selectors(kind)
    successful_fetches = fetches.filter(is_successful_fetch())
    lost_values = spill(find_lost_values(successful_fetches, latest, selectors))

    selector_rows = [
        (name, selector.classes or "", selector.attr or "")
        for name, selector in selectors.items()
    ]
    schema = "selector string, old_classes string, attr string"
    expected_values = lost_values.join(
        broadcast(create_small_df(fetches.sparkSession, selector_rows, schema)),
        "selector",
    )
    affected_pages = latest.join(lost_values, "url", "left_semi")
    candidates = extract_candidate_values(
        affected_pages, {attr for *_, attr in selector_rows}
    )
    best_candidates = _select_best_candidates(
        candidates.join(expected_values, ["url", "attr"])
    )
    return best_candidates.select(lit(kind).alias("kind"), "*")


def apply_selector_proposals(proposals: DataFrame, site: Site = RINGSIDE) -> Site:
    """Return the site with accepted proposals added as alternatives, so old pages still parse.

    There is at most one proposal per selector.
    """
    selectors = site.selectors("listing") | site.selectors("profile")
    changes = {}
    for row in proposals.filter("accepted").collect():
        old = selectors[row.selector]
        new = Selector(row.tag, row.classes, "exact")
        changes[row.selector] = replace(old, alternatives=(*old.alternatives, new))
    return site.with_selectors(changes)


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report selector hit rates per run, to detect a redesign that leaves a field empty."""
    hit_rates = [
        compute_selector_hit_rates(read_input(spark, data_dir, f"{kind}_fetches"), kind)
        for kind in PAGE_KINDS
    ]
    return DataFrame.union(*hit_rates)


def selector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replacements for broken selectors, based on values extracted in earlier runs."""
    logs = {kind: read_input(spark, data_dir, f"{kind}_fetches") for kind in PAGE_KINDS}
    proposals = (
        propose_selectors(log, get_latest_pages(log), kind)
        for kind, log in logs.items()
    )
    return DataFrame.union(*proposals)


def stats_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the latest profiles that only the repaired selectors can extract."""
    fetches = read_input(spark, data_dir, "profile_fetches")
    pages = get_latest_pages(fetches)
    repaired_site = apply_selector_proposals(
        propose_selectors(fetches, pages, "profile")
    )
    # Apply both sets of selectors in a single pass over each page.
    parsed_sections = parse_sections("html", RINGSIDE.sections + repaired_site.sections)
    num_sections = len(RINGSIDE.sections)
    old_cells, new_cells = (
        build_cell_map(F.slice("found", start, num_sections), RINGSIDE.sections)
        for start in (1, num_sections + 1)
    )
    recovered_cells = map_zip_with(
        old_cells, new_cells, lambda _, before, after: when(before.isNull(), after)
    )
    cells = pages.select("url", parsed_sections.alias("found")).select(
        "url", explode(recovered_cells)
    )
    return split_value_by_type(cells.toDF("url", "label", "value").dropna())
