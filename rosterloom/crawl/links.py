"""Profile link analysis: redirect resolution, the opponent graph and fuzzy slug matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from rosterloom.functions.markup import AllMatches, extract_html_fields
from rosterloom.operators.entities import dedup_keep_last
from rosterloom.operators.frontier import (
    FETCH_ORDER,
    MAX_REDIRECTS,
    is_successful_fetch,
    build_key_frontier,
    latest_pages,
)
from rosterloom.operators.graph import breadth_first_search, resolve_pointers, page_rank
from rosterloom.operators.skew import salted_join
from rosterloom.operators.spelling import find_fuzzy_matches
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input, read_inputs
from rosterloom.sources.scratch import materialize, spill


def resolve_redirects(fetches: DataFrame, max_hops: int = MAX_REDIRECTS) -> DataFrame:
    """Resolve each URL that has a response, following the latest redirects as a live fetch would."""
    responses = fetches.select("url", *FETCH_ORDER, "status", "redirect_to").dropna(
        subset="status"
    )
    latest = spill(dedup_keep_last(responses, ["url"], FETCH_ORDER).drop(*FETCH_ORDER))
    redirects = latest.selectExpr("url AS src", "redirect_to AS dst").dropna()
    paths = spill(resolve_pointers(redirects, max_hops))
    is_terminal = col("redirect_to").isNull()
    joined = salted_join(
        paths, latest.withColumnRenamed("url", "dst"), ["dst"], ["src"], "left"
    )
    redirected = joined.select(
        "src",
        when(isnull("status"), "unfetched")
        .when(is_terminal, "resolved")
        .otherwise("too_many"),
        "hops",
        when(is_terminal, col("dst")),
        when(is_terminal, col("status")),
    )
    direct = latest.filter(is_terminal).select(
        "url", lit("resolved"), lit(0), "url", "status"
    )
    return direct.union(redirected).toDF(
        "url", "outcome", "hops", "final_url", "final_status"
    )


def extract_page_links(fetches: DataFrame, site: Site = RINGSIDE) -> DataFrame:
    """Return ``fetch_id`` and distinct outgoing ``links`` for each URL's latest successful fetch."""
    hrefs = extract_html_fields("html", {"hrefs": AllMatches(site.opponent_link)})[
        "hrefs"
    ]
    links = array_except("hrefs", array("url", lit(""), lit(None)))
    pages = latest_pages(fetches.filter(is_successful_fetch()), ["url"], "fetch_id")
    return materialize(
        pages.withColumn("hrefs", hrefs).select("url", "fetch_id", links.alias("links"))
    )


def discover_profiles(
    roster: DataFrame, fetches: DataFrame, site: Site = RINGSIDE
) -> DataFrame:
    """Find URLs outside the roster that are reachable from it through opponent links."""
    pages = extract_page_links(fetches, site)
    edges = pages.select(col("url").alias("src"), explode("links").alias("dst"))
    seeds = build_key_frontier(roster, "slug", site.profile_base).select(
        col("url").alias("node")
    )
    return (
        breadth_first_search(edges, seeds)
        .selectExpr("node AS url", "depth", "parent AS found_on")
        .join(pages.selectExpr("url", "true AS has_page"), "url", "left")
        .fillna({"has_page": False})
    )


def rank_profiles(
    fetches: DataFrame, site: Site = RINGSIDE, iterations: int = 20
) -> DataFrame:
    """Compute each fetched profile's PageRank, in-degree and out-degree in the opponent graph."""
    pages = extract_page_links(fetches, site)
    # Use fetch_id as the node id: it is unique and much cheaper to shuffle repeatedly than the URL.
    nodes = pages.select("url", col("fetch_id").alias("node"))
    links = pages.select(col("fetch_id").alias("src"), explode("links").alias("url"))
    edges = materialize(
        salted_join(links, nodes, ["url"], ["src"]).selectExpr("src", "node AS dst")
    )
    in_degrees = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("links_in")
    )
    out_degrees = edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("links_out")
    )
    return (
        nodes.join(in_degrees, "node", "left")
        .join(out_degrees, "node", "left")
        .fillna(0)
        .join(page_rank(nodes, edges, iterations), "node")
        .drop("node")
    )


def suggest_slugs(
    roster: DataFrame, fetches: DataFrame, site: Site = RINGSIDE
) -> DataFrame:
    """Match each roster slug with no HTTP 200 response to the closest non-roster slug with one."""
    served_slugs = (
        fetches.filter("status = 200").select(site.slug_of().alias("slug")).dropna()
    )
    slugs = materialize(
        served_slugs.withColumn("served", lit(True))
        .union(roster.select("slug", lit(False)))
        .groupBy("slug")
        .agg(bool_or("served").alias("served"), bool_and("served").alias("unlisted"))
        .filter("unlisted OR (NOT served AND slug != '')")
    )
    unresolved = slugs.filter("NOT served").selectExpr("slug AS word")
    best_matches = (
        find_fuzzy_matches(
            unresolved, slugs.filter("unlisted").selectExpr("slug AS candidate")
        )
        .groupBy("word")
        .agg(
            F.min(struct("distance", "candidate")).alias("best"),
            count("*").alias("found"),
        )
    )
    return unresolved.join(best_matches, "word", "left").selectExpr(
        "word AS slug",
        "best.candidate AS suggested_slug",
        "best.distance",
        "coalesce(found, 0) AS candidates",
    )


def redirect_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each profile URL to its final URL, following at most ten logged redirects."""
    return resolve_redirects(read_input(spark, data_dir, "profile_fetches"))


def link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles missing from the roster by following opponent links to any depth."""
    return discover_profiles(
        *read_inputs(spark, data_dir, "stored_roster", "profile_fetches")
    )


def opponent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score profiles by PageRank over opponent links, to prioritize search results and recrawls."""
    return rank_profiles(read_input(spark, data_dir, "profile_fetches"))


def slug_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for name-derived slugs that do not resolve to a profile page."""
    return suggest_slugs(
        *read_inputs(spark, data_dir, "stored_roster", "profile_fetches")
    )
