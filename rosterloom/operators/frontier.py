"""Building crawl frontiers and resolving their URLs against a fetch log."""

import math
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    nvl,
    sequence,
    xxhash64,
)

from rosterloom.operators.entities import dedup_keep_last
from rosterloom.operators.graph import resolve_pointers
from rosterloom.sources.scratch import spill

FETCH_ORDER = ("fetched_at", "fetch_id")
MAX_REDIRECTS = 10
_PAGES_PER_RANGE = 1024
_MAX_BROADCAST_IDS = 2_000_000
# Parsing this many pages takes a task a few seconds.
_BODIES_PER_TASK = 8_000


def is_successful_fetch() -> Column:
    """Check whether a fetch has status 200 and a body."""
    return (col("status") == 200) & col("html").isNotNull()


def is_failure() -> Column:
    """Check for a missing response, throttling or a server error. A 404 is not a failure."""
    status = col("status")
    return status.isNull() | (status == 429) | (status >= 500)


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder in a URL template with that column's value."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts += [lit(text), col(column).cast("string")] if column else [lit(text)]
    return concat(*parts)


def build_page_frontier(totals: DataFrame, template: str, page_size: int) -> DataFrame:
    """Expand each row's ``total`` into ``page_no`` 0 to ``total div page_size``, with its ``url``.

    A null or negative total produces no rows. Page ranges are repartitioned before they are
    exploded, so a very large listing is spread over multiple tasks.
    """
    last_page = expr(f"total div {int(page_size)}")
    range_starts = sequence(lit(0), last_page, lit(_PAGES_PER_RANGE))
    page_numbers = sequence(
        "_first", least(col("_first") + _PAGES_PER_RANGE - 1, last_page)
    )
    return (
        totals.filter(col("total") >= 0)
        .withColumn("_first", explode(range_starts))
        .repartition(*totals.columns, "_first")
        .withColumn("page_no", explode(page_numbers))
        .withColumn("url", fill_template(template))
        .drop("_first")
    )


def build_key_frontier(df: DataFrame, key: str, base_url: str) -> DataFrame:
    """Add a ``url`` column by appending the unescaped key to ``base_url``."""
    return df.withColumn("url", concat(lit(base_url), key))


def _filter_by_ids(bodies: DataFrame, ids: DataFrame, id_count: int) -> DataFrame:
    """Semi-join ``bodies`` to ``ids``, broadcasting the IDs if ``id_count`` is small enough."""
    strategy = "broadcast" if id_count <= _MAX_BROADCAST_IDS else "shuffle_hash"
    return bodies.join(ids.hint(strategy), ids.columns, "left_semi")


def _drop_superseded(bodies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter to each key's latest fetch using only metadata, then repartition by key.

    Rows are matched on a hash, which is compact and never null. A collision only adds an extra row.
    """
    fetch_hash = xxhash64(*keys, *FETCH_ORDER).alias("_mark")
    fetch_counts = bodies.groupBy(*keys, *FETCH_ORDER).agg(count("*").alias("_copies"))
    latest = spill(
        dedup_keep_last(fetch_counts, keys, FETCH_ORDER).select(fetch_hash, "_copies")
    )
    row_count, max_duplicates = latest.agg(F.sum("_copies"), F.max("_copies")).first()
    candidates = _filter_by_ids(
        bodies.select("*", fetch_hash), latest.select("_mark"), row_count
    ).drop("_mark")
    if max_duplicates > _BODIES_PER_TASK:
        # This many duplicates would skew one partition, so deduplicate before shuffling.
        return candidates
    parallelism = bodies.sparkSession.sparkContext.defaultParallelism
    return candidates.repartition(
        max(math.ceil(row_count / _BODIES_PER_TASK), parallelism), *keys
    )


def latest_pages(
    fetches: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return ``html`` and ``extra_cols`` from each key's latest fetch that has a body.

    Deduplication sorts the bodies, and one split of the log can decompress to gigabytes. If the log
    has more bodies than one task should handle, superseded fetches are filtered out first.
    """
    columns = dict.fromkeys([*keys, *FETCH_ORDER, *extra_cols, "html"])
    bodies = fetches.filter(col("html").isNotNull()).select(*columns)
    if len(bodies.select().take(_BODIES_PER_TASK + 1)) > _BODIES_PER_TASK:
        bodies = _drop_superseded(bodies, keys)
    return dedup_keep_last(bodies, keys, FETCH_ORDER).select(*keys, *extra_cols, "html")


def resolve_pages(frontier: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the ``fetch_id`` of the page each frontier URL resolves to, or null if there is none.

    Uses each URL's latest fetch that has a body and follows at most ``MAX_REDIRECTS`` redirects.
    Page bodies are not shuffled; use :func:`load_page_bodies` to load them.
    """
    responses = fetches.filter("html IS NOT NULL").select(
        "url", *FETCH_ORDER, "redirect_to"
    )
    latest = spill(dedup_keep_last(responses, ["url"], FETCH_ORDER))
    redirects = latest.selectExpr("url AS src", "redirect_to AS dst").dropna()
    targets = resolve_pointers(redirects, MAX_REDIRECTS).selectExpr(
        "src AS url", "dst AS _reached"
    )
    pages = latest.filter("redirect_to IS NULL").selectExpr(
        "url AS _reached", "fetch_id"
    )
    resolved = frontier.join(targets, "url", "left").withColumn(
        "_reached", nvl("_reached", "url")
    )
    return spill(
        resolved.join(pages, "_reached", "left").select(*frontier.columns, "fetch_id")
    )


def load_page_bodies(
    fetches: DataFrame, requested: DataFrame, *extra_cols: str
) -> DataFrame:
    """Load ``html`` and ``extra_cols`` for each ``fetch_id`` in a materialized DataFrame.

    The IDs are counted and, if few enough, broadcast so that unneeded bodies are never shuffled.
    Large results are repartitioned by row count, because Spark sizes partitions by compressed bytes
    and would leave most cores waiting on a straggler. If one fetch has over ``_BODIES_PER_TASK``
    duplicates, deduplicating before the shuffle matters more, so partitioning is left to Spark.
    """
    ids = requested.select("fetch_id")
    id_count = ids.count()
    bodies = fetches.select("fetch_id", *extra_cols, "html").dropna(subset="html")
    bodies = _filter_by_ids(bodies, ids.distinct(), id_count)
    num_tasks = math.ceil(id_count / _BODIES_PER_TASK)
    skewed_ids = (
        fetches.groupBy("fetch_id").count().filter(col("count") > _BODIES_PER_TASK)
    )
    if (
        num_tasks > fetches.sparkSession.sparkContext.defaultParallelism
        and skewed_ids.isEmpty()
    ):
        bodies = bodies.repartition(num_tasks, "fetch_id")
    return bodies.distinct()
