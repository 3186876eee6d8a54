"""Key disambiguation and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    lower,
    max_by,
    struct,
    when,
)

_MAX_BROADCAST_RULES = 100_000
_MAX_BROADCAST_BYTES = 10 * 2**20


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire last row according to ``order_by``.

    Uses an aggregation rather than a window to handle skew: with map-side partial aggregation, a
    hot key shuffles only one row per task.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*non_key_cols), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_last"))
        .select("*", "_last.*")
        .select(*df.columns)
    )


def _broadcast_if_small(rules: DataFrame) -> DataFrame:
    """Deduplicate the rules and add a broadcast hint if a bounded read shows they are small."""
    head = rules.limit(_MAX_BROADCAST_RULES + 1).toArrow()
    if len(head) > _MAX_BROADCAST_RULES or head.nbytes > _MAX_BROADCAST_BYTES:
        return rules.distinct()
    distinct_rules = head.group_by(rules.columns).aggregate([])
    return broadcast(rules.sparkSession.createDataFrame(distinct_rules, rules.schema))


def disambiguate_keys(
    df: DataFrame, key: str, suffix_col: str, rules: DataFrame
) -> DataFrame:
    """Append the lowercased ``suffix_col`` to ``key`` where both match a row in ``rules``."""
    lookup = _broadcast_if_small(rules.select(key, suffix_col)).withColumn(
        "_listed", lit(True)
    )
    resolved_key = when(
        col("_listed"), concat_ws("-", key, lower(suffix_col))
    ).otherwise(col(key))
    return (
        df.join(lookup, [key, suffix_col], "left")
        .withColumn(key, resolved_key)
        .select(*df.columns)
    )
