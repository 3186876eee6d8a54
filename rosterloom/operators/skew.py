"""A salted many-to-one join that keeps partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

# Hot keys are divided into splits of a quarter of a partition, subject to a minimum size.
_PIECES_PER_PARTITION = 4
_MIN_PIECE_ROWS = 10_000
# Hash buckets are smaller than splits, so only a bucket with a hot key exceeds the split size.
_BUCKETS_PER_PIECE = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    task_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, splitting hot keys over several tasks.

    A first pass counts rows per hash bucket of the join keys, so the number of counts is bounded
    regardless of key cardinality. As ``rows`` is read twice, it should be a scan or materialized.
    Rows in skewed buckets are salted by ``spread_by``, and only those buckets' lookup rows are
    replicated. The salt is a hash, so partitioning is deterministic across task retries.

    With ``task_rows``, a large join runs one task per that many rows, as do later steps up to the
    next shuffle. Spark sizes partitions by compressed bytes, a poor estimate for repetitive rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    num_splits = get_shuffle_partitions(rows) * _PIECES_PER_PARTITION
    bucket = pmod(xxhash64(*keys), lit(num_splits * _BUCKETS_PER_PIECE))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    split_size = max(sum(bucket_sizes.values()) / num_splits, _MIN_PIECE_ROWS)
    salt_counts = {
        bucket_id: math.ceil(size / split_size)
        for bucket_id, size in bucket_sizes.items()
        if size > split_size
    }
    num_tasks = math.ceil(sum(bucket_sizes.values()) / task_rows) if task_rows else 0
    min_tasks = min(
        get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        if num_tasks > min_tasks:
            left = left.repartition(num_tasks, *on)
            right = right.repartition(num_tasks, *on)
        return left.join(right, list(on), how)

    if not salt_counts:
        return join(rows, lookup, *keys)

    salt_count_map = expr(
        f"map({', '.join(f'{bucket_id}L, {num_salts}L' for bucket_id, num_salts in salt_counts.items())})"
    )
    num_salts = coalesce(try_element_at(salt_count_map, bucket), lit(1))
    salted = rows.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join(salted, replicated, *keys, "_salt").drop("_salt")
