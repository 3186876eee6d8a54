"""Order-dependent operators that avoid processing a whole group in a single task.

A window shuffles all rows of a key to one task, or the whole table if it has no partition key.
These operators instead split the rows into evenly sized range partitions of the sort order. Each
range is processed independently and then adjusted using an aggregate of the preceding ranges.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from rosterloom.operators.skew import get_shuffle_partitions
from rosterloom.sources.scratch import materialize

_RANGE_ID_COLUMN = "_slice"


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    # Hash partitioning on the range ID would send several ranges to some tasks and none to others.
    return df.repartitionById(get_shuffle_partitions(df), _RANGE_ID_COLUMN)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and append a consecutive, 0-based row index column."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        ordered.select("*", monotonically_increasing_id().alias(output_col))
    )
    # The upper 31 bits hold the partition ID, and the lower 33 the position within the partition.
    row_id = indexed[output_col]
    range_id = shiftright(row_id, 33).cast("int")
    position = row_id.bitwiseAND(2**33 - 1)
    sizes = dict(indexed.groupBy(range_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return indexed.withColumn(output_col, offset_array[range_id] + position)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregate: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a running aggregate of ``value`` per key, up to and including the current row.

    ``aggregate`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    """
    rows = _partition_by_range(df.withColumn(output_col, value), [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        rows.groupBy(_RANGE_ID_COLUMN, *keys)
        .agg(aggregate(output_col).alias(output_col))
        .withColumns(
            {
                output_col: aggregate(output_col).over(preceding_window),
                "_carried": lit(True),
            }
        )
        .filter(col(output_col).isNotNull())
    )
    running_window = (
        Window.partitionBy(_RANGE_ID_COLUMN, *keys)
        .orderBy(desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _repartition_by_range_id(
            rows.unionByName(prefix_aggregates, allowMissingColumns=True)
        )
        .withColumn(output_col, aggregate(output_col).over(running_window))
        .filter(col("_carried").isNull())
        .drop(_RANGE_ID_COLUMN, "_carried")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    is_new_session: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Assign each row a session number, starting at 1 for each key.

    ``is_new_session(previous, current)`` takes the non-null ``value_col`` of two consecutive rows
    and returns whether the second row starts a new session.
    """
    rows = _repartition_by_range_id(_partition_by_range(df, [*keys, *order_by]))
    range_window = Window.partitionBy(_RANGE_ID_COLUMN, *keys).orderBy(*order_by)
    is_break = is_new_session(lag(value_col).over(range_window), col(value_col))
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("_broken", is_break).withColumn(
        output_col, count_if("_broken").over(running_window)
    )

    range_summaries = rows.groupBy(_RANGE_ID_COLUMN, *keys).agg(
        min_by(value_col, struct(*order_by)).alias("_first"),
        max_by(value_col, struct(*order_by)).alias("_last"),
        F.max(output_col).alias("_inside"),
    )
    key_window = Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)
    is_boundary_break = coalesce(
        is_new_session(lag("_last").over(key_window), col("_first")), lit(False)
    )
    prior_breaks = F.sum(col("_inside") + col("_edge")).over(key_window) - col(
        "_inside"
    )
    # Only keys that span a range boundary need an offset, so there is at most one row per boundary.
    session_offsets = (
        range_summaries.withColumn("_edge", is_boundary_break.cast("int"))
        .select(_RANGE_ID_COLUMN, *keys, prior_breaks.alias("_before"))
        .filter(col("_before") > 0)
    )
    return (
        rows.join(broadcast(session_offsets), [_RANGE_ID_COLUMN, *keys], "left")
        .withColumn(output_col, col(output_col) + coalesce("_before", lit(0)) + 1)
        .select(*df.columns, output_col)
    )
