"""Incremental type inference over each athlete's latest visit. Types can narrow as well as widen.

An inferred type cannot be retracted, but counts can. Each label therefore tracks cell counts, and
a batch subtracts the previous contributions of its slugs and adds their current ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from rosterloom.functions.numbers import is_safe_integer
from rosterloom.functions.text import is_present
from rosterloom.history.visits import VISIT_KEY, visit_cells
from rosterloom.operators.attributes import (
    CONTAINERS_PER_TASK,
    container_salt_columns,
    split_value_by_type,
)
from rosterloom.operators.skew import salted_join
from rosterloom.operators.upsert import KeyedTable
from rosterloom.sources.inputs import SCHEMAS
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store
from rosterloom.streaming.runner import Streams, await_queries, is_batch_committed

_COUNTS = ("slugs", "numbers", "fractions", "words")
_TYPES = f"label string, {', '.join(f'{name} bigint' for name in _COUNTS)}, column_type string"


def get_latest_visits(blocks: DataFrame) -> DataFrame:
    """Return the deduplicated containers of each slug's latest visit."""
    latest_keys = blocks.groupBy("slug").agg(F.max("seen_at").alias("seen_at"))
    latest_blocks = salted_join(
        blocks,
        latest_keys,
        VISIT_KEY,
        container_salt_columns(),
        "left_semi",
        CONTAINERS_PER_TASK,
    )
    return latest_blocks.distinct()


def _compute_count_deltas(blocks: DataFrame, sign: int) -> DataFrame:
    predicates = {
        "slugs": lit(True),
        "numbers": isnotnull("number_value"),
        "fractions": ~is_safe_integer("number_value"),
        "words": is_present("text_value"),
    }
    counts = [(count_if(predicates[name]) * sign).alias(name) for name in _COUNTS]
    return split_value_by_type(visit_cells(blocks)).groupBy("label").agg(*counts)


def _infer_types_from_counts(partial_counts: DataFrame) -> DataFrame:
    column_type = (
        when(col("words") > 0, "string")
        .when(col("fractions") > 0, "double")
        .otherwise("bigint")
    )
    counts = partial_counts.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    return counts.filter("slugs > 0").withColumn("column_type", column_type)


def process_block_batch(batch_df: DataFrame, batch_id: int, store: Store) -> None:
    """Apply a batch's count deltas to ``column_types``, then upsert its slugs' latest containers.

    The counts are committed first because the deltas depend on the previous containers.
    """
    types_table = store.table("column_types")
    key_columns = ["slug", "section_no", "block_pos"]
    containers = KeyedTable(
        store.table("latest_containers"), SCHEMAS["block_archive"], key_columns
    )
    if is_batch_committed(containers, batch_id):
        return
    previous_blocks = None
    if containers.table.exists():
        previous_blocks = materialize(
            containers.read(matching=batch_df.select("slug").distinct())
        )
        batch_df = batch_df.unionByName(previous_blocks)
    latest_blocks = materialize(get_latest_visits(batch_df))
    if not is_batch_committed(types_table, batch_id):
        counts = _compute_count_deltas(latest_blocks, 1)
        if previous_blocks is not None:
            counts = counts.union(_compute_count_deltas(previous_blocks, -1)).union(
                types_table.read().drop("column_type")
            )
        types_table.replace(_infer_types_from_counts(counts), batch=batch_id)
    containers.upsert(latest_blocks, delete=previous_blocks, batch=batch_id)


def start_column_types(streams: Streams) -> StreamingQuery:
    """Start the ``column_types`` query. Visits may arrive late, duplicated or across batches."""
    return streams.each_batch(
        streams.read("block_archive"),
        "column_types",
        lambda batch_df, batch_id: process_block_batch(
            batch_df, batch_id, streams.store
        ),
    )


def stream_type_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``column_types`` and return each label's type across all athletes' current cells."""
    store = Store(spark, out_dir)
    await_queries(start_column_types(Streams(data_dir, store)))
    return store.table("column_types").read(if_absent=_TYPES).drop("fractions")
