"""Diff the athlete table at its stable consumer-facing path before and after republishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rosterloom.operators.columns import rename_by_position
from rosterloom.plans.curate import publish_stored_stages, table_cells
from rosterloom.plans.refresh import Refresh, promote_numeric_cells
from rosterloom.sources.scratch import spill
from rosterloom.sources.tables import Store

_TOLERANCE = 1e-9


def read_published_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read cells from a Parquet path without store metadata, excluding placeholder slugs."""
    table = spark.read.parquet(path)
    slug = col(f"_{table.columns.index('slug')}")
    placeholder = "-" if dict(table.dtypes)["slug"] == "string" else -1
    valid_rows = (
        rename_by_position(table)
        .filter(slug != placeholder)
        .select(slug.cast("string"), "*")
    )
    cells = table_cells(valid_rows.toDF("(slug cell)", *table.columns), keys=1)
    return promote_numeric_cells(
        cells.withColumnRenamed("(slug cell)", "slug").drop("column_type")
    )


def diff_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed cells. Numbers are compared by value, ignoring type."""
    join_keys = ["slug", "column_name"]
    change = expr(f"""CASE
        WHEN old_number IS NULL AND old_text IS NULL THEN 'added'
        WHEN new_number IS NULL AND new_text IS NULL THEN 'removed'
        WHEN old_text = new_text OR abs(old_number - new_number) <= {_TOLERANCE} THEN NULL
        ELSE 'changed' END""")
    return (
        old.toDF(*join_keys, "old_number", "old_text")
        .join(new.toDF(*join_keys, "new_number", "new_text"), join_keys, "full")
        .select(
            *join_keys,
            change.alias("change"),
            "old_number",
            "old_text",
            "new_number",
            "new_text",
        )
        .filter("change IS NOT NULL")
    )


def curated_republish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stored stages, overwrite them with a refresh, and return the changed cells."""
    store = Store(spark, out_dir)
    path = store.table("curated").path
    publish_stored_stages(data_dir, store)
    before = spill(read_published_cells(spark, path))
    after = (
        read_published_cells(spark, path)
        if Refresh(data_dir, store).publishes()
        else before
    )
    return diff_cells(before, after)
