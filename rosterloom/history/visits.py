"""Point-in-time stats history, built from the archived blocks of each profile visit."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    exists,
    isnull,
    lead,
    size,
    when,
)

from rosterloom.functions.text import strip
from rosterloom.history.snapshots import read_archive, build_snapshots
from rosterloom.operators.attributes import (
    PAIR_ORDER,
    convert_values,
    flag_broken_sections,
    pivot_numeric_labels,
    blocks_to_cells,
    split_value_by_type,
    explode_pairs,
)
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from rosterloom.sources.tables import Store

VISIT_KEY = ("slug", "seen_at")

# Maps output column to source label for the stats that describe an athlete's form.
FORM_STAT_LABELS = {
    "age": "Age",
    "landed_pm": "Sig. Str. Landed",
    "absorbed_pm": "Sig. Str. Absorbed",
    "strike_defense": "Sig. Str. Defense",
}


def visit_cells(blocks: DataFrame, site: Site = RINGSIDE) -> DataFrame:
    """Return one ``value`` per visit and ``label``. Duplicate blocks do not affect the result."""
    return blocks_to_cells(blocks, VISIT_KEY, site.sections)


def discarded_pairs(blocks: DataFrame, site: Site = RINGSIDE) -> DataFrame:
    """Return the label-value pairs that :func:`visit_cells` drops, each with a ``reason``."""
    pairs = explode_pairs(flag_broken_sections(blocks, VISIT_KEY).distinct())
    validation_error = (
        when(col("is_broken"), "void_section")
        .when(isnull("label"), "no_label")
        .when(isnull("raw_value"), "no_value")
        .when(col("label") == "", "empty_label")
        .when(isnull("value"), "bad_percent")
    )
    # Each window partition covers one label on one page, with blocks already deduplicated.
    label_window = Window.partitionBy(*VISIT_KEY, "label", "fault").orderBy(*PAIR_ORDER)
    overwritten = when(lead("pair_pos").over(label_window).isNotNull(), "overwritten")
    return (
        convert_values(pairs, site.sections)
        .withColumn("fault", validation_error)
        .withColumn("reason", coalesce("fault", overwritten))
        .filter("reason IS NOT NULL")
        .select(*VISIT_KEY, *PAIR_ORDER, "label", "raw_value", "reason")
    )


def filter_blocks_for_labels(blocks: DataFrame, labels: Collection[str]) -> DataFrame:
    """Keep blocks with any of ``labels``, plus unlabeled blocks, which invalidate their section."""
    has_matching_label = exists("label_texts", lambda label: strip(label).isin(*labels))
    return blocks.filter(has_matching_label | (size("label_texts") == 0))


def join_stats_as_of(
    df: DataFrame,
    date_col: str,
    blocks: DataFrame,
    labels: Mapping[str, str] = FORM_STAT_LABELS,
) -> DataFrame:
    """As-of join ``seen_at`` and numeric stats from each slug's last visit before ``date_col``.

    Same-day visits are excluded. Only a day's last visit can match, so visits are reduced to one
    row per slug and day before the window is applied. Each input row matches at most one visit.
    """
    effective_date = date_add(col("seen_at").cast("date"), 1).alias(date_col)
    daily_visits = blocks.groupBy("slug", effective_date).agg(
        F.max("seen_at").alias("visit")
    )
    cells = visit_cells(filter_blocks_for_labels(blocks, labels.values()))
    return (
        df.unionByName(daily_visits, allowMissingColumns=True)
        .withColumn(
            "seen_at", F.max("visit").over(Window.partitionBy("slug").orderBy(date_col))
        )
        .filter("visit IS NULL")
        .join(pivot_numeric_labels(cells, VISIT_KEY, labels), list(VISIT_KEY), "left")
        .select(*df.columns, "seen_at", *labels)
    )


def visit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats recorded in each archived visit."""
    cells = visit_cells(read_input(spark, data_dir, "block_archive"))
    return split_value_by_type(cells.select(*VISIT_KEY, "label", "section_no", "value"))


def pair_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the label-value pairs rejected by the stats rules to ``pair_quarantine``."""
    discarded = discarded_pairs(read_input(spark, data_dir, "block_archive"))
    return Store(spark, out_dir).table("pair_quarantine").replace(discarded)


def stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join archived roster rows to the stats known before each run, for leakage-free backtests."""
    roster_keys = build_snapshots(*read_archive(spark, data_dir)).select(
        "run_date", "slug"
    )
    return join_stats_as_of(
        roster_keys, "run_date", read_input(spark, data_dir, "block_archive")
    )
