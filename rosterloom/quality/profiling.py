"""Profile the dynamic stats schema: infer column types, find type blockers and detect drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from rosterloom.functions.numbers import to_number
from rosterloom.functions.text import is_present, null_if_missing
from rosterloom.history.visits import visit_cells
from rosterloom.operators.calendar import distinct_dates, next_date
from rosterloom.operators.columns import narrowest_type
from rosterloom.operators.skew import salted_join
from rosterloom.sites import CARD_FIELDS
from rosterloom.sources.inputs import read_input, read_inputs
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import create_small_df


def profile_columns(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute the type, completeness and range of each joined column without pivoting."""
    athletes = roster.join(stats.select("slug").distinct(), "slug", "left_semi")
    roster_columns = ["slug", *CARD_FIELDS]
    fields = athletes.unpivot([], roster_columns, "source_name", "val")
    # Add a null row per column so roster columns are profiled even when there are no athletes.
    null_rows = [(name, None) for name in roster_columns]
    fields = fields.union(
        create_small_df(roster.sparkSession, null_rows, "name string, val string")
    )
    labelled = stats.filter("label IS NOT NULL").join(
        roster.select("slug"), "slug", "left_semi"
    )
    cells = fields.select(lit("roster").alias("origin"), "source_name", "val").union(
        labelled.select(lit("stats"), "label", "val")
    )
    group_keys = ["origin", "source_name"]
    value_counts = cells.groupBy(
        *group_keys, null_if_missing("val").alias("text")
    ).count()
    non_null_count = F.sum(when(isnotnull("text"), col("count")).otherwise(0))
    return (
        value_counts.withColumn("number", to_number("text"))
        .groupBy(*group_keys)
        .agg(
            narrowest_type("text", "number").alias("column_type"),
            non_null_count.alias("present"),
            (athletes.count() - non_null_count).alias("missing"),
            count("text").alias("distinct_values"),
            F.sum(when(isnotnull("number"), col("count")).otherwise(0)).alias(
                "numbers"
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def find_type_blockers(stats: DataFrame) -> DataFrame:
    """Return the non-numeric values of labels whose values are more than 50% numeric."""
    non_numeric_value = when(to_number("val").isNull(), col("val"))
    value_counts = materialize(
        stats.filter(isnotnull("label") & is_present("val"))
        .groupBy("label", non_numeric_value.alias("val"))
        .agg(count("*").alias("slugs"), F.min("slug").alias("first_slug"))
    )
    share = F.sum(when(isnull("val"), col("slugs"))) / F.sum("slugs")
    mostly_numeric = (
        value_counts.groupBy("label")
        .agg(share.alias("number_share"))
        .filter("number_share > 0.5")
    )
    return salted_join(
        value_counts.filter("val IS NOT NULL"), mostly_numeric, ["label"], ["val"]
    )


def detect_label_drift(cells: DataFrame) -> DataFrame:
    """Infer each label's type per day with visits and compare it with the previous such day."""
    daily_types = materialize(
        cells.withColumn("number", to_number("value"))
        .groupBy(col("seen_at").cast("date").alias("run_day"), "label")
        .agg(
            count("*").alias("visits"),
            narrowest_type("value", "number").alias("value_type"),
        )
    )
    next_run_day = next_date(distinct_dates(daily_types, "run_day"), "run_day")
    previous_type = col("value_type").alias("previous_type")
    lagged_types = daily_types.select(
        next_run_day.alias("run_day"), "label", previous_type
    )
    change = (
        when(isnull("previous_type"), "added")
        .when(isnull("value_type"), "removed")
        .when(col("value_type") != col("previous_type"), "retyped")
        .otherwise("same")
    )
    return (
        daily_types.join(lagged_types.dropna(), ["run_day", "label"], "full")
        .fillna({"visits": 0})
        .withColumn("change", change)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and summary statistics of every roster field and stat label."""
    return profile_columns(
        *read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    )


def type_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that prevent a mostly numeric stat from being typed as numeric."""
    return find_type_blockers(read_input(spark, data_dir, "stored_stats"))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which labels are added, removed or retyped between consecutive archived runs."""
    return detect_label_drift(visit_cells(read_input(spark, data_dir, "block_archive")))
