"""Fight records and finishes by weight class."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from rosterloom.functions.numbers import RECORD_PARTS
from rosterloom.functions.text import is_present, null_if_missing
from rosterloom.operators.attributes import pivot_numeric_labels
from rosterloom.operators.columns import split_record
from rosterloom.sources.inputs import read_input, read_inputs

_WIN_METHOD_LABELS = {"knockouts": "KO/TKO", "submissions": "SUB", "decisions": "DEC"}
_STRIKE_LABELS = {
    "per_minute": "Sig. Str. Landed",
    "landed": "Sig. Strikes Landed",
    "attempted": "Sig. Strikes Attempted",
}


def division_column() -> Column:
    """Return the ``weight_class`` column with missing values replaced by ``-``."""
    return coalesce(null_if_missing("weight_class"), lit("-")).alias("weight_class")


def get_top_records(roster: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` athletes per weight class, by most wins, fewest losses, then slug."""
    bouts = col("wins") + col("losses") + col("draws")
    rank_window = Window.partitionBy("weight_class").orderBy(
        desc("wins"), "losses", "slug"
    )
    # Spark applies the limit per task before the shuffle, so large weight classes shuffle few rows.
    return (
        split_record(
            roster.filter("slug != ''").filter(is_present("weight_class")), "record"
        )
        .filter(bouts > 0)
        .withColumns(
            {"place": row_number().over(rank_window), "win_rate": col("wins") / bouts}
        )
        .filter(col("place") <= top_n)
        .select("weight_class", "place", "slug", "name", *RECORD_PARTS, "win_rate")
    )


def summarize_divisions(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Aggregate totals and striking rates per weight class, plus a grand total row (``*``)."""
    pivoted_stats = pivot_numeric_labels(
        stats, ["slug"], _WIN_METHOD_LABELS | _STRIKE_LABELS, "val"
    )
    has_strike_counts = isnotnull("landed") & isnotnull("attempted")
    athletes = (
        split_record(roster, "record")
        .join(pivoted_stats, "slug", "left")
        .withColumns(
            {
                "athletes": lit(1),
                "rated": isnotnull("per_minute").cast("int"),
                "landed": when(has_strike_counts, col("landed")),
                "attempted": when(has_strike_counts, col("attempted")),
            }
        )
    )
    count_cols = ["athletes", *RECORD_PARTS, *_WIN_METHOD_LABELS]
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in [*count_cols, "rated", *_STRIKE_LABELS]
    ]
    class_totals = athletes.groupBy(lit("class").alias("level"), division_column()).agg(
        *sums
    )
    grand_total = class_totals.select(lit("all"), lit("*"), *sums)
    return class_totals.union(grand_total).select(
        "level",
        "weight_class",
        *count_cols,
        try_divide("per_minute", "rated").alias("mean_landed_pm"),
        try_divide("landed", "attempted").alias("accuracy"),
    )


def division_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best records in each weight class."""
    return get_top_records(read_input(spark, data_dir, "stored_roster"))


def division_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fight records, finishes and striking per weight class and overall."""
    return summarize_divisions(
        *read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    )
