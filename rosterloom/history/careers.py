"""Career history derived from snapshots: bouts, win streaks and weight class changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    max_by,
    struct,
    when,
)

from rosterloom.functions.numbers import RECORD_PARTS, is_valid_record
from rosterloom.functions.text import is_present
from rosterloom.history.snapshots import (
    slug_history_window,
    read_archive,
    build_snapshots,
)
from rosterloom.operators.columns import split_record


def compute_record_changes(snapshots: DataFrame) -> DataFrame:
    """Return changes between each athlete's valid records, marking any decrease as a correction."""
    run_window = slug_history_window()
    valid_snapshots = snapshots.filter("slug != ''").filter(is_valid_record("record"))
    previous_counts = {part: lag(part).over(run_window) for part in RECORD_PARTS}
    deltas = split_record(valid_snapshots, "record").select(
        "slug",
        "run_date",
        lag("run_date").over(run_window).alias("previous_run"),
        *(previous_counts[part].alias(f"{part}_before") for part in RECORD_PARTS),
        *(
            (col(part) - previous_counts[part]).alias(f"{part}_added")
            for part in RECORD_PARTS
        ),
    )
    delta_cols = [f"{part}_added" for part in RECORD_PARTS]
    kind = when(least(*delta_cols) < 0, "correction").when(
        greatest(*delta_cols) > 0, "bouts"
    )
    return deltas.withColumn("kind", kind).filter("kind IS NOT NULL")


def compute_win_streaks(record_changes: DataFrame) -> DataFrame:
    """Compute the longest and current streaks from consecutive record changes that add only wins."""
    run_window = slug_history_window()
    adds_only_wins = expr("wins_added > 0 AND losses_added = 0 AND draws_added = 0")
    streaks = (
        record_changes.withColumn("winning", adds_only_wins)
        .withColumns(
            {
                "setbacks": count_if(~col("winning")).over(run_window),
                "is_latest": lead("run_date").over(run_window).isNull(),
            }
        )
        .filter("winning")
        .groupBy("slug", "setbacks")
        .agg(
            F.sum("wins_added").alias("length"),
            F.min("run_date").alias("streak_from"),
            F.max("run_date").alias("streak_to"),
            bool_or("is_latest").alias("is_current"),
        )
    )
    longest_then_earliest = struct("length", -col("setbacks"))
    return streaks.groupBy("slug").agg(
        F.max("length").alias("longest_streak"),
        max_by("streak_from", longest_then_earliest).alias("streak_from"),
        max_by("streak_to", longest_then_earliest).alias("streak_to"),
        F.max(when(col("is_current"), col("length")).otherwise(0)).alias(
            "current_streak"
        ),
    )


def find_weight_class_changes(snapshots: DataFrame) -> DataFrame:
    """Return each athlete's weight class changes, with the days spent in the previous class."""
    run_window = slug_history_window()
    return (
        snapshots.filter("slug != ''")
        .filter(is_present("weight_class"))
        .withColumn("from_class", lag("weight_class").over(run_window))
        .filter("from_class IS DISTINCT FROM weight_class")
        .withColumn("stay_days", datediff("run_date", lag("run_date").over(run_window)))
        .filter("from_class IS NOT NULL")
        .selectExpr(
            "slug", "run_date", "from_class", "weight_class AS to_class", "stay_days"
        )
    )


def record_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's record changes between runs, classified as bouts or corrections."""
    return compute_record_changes(build_snapshots(*read_archive(spark, data_dir)))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's longest and current win streak."""
    return compute_win_streaks(record_progress(spark, data_dir))


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves and athletes per weight class transition, with the mean days in the previous class."""
    moves = find_weight_class_changes(build_snapshots(*read_archive(spark, data_dir)))
    return moves.groupBy("from_class", "to_class").agg(
        count("*").alias("moves"),
        count_distinct("slug").alias("athletes"),
        avg("stay_days").alias("mean_stay_days"),
    )
