"""Distributions of numeric stats within each weight class: percentiles, outliers and quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, percentile_approx, when

from rosterloom.analytics.divisions import division_column
from rosterloom.functions.numbers import to_number
from rosterloom.functions.text import is_present
from rosterloom.operators.ordering import with_running_aggregate
from rosterloom.operators.skew import salted_join
from rosterloom.sources.inputs import read_inputs
from rosterloom.sources.scratch import materialize

PEER_GROUP_COLUMNS = ("weight_class", "label")
BODY_STAT_LABELS = ("Age", "Height", "Weight", "Reach")
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def get_numeric_stats(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each roster athlete's numeric stats as ``stat_value``, with their weight class."""
    numeric_stats = stats.select(
        "slug", "label", to_number("val").alias("stat_value")
    ).dropna()
    joined = numeric_stats.join(roster.select("slug", division_column()), "slug")
    return joined.select("slug", "label", "weight_class", "stat_value")


def _build_histogram(stats: DataFrame) -> DataFrame:
    """Count the athletes at each value (``ties``) and at lower values (``below``) per peer group."""
    counts = stats.groupBy(*PEER_GROUP_COLUMNS, "stat_value").agg(
        count("*").alias("ties")
    )
    cumulative = with_running_aggregate(
        counts, PEER_GROUP_COLUMNS, ["stat_value"], F.sum, col("ties"), "up_to"
    )
    return cumulative.selectExpr(
        *PEER_GROUP_COLUMNS, "stat_value", "ties", "up_to - ties AS below"
    )


def compute_percentile_ranks(stats: DataFrame) -> DataFrame:
    """Compute each value's percentile rank within its peer group, sorting only distinct values."""
    stats = materialize(stats)
    histogram = materialize(_build_histogram(stats))
    group_stats = histogram.groupBy(*PEER_GROUP_COLUMNS).agg(
        expr("sum(ties) AS peers"),
        expr("sum(stat_value * ties) / sum(ties) AS peer_mean"),
    )
    percentiles = salted_join(
        histogram, group_stats, PEER_GROUP_COLUMNS, ["stat_value"]
    ).selectExpr(
        *PEER_GROUP_COLUMNS,
        "stat_value",
        "peers",
        "below / greatest(peers - 1, 1) AS percentile",
        "peer_mean"
    )
    ranked = salted_join(
        stats, percentiles, [*PEER_GROUP_COLUMNS, "stat_value"], ["slug"]
    )
    return ranked.select(*stats.columns, "peers", "percentile", "peer_mean")


def _exact_quantile(probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over a histogram with a ``peers`` column."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col("stat_value")))

    position = (col("peers") - 1) * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def find_outliers(stats: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return values more than ``iqr_multiplier`` IQRs outside their peer group's exact quartiles."""
    stats = materialize(stats)
    histogram = materialize(_build_histogram(stats))
    group_sizes = histogram.groupBy(*PEER_GROUP_COLUMNS).agg(
        F.sum("ties").alias("peers")
    )
    quartiles = (
        salted_join(histogram, group_sizes, PEER_GROUP_COLUMNS, ["stat_value"])
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(_exact_quantile(0.25).alias("q1"), _exact_quantile(0.75).alias("q3"))
    )
    value = col("stat_value")
    margin = iqr_multiplier * (col("q3") - col("q1"))
    side = when(value < col("q1") - margin, "low").when(
        value > col("q3") + margin, "high"
    )
    return (
        salted_join(stats, quartiles, PEER_GROUP_COLUMNS, ["slug"])
        .select(*stats.columns, "q1", "q3", side.alias("side"))
        .filter("side IS NOT NULL")
    )


def estimate_quantiles(stats: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate five quantiles per peer group, with a relative rank error up to ``1 / accuracy``."""
    estimates = percentile_approx("stat_value", list(QUANTILES.values()), accuracy)
    return stats.groupBy(*PEER_GROUP_COLUMNS).agg(
        count("*").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
    )


def _load_stats_with_weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    roster, stats = read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    return get_numeric_stats(roster.filter(is_present("weight_class")), stats)


def stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks for each athlete's numeric stats within their weight class."""
    return compute_percentile_ranks(_load_stats_with_weight_class(spark, data_dir))


def stat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find body measurement outliers per weight class, such as zeros or cm entered as inches."""
    return find_outliers(
        _load_stats_with_weight_class(spark, data_dir).filter(
            col("label").isin(*BODY_STAT_LABELS)
        )
    )


def stat_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric stat per weight class, for charts and range checks."""
    inputs = read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    return estimate_quantiles(get_numeric_stats(*inputs))
