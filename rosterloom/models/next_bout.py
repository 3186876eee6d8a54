"""Predict an athlete's probability of winning the next bout from point-in-time features."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, expr, lit, log, sqrt, when

from rosterloom.history.careers import compute_record_changes
from rosterloom.history.snapshots import build_snapshots
from rosterloom.history.visits import join_stats_as_of
from rosterloom.models.storage import FittedModel, ModelRegistry, prepare_training_data
from rosterloom.operators.calendar import distinct_dates
from rosterloom.sources.inputs import read_inputs
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store

TEST_RUNS = 3

# Regularization strength, in bouts. Keeps a model fitted on a small archive close to the baseline.
_SMOOTHING_BOUTS = 50


def build_bout_examples(
    cards: DataFrame, rules: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Join record changes of exactly one win or loss to the stats as of the previous run.

    The latest runs form the test split. ``baseline`` is the athlete's smoothed pre-bout win rate.
    """
    is_test = col("run_date").isin(distinct_dates(cards, "run_date")[-TEST_RUNS:])
    bouts = (
        compute_record_changes(build_snapshots(cards, rules))
        .filter("kind = 'bouts' AND wins_added + losses_added = 1 AND draws_added = 0")
        .select(
            "slug",
            "run_date",
            when(is_test, "test").otherwise("train").alias("split"),
            expr("wins_added = 1 AS won"),
            expr("wins_before + losses_before AS decided"),
            expr("(wins_before + 1) / (wins_before + losses_before + 2) AS baseline"),
            date_add("previous_run", 1).alias("cutoff"),
        )
    )
    return join_stats_as_of(bouts, "cutoff", blocks)


def _zero_if_outlier(deviation: Column, threshold: float) -> Column:
    """Replace a deviation with zero if it is null or its magnitude exceeds ``threshold``."""
    return when(F.abs(deviation) <= threshold, deviation).otherwise(0.0)


def _with_features(bouts: DataFrame) -> DataFrame:
    log_odds = log(col("baseline") / (1 - col("baseline")))
    features = array(
        log_odds,
        log_odds / sqrt(col("decided") + 2),
        _zero_if_outlier(col("age") - 30, 30),
        _zero_if_outlier(col("landed_pm") - col("absorbed_pm"), 15),
        _zero_if_outlier(col("strike_defense") - 0.5, 0.5),
    )
    return bouts.withColumns({"odds": log_odds, "features": array_to_vector(features)})


def fit_next_bout(bouts: DataFrame) -> FittedModel:
    """Fit a logistic regression with the baseline log-odds as an offset."""
    train_df = prepare_training_data(bouts, "slug", "run_date")
    if train_df is None:
        return FittedModel(None, {})
    row_count = train_df.count()
    # Label smoothing keeps the coefficients finite even if every training bout is a win.
    label = (col("won").cast("double") * row_count + 1) / (row_count + 2)
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="odds",
        regParam=_SMOOTHING_BOUTS / row_count,
        tol=1e-4,
    )
    return FittedModel(
        regression.fit(_with_features(train_df).withColumn("label", label)), {}
    )


def predict_next_bout(bouts: DataFrame, fitted: FittedModel) -> DataFrame:
    """Add ``win_probability``."""
    if fitted.model is None:
        return bouts.withColumn("win_probability", lit(0.5))
    predictions = fitted.model.transform(_with_features(bouts))
    return predictions.selectExpr(
        *bouts.columns, "round(prediction, 6) AS win_probability"
    )


def score_next_bout(predictions: DataFrame) -> dict:
    """Return the Brier score (mean squared error) of the model and baseline on the test split."""
    metrics = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(pow(win_probability - int(won), 2)) AS error",
        "avg(pow(baseline - int(won), 2)) AS baseline_error",
    )
    return metrics.first().asDict()


def next_bout_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the ``next_bout`` model, then score every single-bout record change."""
    registry = ModelRegistry(
        Store(spark, out_dir), "next_bout", GeneralizedLinearRegressionModel
    )
    inputs = read_inputs(spark, data_dir, "card_archive", "slug_rules", "block_archive")
    bouts = materialize(build_bout_examples(*inputs))
    registry.save(fit_next_bout(bouts))
    predictions = predict_next_bout(bouts, registry.load())
    registry.report(score_next_bout(predictions))
    return predictions.select("slug", "run_date", "split", "won", "win_probability")
