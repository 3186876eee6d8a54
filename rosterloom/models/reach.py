"""Impute missing reach values from an athlete's other measurements."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rosterloom.models.measurements import (
    MEASUREMENT_LABELS,
    TypicalValues,
    normalize_unit,
    compute_medians,
)
from rosterloom.models.storage import FittedModel, ModelRegistry, prepare_training_data
from rosterloom.operators.attributes import pivot_numeric_labels
from rosterloom.sources.inputs import read_inputs
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store


def build_reach_examples(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Select athletes with a height, holding out every fifth ``row_no`` if its reach is known."""
    split = (
        when(isnull("reach"), "missing")
        .when(col("row_no") % 5 == 0, "test")
        .otherwise("train")
    )
    return (
        pivot_numeric_labels(stats, ["slug"], MEASUREMENT_LABELS, "val")
        .filter("height > 0")
        .withColumn("reach", when(col("reach") > 0, col("reach")))
        .join(roster, "slug")
        .select("slug", split.alias("split"), *MEASUREMENT_LABELS)
    )


def _with_features(athletes: DataFrame, medians: TypicalValues) -> DataFrame:
    height = coalesce(normalize_unit("height", medians), lit(medians["height"]))
    features = [col("usual_height")]
    for name in ("weight", "leg_reach"):
        # Each optional measurement adds a presence indicator and its interaction with height.
        value = normalize_unit(name, medians)
        indicator = value.isNotNull().cast("double")
        features += [indicator, indicator * col("usual_height"), zeroifnull(value)]
    vector = array_to_vector(array(*features))
    return athletes.withColumn("usual_height", height).withColumn("features", vector)


def fit_reach(athletes: DataFrame) -> FittedModel:
    """Fit a ridge regression that predicts reach minus height, after normalizing units."""
    train_df = prepare_training_data(athletes, "slug")
    if train_df is None:
        return FittedModel(None, {})
    medians = compute_medians(train_df)
    reach_minus_height = normalize_unit("reach", medians) - col("usual_height")
    label = coalesce(reach_minus_height, lit(medians["reach"] - medians["height"]))
    examples = _with_features(train_df, medians).withColumn("label", label)
    regression = LinearRegression(solver="normal", regParam=0.2)
    return FittedModel(regression.fit(examples), {"typical": medians})


def predict_reach(athletes: DataFrame, fitted: FittedModel) -> DataFrame:
    """Add ``predicted_reach``, in the unit that most profiles use."""
    if fitted.model is None:
        return athletes.withColumn("predicted_reach", lit(None).cast("double"))
    predictions = fitted.model.transform(
        _with_features(athletes, fitted.settings["typical"])
    )
    return predictions.selectExpr(
        *athletes.columns, "round(usual_height + prediction, 2) AS predicted_reach"
    )


def score_reach(predictions: DataFrame) -> dict:
    """Return the mean absolute error of the model and baseline on the test split.

    The baseline is height plus the training split's median of reach minus height.
    """
    median_diff = predictions.filter("split = 'train'").selectExpr(
        "percentile_approx(reach - height, 0.5)"
    )
    baseline = col("height") + lit(median_diff.first()[0])
    metrics = predictions.filter("split = 'test'").agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("predicted_reach") - col("reach"))).alias("error"),
        avg(F.abs(baseline - col("reach"))).alias("baseline_error"),
    )
    return metrics.first().asDict()


def reach_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the ``reach`` model, then predict reach for every athlete with a height."""
    registry = ModelRegistry(Store(spark, out_dir), "reach", LinearRegressionModel)
    inputs = read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    athletes = materialize(build_reach_examples(*inputs))
    registry.save(fit_reach(athletes))
    predictions = predict_reach(athletes, registry.load())
    registry.report(score_reach(predictions))
    return predictions.select("slug", "split", "reach", "predicted_reach")
