"""Predict the weight class from body measurements, for cards where it is missing."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from rosterloom.functions.text import null_if_missing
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

# Across weight classes, height scales roughly as weight raised to this exponent.
_HEIGHT_BY_WEIGHT = 0.2


def build_weight_class_examples(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Select athletes with a weight, holding out every fifth ``row_no`` if its class is known."""
    split = (
        when(isnull("actual_class"), "unlabelled")
        .when(col("row_no") % 5 == 0, "test")
        .otherwise("train")
    )
    return (
        pivot_numeric_labels(stats, ["slug"], MEASUREMENT_LABELS, "val")
        .filter("weight > 0")
        .join(
            roster.withColumn("actual_class", null_if_missing("weight_class")), "slug"
        )
        .select("slug", split.alias("split"), "actual_class", *MEASUREMENT_LABELS)
    )


def _with_features(athletes: DataFrame, medians: TypicalValues) -> DataFrame:
    """Add a ``features`` vector of weight and stature, relative to the medians.

    Height and reach are redundant, so stature uses height, then reach, then a weight-based estimate.
    """
    weight = least(col("weight") / medians["weight"], lit(4.0))
    lengths = [
        normalize_unit(name, medians) / lit(medians[name])
        for name in ("height", "reach")
    ]
    stature = coalesce(*lengths, weight**_HEIGHT_BY_WEIGHT)
    return athletes.withColumn("features", array_to_vector(array(weight, stature)))


def fit_weight_class(athletes: DataFrame) -> FittedModel:
    """Fit a decision tree. Its rank-based splits are robust to weights in the wrong unit."""
    train_df = prepare_training_data(athletes, "slug")
    if train_df is None:
        return FittedModel(None, {})
    medians = compute_medians(train_df)
    indexer = StringIndexer(inputCol="actual_class", outputCol="label").fit(train_df)
    tree = DecisionTreeClassifier(
        maxDepth=8, maxBins=128, minInstancesPerNode=5, seed=0
    )
    model = tree.fit(_with_features(indexer.transform(train_df), medians))
    return FittedModel(model, {"classes": indexer.labels, "typical": medians})


def predict_weight_class(athletes: DataFrame, fitted: FittedModel) -> DataFrame:
    """Add ``predicted_class``."""
    if fitted.model is None:
        return athletes.withColumn("predicted_class", lit(None).cast("string"))
    predicted_class = lit(list(fitted.settings["classes"]))[
        col("prediction").cast("int")
    ]
    predictions = fitted.model.transform(
        _with_features(athletes, fitted.settings["typical"])
    )
    return predictions.select(
        *athletes.columns, predicted_class.alias("predicted_class")
    )


def score_weight_class(predictions: DataFrame) -> dict:
    """Return the accuracy of the model and baseline on the test split.

    The baseline predicts the most frequent training class in each ten-pound weight bucket.
    """
    is_test = col("split") == "test"
    weight_bucket = col("weight") - col("weight") % 10
    class_counts = predictions.groupBy(weight_bucket.alias("band"), "actual_class").agg(
        count_if(col("split") == "train").alias("trained"),
        count_if(is_test).alias("tested"),
        count_if(is_test & (col("predicted_class") == col("actual_class"))).alias(
            "hits"
        ),
    )
    frequency_order = when(col("trained") > 0, struct(-col("trained"), "actual_class"))
    bucket_counts = class_counts.groupBy("band").agg(
        F.sum("tested").alias("tested"),
        F.sum("hits").alias("hits"),
        min_by("tested", frequency_order).alias("baseline_hits"),
    )
    metrics = bucket_counts.selectExpr(
        "coalesce(sum(tested), 0) AS test_rows",
        "try_divide(sum(hits), sum(tested)) AS accuracy",
        "try_divide(coalesce(sum(baseline_hits), 0), sum(tested)) AS baseline_accuracy",
    )
    return metrics.first().asDict()


def weight_class_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the ``weight_class`` model, then classify every athlete with a weight."""
    registry = ModelRegistry(
        Store(spark, out_dir), "weight_class", DecisionTreeClassificationModel
    )
    inputs = read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    athletes = materialize(build_weight_class_examples(*inputs))
    registry.save(fit_weight_class(athletes))
    predictions = predict_weight_class(athletes, registry.load())
    registry.report(score_weight_class(predictions))
    return predictions.select("slug", "split", "actual_class", "predicted_class")
