"""Cluster athletes into fighting styles by their striking and grappling rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from rosterloom.analytics.similar import RATE_LABELS
from rosterloom.operators.attributes import pivot_numeric_labels
from rosterloom.operators.clustering import k_means
from rosterloom.operators.scaling import standardize_columns
from rosterloom.sources.inputs import read_input
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store


def cluster_styles(stats: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a ``cluster`` and standardized ``distance`` to each athlete with all four rates."""
    athletes = materialize(
        pivot_numeric_labels(stats, ["slug"], RATE_LABELS, "val").dropna()
    )
    features = dict(
        zip(
            (f"scaled_{rate}" for rate in RATE_LABELS),
            standardize_columns(athletes, list(RATE_LABELS)),
        )
    )
    return k_means(athletes.withColumns(features), list(features), num_clusters).drop(
        *features
    )


def style_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster athletes into four styles and write each one's size and mean rates to ``styles``."""
    clustered = cluster_styles(read_input(spark, data_dir, "stored_stats"))
    means = [avg(rate).alias(rate) for rate in RATE_LABELS]
    summary = clustered.groupBy("cluster").agg(count("*").alias("athletes"), *means)
    Store(spark, out_dir).table("styles").replace(summary)
    return clustered.select("slug", "cluster", "distance")
