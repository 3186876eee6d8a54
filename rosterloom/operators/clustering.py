"""Deterministic k-means whose result is independent of input partitioning.

MLlib samples its initial centroids per partition, so repartitioning the same rows can change the
clusters. This implementation initializes from the best single-feature quantile split. Each
iteration is one aggregation and never increases the within-cluster variance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, percentile

from rosterloom.operators.scaling import steady

Centroid = Sequence[float]

_SQUARED_DISTANCE_EPSILON = 1e-18


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def _squared_distance_sql(features: Sequence[str], centroid: Centroid) -> str:
    return " + ".join(
        f"pow({feature} - {coord!r}D, 2)" for feature, coord in zip(features, centroid)
    )


def _squared_distances_sql(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> str:
    return f"array({', '.join(_squared_distance_sql(features, centroid) for centroid in centroids)})"


def _nearest_centroid_sql(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> str:
    distances = _squared_distances_sql(features, centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _best_quantile_split_sql(points: DataFrame, features: Sequence[str], k: int) -> str:
    """Return SQL for the single-feature quantile split with the lowest within-cluster variance."""
    # Quantizing a standardized feature leaves few distinct values, so exact quantiles are cheap.
    quantized = [f"rint({feature} * 1000)" for feature in features]
    probabilities = [i / k for i in range(1, k)]
    quantiles = points.agg(
        *(percentile(F.expr(expr), probabilities) for expr in quantized)
    ).first()
    splits = [
        " + ".join(f"int({expr} > {bound!r}D)" for bound in bounds)
        for expr, bounds in zip(quantized, quantiles)
    ]
    assigned = points.selectExpr(
        *features, f"posexplode(array({', '.join(splits)})) AS (cut, cluster)"
    )
    # Maximizing the between-cluster sum of squares minimizes the within-cluster sum of squares.
    between_ss = dict.fromkeys(splits, 0.0)
    clusters = assigned.groupBy("cut", "cluster").agg(count("*"), *map(avg, features))
    for split_index, _, size, *mean in clusters.collect():
        between_ss[splits[split_index]] += size * sum(coord * coord for coord in mean)
    return max(splits, key=lambda split: steady(between_ss[split]))


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < k:
        min_distance_sql = f"array_min({_squared_distances_sql(features, centroids)})"
        squared_distance, *point = points.selectExpr(
            f"max(struct({min_distance_sql}, {', '.join(features)}))"
        ).first()[0]
        if squared_distance <= _SQUARED_DISTANCE_EPSILON:
            break
        centroids = [*centroids, point]
    return centroids


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.005,
    max_iterations: int = 100,
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    ``points`` must be materialized and its ``features`` standardized. The algorithm converges when
    the fraction of points that would be reassigned is at most ``tolerance``. Raises
    :class:`ConvergenceError` if that takes more than ``max_iterations``.
    """
    row_count = points.count()
    if not row_count:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    assignment_sql = candidate_sql = _best_quantile_split_sql(points, features, k)
    agg_exprs = [
        F.expr("count_if(old != cluster) AS moved"),
        array(*map(avg, features)).alias("mean"),
    ]
    means, can_converge = {}, False
    for _ in range(max_iterations):
        assigned = points.selectExpr(
            *features, f"{assignment_sql} AS old", f"{candidate_sql} AS cluster"
        )
        clusters = sorted(assigned.groupBy("cluster").agg(*agg_exprs).collect())
        if can_converge and sum(row.moved for row in clusters) <= tolerance * row_count:
            break
        assignment_sql, means = candidate_sql, {
            row.cluster: list(map(steady, row.mean)) for row in clusters
        }
        centroids = _reseed_empty_clusters(points, features, list(means.values()), k)
        candidate_sql = _nearest_centroid_sql(features, centroids)
        can_converge = len(centroids) == len(means)
    else:
        raise ConvergenceError(
            f"the clusters are still moving after {max_iterations} iterations"
        )

    when_clauses = " ".join(
        f"WHEN {cluster} THEN {_squared_distance_sql(features, mean)}"
        for cluster, mean in means.items()
    )
    clustered = points.withColumn("cluster", F.expr(assignment_sql))
    return clustered.withColumn(
        "distance", F.expr(f"sqrt(CASE cluster {when_clauses} END)")
    )
