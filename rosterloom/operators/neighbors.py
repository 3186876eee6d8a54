"""Approximate nearest neighbours within groups of any size.

Points are sorted along several randomly rotated Z-order curves, and each curve is split into small
blocks. An exact search within each block returns only the top k neighbours per point. Nearby points
share a block on at least one curve about 99% of the time in six dimensions, and results are exact
for a group that fits in one block.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from rosterloom.operators.ordering import with_running_aggregate
from rosterloom.operators.skew import salted_join
from rosterloom.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Coordinates are standardized, so they fit in fixed point with 17 integer and 23 fractional bits.
_WHOLE_BITS, _FRACTION_BITS = 17, 23


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _z_order_keys(vectors: pa.Array, curves: pa.Array) -> pa.Array:
    """Compute Z-order keys by rotating, shifting and bit-interleaving each point's coordinates."""
    points = _to_matrix(vectors).copy()
    curves = curves.to_numpy()
    num_points, dimensions = points.shape
    for curve in np.unique(curves):
        rng = np.random.default_rng(curve)
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        shift = rng.uniform(0.25, 0.75, dimensions) * 2**_WHOLE_BITS
        points[curves == curve] = points[curves == curve] @ rotation + shift
    fixed_point = (points.clip(0, 2**_WHOLE_BITS - 1) * 2**_FRACTION_BITS).astype(">u8")
    bits = np.unpackbits(
        fixed_point.view(np.uint8).reshape(num_points, dimensions, 8), axis=2
    )
    interleaved = bits[:, :, -(_WHOLE_BITS + _FRACTION_BITS) :].transpose(0, 2, 1)
    keys = np.packbits(interleaved.reshape(num_points, -1), axis=1)
    return pa.array([key.tobytes() for key in keys], pa.binary())


def _search_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    ids = block["id"]
    points = _to_matrix(block["vector"].combine_chunks())
    squared_distances = sum(np.subtract.outer(axis, axis) ** 2 for axis in points.T)
    np.fill_diagonal(squared_distances, np.inf)
    k = min(k, len(points) - 1)
    query_idx = np.repeat(np.arange(len(points)), k)
    neighbor_idx = np.argpartition(squared_distances, k, axis=1)[:, :k].ravel()
    return pa.table(
        {
            "group": block["group"].take(query_idx),
            "id": ids.take(query_idx),
            "neighbor": ids.take(neighbor_idx),
            "distance": np.sqrt(squared_distances[query_idx, neighbor_idx]),
        }
    )


def nearest_neighbors(
    points: DataFrame, k: int, curves: int = 8, block_size: int = 256
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each ``id`` within its ``group``.

    ``vector`` should be standardized. Returns ``group``, ``id``, the 1-based rank ``place``,
    ``neighbor`` and the exact Euclidean ``distance``. More ``curves`` improve recall.
    """
    if block_size < 2 * (k + 1):
        raise ValueError("a half-full block must still hold a point and k neighbours")
    points = materialize(points.select("group", "id", "vector"))
    group_sizes = points.groupBy("group").agg(count("*").alias("size"))
    last_curve = when(col("size") > block_size, curves - 1).otherwise(0)
    keyed = materialize(
        salted_join(points, group_sizes, ["group"], ["id"])
        .withColumn("curve", explode(sequence(lit(0), last_curve)))
        .withColumn("key", arrow_udf(_z_order_keys, "binary")("vector", "curve"))
    )
    ranked = with_running_aggregate(
        keyed, ["group", "curve"], ["key", "id"], F.sum, lit(1), "rank"
    )
    # Size the blocks evenly so that none has too few points.
    block_id = floor((col("rank") - 1) * ceil(col("size") / block_size) / col("size"))

    def search(rows: pa.Table) -> pa.Table:
        return _search_block(rows, k)

    pairs = points.selectExpr("group", "id", "id AS neighbor", "double(0) AS distance")
    candidates = (
        ranked.select("group", "id", "vector", "curve", block_id.alias("block"))
        .groupBy("group", "curve", "block")
        .applyInArrow(search, pairs.schema.toNullable())
    )
    # A point has at most k candidates per curve.
    top_k = F.slice(sort_array(collect_set(struct("distance", "neighbor"))), 1, k)
    return (
        candidates.groupBy("id", "group")
        .agg(top_k.alias("best"))
        .select("group", "id", posexplode("best"))
        .select(
            "group",
            "id",
            (col("pos") + 1).alias("place"),
            "col.neighbor",
            "col.distance",
        )
    )
