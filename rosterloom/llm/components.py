"""Connected components by repeated local contraction.

Edges are partitioned into tiles of bounded size, and each task contracts its tile to star graphs.
A node that appears in several stars connects their roots, giving a smaller graph for the next pass.
Near-duplicate graphs are already close to stars, so two or three passes usually suffice.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, pmod

from rosterloom.llm.arrays import mix64
from rosterloom.llm.batches import Batches, map_batches, to_int64_arrays
from rosterloom.llm.frames import disable_broadcast, materialize
from rosterloom.operators.skew import salted_join

_STARS_SCHEMA = "node bigint, root bigint, rank bigint"


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs of sets in place in a fully path-compressed union-find forest.

    ``roots`` maps each element directly to the smallest element of its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _build_stars(edges: list[np.ndarray]) -> list[np.ndarray]:
    """Contract edges to stars, returning each node, its root and the root's rank."""
    endpoints = np.concatenate(edges, axis=1).ravel()
    # Choose roots in hash order; in id order, a chain might shrink by only one node per pass.
    hashes = mix64(endpoints.view(np.uint64)).view(np.int64)
    ranks, first_idx, inverse_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_idx))
    union_trees(roots, *inverse_idx.reshape(2, -1))
    return [endpoints[first_idx], endpoints[first_idx[roots]], ranks[roots]]


def _contract_edges(tile_links: int, batches: Batches) -> Iterator[list]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        edge_buffer.append(np.stack(to_int64_arrays(batch, "src", "dst")))
        num_edges += len(batch)
        if num_edges > 2 * tile_links:
            yield _build_stars(edge_buffer)
            edge_buffer, num_edges = [], 0
    if edge_buffer:
        yield _build_stars(edge_buffer)


def find_connected_components(edges: DataFrame, tile_links: int) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` should already be materialized.
    """
    num_tiles = max(math.ceil(edges.count() / tile_links), 1)
    partitioned = edges.repartitionById(num_tiles, pmod(F.hash("src"), lit(num_tiles)))
    stars = materialize(
        map_batches(partitioned, partial(_contract_edges, tile_links), _STARS_SCHEMA)
    )
    if num_tiles == 1:
        return stars.selectExpr("node", "root AS component")

    parents = stars.groupBy("node").agg(min_by("root", "rank").alias("parent"))
    parents = disable_broadcast(parents)
    root_edges = stars.join(parents, "node").selectExpr("root AS src", "parent AS dst")
    root_components = find_connected_components(
        materialize(root_edges.filter("src != dst").distinct()), tile_links
    )
    joined = salted_join(
        parents,
        root_components.toDF("parent", "component"),
        ["parent"],
        ["node"],
        "left",
    )
    return joined.select("node", coalesce("component", "parent").alias("component"))
