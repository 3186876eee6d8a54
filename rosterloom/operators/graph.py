"""Iterative graph algorithms on a DataFrame of edges from ``src`` to ``dst``.

Every loop saves its state to the shared checkpoint directory, which truncates lineage and avoids
recomputing from the first iteration after an executor is lost. The edges are read more than once,
so they should be a plain scan or materialized.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when, zeroifnull

from rosterloom.operators.skew import salted_join
from rosterloom.sources.scratch import materialize, spill

_LEVELS_PER_MERGE = 16
_STEPS_PER_SPILL = 4


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every ``node`` reachable at any depth, excluding the start nodes themselves.

    ``depth`` is the shortest distance, and ``parent`` is the smallest predecessor one level up.
    """
    frontier = materialize(start_nodes.select("node").distinct())
    visited = frontier.selectExpr("node", "node AS parent", "0 AS depth").limit(0)
    # Most edges point back to a start node. Drop them and partition the rest once for all levels.
    outward_edges = salted_join(
        edges, frontier.toDF("dst"), ["dst"], ["src"], "left_anti"
    )
    edges = materialize(outward_edges).repartition("src").persist()
    try:
        for depth in count(1):
            frontier = materialize(
                edges.join(
                    frontier.select(col("node").alias("src")), "src", "left_semi"
                )
                .groupBy(col("dst").alias("node"))
                .agg(F.min("src").alias("parent"))
                .join(visited.select("node"), "node", "left_anti")
            )
            if frontier.isEmpty():
                return visited
            visited = visited.unionByName(frontier.withColumn("depth", lit(depth)))
            if depth % _LEVELS_PER_MERGE == 0:
                visited = spill(visited)
    finally:
        edges.unpersist()


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its target's smallest neighbour, counting the changes in ``moved``."""
    min_neighbors = edges.groupBy(col("src").alias("dst")).agg(
        F.min("dst").alias("least")
    )
    return (
        salted_join(edges, min_neighbors, ["dst"], ["src"], "left")
        .groupBy("src", coalesce("least", "dst").alias("dst"))
        .agg(F.count("least").alias("moved"))
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node and all its other targets to its smallest target, ``least``."""
    source = when(col("dst") == col("least"), col("src")).otherwise(col("dst"))
    linked = salted_join(edges, nodes, ["src"], ["dst"]).select(source, "least")
    return linked.toDF("src", "dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, which itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain converges in a few iterations. Edges are
    always directed from the larger node to the smaller one.
    """
    edges = materialize(
        edges.filter(col("src") != col("dst"))
        .select(greatest("src", "dst").alias("src"), least("src", "dst").alias("dst"))
        .distinct()
    )
    converged = ((F.sum("moved") == 0) & (F.count("*") == 1)).alias("settled")
    for step in count(1):
        edges = materialize(_large_star(edges))
        nodes = materialize(
            edges.groupBy("src").agg(F.min("dst").alias("least"), converged)
        )
        if nodes.filter("NOT settled").isEmpty():
            return nodes.select("src", "least").toDF("node", "component")
        checkpoint = spill if step % _STEPS_PER_SPILL == 0 else materialize
        edges = checkpoint(_small_star(edges, nodes))


def resolve_pointers(pointers: DataFrame, max_hops: int) -> DataFrame:
    """Follow up to ``max_hops`` pointers from each ``src``; return the final ``dst`` and ``hops``.

    Each ``src`` must have one pointer. Pointer doubling keeps the number of joins logarithmic in
    ``max_hops``; a cycle simply exhausts the limit. The joins form a single plan with any skewed
    target on the left side, where adaptive query execution can split it.
    """
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")

    def compose_paths(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.join(right.toDF("dst", "next", "more"), "dst", "left")
        hops = col("hops") + coalesce("more", lit(0))
        return joined.select("src", coalesce("next", "dst"), hops).toDF(*left.columns)

    paths = single_hop = pointers.select("src", "dst", lit(1).alias("hops"))
    for bit in f"{max_hops:b}"[1:]:
        paths = compose_paths(paths, paths)
        if bit == "1":
            paths = compose_paths(paths, single_hop)
    return paths


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node``, running fixed iterations from uniform scores.

    Dangling nodes distribute their score evenly over all nodes, as does the teleport term. Scores
    sum to 1, so together these two account for all the mass not propagated along edges.
    """
    num_nodes = max(nodes.count(), 1)
    weights = edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    # Partition and sort once so that each iteration shuffles only the scores.
    links = edges.join(weights, "src").selectExpr("src AS node", "dst", "share")
    links = links.repartition("node").sortWithinPartitions("node").persist()
    contribs = nodes.select("node", lit(0.0).alias("mass")).limit(0)
    score = lit(1 / num_nodes)
    try:
        for _ in range(iterations):
            contribs = materialize(
                links.join(contribs.hint("merge"), "node", "left")
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(score * col("share")).alias("mass"))
            )
            propagated_mass = contribs.agg(F.sum("mass")).first()[0] or 0
            score = zeroifnull("mass") + (1 - propagated_mass) / num_nodes
    finally:
        links.unpersist()
    return nodes.join(contribs, "node", "left").select("node", score.alias("score"))
