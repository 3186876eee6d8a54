"""Connected components of a pairwise relation evaluated within groups.

Pairs are never materialized. Members are partitioned into tiles of bounded size. Each task tests
only the pairs in a tile that are not yet connected, and returns one label per member.

An oversized group spans many tiles, with a few pivot members replicated to all of them, so a large
group of mutually linked members is connected in linear time. Members outside the group's largest
component (stragglers) are then compared with all other members, tile by tile, so no link is missed.
With many stragglers this would take quadratic time, so the group is split into finer groups instead.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sign,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rosterloom.llm.arrays import run_start_mask
from rosterloom.llm.batches import (
    Batches,
    map_batches,
    to_int64_arrays,
    split_batches_by_key,
)
from rosterloom.llm.components import find_connected_components, union_trees
from rosterloom.llm.frames import disable_broadcast, materialize
from rosterloom.operators.skew import salted_join

# Takes a batch of members and returns a predicate that tests which pairs of its rows are linked.
LinkPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]
# Assigns nodes to finer groups, such that any two nodes that must be linked still share a group.
RegroupFn = Callable[[DataFrame], DataFrame]
_BLOCK_BYTES = 2 << 20
_STRAGGLER_SLICES = 16
_LABELLED = "node bigint, crowd bigint, weight int, label bigint"


def _label_tiles(relation: LinkPredicateFactory, batches: Batches) -> Iterator[list]:
    """Assign one label to each connected component in a tile, preferring a pivot's label.

    Side 0 is compared with itself, and side 1 with side -1. Yields the old and new labels of
    members whose label changed, and of all members of oversized groups (non-null ``crowd``).
    """
    for block in split_batches_by_key(batches, "tile", "payload", _BLOCK_BYTES):
        is_linked = relation(block)
        tile, side, label, pivot = to_int64_arrays(
            block, "tile", "side", "label", "pivot"
        )
        unique_labels, label_idx = np.unique(label, return_inverse=True)
        roots = np.arange(len(unique_labels))
        row_idx = np.arange(len(block))
        tile_end = np.searchsorted(tile, tile, "right")
        for offset in count(1):
            row_idx = row_idx[row_idx + offset < tile_end[row_idx]]
            if not len(row_idx):
                break
            left = row_idx[side[row_idx] + side[row_idx + offset] == 0]
            left = left[roots[label_idx[left]] != roots[label_idx[left + offset]]]
            if len(left):
                left = left[is_linked(left, left + offset)]
                union_trees(roots, label_idx[left], label_idx[left + offset])

        order = np.lexsort((label, -pivot, roots[label_idx], tile))
        new_label = np.empty_like(label)
        is_component_start = run_start_mask(tile[order], roots[label_idx[order]])
        new_label[order] = label[order[is_component_start]][
            np.cumsum(is_component_start) - 1
        ]
        emit_mask = (new_label != label) | block["crowd"].is_valid().to_numpy(
            zero_copy_only=False
        )
        yield [
            *block.select(["label", "crowd", "weight"]).filter(emit_mask).columns,
            new_label[emit_mask],
        ]


def _labelled(
    placed: DataFrame, nodes: DataFrame, relation: LinkPredicateFactory
) -> DataFrame:
    assignments = placed.select(
        "node", "tile", "side", "label", "pivot", "crowd", "weight"
    )
    with_payload = assignments.join(disable_broadcast(nodes), "node")
    tiles = with_payload.repartition("tile").sortWithinPartitions("tile")
    return materialize(map_batches(tiles, partial(_label_tiles, relation), _LABELLED))


def _assign_slice(num_slices: Column) -> Column:
    return pmod(xxhash64("node", "group"), num_slices)


def _build_initial_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build one tile per group slice, replicating the group's pivots to each."""
    # Pivots are the min and max members under two arbitrary orderings, which are cheap to aggregate.
    sort_keys = [col("node"), F.hash("node")]
    pivots = array(
        *(agg_fn(sort_key) for sort_key in sort_keys for agg_fn in (F.min, F.max))
    )
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        ceil(F.sum("weight") / capacity).alias("slices"),
        pivots.alias("pivots"),
    )
    num_slices = col("slices")
    is_pivot = arrays_overlap("pivots", array(*sort_keys))
    slice_ids = when(is_pivot, sequence(lit(0), num_slices - 1)).otherwise(
        array(_assign_slice(num_slices))
    )
    joined = salted_join(
        members, disable_broadcast(group_stats.filter("size > 1")), ["group"], ["node"]
    )
    return joined.withColumn("slice", explode(slice_ids)).withColumns(
        {
            "tile": xxhash64("group", "slice"),
            "side": lit(0),
            "label": col("node"),
            "pivot": is_pivot.cast("int"),
            "crowd": when(num_slices > 1, col("group")),
        }
    )


def _plan_straggler_tiles(oversized_groups: DataFrame, capacity: int) -> DataFrame:
    """Return a tiling plan for each group that has stragglers.

    ``core`` is the label of the largest component by weight. ``inner`` and ``outer`` are the slice
    counts for that component and for the stragglers, respectively.
    """
    weights = oversized_groups.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    plans = weights.groupBy("group").agg(
        max_by("label", struct("weight", "label")).alias("core"),
        ceil(F.max("weight") / capacity).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / capacity).alias("outer"),
    )
    return materialize(plans.filter("outer > 0"))


def _build_straggler_tiles(oversized_groups: DataFrame, plans: DataFrame) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with the whole group."""
    members = salted_join(oversized_groups, plans, ["group"], ["node"])
    # Straggler slices are numbered first. Each tile pairs a straggler slice with any slice.
    core_slices = col("inner")
    straggler_slices = col("outer")
    in_core = col("label") == col("core")
    own_slice = when(in_core, straggler_slices + _assign_slice(core_slices)).otherwise(
        _assign_slice(straggler_slices)
    )
    paired_slices = sequence(
        lit(0),
        when(in_core, straggler_slices).otherwise(straggler_slices + core_slices) - 1,
    )
    members = members.withColumn("own", own_slice).withColumn(
        "other", explode(paired_slices)
    )
    return members.withColumns(
        {
            "tile": xxhash64("group", least("own", "other"), greatest("own", "other")),
            "side": sign(col("own") - col("other")).cast("int"),
            "pivot": in_core.cast("int"),
            "crowd": lit(None).cast("bigint"),
        }
    )


def _count_remaining_tiles(plans: DataFrame) -> tuple[int, int]:
    """Return the estimated straggler tile count and the maximum straggler slices in any group."""
    num_tiles = F.sum(col("outer") * (col("outer") + col("inner")))
    return plans.agg(*map(zeroifnull, (num_tiles, F.max("outer")))).first()


def find_components_within_groups(
    members: DataFrame,
    nodes: DataFrame,
    relation: LinkPredicateFactory,
    regroup: RegroupFn,
    capacity: int,
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by one of its nodes.

    ``members`` assigns each ``node`` and its ``weight`` to a ``group``, and is read more than once.
    ``nodes`` holds each node's binary ``payload`` and any other columns the relation reads. Two
    nodes are linked if they share a group and satisfy the relation. ``capacity`` is the target
    total weight of a slice.
    """
    pass_results = []

    def run_label_pass(tiles: DataFrame) -> DataFrame:
        pass_results.append(_labelled(tiles, nodes, relation))
        return (
            pass_results[-1]
            .filter("crowd IS NOT NULL")
            .withColumnRenamed("crowd", "group")
        )

    oversized_groups = run_label_pass(_build_initial_tiles(members, capacity))
    plans = _plan_straggler_tiles(oversized_groups, capacity)
    num_tiles, max_straggler_slices = _count_remaining_tiles(plans)
    if max_straggler_slices > _STRAGGLER_SLICES:
        groups_to_split = plans.filter(col("outer") > _STRAGGLER_SLICES)
        members_to_regroup, other_members = (
            salted_join(
                oversized_groups, groups_to_split, ["group"], ["node"], join_type
            )
            for join_type in ("left_semi", "left_anti")
        )
        subgroups = run_label_pass(
            _build_initial_tiles(
                regroup(members_to_regroup.select("node").distinct()), capacity
            )
        )
        regrouped = materialize(other_members.unionByName(subgroups))
        new_plans = _plan_straggler_tiles(regrouped, capacity)
        if (new_num_tiles := _count_remaining_tiles(new_plans)[0]) < num_tiles:
            oversized_groups, plans, num_tiles = regrouped, new_plans, new_num_tiles
    if num_tiles:
        run_label_pass(_build_straggler_tiles(oversized_groups, plans))

    edges = reduce(DataFrame.union, pass_results).selectExpr(
        "node AS src", "label AS dst"
    )
    return find_connected_components(edges.filter("src != dst"), 4 * capacity**2)
