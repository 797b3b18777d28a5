"""Subtree sums for every node of a forest, using centroid decomposition.

Propagating totals from children to parents takes one iteration per level, and a long conversation
has thousands of levels. Splitting each component at its centroid halves its weight instead, so the
number of iterations is logarithmic in the size of the forest, regardless of its shape.

The nodes whose subtrees hold more than half of the component's weight form a heavy path from the
root, ending at the centroid. The centroid's subtree total is added to each node on that path, and
the centroid is removed. This leaves one component above it and one for each of its children. Each
node's value is therefore added to each ancestor exactly once, in the iteration that separates them.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from strikelens.operators.joins import lookup_join
from strikelens.workspace import materialize_parquet, get_parallelism

_NODES_PER_SHARD = 100_000


def compute_subtree_totals(
    nodes: DataFrame, paths: DataFrame, values: Sequence[str], task_nodes: int = 1024
) -> DataFrame:
    """Return each ``node`` with the sums of the integer columns ``values`` over its subtree.

    ``nodes`` must also have ``parent``, ``top`` (the root of the node's tree), a ``weight`` greater
    than the sum of its children's weights, and ``path`` (the ID of any path from the root that
    passes through the node). ``paths`` has one row per ``node`` of each ``path``.

    Components with more than ``task_nodes`` nodes are split using joins, so they are never
    collected into a single task. Smaller components are hash-partitioned into shards, where the
    same algorithm runs in memory.
    """
    initial_totals = (lit(0).cast("long").alias(f"total_{name}") for name in values)
    pending_df = nodes.select(
        "node", "parent", "top", "weight", "path", *values, *initial_totals
    )
    small_dfs = []
    while not (
        large_df := _find_large_components(pending_df, max(task_nodes, 1))
    ).isEmpty():
        joined_df = lookup_join(pending_df, large_df, ["top"])
        small_dfs.append(joined_df.filter(isnull("whole_weight")).drop("whole_weight"))
        pending_df = materialize_parquet(
            _split(joined_df.filter(isnotnull("whole_weight")), paths, values)
        )
    shards = max(
        math.ceil(nodes.count() / _NODES_PER_SHARD),
        4 * get_parallelism(nodes.sparkSession),
    )
    return _rollup_in_shards(
        reduce(DataFrame.unionByName, small_dfs, pending_df), values, shards
    )


def compute_subtree_totals_local(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree totals in memory. Each array row is a node, and a root is its own parent."""
    node_ids = np.arange(len(parents))
    weights = weights.copy()
    totals = np.zeros_like(values)
    is_active = np.ones(len(parents), bool)
    while is_active.any():
        roots = _tops(parents)
        on_heavy_path = is_active & (2 * weights > weights[roots])
        is_centroid = on_heavy_path.copy()
        is_centroid[parents[on_heavy_path & (parents != node_ids)]] = False
        centroid_by_root = node_ids.copy()
        centroid_by_root[roots[is_centroid]] = node_ids[is_centroid]
        centroids = centroid_by_root[roots[on_heavy_path]]

        parents = np.where(is_centroid, node_ids, parents)
        subtree_sums = np.zeros_like(values)
        np.add.at(subtree_sums, _tops(parents), values)
        totals[on_heavy_path] += subtree_sums[centroids]
        weights[on_heavy_path] -= weights[centroids]
        parents = np.where(is_centroid[parents], node_ids, parents)
        is_active &= ~is_centroid
    return totals


def _tops(parents: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return parents


def _find_large_components(nodes: DataFrame, limit: int) -> DataFrame:
    sizes_df = nodes.groupBy("top").agg(
        count("*").alias("n"), F.max("weight").alias("whole_weight")
    )
    return materialize_parquet(sizes_df.filter(col("n") > limit).drop("n"))


def _split(nodes: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """Split every component at its centroid, which becomes a singleton with its values zeroed."""
    node, weight = col("node"), col("weight")
    on_heavy_path = 2 * weight > col("whole_weight")
    is_centroid = node == col("centroid")
    is_descendant = isnotnull("branch") & ~on_heavy_path

    centroid_aggs = min_by(node, weight).alias("centroid"), F.min(weight).alias(
        "cut_weight"
    )
    with_centroid_df = lookup_join(
        nodes, nodes.filter(on_heavy_path).groupBy("top").agg(*centroid_aggs), ["top"]
    )
    children_df = with_centroid_df.filter(col("parent") == col("centroid")).select(
        "node", "top"
    )
    branches_df = lookup_join(paths, children_df, ["node"], "inner").withColumnRenamed(
        "node", "branch"
    )
    with_branch_df = materialize_parquet(
        lookup_join(with_centroid_df, branches_df, ["top", "path"])
    )

    sum_aggs = (F.sum(name).alias(f"cut_{name}") for name in values)
    subtree_sums_df = (
        with_branch_df.filter(is_centroid | is_descendant).groupBy("top").agg(*sum_aggs)
    )
    remaining_weight = when(on_heavy_path, weight - col("cut_weight")).otherwise(weight)
    updates = {
        "top": when(is_centroid, node)
        .when(is_descendant, col("branch"))
        .otherwise(col("top")),
        "weight": when(is_centroid, 1).otherwise(remaining_weight),
    }
    for name in values:
        increment = when(on_heavy_path, col(f"cut_{name}")).otherwise(0)
        updates[f"total_{name}"] = col(f"total_{name}") + increment
        updates[name] = when(is_centroid, 0).otherwise(col(name))
    updated_df = lookup_join(with_branch_df, subtree_sums_df, ["top"]).withColumns(
        updates
    )
    return updated_df.select(*nodes.columns).drop("whole_weight")


def _rollup_in_shards(
    nodes: DataFrame, values: Sequence[str], shards: int
) -> DataFrame:
    def rollup_shard(table: pa.Table) -> pa.Table:
        parent_ids = pc.if_else(
            pc.equal(table["node"], table["top"]), table["node"], table["parent"]
        )
        local_totals = compute_subtree_totals_local(
            pc.index_in(parent_ids, table["node"]).to_numpy(),
            table["weight"].to_numpy(),
            np.column_stack([table[name].to_numpy() for name in values]),
        )
        totals = {
            name: pc.add(table[f"total_{name}"], delta)
            for name, delta in zip(values, local_totals.T)
        }
        return pa.table({"node": table["node"], **totals})

    schema_df = nodes.select(
        "node", *(col(f"total_{name}").alias(name) for name in values)
    )
    sharded_df = nodes.withColumn("shard", pmod(xxhash64("top"), shards))
    return sharded_df.groupBy("shard").applyInArrow(
        rollup_shard, schema_df.schema.toNullable()
    )
