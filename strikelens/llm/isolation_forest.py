"""Anomaly scores based on the number of random splits needed to isolate a point.

Implements Liu, Ting and Zhou, "Isolation Forest", 2008, trained on normal points only. In such
trees an extreme outlier would simply follow the path of the outermost training point. Each node
therefore stores the range its split was sampled from, and a path terminates there with the
probability that the split would have isolated the point had the range extended to include it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_NODE_DTYPE = np.dtype(
    [("feature", np.intp), ("split", float), ("low", float), ("high", float)]
)
# Padding node below a leaf: it isolates nothing and routes every point to its left child.
_PASSTHROUGH_NODE = (0, math.inf, -math.inf, math.inf)
_POINT_BATCH_SIZE = 512


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row; the children of node ``i`` are ``2i`` and ``2i + 1``.

    ``lengths`` holds the path length for each position on the last level. ``usual_length`` is the
    average path length in a random tree of this size, used to normalize scores.
    """

    nodes: np.ndarray
    lengths: np.ndarray
    usual_length: float

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return expected path lengths, with one row per point and one column per tree."""
        tree_count, width = self.nodes.shape
        tree_ids = np.arange(tree_count)
        node_ids = np.ones((len(points), tree_count), np.intp)
        survival_prob = np.ones(node_ids.shape)
        expected_length = np.zeros(node_ids.shape)
        for depth in range(1, width.bit_length()):
            node = self.nodes[tree_ids, node_ids]
            values = np.take_along_axis(points, node["feature"], 1)
            range_distance = np.maximum(
                np.maximum(node["low"] - values, values - node["high"]), 0
            )
            isolation_prob = (
                survival_prob
                * range_distance
                / (range_distance + node["high"] - node["low"])
            )
            expected_length += depth * isolation_prob
            survival_prob -= isolation_prob
            node_ids = 2 * node_ids + (values >= node["split"])
        return (
            expected_length + survival_prob * self.lengths[tree_ids, node_ids - width]
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score between 0 and 1 for each point; shorter paths score higher."""
        batches = np.array_split(points, 1 + len(points) // _POINT_BATCH_SIZE)
        mean_lengths = np.concatenate(
            [self.path_lengths(batch).mean(1) for batch in batches]
        )
        return 2 ** (-mean_lengths / self.usual_length)

    def score(self, features: Column) -> Column:
        """Apply ``scores`` to an ``array<double>`` column."""

        @arrow_udf("double")
        def anomaly_score(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.scores(rows.flatten().to_numpy().reshape(len(rows), -1))
            )

        return anomaly_score(features)


def fit_isolation_forest(
    points: np.ndarray, tree_count: int, sample_size: int, margin: float, seed: int
) -> IsolationForest:
    """Fit each tree on its own subsample of ``sample_size`` from the non-empty ``points``.

    Splits are sampled from the range of a node's points, widened by ``margin`` at both ends. As a
    result, differences well below the margin rarely isolate a point, and a feature that is constant
    across the training points can still isolate a distant outlier.
    """
    if margin <= 0:
        raise ValueError(f"margin must be above 0, not {margin}")
    rng = np.random.default_rng(seed)
    sample_size = min(sample_size, len(points))
    height = max((sample_size - 1).bit_length(), 1)
    nodes = np.full((tree_count, 2**height), np.array(_PASSTHROUGH_NODE, _NODE_DTYPE))
    lengths = np.zeros(nodes.shape)

    def build_subtree(tree_id: int, node_id: int, samples: np.ndarray) -> None:
        depth = node_id.bit_length() - 1
        if depth == height or len(samples) <= 1:
            leaf_index = (node_id << (height - depth)) - 2**height
            lengths[tree_id, leaf_index] = depth + average_path_length(len(samples))
            return
        feature = rng.integers(points.shape[1])
        values = samples[:, feature]
        low = values.min() - margin
        high = values.max() + margin
        split = rng.uniform(low, high)
        nodes[tree_id, node_id] = feature, split, low, high
        build_subtree(tree_id, 2 * node_id, samples[values < split])
        build_subtree(tree_id, 2 * node_id + 1, samples[values >= split])

    for tree_id in range(tree_count):
        build_subtree(tree_id, 1, rng.choice(points, sample_size, replace=False))
    return IsolationForest(nodes, lengths, average_path_length(max(sample_size, 2)))


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return 2 * sum(1 / count for count in range(2, size + 1))
