"""Gradient-boosted trees with isotonic calibration, trained with Spark ML and evaluated in SQL."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    greatest,
    least,
    lit,
    when,
)

from strikelens.llm.columns import bind_once, typed_literal
from strikelens.workspace import materialize_parquet

_TREES_SCHEMA = "array<array<struct<feature: int, value: double, low: int, high: int>>>"
_RAMPS_SCHEMA = "array<struct<start: double, width: double, rise: double>>"
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# Boosting runs one job per tree level, so startup overhead would dominate small tasks.
_EXAMPLES_PER_TASK = 20_000
_LOGISTIC_KNOTS = [(logit / 2, 1 / (1 + math.exp(-logit))) for logit in range(-8, 9)]


@dataclass(frozen=True)
class CalibratedTrees:
    """A classifier stored as plain data. Unlike a Spark ML model, it can score array elements.

    Each tree is a list of nodes in preorder. ``value`` is the split threshold, or the leaf weight
    if the node has no ``feature``. The probability is a piecewise linear function of the margin:
    ``floor`` plus the contribution of each segment in ``ramps``.
    """

    floor: float
    depth: int = 0
    trees: list[list[dict]] = field(default_factory=list)
    ramps: list[dict] = field(default_factory=list)

    def margin(self, features: Column) -> Column:
        """Return the raw margin for a ``features`` array: the sum of each tree's leaf weight."""

        def predict_tree(tree: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_left = values[node["feature"]] <= node["value"]
                child = tree[when(is_left, node["low"]).otherwise(node["high"])]
                return when(node["feature"].isNull(), node).otherwise(child)

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                "value"
            ]

        trees = typed_literal(self.trees, _TREES_SCHEMA)
        return bind_once(
            features,
            lambda values: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, values)
            ),
        )

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability of label 1, in the range [0, 1]."""

        def calibrate(margin: Column) -> Column:
            def add_ramp(acc: Column, ramp: Column) -> Column:
                return acc + ramp["rise"] * _clamp(
                    (margin - ramp["start"]) / ramp["width"]
                )

            return _clamp(
                aggregate(
                    typed_literal(self.ramps, _RAMPS_SCHEMA), lit(self.floor), add_ramp
                )
            )

        return bind_once(self.margin(features), calibrate)


def fit_calibrated_trees(
    examples_df: DataFrame, tree_count: int, depth: int, min_leaf_weight: int = 2
) -> CalibratedTrees:
    """Train on ``features``, a binary ``label`` and a ``weight``, split by a low-cardinality ``fold``.

    A quarter of each label's folds is held out for calibration. If a label has only one fold, that
    fold is used for training and the default logistic curve replaces isotonic calibration. Each
    leaf has a total sample weight of at least ``min_leaf_weight``. If only one label is present,
    the model always predicts it; for empty input, it predicts 0.
    """
    label = col("label").cast("double")
    fold = col("fold")
    examples_df = materialize_parquet(
        examples_df.select("features", label, fold, col("weight").cast("double"))
    )
    fold_stats = (
        examples_df.groupBy("label", "fold")
        .agg(F.count("*"), F.sum("weight"))
        .collect()
    )
    weights = {
        (label_value, fold_id): weight for label_value, fold_id, _, weight in fold_stats
    }
    folds = [
        sorted(fold_id for fold_label, fold_id in weights if fold_label == y)
        for y in (0, 1)
    ]
    if not all(folds):
        return CalibratedTrees(floor=float(bool(folds[1])))
    held_out = [
        fold_ids[: min(math.ceil(len(fold_ids) / 4), len(fold_ids) - 1)]
        for fold_ids in folds
    ]
    is_held_out = when(label == 0, fold.isin(held_out[0])).otherwise(
        fold.isin(held_out[1])
    )
    examples_df = examples_df.coalesce(
        1 + sum(count for _, _, count, _ in fold_stats) // _EXAMPLES_PER_TASK
    )

    train_weight = sum(
        weights[y, fold_id] for y in (0, 1) for fold_id in folds[y][len(held_out[y]) :]
    )
    booster = GBTClassifier(
        maxIter=tree_count,
        maxDepth=depth,
        weightCol="weight",
        minWeightFractionPerNode=min(min_leaf_weight / train_weight, 0.25),
        stepSize=0.3,
        maxBins=256,
        seed=0,
    ).fit(
        examples_df.filter(~is_held_out).withColumn(
            "features", array_to_vector("features")
        )
    )
    trees = [
        _parse_subtree(_NODE_PATTERN.finditer(tree.toDebugString), weight)
        for tree, weight in zip(booster.trees, booster.treeWeights)
    ]
    knots = _LOGISTIC_KNOTS
    if all(held_out):
        margin = CalibratedTrees(0.0, depth, trees).margin(col("features"))
        label_weights = (
            sum(weights[y, fold_id] for fold_id in folds[y]) for y in (0, 1)
        )
        knots = _fit_isotonic_knots(
            examples_df.filter(is_held_out).withColumn("features", margin),
            *label_weights,
        )
    ramps = [
        {"start": start, "width": stop - start, "rise": high - low}
        for (start, low), (stop, high) in pairwise(knots)
        if high > low
    ]
    return CalibratedTrees(knots[0][1], depth, trees, ramps)


def _fit_isotonic_knots(
    margins_df: DataFrame, neg_weight: float, pos_weight: float
) -> list[tuple[float, float]]:
    """Fit isotonic regression and return (margin, probability) knots, given each label's total weight."""
    # Platt's target smoothing: a label observed n times gets probability (n + 1) / (n + 2).
    target = when(col("label") == 1, 1 - 1 / (pos_weight + 2)).otherwise(
        1 / (neg_weight + 2)
    )
    model = IsotonicRegression(weightCol="weight").fit(
        margins_df.withColumn("label", target)
    )
    return list(zip(model.boundaries.tolist(), model.predictions.tolist()))


def _parse_subtree(
    node_matches: Iterator[re.Match], weight: float, root: int = 0
) -> list[dict]:
    """Parse the next subtree of a preorder debug string, indexing its nodes from ``root``."""
    feature, threshold, prediction = next(node_matches).groups()
    if prediction:
        return [{"value": weight * float(prediction)}]
    left = _parse_subtree(node_matches, weight, root + 1)
    right = _parse_subtree(node_matches, weight, root + 1 + len(left))
    split = {"feature": int(feature), "value": float(threshold)}
    return [split | {"low": root + 1, "high": root + 1 + len(left)}, *left, *right]


def _clamp(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))
