"""Per-group linear regression with the Huber loss, which is robust to outliers.

The loss is convex and piecewise quadratic, and is minimised with damped Newton steps. Each step
needs only nine sums over a group's points. Groups that fit in a task are solved there in batches of
thousands; larger groups use the same steps with one Spark aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from strikelens.operators.joins import lookup_join, null_safe_join
from strikelens.workspace import materialize, repartition_across_cores

# Layout of the solver state, which has one row per group. A line is an intercept and a slope over
# u, which is x centred on its mean and divided by its range.
_LINE = slice(0, 2)
_TRIAL = slice(2, 4)
_DAMPING = 4
_DONE = 5
_SUMS = slice(6, 15)
# The sums at the best line so far: the loss, its negative gradient (_PULL), and the moments of u
# over the inliers and over all points with their weights.
_LOSS = 6
_PULL = slice(7, 9)
_INLIER_MOMENTS = slice(9, 12)
_WEIGHTED_MOMENTS = slice(12, 15)

_MIN_DAMPING = 1e-9
_RELATIVE_TOLERANCE = 1e-11


def _init_search_state(intercepts: np.ndarray) -> np.ndarray:
    """Initialise the solver state with a horizontal trial line at each group's intercept."""
    state = np.zeros((intercepts.size, _SUMS.stop))
    state[:, _TRIAL.start], state[:, _DAMPING], state[:, _LOSS] = (
        intercepts,
        0.5,
        np.inf,
    )
    return state


def _newton_step(state: np.ndarray, damping: np.ndarray | float) -> np.ndarray:
    """Compute the damped step: 0 is pure Newton, 1 is IRLS, which never increases the loss."""
    hessian = (1 - damping) * state[:, _INLIER_MOMENTS] + damping * state[
        :, _WEIGHTED_MOMENTS
    ]
    m0, m1, m2 = hessian.T
    neg_grad0, neg_grad1 = state[:, _PULL].T
    determinant = np.maximum(m0 * m2 - m1 * m1, 1e-30 * m0 * m2 + np.finfo(float).tiny)
    return (
        np.array([m2 * neg_grad0 - m1 * neg_grad1, m0 * neg_grad1 - m1 * neg_grad0])
        / determinant
    ).T


def _update_search_state(state: np.ndarray, trial_sums: np.ndarray) -> np.ndarray:
    """Accept each trial line that lowered the loss, adjust the damping and propose the next one."""
    state = state.copy()
    improved = trial_sums[:, 0] < state[:, _LOSS]
    state[improved, _LINE], state[improved, _SUMS] = (
        state[improved, _TRIAL],
        trial_sums[improved],
    )
    stalled = ~improved & (state[:, _DAMPING] == 1)
    damping = state[:, _DAMPING] * np.where(improved, 0.25, 8)
    state[:, _DAMPING] = np.clip(damping, _MIN_DAMPING, 1)
    state[:, _TRIAL] = state[:, _LINE] + _newton_step(state, state[:, [_DAMPING]])
    decrement = np.abs(
        (state[:, _PULL] * _newton_step(state, _MIN_DAMPING)).sum(axis=1)
    )
    state[:, _DONE] = stalled | (
        decrement <= _RELATIVE_TOLERANCE * state[:, _LOSS] + 1e-24
    )
    return state


def _point_terms(u, residual, clipped_residual, is_inlier, weight) -> list:
    """Return each point's contribution to the nine sums. Accepts NumPy arrays or Spark columns."""
    moments = [
        factor * power for factor in (is_inlier, weight) for power in (1.0, u, u * u)
    ]
    return [
        clipped_residual * (residual - 0.5 * clipped_residual),
        clipped_residual,
        clipped_residual * u,
        *moments,
    ]


def _solve_in_task(xs: pd.Series, ys: pd.Series, threshold: float) -> pd.DataFrame:
    """Fit a batch of groups with vectorised steps, dropping a group's points once it converges."""
    sizes = xs.map(len).to_numpy()
    x = np.concatenate(xs.to_numpy())
    y = np.concatenate(ys.to_numpy())
    offsets = np.cumsum(sizes) - sizes
    group_ids = np.repeat(np.arange(sizes.size), sizes)
    x_mean = np.add.reduceat(x, offsets) / sizes
    x_range = np.maximum.reduceat(x, offsets) - np.minimum.reduceat(x, offsets)
    u = (x - x_mean[group_ids]) / x_range[group_ids]

    state = _init_search_state(np.add.reduceat(y, offsets) / sizes)
    while group_ids.size:
        u_intercept, u_slope = state[group_ids, _TRIAL].T
        residual = y - u_intercept - u_slope * u
        weight = threshold / np.maximum(np.abs(residual), threshold)
        terms = np.column_stack(
            _point_terms(u, residual, residual * weight, weight == 1, weight)
        )
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        state[group_ids[starts]] = _update_search_state(
            state[group_ids[starts]], np.add.reduceat(terms, starts)
        )
        pending = state[group_ids, _DONE] == 0
        group_ids = group_ids[pending]
        u = u[pending]
        y = y[pending]

    u_intercept, u_slope = state[:, _LINE].T
    slope = u_slope / x_range
    return pd.DataFrame(
        {
            "slope": slope,
            "intercept": u_intercept - slope * x_mean,
            "loss": state[:, _LOSS],
        }
    )


def _fit_small_groups(
    points: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Collect each group into an array and fit it in a pandas UDF. The caller checks group size."""

    @pandas_udf("slope double, intercept double, loss double")
    def fit_udf(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return _solve_in_task(xs, ys, threshold)

    sorted_points = sort_array(collect_list(struct("x", "y")))
    return (
        repartition_across_cores(points, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("n"), sorted_points.alias("points"))
        .where(array_min("points.x") < array_max("points.x"))
        .withColumn("fit", fit_udf("points.x", "points.y"))
        .select(*keys, "n", "fit.*")
    )


def _aggregate_trial_sums(threshold: float) -> Column:
    """Build the aggregate of the nine sums over points joined to their group's solver state."""
    u = (col("x") - col("centre")) / col("span")
    residual = (
        col("y") - col("state")[_TRIAL.start] - col("state")[_TRIAL.start + 1] * u
    )
    weight = threshold / greatest(F.abs(residual), lit(threshold))
    terms = _point_terms(
        u, residual, residual * weight, (weight == 1).cast("double"), weight
    )
    return array(*map(F.sum, terms))


def _fit_large_groups(
    points: DataFrame, group_stats: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Fit groups without collecting their points, using one aggregation per iteration."""

    @pandas_udf("array<double>")
    def init_state_udf(intercepts: pd.Series) -> pd.Series:
        return pd.Series(list(_init_search_state(intercepts.to_numpy())))

    @pandas_udf("array<double>")
    def update_state_udf(states: pd.Series, sums: pd.Series) -> pd.Series:
        state = np.stack(states)
        pending = sums.notna().to_numpy()
        if pending.any():
            state[pending] = _update_search_state(
                state[pending], np.stack(sums[pending].to_numpy())
            )
        return pd.Series(list(state))

    points = materialize(points)
    state_df = materialize(group_stats.withColumn("state", init_state_udf("level")))
    while not (pending_df := state_df.where(col("state")[_DONE] == 0)).isEmpty():
        pending_points = lookup_join(points, pending_df, keys, "inner")
        sums_df = pending_points.groupBy(*keys).agg(
            _aggregate_trial_sums(threshold).alias("sums")
        )
        joined_df = null_safe_join(state_df, sums_df, keys, "left")
        state_df = materialize(
            joined_df.withColumn("state", update_state_udf("state", "sums")).drop(
                "sums"
            )
        )

    state = col("state")
    slope = state[_LINE.start + 1] / col("span")
    intercept = state[_LINE.start] - slope * col("centre")
    return state_df.select(
        *keys,
        "n",
        slope.alias("slope"),
        intercept.alias("intercept"),
        state[_LOSS].alias("loss"),
    )


def fit_huber_regression(
    df: DataFrame,
    x_col: str,
    y_col: str,
    keys: Sequence[str],
    threshold: float = 0.02,
    points_per_task: int = 100_000,
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` to each group with at least two distinct ``x_col`` values.

    A residual's loss is half its square up to ``threshold`` and linear beyond; ``loss`` is the
    minimised total. Groups larger than ``points_per_task`` are never collected into one task.
    """
    points = df.dropna(subset=[x_col, y_col]).select(
        *keys, col(x_col).alias("x"), col(y_col).alias("y")
    )
    large_groups = materialize(
        points.groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg("x").alias("centre"),
            (F.max("x") - F.min("x")).alias("span"),
            avg("y").alias("level"),
        )
        .where(col("n") > points_per_task)
    )
    if large_groups.isEmpty():
        return _fit_small_groups(points, keys, threshold)
    joined_df = lookup_join(points, large_groups.select(*keys, "n"), keys)
    small_df = joined_df.where(isnull("n")).drop("n")
    large_df = joined_df.where(isnotnull("n")).drop("n")
    return _fit_small_groups(small_df, keys, threshold).unionByName(
        _fit_large_groups(
            large_df, large_groups.where(col("span") > 0), keys, threshold
        )
    )
