"""Skew-resistant ranking and running aggregates that avoid sending a large group to a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from strikelens.operators.joins import hot_keys, lookup_join, null_safe_join
from strikelens.workspace import materialize

_SLICE_COLUMN = "_slice"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``pos``.

    Spark applies the limit in every map task before the shuffle (a partial ``WindowGroupLimit``),
    so each task shuffles at most ``n`` rows per group. This applies only for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default); use ``with_row_numbers``
    for larger limits.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("pos", row_number).filter(col("pos") <= n)


def newest(df: DataFrame, keys: Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``precedence`` columns."""
    return top_n_per_group(df, keys, [desc(name) for name in precedence], 1).drop("pos")


def with_row_numbers(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add the 1-based row number within each group as ``pos``, and the group size as ``group_n``.

    Rows are range-partitioned evenly across the cluster and sorted. Partition offsets are computed
    from just one count per group and partition. ``order`` must have no ties.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    slice_stats_df = sorted_df.groupBy(*keys, _SLICE_COLUMN).agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = slice_stats_df.select(
        *keys,
        _SLICE_COLUMN,
        (
            F.sum("size").over(group_window.orderBy(_SLICE_COLUMN)) - col("last_serial")
        ).alias("_shift"),
        F.sum("size").over(group_window).alias("group_n"),
    )
    row_number = (col("_serial") + col("_shift")).alias("pos")
    return lookup_join(sorted_df, offsets_df, [*keys, _SLICE_COLUMN]).select(
        *df.columns, row_number, "group_n"
    )


def with_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
    *,
    greatest: bool,
    slices: Column | None = None,
) -> DataFrame:
    """Add the running max or min of each of ``values`` over the group's strictly preceding rows.

    The max of a struct that starts with the order columns gives the most recent value. Large groups
    are split into slices that are scanned in parallel, and their ``keys`` must not be null.
    ``slices`` is a slice number that increases with ``order``, with a bounded row count per slice.
    If it is omitted, hot keys and their range boundaries are found by sampling, and all other groups
    are scanned without slicing.
    """
    scan = _RunningExtremeScan(keys, order, values, greatest)
    if slices is not None:
        sliced_df = df.withColumn(_SLICE_COLUMN, slices)
        return scan.across_slices(sliced_df, sliced_df)

    df = materialize(df)
    hot_keys_df = hot_keys(df, keys)
    if hot_keys_df.isEmpty():
        return scan.within(df, keys)
    # Materialize so that the scan and the slice aggregates use the same sampled range boundaries.
    skewed_df = null_safe_join(df, hot_keys_df, keys, "left_semi").repartitionByRange(
        *keys, *order
    )
    sliced_df = materialize(skewed_df.withColumn(_SLICE_COLUMN, spark_partition_id()))
    repartitioned_df = sliced_df.repartitionById(
        sliced_df.rdd.getNumPartitions(), _SLICE_COLUMN
    )
    non_skewed_df = scan.within(
        null_safe_join(df, hot_keys_df, keys, "left_anti"), keys
    )
    return non_skewed_df.unionByName(scan.across_slices(repartitioned_df, sliced_df))


@dataclass(frozen=True)
class _RunningExtremeScan:
    """Parameters of ``with_running_extreme`` and its two execution strategies."""

    keys: Sequence[str]
    order: SortOrder
    values: Mapping[str, Column]
    greatest: bool

    def _extreme(self, value: Column | str) -> Column:
        return F.max(value) if self.greatest else F.min(value)

    def within(self, df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        """Compute the running max or min over ``partition_keys``, with each group in a single task."""
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        return df.withColumns(
            {
                name: self._extreme(value).over(window)
                for name, value in self.values.items()
            }
        )

    def across_slices(
        self, scan_input_df: DataFrame, agg_input_df: DataFrame
    ) -> DataFrame:
        """Scan each slice independently, then merge in the aggregates of the preceding slices."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        prefix_agg = struct(
            *(self._extreme(name).over(window).alias(name) for name in self.values)
        )
        prefix_df = (
            agg_input_df.groupBy(*slice_keys)
            .agg(
                *(
                    self._extreme(value).alias(name)
                    for name, value in self.values.items()
                )
            )
            .withColumns({"_carry": prefix_agg, "_earlier": count("*").over(window)})
            .filter(col("_earlier") > 0)
            .select(*slice_keys, "_carry")
        )
        combine = F.greatest if self.greatest else least
        combined_columns = (
            combine(name, f"_carry.{name}").alias(name) for name in self.values
        )
        scanned_df = self.within(scan_input_df, slice_keys).join(
            prefix_df, slice_keys, "left"
        )
        return scanned_df.select(*scan_input_df.columns, *combined_columns).drop(
            _SLICE_COLUMN
        )
