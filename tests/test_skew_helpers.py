"""Tests that skew-aware joins and ordered scans match plain Spark while splitting hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from strikelens.operators import joins, ordering
from strikelens.operators.regression import with_fitted_values, fit_linear_regression
from strikelens.workspace import get_parallelism
from tests.comparing import assert_same_rows, to_sorted_tuples

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the keys are ``hot``, and a tenth of the rest are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(id % 997) END AS key"
    # Sampling depends on partitioning, so pin the partition count regardless of the core count.
    ids_df = spark.range(NUM_ROWS, numPartitions=8)
    return ids_df.selectExpr("id AS quote_id", key_expr, "pmod(hash(id), 50) AS value")


def max_partition_size(df) -> int:
    return max(n for _, n in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("limit", ["10MB", "100", "-1"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_plain_join(configure, facts, limit, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_df = (
        facts.filter("key IS NULL OR key > '5'")
        .groupBy("key")
        .agg(F.max("value").alias("top"))
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = facts.join(renamed_df, expr("key <=> other"), how).drop("other")
    assert_same_rows(joins.lookup_join(facts, lookup_df, ["key"], how), expected_df)
    assert_same_rows(
        joins.lookup_join(facts, lookup_df, ["key"], how, spread_out=True), expected_df
    )
    different_skew_df = facts.filter("key IS NULL")
    assert_same_rows(
        joins.lookup_join(
            facts, lookup_df, ["key"], how, skewed_like=different_skew_df
        ),
        expected_df,
    )


def test_lookup_join_broadcasts_only_within_threshold(configure, capsys, facts):
    lookup_df = facts.select("key").distinct()
    for threshold, expect_broadcast in {"1m": True, "1k": False}.items():
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        joins.lookup_join(facts, lookup_df, ["key"]).explain()
        assert (
            "Exchange hashpartitioning" not in capsys.readouterr().out
        ) == expect_broadcast


def test_lookup_join_splits_hot_key_across_partitions(as_if_large, facts):
    joined_df = joins.lookup_join(facts, facts.select("key").distinct(), ["key"])
    assert max_partition_size(joined_df) < NUM_ROWS / 4


def test_lookup_join_detects_hot_key_from_another_dataframe(as_if_large, facts):
    keys_df = facts.select("key")
    joined_df = joins.lookup_join(
        facts, keys_df.distinct(), ["key"], skewed_like=keys_df.union(keys_df)
    )
    assert max_partition_size(joined_df) < NUM_ROWS / 4


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_spread_out_lookup_join_uses_full_parallelism_on_small_input(
    spark, configure, facts, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    joined_df = joins.lookup_join(
        facts, facts.select("key").distinct(), ["key"], spread_out=True
    )
    assert joined_df.rdd.getNumPartitions() == get_parallelism(spark)
    assert max_partition_size(joined_df) < NUM_ROWS / 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_does_not_shuffle_colocated_rows(as_if_large, capsys, facts, how):
    lookup_df = (
        facts.filter("key IS NULL OR key > '5'")
        .groupBy("key")
        .agg(F.max("value").alias("top"))
    )
    colocated_df = joins.colocate(facts, ["key", "value"], ["quote_id"])
    joined_df = joins.lookup_join(colocated_df, lookup_df, ["key"], how)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )
    expected_df = facts.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    )
    assert_same_rows(joined_df.drop(joins.COLOCATION_COLUMN), expected_df.drop("other"))


def test_colocate_splits_hot_key_but_keeps_subgroups_together(spark, facts):
    colocated_df = joins.colocate(facts, ["key"], ["value"])
    assert (
        max(
            n
            for _, n in colocated_df.groupBy(joins.COLOCATION_COLUMN).count().collect()
        )
        < NUM_ROWS / 8
    )
    groups_df = facts.select("key", "value").distinct()
    assert (
        colocated_df.select("key", "value", joins.COLOCATION_COLUMN).distinct().count()
        == groups_df.count()
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_measured_size_includes_string_length(spark):
    df = spark.createDataFrame(
        [("x" * 1000, 1.0), (None, None)], "text string, number double"
    )
    assert joins.measure_size_bytes(df) == 1000 + 2 * 24


@pytest.mark.parametrize("count", [0, 3, 700])
def test_cross_join_settings_returns_cartesian_product(spark, count):
    settings_df = spark.range(count).selectExpr(
        "string(id) AS label", "nullif(double(id), 1) AS factor"
    )
    joined_df = joins.cross_join_settings(spark.range(4), settings_df)
    assert to_sorted_tuples(joined_df) == [
        (i, *setting) for i in range(4) for setting in to_sorted_tuples(settings_df)
    ]


def test_replicate_rows_requires_at_least_one_copy(spark):
    with pytest.raises(ValueError, match="at least 1"):
        joins.replicate_rows(spark.range(1), 0)


def test_row_numbers_match_window_function(as_if_large, facts):
    order_by = [desc("value"), "quote_id"]
    key_window = Window.partitionBy("key")
    expected_df = facts.withColumns(
        {
            "pos": F.count("*").over(key_window.orderBy(*order_by)),
            "group_n": F.count("*").over(key_window),
        }
    )
    numbered_df = ordering.with_row_numbers(facts, ["key"], order_by)
    assert_same_rows(numbered_df, expected_df)
    assert max_partition_size(numbered_df) < NUM_ROWS / 4


@pytest.mark.parametrize("kept", ["key IS NOT NULL", "key <> 'hot'"])
@pytest.mark.parametrize(("greatest", "aggregate"), [(True, F.max), (False, F.min)])
def test_running_extreme_matches_window_function(
    as_if_large, facts, kept, greatest, aggregate
):
    filtered_df = facts.filter(kept)
    sparse_col = when(col("value") == 7, F.hash("quote_id", "value"))
    ordered_window = Window.partitionBy("key").orderBy("quote_id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    actual_df = ordering.with_running_extreme(
        filtered_df, ["key"], ["quote_id"], {"seen": sparse_col}, greatest=greatest
    )
    assert_same_rows(
        actual_df,
        filtered_df.withColumn("seen", aggregate(sparse_col).over(preceding_window)),
    )
    assert max_partition_size(actual_df) < NUM_ROWS / 4


def test_linear_regression_without_group_keys(spark):
    timings_df = spark.createDataFrame(
        [(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (4.0, None)], ["rows", "secs"]
    )
    assert tuple(
        fit_linear_regression(timings_df, "rows", "secs").first()
    ) == pytest.approx((3, 2, 1, 1))
    assert to_sorted_tuples(with_fitted_values(timings_df, "rows", "secs"))[
        -1
    ] == pytest.approx((4, None, 9, None))
