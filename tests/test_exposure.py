"""Tests that value at risk includes every open position, regardless of join strategy."""

import math
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from strikelens.operators import exposure
from strikelens.operators.exposure import compute_historical_var
from tests.comparing import to_sorted_tuples

ATTACHED_SCHEMA = """ticker string, name string, oi double, type string, k double, t double, s double,
    rf double, hist_vol double"""


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_value_at_risk_handles_null_keys_and_duplicate_rows(spark, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    # A call this deep in the money has a delta of 1, so its loss equals the stock's loss.
    deep_itm_call = ("call", 1.0, 0.5, 100.0, 0.0, 0.2)
    positions = [
        *[("TWINS", name, 2.0) for name in ("a", "a", "b", None)],
        ("TWINS", "closed", 0.0),
        ("TWINS", "unknown", None),
        (None, "a", 3.0),
        ("", "a", 1.0),
        ("NO_RETURNS", "a", 1.0),
    ]
    contracts_df = spark.createDataFrame(
        [(*position, *deep_itm_call) for position in positions], ATTACHED_SCHEMA
    )
    gross_returns = [
        ("TWINS", 0.9),
        ("TWINS", 0.9),
        ("TWINS", 1.1),
        (None, 0.8),
        ("", 1.05),
        ("IDLE", 0.5),
    ]
    returns_df = spark.createDataFrame(
        [(ticker, math.log(factor)) for ticker, factor in gross_returns],
        "ticker string, ret double",
    )
    var_df = compute_historical_var(contracts_df, returns_df)
    assert to_sorted_tuples(var_df, "ticker", "n_contracts", "n_days", "var95") == [
        (None, 1, 1, pytest.approx(60)),
        ("", 1, 1, pytest.approx(-5)),
        ("TWINS", 4, 3, pytest.approx(80)),
    ]
    assert compute_historical_var(contracts_df.limit(0), returns_df).isEmpty()
    assert compute_historical_var(contracts_df, returns_df.limit(0)).isEmpty()


def test_value_at_risk_partitions_skewed_ticker_by_contract_terms(spark, as_if_large):
    unnamed_contracts = [
        ("HOT", None, 1.0, "call", 1 + n / 1000, 0.5, 100.0, 0.0, 0.2)
        for n in range(2000)
    ]
    contracts_df = spark.createDataFrame(unnamed_contracts, ATTACHED_SCHEMA)
    returns_df = spark.createDataFrame(
        [("HOT", math.log(0.9))], "ticker string, ret double"
    )
    with patch.object(
        exposure, "with_model_value", wraps=exposure.with_model_value
    ) as model_value_spy:
        var_df = compute_historical_var(contracts_df, returns_df)
    partition_counts_df = (
        model_value_spy.call_args.args[0].groupBy(spark_partition_id()).count()
    )
    assert (
        partition_counts_df.agg(F.max("count")).first()[0] < len(unnamed_contracts) / 2
    )
    assert to_sorted_tuples(var_df, "n_contracts", "var95") == [
        (2000, pytest.approx(20_000))
    ]
