"""Test option pricing, metrics and risk flags against reference values and model invariants."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from strikelens.functions.flags import FLAG_NAMES, risk_label
from strikelens.functions.normal import norm_cdf, norm_cdf_array
from strikelens.operators.scoring import score_attached, with_risk_labels
from strikelens.operators.valuation import with_model_value, with_scenarios
from strikelens.settings import RiskRules, Shocks
from tests import textbook

INPUTS_SCHEMA = "type string, s double, k double, t double, rf double, hist_vol double"


def value(spark, rows):
    return with_model_value(spark.createDataFrame(rows, INPUTS_SCHEMA)).collect()


def test_norm_cdf_matches_erf_reference(spark):
    grid_df = spark.range(-40_000, 40_001).select((col("id") / 1000).alias("x"))
    actual = grid_df.withColumn("cdf", norm_cdf("x")).toArrow()
    x = actual["x"].to_numpy()
    expected = np.array([textbook.normal_cdf(point) for point in x])
    for cdf in (actual["cdf"].to_numpy(), norm_cdf_array(x)):
        assert np.abs(cdf - expected).max() <= 2.3e-16
        assert (cdf[x <= -8.375] == 0).all()
        assert (cdf[x < -6] == expected[x < -6]).all()


def test_black_scholes_matches_known_values(spark):
    call, put = value(
        spark, [(kind, 100.0, 100.0, 1.0, 0.05, 0.2) for kind in ("call", "put")]
    )
    assert (call.d1, call.d2) == pytest.approx((0.35, 0.15))
    assert (call.bs, put.bs) == pytest.approx((10.4505835722, 5.5735260223), abs=1e-10)
    assert (call.delta, put.delta) == pytest.approx(
        (0.6368306512, -0.3631693488), abs=1e-10
    )
    assert (call.itm_prob, put.itm_prob) == pytest.approx(
        (0.5596176924, 0.4403823076), abs=1e-10
    )


def test_invalid_inputs_return_null(spark):
    valid = ("call", 100.0, 100.0, 1.0, 0.05, 0.2)
    invalid_fields = [
        (0, "Call"),
        (0, None),
        *((i, bad) for i in (1, 2, 3, 5) for bad in (None, 0.0, -1.0)),
    ]
    rows = value(
        spark, [(*valid[:i], bad, *valid[i + 1 :]) for i, bad in invalid_fields]
    )
    assert {(row.bs, row.delta, row.itm_prob) for row in rows} == {(None, None, None)}


amounts = st.floats(0.5, 5000)
horizons = st.floats(0.002, 5)
rates = st.floats(-0.02, 0.2)
volatilities = st.floats(0.01, 4)
market_inputs = st.tuples(amounts, amounts, horizons, rates, volatilities)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(market_inputs, min_size=40, max_size=40))
def test_put_call_parity_holds(spark, cases):
    rows = value(spark, [(kind, *case) for case in cases for kind in ("call", "put")])
    for call, put in zip(rows[::2], rows[1::2], strict=True):
        forward_value = call.s - call.k * math.exp(-call.rf * call.t)
        assert call.bs - put.bs == pytest.approx(forward_value, abs=1e-9)
        assert call.delta - put.delta == pytest.approx(1, abs=1e-12)
        assert call.itm_prob + put.itm_prob == pytest.approx(1, abs=1e-12)
        assert put.bs == pytest.approx(textbook.black_price(*put[:6]), abs=1e-9)


def test_scenarios_use_the_given_shocks(spark):
    contract_df = spark.createDataFrame(
        [("put", 50.0, 55.0, 0.5, 0.045, 0.3, 4.0)], f"{INPUTS_SCHEMA}, mid double"
    )
    row = with_scenarios(
        contract_df, Shocks(spot_up=1.2, spot_down=0.5, vol_up=2.0)
    ).first()
    expected = [
        textbook.black_price("put", spot, 55, 0.5, 0.045, vol)
        for spot, vol in [(60, 0.3), (25, 0.3), (50, 0.6)]
    ]
    assert [row.bs_up10, row.bs_dn10, row.bs_vol_up] == pytest.approx(expected)
    assert row.dn10_ret == pytest.approx(expected[1] / 4 - 1)


def test_flags_use_exclusive_thresholds_and_ignore_nulls(spark):
    columns = "spr oi opt_vol be_dist itm_prob prem iv hist_vol".split()
    at_limits = [0.30, 25.0, 10.0, 0.15, 0.25, 0.50, 1.30, 1.0]
    targets = [9, -9, -9, 9, -9, 9, 9, 1.0]
    past_limits = [
        math.nextafter(limit, target)
        for limit, target in zip(at_limits, targets, strict=True)
    ]
    metrics_df = spark.createDataFrame([at_limits, past_limits, [None] * 8], columns)
    flags = with_risk_labels(metrics_df).select(*FLAG_NAMES, "score", "risk").collect()
    no_flags = (*[0] * 7, 0, "review")
    all_flags = (*[1] * 7, 7, "avoid")
    assert [tuple(row) for row in flags] == [no_flags, all_flags, no_flags]


def test_risk_label_thresholds_are_inclusive(spark):
    score = col("id")
    labels_df = spark.range(2, 6).select(
        risk_label(score), risk_label(score, RiskRules(avoid_from=3))
    )
    default_labels, strict_labels = zip(*labels_df.collect(), strict=True)
    assert default_labels == ("review", "caution", "caution", "avoid")
    assert strict_labels == ("review", "avoid", "avoid", "avoid")


def test_zero_model_value_gives_null_premium_and_no_premium_flag(spark):
    deep_otm_df = spark.createDataFrame(
        [("call", 10.0, 1000.0, 0.01, 0.045, 0.2)], INPUTS_SCHEMA
    )
    quoted_df = deep_otm_df.withColumns(
        dict.fromkeys("bid ask mid iv oi opt_vol".split(), lit(0.05))
    )
    row = score_attached(quoted_df).first()
    assert (row.bs, row.prem, row.f_prem) == (0.0, None, 0)
