"""Test the fitted models against brute-force references or held-out data."""

import math
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from strikelens.models import (
    anomalies,
    arbitrage_free,
    forecasts,
    iv_surface,
    peer_groups,
)
from strikelens.models.correlated_pairs import (
    find_candidate_pairs,
    find_correlated_pairs,
    screened,
)
from strikelens.models.factors import compute_return_factors
from strikelens.operators import joins
from strikelens.operators.scoring import score_chain
from strikelens.plans import chain_sql, models, prices_sql, screen_sql, volume_sql
from strikelens.plans.inputs import MarketData
from strikelens.sources.sinks import OutputSnapshot
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql
from tests.made_up import TODAY


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def normalize_returns(returns: pd.DataFrame) -> pd.DataFrame:
    wide = returns.pivot(index="ticker", columns="dt", values="ret")
    wide = wide[(wide.count(axis=1) >= 60) & (wide.nunique(axis=1) > 1)]
    centred = wide.sub(wide.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


@pytest.fixture(scope="module")
def herd() -> pd.DataFrame:
    """Synthetic returns for 150 tickers; a third are highly correlated and some have gaps."""
    rng = np.random.default_rng(2)
    returns = rng.normal(0, 0.02, (150, 90))
    returns[:50] = rng.normal(0, 0.02, 90) + returns[:50] * rng.uniform(0, 0.5, (50, 1))
    returns[50:90] += rng.normal(0, 0.02, 90)
    returns[149] = -returns[0]
    rows = [
        (f"T{i}", TODAY - timedelta(day), ret)
        for (i, day), ret in np.ndenumerate(returns)
    ]
    return pd.DataFrame(rows, columns=["ticker", "dt", "ret"]).sample(
        frac=0.98, random_state=1
    )


def assert_finds_correlated_pairs(actual, returns: pd.DataFrame) -> None:
    vectors = normalize_returns(returns)
    cosines = (vectors @ vectors.T).rename_axis(columns="other").stack()
    expected = {
        pair: cosine
        for pair, cosine in cosines.items()
        if cosine >= 0.9 and pair[0] < pair[1]
    }
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected)
    for row in actual:
        assert row.corr == pytest.approx(
            expected[row.ticker_a, row.ticker_b], abs=1e-12
        )


def test_correlated_tickers_match_brute_force(spark, data_dir):
    returns = run_sql(prices_sql.LOG_RETURNS, data_dir).to_pandas()
    assert_finds_correlated_pairs(
        models.approx_correlated_tickers(spark, data_dir).collect(), returns
    )


def test_tiling_skewed_buckets_does_not_drop_or_duplicate_pairs(spark, herd):
    returns = spark.createDataFrame(herd)
    tiled = find_correlated_pairs(returns, tile_size=12)
    assert_finds_correlated_pairs(tiled.collect(), herd)
    assert_same_rows(tiled, find_correlated_pairs(returns))


def test_candidate_screening_prunes_most_pairs_with_high_recall(spark):
    # Synthetic returns with one market factor and pairs correlated close to the threshold.
    rng, n_tickers = np.random.default_rng(3), 3000
    returns = rng.normal(size=(n_tickers, 250)) + rng.uniform(
        0.4, 1.2, (n_tickers, 1)
    ) * rng.normal(size=250)
    returns[:400] = rng.normal(
        returns[400:800], 0.45 * returns[400:800].std(1, keepdims=True)
    )
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    days = np.arange(250)
    vectors = pa.table(
        {"ticker": range(n_tickers), "days": [days] * n_tickers, "rets": list(returns)}
    )
    candidates = find_candidate_pairs(
        spark.createDataFrame(vectors), threshold=0.9, miss_rate=0.001
    )
    screened_pairs = set(
        to_sorted_tuples(screened(candidates, threshold=0.9, miss_rate=0.001))
    )
    true_pairs = set(map(tuple, np.argwhere(np.triu(returns @ returns.T, 1) >= 0.9)))
    assert len(true_pairs) > 250 and len(true_pairs & screened_pairs) >= 0.99 * len(
        true_pairs
    )
    assert candidates.count() < 0.08 * math.comb(n_tickers, 2)
    assert len(screened_pairs) < 0.001 * math.comb(n_tickers, 2)


def assert_equals_svd(actual: pd.DataFrame, returns: pd.DataFrame) -> None:
    vectors = normalize_returns(returns)
    expected = vectors.to_numpy() @ np.linalg.svd(vectors, full_matrices=False).Vh[:3].T
    loadings = actual.pivot(index="ticker", columns="factor", values="loading")
    assert list(loadings.index) == list(vectors.index)
    signs = np.sign((loadings.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(loadings * signs, expected, atol=1e-4)
    explained = actual.groupby("factor").explained.max()
    np.testing.assert_allclose(explained, (expected**2).mean(axis=0), rtol=0, atol=1e-9)


def test_factors_match_svd(spark, data_dir):
    returns = run_sql(prices_sql.LOG_RETURNS, data_dir).to_pandas()
    assert_equals_svd(to_pandas(models.return_factor_model(spark, data_dir)), returns)


def test_factors_match_svd_when_history_needs_multiple_passes(spark, herd):
    assert_equals_svd(
        to_pandas(
            compute_return_factors(spark.createDataFrame(herd), basis_cells=90 * 45)
        ),
        herd,
    )


def test_unconverged_factors_raise(spark, herd):
    with pytest.raises(ArithmeticError, match="not converged"):
        compute_return_factors(
            spark.createDataFrame(herd), basis_cells=90 * 12, max_passes=2
        )


def test_factors_beyond_matrix_rank_are_zero(spark, herd):
    identical_returns = pd.concat(
        [herd[herd.ticker == "T0"].assign(ticker=name) for name in "AB"]
    )
    factors = to_sorted_tuples(
        compute_return_factors(spark.createDataFrame(identical_returns)).where(
            "ticker = 'A'"
        )
    )
    assert [(abs(loading), explained) for *_, loading, explained in factors] == [
        pytest.approx((1, 1)),
        (0, 0),
        (0, 0),
    ]


def reference_garch(returns: np.ndarray, alpha, beta):
    long_run_var = np.mean(returns**2)
    variance, loglik = long_run_var, 0.0
    for ret in returns:
        loglik = loglik - 0.5 * (np.log(2 * math.pi * variance) + ret**2 / variance)
        variance = (1 - alpha - beta) * long_run_var + alpha * ret**2 + beta * variance
    return loglik, np.sqrt(252 * variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    returns = run_sql(prices_sql.LOG_RETURNS, data_dir).to_pandas().sort_values("dt")
    histories = {
        t: r.to_numpy()
        for t, r in returns.groupby("ticker").ret
        if len(r) >= 100 and r.any()
    }
    fits = models.garch_volatility_model(spark, data_dir).collect()
    assert {fit.ticker for fit in fits} == set(histories) != set()
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    for fit in fits:
        history = histories[fit.ticker]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.loglik, fit.next_vol) == pytest.approx(
            reference_garch(history, fit.alpha, fit.beta), rel=1e-10
        )
        assert fit.loglik >= reference_garch(history, *grid)[0].max() - 1e-9


def test_peer_groups_are_a_local_optimum(spark, medium_dir):
    actual = models.ticker_risk_clusters(spark, medium_dir)
    query = f"""
    SELECT ticker, hist_vol, avg(score) AS avg_score, avg(spr) AS avg_spread
    FROM ({screen_sql.SCORED_QUOTES})
    GROUP BY ticker, hist_vol HAVING hist_vol + avg_spread IS NOT NULL"""
    assert_same_rows(actual.drop("cluster"), run_sql(query, medium_dir))
    reordered = actual.drop("cluster").repartition(7).sortWithinPartitions("avg_spread")
    assert_same_rows(peer_groups.cluster_tickers(reordered), actual)

    tickers = to_pandas(actual)
    points = tickers[list(peer_groups.FEATURES)] / tickers[
        list(peer_groups.FEATURES)
    ].std(ddof=0)
    centroids = points.groupby(tickers.cluster).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.hist_vol.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == tickers.cluster).all()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_feature_vectors_each_form_a_cluster(spark, distinct):
    levels = [0] * 200 + list(range(distinct))
    rows = [(f"T{i}", 0.1 * level, 2.0, 0.1) for i, level in enumerate(levels)]
    clustered = peer_groups.cluster_tickers(
        spark.createDataFrame(rows, ["ticker", *peer_groups.FEATURES])
    )
    assert set(to_sorted_tuples(clustered, "hist_vol", "cluster")) == {
        (0.1 * n, n) for n in range(distinct)
    }


def test_iv_model_beats_ticker_median_baseline(spark, medium_dir, tmp_path):
    query = f"SELECT * FROM ({chain_sql.SCORED_CONTRACTS}) WHERE bs IS NOT NULL"
    contracts = run_sql(query, medium_dir).to_pandas()
    predictions = models.iv_surface_model(spark, medium_dir, str(tmp_path))
    actual = to_pandas(predictions).merge(contracts, "outer")
    expected_role = np.where(
        actual.iv > 0, np.where(actual.quote_id % 5, "train", "test"), "missing"
    )
    assert len(actual) == len(contracts) and (actual.role == expected_role).all()

    train = actual[actual.role == "train"]
    test = actual[actual.role == "test"]
    mae = (test.pred_iv - test.iv).abs().mean()
    baseline_mae = (
        (test.ticker.map(train.groupby("ticker").iv.median()) - test.iv).abs().mean()
    )
    assert mae < 0.5 * baseline_mae
    metrics = OutputSnapshot(spark, str(tmp_path)).table("metrics").first()
    assert tuple(metrics) == pytest.approx((len(test), mae, baseline_mae), rel=1e-9)


def test_iv_model_uses_only_training_quotes(spark, awkward_dir):
    masked_iv = when(col("ticker") != "A.B", col("iv"))
    contracts = (
        MarketData(spark, awkward_dir).attached_contracts().withColumn("iv", masked_iv)
    )
    predictions = iv_surface.fill_implied_volatility(contracts).predictions
    assert to_pandas(predictions).pred_iv.between(1e-3, 50).all()
    perturbed = contracts.withColumn("iv", F.expr("if(quote_id % 5 = 0, 9 * iv, iv)"))
    assert_same_rows(
        iv_surface.fill_implied_volatility(perturbed).predictions, predictions
    )


def test_volatility_forecast_beats_persistence_baseline(spark, medium_dir):
    query = f"""
    SELECT ticker, dt, vol20, lead(vol20, 20) OVER (PARTITION BY ticker ORDER BY dt) AS actual_vol
    FROM ({prices_sql.ROLLING_VOLATILITY}) QUALIFY vol20 > 0 AND dt > max(dt) OVER () - 90"""
    predictions = models.volatility_forecast_model(spark, medium_dir)
    assert_same_rows(predictions.drop("pred_vol"), run_sql(query, medium_dir))
    pdf = to_pandas(predictions)
    baseline_mae = (pdf.vol20 - pdf.actual_vol).abs().mean()
    assert (pdf.pred_vol - pdf.actual_vol).abs().mean() < 0.9 * baseline_mae


def test_spike_forecast_auc_and_calibration(spark, medium_dir, tmp_path):
    query = f"""
    SELECT ticker, dt, lead(weird_vol) OVER (PARTITION BY ticker ORDER BY dt) AS next_spike
    FROM ({volume_sql.VOLUME_SERIES}) WHERE ticker IS NOT NULL AND dt IS NOT NULL
    QUALIFY dt > max(dt) OVER () - 60"""
    predictions = models.spike_forecast_model(spark, medium_dir, str(tmp_path))
    assert_same_rows(predictions.drop("prob"), run_sql(query, medium_dir))
    labelled = to_pandas(predictions).dropna()
    pos_probs, neg_probs = (
        labelled.prob[labelled.next_spike == label].to_numpy() for label in (1, 0)
    )
    auc = (pos_probs[:, None] > neg_probs).mean()
    assert auc > 0.7
    assert labelled.prob.mean() == pytest.approx(labelled.next_spike.mean(), abs=0.02)
    metrics = OutputSnapshot(spark, str(tmp_path)).table("metrics").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_forecasts_have_no_lookahead_bias(spark, awkward_dir):
    data = MarketData(spark, awkward_dir)
    is_future = col("dt") > TODAY - timedelta(10)
    cases = [
        (forecasts.forecast_volatility, data.rolling(), "ret", "pred_vol"),
        (forecasts.forecast_spikes, data.volume_series(), "tot_vol", "prob"),
    ]
    for forecast, history, input_col, prediction_col in cases:
        perturbed = history.withColumn(
            input_col, col(input_col) * when(is_future, 5).otherwise(1)
        )
        before, after = (
            forecast(df)
            .predictions.where(~is_future)
            .select("ticker", "dt", prediction_col)
            for df in (history, perturbed)
        )
        assert (
            to_pandas(before)[prediction_col].between(0, 10, inclusive="neither").all()
        )
        assert_same_rows(after, before)


def test_injected_quote_errors_are_flagged_with_few_false_positives(spark, medium_dir):
    data = MarketData(spark, medium_dir)
    # Synthetic errors to inject, as (row predicate, column updates, minimum recall).
    errors = [
        ("bid > 1", {"bid": "10 * bid", "ask": "10 * ask"}, 1),
        ("iv > 0", {"iv": "10 * iv"}, 1),
        ("bid > 0 AND ask > bid", {"bid": "ask", "ask": "bid"}, 1),
        ("k > 0", {"k": "0"}, 1),
        ("bid > 2", {"bid": "1.5 * bid", "ask": "1.5 * ask"}, 0.9),
        ("iv > 0", {"iv": "1.5 * iv"}, 0.9),
    ]
    error_id_exprs = (
        when(F.expr(f"quote_id % 200 = {n} AND {e[0]}"), n)
        for n, e in enumerate(errors)
    )
    quotes = data.quotes().withColumn("error", coalesce(*error_id_exprs))
    for error_id, (_, updates, _) in enumerate(errors):
        quotes = quotes.withColumns(
            {
                name: F.expr(f"if(error = {error_id}, {expr}, {name})")
                for name, expr in updates.items()
            }
        )
    scored = score_chain(quotes, data.market())
    ranked = to_pandas(anomalies.rank_suspicious_quotes(scored)).sort_values("pos")
    assert list(ranked.pos) == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing

    candidates = to_pandas(scored.where("risk <> 'avoid'"))
    is_flagged = candidates.quote_id.isin(ranked.quote_id)
    for error_id, (_, updates, min_recall) in enumerate(errors):
        is_injected = (candidates.error == error_id) & (
            candidates.bs.notna() | (candidates.k == 0)
        )
        assert is_flagged[is_injected].mean() >= min_recall, updates
    assert is_flagged[(candidates.bid > candidates.ask) | (candidates.k <= 0)].all()
    is_valid = candidates.eval(
        "error != error and bs == bs and 0 <= bid <= ask and ask > 0 and iv > 0"
    )
    assert is_flagged[is_valid].mean() < 0.02


def test_every_quote_gets_a_finite_anomaly_score(spark, awkward_dir):
    scored = MarketData(spark, awkward_dir).scored_quotes()
    scores = to_pandas(anomalies.compute_anomaly_scores(scored))
    assert sorted(zip(scores.quote_id)) == to_sorted_tuples(scored, "quote_id")
    assert np.isfinite(scores.anomaly_score).all()


def test_anomaly_model_avoids_salted_join_on_quotes_when_broadcast_is_disabled(
    spark, awkward_dir, configure
):
    with_broadcast = models.quote_anomaly_model(spark, awkward_dir).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with patch.object(joins, "salted_join", wraps=joins.salted_join) as salted_join_spy:
        without_broadcast = models.quote_anomaly_model(spark, awkward_dir)
    assert [
        call for call in salted_join_spy.call_args_list if "iv" in call.args[0].columns
    ] == []
    assert len(with_broadcast) > 0
    assert_same_rows(
        without_broadcast.drop("pos"),
        with_broadcast.drop_columns("pos"),
        tolerance=1e-6,
    )


def test_surface_values_mostly_lie_within_bid_ask_spread(spark, medium_dir):
    revalued = to_pandas(models.arbitrage_free_surface(spark, medium_dir))
    assert len(revalued) == MarketData(spark, medium_dir).contracts().count()
    assert revalued.within_quote.mean() > 0.85
    # The index's price noise exceeds its spreads, so no smooth curve can fit most of its quotes.
    hit_rates = revalued.groupby("ticker").within_quote.mean()
    assert hit_rates.pop("ZQINDX") > 0.45 and hit_rates.min() > 0.6


def test_surfaces_are_unchanged_when_broadcast_is_disabled(spark, small_dir, configure):
    with_broadcast = models.arbitrage_free_surface(spark, small_dir).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    without_broadcast = models.arbitrage_free_surface(spark, small_dir)
    assert_same_rows(without_broadcast, with_broadcast, tolerance=1e-5)


def test_surface_is_unchanged_when_chain_is_split_across_tasks(spark, small_dir):
    contracts = MarketData(spark, small_dir).attached_contracts()
    ((largest_ticker, size),) = (
        contracts.groupBy("ticker").count().orderBy("count", "ticker").tail(1)
    )
    chain = contracts.where(col("ticker") == largest_ticker)
    unsplit, split = (
        arbitrage_free.revalue_on_surface(chain, n) for n in (size, size // 3)
    )
    assert_same_rows(split, unsplit, tolerance=1e-5)


def test_surfaces_are_arbitrage_free_across_strikes_and_expiries(spark, data_dir):
    contracts = MarketData(spark, data_dir).attached_contracts()
    moneyness = np.linspace(0.05, 4, 80)
    maturities = [0.003, 0.02, 0.1, 0.5, 1.0, 3.0, 10.0]
    probes = (
        contracts.where("s > 0")
        .selectExpr("ticker", "s", "rf", "'call' AS type")
        .distinct()
        .withColumn("t", explode(lit(maturities)))
        .withColumn("share", explode(lit(moneyness.tolist())))
        .selectExpr(
            "*",
            "share * s * exp(rf * t) AS k",
            "format_string('probe %07.3f', t) AS name",
        )
    )
    revalued = arbitrage_free.revalue_on_surface(
        contracts.unionByName(probes, allowMissingColumns=True)
    )
    calls = to_pandas(
        revalued.where("name LIKE 'probe%' AND surface_iv > 0").sort(
            "ticker", "name", "k"
        )
    )
    values = calls.surface_value.to_numpy().reshape(-1, len(maturities), moneyness.size)
    assert len(values) > 0
    assert np.diff(values, axis=2).max() <= 1e-9, "a call spread has a negative price"
    assert np.diff(values, 2, axis=2).min() >= -1e-9, "a butterfly has a negative price"
    assert (
        np.diff(values, axis=1).min() >= -1e-9
    ), "a calendar spread has a negative price"
