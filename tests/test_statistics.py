"""Tests that sketches and samples stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, nullif

from strikelens.operators.statistics import RISK_MEASURES, stratified_sample
from strikelens.plans import prices, prices_sql, screen, screen_sql
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(row, values, rank_error: float) -> None:
    ranks = 1 + np.flatnonzero(np.abs(np.sort(values) - row.estimate) <= 1e-9)
    assert row.n == len(values)
    assert np.abs(ranks - row.n * row.pct / 100).min() <= rank_error * row.n + 1


def test_return_quantiles(spark, data_dir):
    returns = run_sql(prices_sql.LOG_RETURNS, data_dir).to_pandas()
    returns_by_month = returns.groupby(
        returns.dt.map(lambda day: day.replace(day=1))
    ).ret
    estimates = prices.approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * returns_by_month.ngroups
    for row in estimates:
        assert_within_rank_error(
            row, returns_by_month.get_group(row.month_start), 0.001
        )


def test_measure_quantiles(spark, data_dir):
    scored = run_sql(screen_sql.SCORED_QUOTES, data_dir).to_pandas()
    estimates = screen.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 2 * len(RISK_MEASURES) * 6
    for row in estimates:
        assert_within_rank_error(
            row, scored[scored.type == row.type][row.measure].dropna(), 0.002
        )


def test_distinct_counts(spark, data_dir):
    query = """
    SELECT if(grouping(exp) = 1, 'all', 'expiry') AS scope, exp, count(*) AS quotes,
           count(DISTINCT (ticker, name)) AS contracts, count(DISTINCT ticker) AS tickers
    FROM option_quotes GROUP BY ROLLUP (exp)"""
    exact_counts = {
        (row["scope"], row["exp"]): row for row in run_sql(query, data_dir).to_pylist()
    }
    estimates = screen.approx_distinct_contracts(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts[row.scope, row.exp]
        assert row.n_quotes == expected["quotes"]
        assert row[3:] == pytest.approx(
            (expected["contracts"], expected["tickers"]), rel=0.05, abs=2
        )


def test_scatter_sample_is_complete_and_representative(spark, data_dir):
    points = run_sql(screen_sql.BREAK_EVEN_VS_ITM, data_dir).to_pandas().dropna()
    sample = screen.scatter_sample(spark, data_dir).toArrow().to_pandas()
    assert sample.quote_id.is_unique and set(sample.quote_id) <= set(points.quote_id)
    for key, group in points.groupby(["type", "risk"]):
        group_sample = sample.groupby(["type", "risk"]).get_group(key)
        assert (len(group_sample), set(group_sample.group_n)) == (
            min(500, len(group)),
            {len(group)},
        )
        for column in ("be_dist", "itm_prob"):
            thresholds = group[column].to_numpy() + 1e-9
            ecdfs = [
                np.searchsorted(np.sort(rows[column]), thresholds) / len(rows)
                for rows in (group, group_sample)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.12


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(50_000).withColumn("group", nullif(col("id") % 2, lit(1)))
    sample_df = stratified_sample(df, ["group"], "id", 40)
    assert sample_df.count() == 80
    assert_same_rows(
        stratified_sample(df.repartition(5).sort(desc("id")), ["group"], "id", 40),
        sample_df,
    )
    assert to_sorted_tuples(
        stratified_sample(df, ["group"], "id", 40, seed=1)
    ) != to_sorted_tuples(sample_df)
