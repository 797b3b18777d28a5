"""Build and write the datasets for the seven market charts, for use with any plotting tool."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from strikelens.operators import prices, reports, volume
from strikelens.operators.scoring import score_chain
from strikelens.operators.valuation import with_scenarios
from strikelens.sources.publishing import publishing
from strikelens.sources.sinks import save_table, save_tables
from strikelens.workspace import materialize

# Types of the optional chart point columns, which are null for charts that do not use them.
_POINT_TYPES = {
    "dt": "date",
    "bin": "int",
    "source": "string",
    "row_no": "bigint",
    "x": "double",
}


def build_chart_datasets(
    returns: DataFrame,
    stressed_quotes: DataFrame,
    volume_series: DataFrame,
    row_key: Sequence[str] = reports.QUOTE_KEY,
) -> dict[str, DataFrame]:
    """Build the seven datasets, in chart order, from returns, scored quotes and a volume series."""
    return {
        "rolling_volatility": prices.compute_rolling_volatility(returns),
        "return_histogram": prices.compute_return_histogram(returns),
        "market_vs_model": reports.build_market_vs_model_report(
            stressed_quotes, row_key=row_key
        ),
        "iv_by_strike": reports.build_iv_by_strike_report(stressed_quotes, row_key),
        "risk_counts": reports.count_by_risk_label(stressed_quotes),
        "option_report": reports.build_option_report(stressed_quotes, row_key),
        "volume_series": volume_series,
    }


def _select_chart_points(
    df: DataFrame, chart_id: int, series: Column | str, y_col: str, **point_cols: Column
) -> DataFrame:
    return df.select(
        lit(chart_id).alias("chart"),
        "ticker",
        lit(series).alias("series"),
        *(
            lit(point_cols.get(name)).cast(dtype).alias(name)
            for name, dtype in _POINT_TYPES.items()
        ),
        col(y_col).cast("double").alias("y"),
    )


def build_chart_points(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all chart points into one long-format table. Contracts must come from sheets."""
    date = col("dt")
    strike = col("k")
    be_dist = col("be_dist")
    contract_key = {name: col(name) for name in ("source", "row_no")}
    calls, iv_smile, daily_volume = (
        datasets[n] for n in ("market_vs_model", "iv_by_strike", "volume_series")
    )
    bin_center = (col("lo") + col("hi")) / 2
    series_dfs = [
        _select_chart_points(
            datasets["rolling_volatility"], 1, "close", "close", dt=date
        ),
        _select_chart_points(
            datasets["return_histogram"],
            2,
            "returns",
            "n",
            bin=col("bin"),
            x=bin_center,
        ),
        *(
            _select_chart_points(calls, 3, name, name, x=strike, **contract_key)
            for name in ("mid", "bs")
        ),
        _select_chart_points(iv_smile, 4, col("type"), "iv", x=strike, **contract_key),
        _select_chart_points(
            iv_smile.select("ticker", "hist_vol").distinct(), 4, "hist_vol", "hist_vol"
        ),
        _select_chart_points(datasets["risk_counts"], 5, col("label"), "n"),
        _select_chart_points(
            datasets["option_report"],
            6,
            "itm_prob",
            "itm_prob",
            x=be_dist,
            **contract_key,
        ),
        *(
            _select_chart_points(daily_volume, 7, name, name, dt=date)
            for name in ("tot_vol", "ma20")
        ),
        _select_chart_points(
            volume.filter_spike_days(daily_volume), 7, "spike", "tot_vol", dt=date
        ),
    ]
    return reduce(DataFrame.union, series_dfs)


def run_risk_report(
    quotes: DataFrame, bars: DataFrame, volume_records: DataFrame, output: str
) -> DataFrame:
    """Publish each chart's dataset as a table, from cleaned quotes, bars and volume records.

    Returns the ``manifest`` table, with row and ticker counts computed from the written files.
    """
    bars = materialize(bars.select("ticker", "dt", "close"))
    returns = prices.compute_log_returns(bars)
    # Scoring needs no shuffle, so recomputing it per dataset is cheaper than materializing the
    # wide table.
    scored = score_chain(quotes, prices.market_state(bars))
    datasets = build_chart_datasets(
        returns, with_scenarios(scored), volume.volume_series(volume_records)
    )
    with publishing(quotes.sparkSession, output) as run_dir:
        return save_table(
            _build_manifest(save_tables(datasets, run_dir)), f"{run_dir}/manifest"
        )


def _build_manifest(datasets: Mapping[str, DataFrame]) -> DataFrame:
    entries = (
        df.agg(
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
            count_distinct("ticker").alias("n_tickers"),
        )
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, entries)
