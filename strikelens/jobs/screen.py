"""End-to-end jobs that read downloaded files and write to an output folder.

Output is published atomically: a run replaces the previous tables only once all of its tables are
written, and a failed run leaves them unchanged. Invalid input files never fail a run; they are
recorded with a reason in the ``rejects`` output table.
With ``compressed``, the ``scores`` CSV files are gzipped, which more than halves their size.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from strikelens.functions.flags import FLAG_NAMES
from strikelens.jobs.charts import build_chart_datasets, build_chart_points
from strikelens.operators import prices, reports, sheets, views, volume
from strikelens.operators.extras import (
    resolve_extra_column_names,
    pack_extras,
    expand_extras,
)
from strikelens.operators.scoring import score_chain
from strikelens.operators.sheets import SHEET_ROW_KEY, SheetOptions
from strikelens.operators.validation import ValidationResult, row_counts
from strikelens.operators.valuation import SCENARIO_COLUMNS, with_scenarios
from strikelens.settings import (
    RISK_FREE_RATE,
    STANDARD_RULES,
    VOLATILITY_WINDOWS,
    RiskRules,
)
from strikelens.sources.publishing import publishing
from strikelens.sources.sinks import save_csv, save_table, save_tables, write_tables
from strikelens.sources.volume_reports import read_volume_folder
from strikelens.sources.workbooks import filter_by_kind, read_sheet_grid, scan_workbooks
from strikelens.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

SCORED_COLUMNS = (
    *"ticker name type exp k last_trade last_px bid ask chg pct_chg opt_vol oi iv".split(),
    *"val_dt t s rf hist_vol mid bs delta itm_prob be be_dist".split(),
    *SCENARIO_COLUMNS,
    *"spr prem iv_gap".split(),
    *FLAG_NAMES,
    "score",
    "risk",
)
# Deduplication order for overlapping price files: keep the newest file, then its last row.
_FILE_PRECEDENCE = ("modified_at", *SHEET_ROW_KEY)
_SCREEN_COLUMNS = (
    *SHEET_ROW_KEY,
    *SCORED_COLUMNS,
    "vol_dt",
    "tot_vol",
    "ma20",
    "weird_vol",
)


def _parse_workbook_bars(price_grid: DataFrame) -> ValidationResult:
    parsed = sheets.parse_price_sheets(price_grid)
    return ValidationResult(
        materialize(prices.deduplicate_bars(parsed.rows, _FILE_PRECEDENCE)),
        parsed.rejects,
    )


def _export_scores_csv(
    rows: DataFrame, names: Sequence[str], folder: str, compressed: bool
) -> DataFrame:
    """Write the ``names`` columns to the ``scores`` CSV, expanding any ``extras`` into columns.

    Return the data read back from the CSV, with the non-empty extras packed into a list again.
    """
    save = partial(save_csv, folder=f"{folder}/scores", compressed=compressed)
    if "extras" not in rows.columns:
        return save(rows.select(*names))
    extra_columns = resolve_extra_column_names(rows, names)
    saved_df = save(rows.select(*names, *expand_extras(extra_columns)))
    return saved_df.select(*names, pack_extras(extra_columns).alias("extras"))


def export_scores(
    scored_df: DataFrame,
    row_key: Sequence[str],
    output: str,
    *,
    compressed: bool = False,
) -> DataFrame:
    """Add stress scenarios to a scored chain, publish the full ``scores`` CSV and read it back."""
    with publishing(scored_df.sparkSession, output) as folder:
        return _export_scores_csv(
            with_scenarios(scored_df), (*row_key, *SCORED_COLUMNS), folder, compressed
        )


def run_market_state(
    spark: SparkSession, workbook_folder: str, output: str
) -> DataFrame:
    """Write ``market_state`` and ``returns`` from price workbooks, and return ``market_state``."""
    grid = read_sheet_grid(
        filter_by_kind(scan_workbooks(spark, workbook_folder), "price")
    )
    bars = _parse_workbook_bars(grid.rows)
    market_df = prices.market_state(bars.rows, recent_windows=VOLATILITY_WINDOWS)
    tables = {
        "market_state": market_df,
        "returns": prices.compute_rolling_volatility(
            prices.compute_log_returns(bars.rows)
        ),
        "rejects": grid.rejects.union(bars.rejects),
    }
    return write_tables(tables, output)["market_state"]


def run_volume_spikes(
    spark: SparkSession, volume_folder: str, output: str
) -> DataFrame:
    """Write ``volume_series`` and ``latest_volume`` from volume reports, and return the series."""
    volume_records = read_volume_folder(spark, volume_folder)
    tables = {
        "volume_series": volume.volume_series(volume_records.rows),
        "rejects": volume_records.rejects,
    }
    with publishing(spark, output) as folder:
        series_df = save_tables(tables, folder)["volume_series"]
        save_table(volume.latest_volume(series_df), f"{folder}/latest_volume")
    return series_df


def run_chain_scoring(
    grid_df: DataFrame,
    market_df: DataFrame,
    output: str,
    rules: RiskRules = STANDARD_RULES,
    rate: float = RISK_FREE_RATE,
    options: SheetOptions = SheetOptions(),
    *,
    compressed: bool = False,
) -> DataFrame:
    """Score the contracts in a chain sheet grid, then write and return the ``scores`` CSV export.

    Also log the total contract count and write the counts per ticker and type to ``found``.
    """
    contracts = sheets.parse_chain_contracts(grid_df, options)
    logger.info("Found %d contracts", contracts.rows.count())
    scenarios_df = with_scenarios(score_chain(contracts.rows, market_df, rules, rate))
    tables = {
        "found": reports.count_by_type(contracts.rows),
        "rejects": contracts.rejects,
    }
    with publishing(grid_df.sparkSession, output) as folder:
        scores_df, _ = run_concurrently(
            grid_df.sparkSession,
            partial(
                _export_scores_csv,
                scenarios_df,
                (*SHEET_ROW_KEY, *SCORED_COLUMNS),
                folder,
                compressed,
            ),
            partial(save_tables, tables, folder),
        )
    return scores_df


class _ParsedDownloads(NamedTuple):
    """Daily bars, scored contracts with stress scenarios, daily volume and rejected input."""

    bars: DataFrame
    screened: DataFrame
    series: DataFrame
    rejects: DataFrame

    def chart_tables(self) -> dict[str, DataFrame]:
        returns_df = prices.compute_log_returns(self.bars)
        charts = build_chart_datasets(
            returns_df, self.screened, self.series, SHEET_ROW_KEY
        )
        return charts | {"rejects": self.rejects}


def _read_downloads(
    spark: SparkSession,
    workbook_folder: str,
    volume_folder: str,
    rules: RiskRules,
    rate: float,
    options: SheetOptions,
) -> _ParsedDownloads:
    grid, volume_records = run_concurrently(
        spark,
        lambda: read_sheet_grid(scan_workbooks(spark, workbook_folder)),
        lambda: read_volume_folder(spark, volume_folder),
    )
    bars, contracts, series_df = run_concurrently(
        spark,
        lambda: _parse_workbook_bars(filter_by_kind(grid.rows, "price")),
        lambda: sheets.parse_chain_contracts(
            filter_by_kind(grid.rows, "chain"), options
        ),
        lambda: materialize(volume.volume_series(volume_records.rows)),
    )
    with_volume_df = volume.attach_latest_volume(contracts.rows, series_df)
    scored_df = score_chain(with_volume_df, prices.market_state(bars.rows), rules, rate)
    extra_columns = ["extras"] if options.keep_extras else []
    screened_df = materialize(
        with_scenarios(scored_df).select(*_SCREEN_COLUMNS, *extra_columns)
    )
    rejects_df = (
        grid.rejects.union(bars.rejects)
        .union(contracts.rejects)
        .union(volume_records.rejects)
    )
    return _ParsedDownloads(
        bars.rows.drop(*_FILE_PRECEDENCE), screened_df, series_df, rejects_df
    )


def run_download_charts(
    spark: SparkSession,
    workbook_folder: str,
    volume_folder: str,
    output: str,
    rules: RiskRules = STANDARD_RULES,
    rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Write the seven chart datasets from the downloaded files and return all their data points."""
    downloads = _read_downloads(
        spark, workbook_folder, volume_folder, rules, rate, SheetOptions()
    )
    return build_chart_points(write_tables(downloads.chart_tables(), output))


def run_option_screen(
    spark: SparkSession,
    workbook_folder: str,
    volume_folder: str,
    output: str,
    rules: RiskRules = STANDARD_RULES,
    rate: float = RISK_FREE_RATE,
    options: SheetOptions = SheetOptions(),
    *,
    compressed: bool = False,
) -> DataFrame:
    """Run the full option screen and return the scored contracts with each ticker's latest volume.

    Write the ``scores`` CSV export, the seven chart datasets, the risk and price summaries, the
    top-risk contract lists and the row counts. The views ``opts``, ``prices`` and ``rets`` remain
    registered in the session.
    """
    downloads = _read_downloads(
        spark, workbook_folder, volume_folder, rules, rate, options
    )
    views.register_price_views(downloads.bars)
    views.register_chain_view(downloads.screened)
    view_dfs = {name: spark.table(name) for name in ("prices", "rets", "opts")}
    tables = {
        "risk_summary": views.risk_summary(spark),
        "risk_averages": reports.risk_averages(downloads.screened),
        "chain_summary": reports.chain_summary(downloads.screened),
        "price_summary": views.price_summary(spark),
        "top_risk_by_ticker": reports.get_top_risk_contracts(
            downloads.screened, row_key=SHEET_ROW_KEY
        ),
        "top_risk": views.query_market_top_risk(spark, row_key=SHEET_ROW_KEY),
        "row_counts": row_counts(
            {**view_dfs, "chain": downloads.screened, "daily": downloads.series}
        ),
    }
    with publishing(spark, output) as folder:
        run_concurrently(
            spark,
            partial(
                _export_scores_csv,
                downloads.screened,
                _SCREEN_COLUMNS,
                folder,
                compressed,
            ),
            partial(save_tables, tables, folder),
            lambda: save_tables(downloads.chart_tables(), folder),
        )
    return downloads.screened
