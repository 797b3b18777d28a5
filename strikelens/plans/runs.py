"""Batch job entry points over the input tables. Archived downloads are first extracted to files.

CSV exports are gzipped because the tables cover an entire market.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strikelens.functions.flags import FLAG_NAMES
from strikelens.jobs import charts, screen
from strikelens.operators.alternatives import find_safer_alternatives
from strikelens.operators.quotes import clean_quotes
from strikelens.operators.reports import summarize_partitions
from strikelens.operators.scoring import score_chain
from strikelens.operators.sheets import SHEET_ROW_KEY, SheetOptions
from strikelens.plans.inputs import MarketData
from strikelens.sources.archive import unpack_archive
from strikelens.sources.sinks import write_csv, write_partitioned_chain
from strikelens.sources.tables import read_table
from strikelens.workspace import (
    ensure_min_partitions,
    new_scratch_path,
    run_concurrently,
)

_CONTRACT_COLUMNS = (*SHEET_ROW_KEY, "ticker", "name", "type", "exp", "k")


def _restore_archive(spark: SparkSession, data_dir: str, archive: str) -> str:
    extract_dir = new_scratch_path(spark, archive)
    unpack_archive(read_table(spark, data_dir, archive), extract_dir)
    return extract_dir


def _restore_downloads(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda: _restore_archive(spark, data_dir, "workbooks"),
        lambda: _restore_archive(spark, data_dir, "volume_files"),
    )


def option_screen_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full option screen on workbooks and volume files, exporting scores and summaries."""
    workbook_dir, volume_dir = _restore_downloads(spark, data_dir)
    output = output or new_scratch_path(spark, "option-screen")
    screened = screen.run_option_screen(
        spark, workbook_dir, volume_dir, output, compressed=True
    )
    return screened.select(
        *_CONTRACT_COLUMNS,
        *"mid bs delta itm_prob spr be_dist up10_ret dn10_ret score risk".split(),
        *"vol_dt tot_vol ma20 weird_vol".split(),
    )


def download_charts_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the data points for the seven market charts from workbooks and volume files."""
    output = output or new_scratch_path(spark, "download-charts")
    return screen.run_download_charts(
        spark, *_restore_downloads(spark, data_dir), output
    )


def market_state_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each ticker's spot, return statistics and volatilities from price workbooks."""
    output = output or new_scratch_path(spark, "market-state")
    return screen.run_market_state(
        spark, _restore_archive(spark, data_dir, "workbooks"), output
    )


def volume_spike_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate volume files into daily totals with moving averages and spike flags."""
    output = output or new_scratch_path(spark, "volume-spikes")
    return screen.run_volume_spikes(
        spark, _restore_archive(spark, data_dir, "volume_files"), output
    )


def chain_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the contracts in the raw chain sheets and export them with their risk labels."""
    data = MarketData(spark, data_dir)
    output = output or new_scratch_path(spark, "chain-scoring")
    grid = data.table("chain_sheets")
    return screen.run_chain_scoring(
        grid, data.market(), output, compressed=True
    ).select(
        *_CONTRACT_COLUMNS,
        *"t mid bs delta itm_prob bs_up10 bs_dn10 bs_vol_up".split(),
        *FLAG_NAMES,
        "score",
        "risk",
    )


def extra_columns_export_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    keep_sign: bool = False
) -> DataFrame:
    """Export the scored contracts, including any extra columns from their source sheets."""
    data = MarketData(spark, data_dir)
    exported = screen.run_chain_scoring(
        data.table("chain_sheets"),
        data.market(),
        output or new_scratch_path(spark, "extra-columns"),
        options=SheetOptions(keep_sign=keep_sign, keep_extras=True),
        compressed=True,
    )
    return exported.select(
        *SHEET_ROW_KEY,
        *"ticker name chg pct_chg score risk".split(),
        col("extras.name").alias("extra_names"),
        col("extras.value").alias("extra_values"),
    )


def risk_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the datasets for the seven market charts and return their manifest."""
    data = MarketData(spark, data_dir)
    output = output or new_scratch_path(spark, "risk-report")
    return charts.run_risk_report(
        data.quotes(), data.bars(), data.volume_lines(), output
    )


def scored_chain_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all columns of the scored chain as CSV, then read back and return the export."""
    output = output or new_scratch_path(spark, "chain-export")
    data = MarketData(spark, data_dir)
    scored = score_chain(ensure_min_partitions(data.quotes()), data.market())
    return screen.export_scores(scored, ("quote_id",), output, compressed=True)


def safer_alternatives_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each flagged contract with the nearest one that passes the screen on valid data."""
    output = output or new_scratch_path(spark, "safer-alternatives")
    data = MarketData(spark, data_dir)
    scored = score_chain(data.contracts(), data.market())
    return write_csv(
        find_safer_alternatives(scored), output, "alternatives", compressed=True
    )


def chain_partitioned_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all quotes to ``chain`` partitioned by type and expiry, and summarise each partition."""
    output = output or new_scratch_path(spark, "partitioned-chain")
    quotes = read_table(spark, data_dir, "option_quotes")
    return summarize_partitions(
        clean_quotes(write_partitioned_chain(quotes, output, "chain"))
    )
