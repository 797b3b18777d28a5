"""Ingestion queries for raw downloads: workbooks, chain sheets and volume reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from strikelens.operators import sheets
from strikelens.operators.quotes import QUOTE_NUMERIC_COLUMNS
from strikelens.operators.sheets import SHEET_ROW_KEY
from strikelens.sources import volume_reports, workbooks
from strikelens.sources.sinks import write_table
from strikelens.sources.tables import read_table
from strikelens.workspace import ensure_min_partitions, new_scratch_path

logger = logging.getLogger(__name__)


def _write_rejects(rejects: DataFrame, output: str | None) -> None:
    output = output or new_scratch_path(rejects.sparkSession, "ingest")
    stored_rejects = write_table(rejects, output, "rejects")
    if counts_by_reason := dict(stored_rejects.groupBy("reason").count().collect()):
        logger.warning("Set aside in %s/rejects: %s", output, counts_by_reason)


def read_sheet_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the cells of each workbook's first sheet, writing unreadable files to ``rejects``."""
    files = read_table(spark, data_dir, "workbooks").select("path", "ticker", "content")
    grid = workbooks.read_sheet_grid(ensure_min_partitions(files))
    _write_rejects(grid.rejects, output)
    return grid.rows.select(*SHEET_ROW_KEY, "ticker", "cells")


def read_price_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse price workbooks into typed bars, writing invalid files and rows to ``rejects``."""
    files = workbooks.filter_by_kind(
        read_table(spark, data_dir, "workbooks"), "price"
    ).drop("modified_at")
    grid = workbooks.read_sheet_grid(ensure_min_partitions(files))
    bars = sheets.parse_price_sheets(grid.rows)
    _write_rejects(grid.rejects.union(bars.rejects), output)
    return bars.rows.select(*SHEET_ROW_KEY, "ticker", *sheets.PRICE_HEADERS)


def read_volume_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse volume CSVs into typed rows, writing invalid files and lines to ``rejects``."""
    parsed = volume_reports.read_volume_files(
        read_table(spark, data_dir, "volume_files")
    )
    _write_rejects(parsed.rejects, output)
    return parsed.rows


def parse_chain_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract contract rows from the chain sheets as string columns with standard names."""
    return sheets.parse_chain_sections(read_table(spark, data_dir, "chain_sheets"))


def clean_chain_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the chain sheets' numeric columns, normalising implied volatility to a ratio."""
    cleaned = sheets.clean_chain_numbers(parse_chain_sections(spark, data_dir))
    return cleaned.select(*SHEET_ROW_KEY, *QUOTE_NUMERIC_COLUMNS)


def parse_chain_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each contract's expiry date and last trade date."""
    contracts = sheets.parse_chain_dates(parse_chain_sections(spark, data_dir))
    return contracts.select(*SHEET_ROW_KEY, "name", "exp", "last_trade")


def chain_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chain sheet's rows by parsing outcome."""
    return sheets.audit_chain_sheets(read_table(spark, data_dir, "chain_sheets"))
