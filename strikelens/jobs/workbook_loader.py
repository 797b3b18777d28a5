"""Exactly-once workbook ingestion into stored tables, with a ledger of each file's load status."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from strikelens.operators import sheets
from strikelens.operators.sheets import SHEET_ROW_KEY
from strikelens.sources.stored_table import StoredTable
from strikelens.sources.workbooks import filter_by_kind, read_sheet_grid
from strikelens.workspace import materialize, run_concurrently

_LEDGER_SCHEMA = "path string, kind string, ticker string, status string, n_rows bigint"
_BARS_SCHEMA = """source string, row_no bigint, ticker string, modified_at timestamp, dt date, open double,
    high double, low double, close double, adj double, stk_vol double"""
_CONTRACTS_SCHEMA = """source string, row_no bigint, ticker string, name string, type string, exp date,
    k double, last_trade date, last_px double, bid double, ask double, chg double, pct_chg double,
    opt_vol double, oi double, iv double"""
_QUARANTINE_SCHEMA = "source string, row_no bigint, reason string, detail string"


class WorkbookLoader:
    """Incremental loader for ``sheet_bars``, ``sheet_contracts``, ``quarantine`` and ``ledger``."""

    def __init__(self, spark: SparkSession, store_path: str):
        self.spark = spark
        self.ledger = StoredTable(
            spark, f"{store_path}/ledger", _LEDGER_SCHEMA, ["path"]
        )
        self.bars = StoredTable(
            spark, f"{store_path}/sheet_bars", _BARS_SCHEMA, SHEET_ROW_KEY
        )
        self.contracts = StoredTable(
            spark, f"{store_path}/sheet_contracts", _CONTRACTS_SCHEMA, SHEET_ROW_KEY
        )
        self.quarantine = StoredTable(
            spark, f"{store_path}/quarantine", _QUARANTINE_SCHEMA, SHEET_ROW_KEY
        )

    def load(self, workbooks_df: DataFrame) -> None:
        """Load the workbooks that are not yet in the ledger.

        The ledger is written last, so if a run is interrupted, the next run reprocesses its files.
        The retry is idempotent because rows are upserted on the same keys.
        """
        processed_paths_df = self.ledger.read().select("path")
        new_files_df = materialize(
            workbooks_df.drop("content").join(processed_paths_df, "path", "left_anti")
        )
        min_modified_micros = new_files_df.agg(
            unix_micros(F.min("modified_at"))
        ).first()[0]
        if min_modified_micros is None:
            return
        run_id = uuid.uuid4().hex
        # Unlike the join, this filter is pushed down to the scan, so older files' content isn't read.
        recent_df = workbooks_df.filter(
            col("modified_at") >= timestamp_micros(lit(min_modified_micros))
        )
        grid = read_sheet_grid(recent_df.join(new_files_df, "path", "left_semi"))
        bars, contracts = run_concurrently(
            self.spark,
            lambda: sheets.parse_price_sheets(filter_by_kind(grid.rows, "price")),
            lambda: sheets.parse_chain_contracts(filter_by_kind(grid.rows, "chain")),
        )
        rejects_df = grid.rejects.union(bars.rejects).union(contracts.rejects)
        run_concurrently(
            self.spark,
            lambda: self.bars.upsert(bars.rows, run_id),
            lambda: self.contracts.upsert(contracts.rows, run_id),
            lambda: self.quarantine.upsert(rejects_df, run_id),
        )
        self.ledger.upsert(self._fates(new_files_df, grid.rejects, run_id), run_id)

    def _fates(
        self, files_df: DataFrame, unreadable_df: DataFrame, run_id: str
    ) -> DataFrame:
        """Build ledger rows with each file's load status and the row count stored by ``run_id``."""
        bar_sources_df = self.bars.read_load(run_id).select("source")
        status_df = (
            bar_sources_df.union(self.contracts.read_load(run_id).select("source"))
            .withColumn("status", lit("loaded"))
            .union(unreadable_df.select("source", lit("unreadable")))
            .groupBy(col("source").alias("path"), "status")
            .agg(count_if(col("status") == "loaded").alias("n_rows"))
        )
        return files_df.join(status_df, "path", "left").fillna(
            {"status": "no_rows", "n_rows": 0}
        )
