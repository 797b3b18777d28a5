"""Backfills that replay the input tables through the incremental jobs in batches.

Rerunning a backfill with the same ``output`` resumes where it stopped, and fails if the input has
changed. Use the classes in ``jobs`` for subsequent loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date, zeroifnull

from strikelens.jobs.incremental import (
    CurrentChain,
    PriceHistory,
    RiskScores,
    VolumeSeries,
)
from strikelens.jobs.workbook_loader import WorkbookLoader
from strikelens.operators.prices import BAR_KEY, BAR_NUMERIC_COLUMNS
from strikelens.operators.quotes import CONTRACT_KEY
from strikelens.plans.inputs import MarketData
from strikelens.sources.replay import pin_backfill_input, split_into_loads
from strikelens.sources.tables import read_table
from strikelens.workspace import ensure_min_partitions, new_scratch_path

_SECONDS_PER_DAY = 86_400


def _read_load_batches(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> dict[str, DataFrame]:
    return split_into_loads(read_table(spark, data_dir, name), f"{output}/{name}-input")


def price_bars_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving, duplicate and corrected bars into the price history and return it."""
    output = output or new_scratch_path(spark, "price-history")
    history = PriceHistory(spark, output)
    for load_id, batch in _read_load_batches(
        spark, data_dir, "price_bars", output
    ).items():
        history.merge(batch, load_id)
    return history.bars.read().select(*BAR_KEY, "bar_id", *BAR_NUMERIC_COLUMNS)


def current_chain_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all quote batches and return the latest stored quote for each contract."""
    output = output or new_scratch_path(spark, "current-chain")
    chain = CurrentChain(spark, output)
    for load_id, batch in _read_load_batches(
        spark, data_dir, "option_quotes", output
    ).items():
        chain.upsert(batch, load_id)
    contracts = chain.contracts.read()
    return contracts.select(
        *CONTRACT_KEY, *contracts.drop(*CONTRACT_KEY, "loaded_at").columns
    )


def volume_series_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load volume report batches in arrival order and return the stored daily volume series."""
    output = output or new_scratch_path(spark, "volume-series")
    volume = VolumeSeries(spark, output)
    for load_id, batch in _read_load_batches(
        spark, data_dir, "exchange_volume", output
    ).items():
        volume.add(batch, load_id)
    return volume.series.read()


def incremental_rescore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return quotes whose score changes due to bars loaded on or after the last trading day."""
    data = MarketData(spark, data_dir)
    raw_bars = data.table("price_bars")
    quotes = data.quotes()
    output = output or new_scratch_path(spark, "risk-scores")
    pin_backfill_input(quotes, f"{output}/option_quotes-input")
    last_day_expr = zeroifnull(unix_date(F.max("dt"))).alias("last_day")
    (last_day,) = pin_backfill_input(
        raw_bars, f"{output}/price_bars-input", last_day_expr
    )
    is_new = col("loaded_at") >= timestamp_seconds(lit(last_day * _SECONDS_PER_DAY))

    scores = RiskScores(spark, output)
    scores.history.merge(raw_bars.filter(~is_new), f"before-day-{last_day}")
    scores.add_quotes(quotes, f"before-day-{last_day}")
    return scores.add_prices(raw_bars.filter(is_new), quotes, f"from-day-{last_day}")


def workbook_load_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load workbooks in arrival order and return the ledger of each file's load status."""
    loader = WorkbookLoader(spark, output or new_scratch_path(spark, "workbook-store"))
    workbooks = read_table(spark, data_dir, "workbooks")
    for batch in split_into_loads(workbooks, None, "modified_at").values():
        loader.load(ensure_min_partitions(batch))
    return loader.ledger.read()
