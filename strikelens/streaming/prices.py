"""Streaming jobs that consume price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, struct

from strikelens.functions.numbers import safe_divide
from strikelens.jobs.incremental import MarketHistory
from strikelens.operators.prices import BAR_KEY, BAR_PRECEDENCE, clean_bars
from strikelens.operators.volume import drop_null_keys, project_volume
from strikelens.sources.stored_table import StoredTable
from strikelens.streaming.job import StreamingJob


class LiveMarketState(StreamingJob):
    """Maintains each ticker's spot and historical volatility from new, late and corrected bars.

    A correction changes returns in the middle of the history, so running sums are not enough: the
    months affected by a batch are re-aggregated from their stored bars.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(store_dir)
        self.history = MarketHistory(spark, store_dir)
        schema = "ticker string, val_dt date, s double, n bigint, hist_vol double"
        self.result = StoredTable(
            spark, f"{store_dir}/market_state", schema, ["ticker"]
        )

    def apply(self, batch_df: DataFrame, load_name: str) -> None:
        self.history.merge(batch_df, load_name)
        self.result.upsert(self.history.market_after(load_name), load_name)


class OptionToStockVolume(StreamingJob):
    """Maintains the option-to-stock volume ratio for each ticker and day present in both streams.

    The inputs are the price bars and the volume report, in that order. A stream-stream join would
    keep every row in state and pair each bar version with each report line. Aggregating their union
    keeps one state row per ticker and day: its highest-precedence bar and its total option volume.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(store_dir)
        schema = """ticker string, dt date, close double, stk_vol double, tot_vol double,
            opt_to_stock double"""
        self.result = StoredTable(
            spark, f"{store_dir}/option_to_stock", schema, BAR_KEY
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        raw_bars_df, report_df = streams
        bar_struct = struct(*BAR_PRECEDENCE, "close", "stk_vol")
        bars_df = clean_bars(raw_bars_df).select(*BAR_KEY, bar_struct.alias("bar"))
        volume_df = project_volume(report_df).select(*BAR_KEY, "vol")
        return (
            drop_null_keys(bars_df.unionByName(volume_df, allowMissingColumns=True))
            .groupBy(*BAR_KEY)
            .agg(
                F.max("bar").alias("winner"),
                bool_or(isnull("bar")).alias("has_lines"),
                F.sum("vol").alias("tot_vol"),
            )
            .filter(isnotnull("winner") & col("has_lines"))
            .select(*BAR_KEY, "winner.close", "winner.stk_vol", "tot_vol")
            .withColumn("opt_to_stock", safe_divide(col("tot_vol"), col("stk_vol")))
        )
