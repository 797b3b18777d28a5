"""Daily option volume per underlying, and volume spike detection.

Records with a null ticker form their own group, and records without a valid date form a null date
that sorts first, so no reported volume is dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    struct,
    trunc,
)

from strikelens.functions.numbers import indicator, safe_divide
from strikelens.functions.parsing import parse_us_date
from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import newest, top_n_per_group
from strikelens.operators.prices import ticker_date_window

SERIES_COLUMNS = ("ticker", "dt", "tot_vol", "ma20", "weird_vol")
# A spike is a day whose volume exceeds SPIKE_FACTOR times the mean over SPIKE_WINDOW trading days.
SPIKE_FACTOR = 2.0
SPIKE_WINDOW = 20


def project_volume(report: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, then the report's columns with standard names and types."""
    return report.select(
        *passthrough_cols,
        parse_us_date(col("trade_date")).alias("dt"),
        col("options_class").alias("cls"),
        col("underlying").alias("ticker"),
        col("product_type").alias("prod"),
        col("exchange").alias("exch"),
        col("volume").try_cast("double").alias("vol"),
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ticker or date."""
    return df.filter(col("ticker").isNotNull() & col("dt").isNotNull())


def aggregate_daily_volume(volume_df: DataFrame) -> DataFrame:
    """Count records and sum volume per ticker and day, over all classes, products and exchanges."""
    return volume_df.groupBy("ticker", "dt").agg(
        count("*").alias("n_lines"), F.sum("vol").alias("tot_vol")
    )


def with_spike_flags(
    daily_df: DataFrame, window: int = SPIKE_WINDOW, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Add the moving average ``ma20`` and the spike flag ``weird_vol`` to daily totals.

    The window counts only days with reported volume, may be partial, and includes the current day.
    """
    averaged_df = daily_df.withColumn(
        "ma20", avg("tot_vol").over(ticker_date_window().rowsBetween(1 - window, 0))
    )
    return averaged_df.withColumn(
        "weird_vol", indicator(col("tot_vol") > factor * col("ma20"))
    )


def volume_series(volume_df: DataFrame) -> DataFrame:
    """Return daily volume totals with their moving average and spike flag."""
    return with_spike_flags(aggregate_daily_volume(volume_df)).select(*SERIES_COLUMNS)


def filter_spike_days(series: DataFrame) -> DataFrame:
    """Keep the days of a volume series that are flagged as spikes."""
    return series.filter(col("weird_vol") == 1).select(
        "ticker", "dt", "tot_vol", "ma20"
    )


def get_top_volume_days(series: DataFrame, n: int = 10) -> DataFrame:
    """Return each ticker's top ``n`` days by volume, breaking ties by earliest date."""
    top_days = top_n_per_group(series, ["ticker"], [desc("tot_vol"), "dt"], n)
    return top_days.select("ticker", "pos", "dt", "tot_vol", "ma20", "weird_vol")


def latest_volume(series: DataFrame) -> DataFrame:
    """Return the latest row for each ticker, with ``dt`` renamed to ``vol_dt``."""
    latest_df = newest(series, ["ticker"], ["dt"]).select(*SERIES_COLUMNS)
    return latest_df.withColumnRenamed("dt", "vol_dt")


def attach_latest_volume(contracts: DataFrame, series: DataFrame) -> DataFrame:
    """Join the underlying's latest volume to each contract. It does not affect the score."""
    return lookup_join(contracts, latest_volume(series), ["ticker"])


def compute_exchange_shares(volume_df: DataFrame) -> DataFrame:
    """Compute each exchange's volume and market share per month and product type."""
    monthly_df = (
        volume_df.dropna(subset=["dt", "vol"])
        .groupBy(trunc("dt", "month").alias("month_start"), "prod", "exch")
        .agg(F.sum("vol").alias("tot_vol"), count_distinct("ticker").alias("n_tickers"))
    )
    market_volume = F.sum("tot_vol").over(Window.partitionBy("month_start", "prod"))
    return monthly_df.withColumn("share", safe_divide(col("tot_vol"), market_volume))


def find_spike_episodes(series: DataFrame) -> DataFrame:
    """Aggregate each run of consecutive spike days into one row with its length, total and peak."""
    # Gaps and islands: the running count of non-spike days is constant within a run of spikes.
    episode_id = count_if(col("weird_vol") == 0).over(ticker_date_window())
    return (
        drop_null_keys(series)
        .withColumn("episode", episode_id)
        .filter(col("weird_vol") == 1)
        .groupBy("ticker", "episode")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            count("*").alias("n_days"),
            F.sum("tot_vol").alias("sum_vol"),
            F.max("tot_vol").alias("peak_vol"),
            min_by("dt", struct(-col("tot_vol"), "dt")).alias("peak_dt"),
        )
        .drop("episode")
    )
