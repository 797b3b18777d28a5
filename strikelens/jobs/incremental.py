"""Incremental updates to stored tables, with support for late and out-of-order loads.

Each load has a unique ID, such as its delivery number. After a failure, retry the load with the
same ID: it is applied exactly once. Each table supports only one writer at a time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    col,
    desc,
    expr,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from strikelens.functions.flags import FLAG_NAMES
from strikelens.operators import prices, quotes, volume
from strikelens.operators.joins import lookup_join
from strikelens.operators.scoring import score_chain
from strikelens.sources.stored_table import StoredTable
from strikelens.sources.tables import SCHEMAS
from strikelens.workspace import materialize, run_concurrently

_DAY_KEY = ("ticker", "dt")
# Months since year 0. Null dates map to 0, so they sort first.
_MONTH_INDEX_EXPR = "coalesce(year(dt) * 12 + month(dt), 0)"
_TICKER_BUCKETS = 4
# Daily tables are sharded by month and ticker bucket.
DAY_SHARD_EXPR = (
    f"{_MONTH_INDEX_EXPR} * {_TICKER_BUCKETS} + pmod(hash(ticker), {_TICKER_BUCKETS})"
)


def _read_matching_months(table: StoredTable, keys_df: DataFrame) -> DataFrame:
    """Read the rows of ``table`` that match ``keys_df`` on ``ticker`` and the month of ``dt``."""
    stored = table.read(shards=table.shards_of(keys_df)).withColumn(
        "month", expr(_MONTH_INDEX_EXPR)
    )
    months = keys_df.select("ticker", expr(_MONTH_INDEX_EXPR).alias("month")).distinct()
    return lookup_join(stored, months, ["ticker", "month"], "left_semi").drop("month")


class PriceHistory:
    """Maintains the ``bars`` table (one bar per ticker and day) and the ``undated_bars`` table."""

    def __init__(self, spark: SparkSession, base_path: str):
        schema = SCHEMAS["price_bars"]
        self.bars = StoredTable(
            spark,
            f"{base_path}/bars",
            schema,
            _DAY_KEY,
            prices.BAR_PRECEDENCE,
            _DAY_KEY,
            DAY_SHARD_EXPR,
        )
        self.undated = StoredTable(
            spark, f"{base_path}/undated_bars", schema, ["bar_id"]
        )

    def merge(self, new_bars: DataFrame, load_id: str) -> None:
        """Upsert new and corrected bars. An older delivery never overwrites a newer one."""
        run_concurrently(
            new_bars.sparkSession,
            lambda: self.bars.upsert(prices.deduplicate_bars(new_bars), load_id),
            lambda: self.undated.upsert(new_bars.filter(isnull("dt")), load_id),
        )


class MarketHistory(PriceHistory):
    """Price history with a ``months`` summary table, from which the market state is derived.

    A late or corrected bar affects only its own month's summary, so no other months are read.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        schema = """ticker string, month date, first_close double, last_close double, last_dt date,
            n bigint, mean double, variance double"""
        keys = ("ticker", "month")
        self.months = StoredTable(
            spark, f"{base_path}/months", schema, keys, sorted_by=keys
        )

    def merge(self, new_bars: DataFrame, load_id: str) -> None:
        super().merge(new_bars, load_id)
        if not self.months.holds(load_id):
            affected_bars = _read_matching_months(
                self.bars, self.bars.read_load(load_id)
            )
            self.months.upsert(prices.compute_monthly_summaries(affected_bars), load_id)

    def market(self) -> DataFrame:
        """Return the market state of every ticker."""
        return prices.merge_monthly_summaries(self.months.read())

    def market_after(self, load_id: str) -> DataFrame:
        """Return the market state of the tickers that received bars in the given load."""
        tickers = self.months.read_load(load_id).select("ticker")
        return prices.merge_monthly_summaries(self.months.read(within=tickers))


class CurrentChain:
    """Maintains the ``contracts`` table: the latest quote for every contract loaded so far."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.contracts = StoredTable(
            spark,
            f"{base_path}/contracts",
            SCHEMAS["option_quotes"],
            quotes.CONTRACT_KEY,
            quotes.QUOTE_PRECEDENCE,
        )

    def upsert(self, raw_quotes: DataFrame, load_id: str) -> None:
        """Upsert the latest quote per contract. Late-arriving older quotes are ignored."""
        self.contracts.upsert(
            quotes.clean_quotes(quotes.get_latest_quotes(raw_quotes)), load_id
        )


class VolumeSeries:
    """Maintains the ``volume_series`` table: daily totals, moving averages and spike flags.

    The moving average is row-based, and a ticker's dates can have large gaps. The small
    ``calendar`` table therefore indexes those dates with one bitmask per ticker and month, which
    is used to find the months that contain a date's neighboring rows.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        schema = """ticker string, dt date, n_lines bigint, tot_vol double, ma20 double,
            weird_vol int"""
        self.series = StoredTable(
            spark,
            f"{base_path}/volume_series",
            schema,
            _DAY_KEY,
            sorted_by=_DAY_KEY,
            shard=DAY_SHARD_EXPR,
        )
        self.calendar = StoredTable(
            spark,
            f"{base_path}/calendar",
            "ticker string, dt date, days bigint",
            _DAY_KEY,
            sorted_by=_DAY_KEY,
        )

    def around(self, days: DataFrame) -> DataFrame:
        """Read the stored months that contain ``days`` or are within a moving-average window."""
        if (last_load_id := self.series.last_load()) is None:
            return self.series.read()
        # Update the calendar lazily so that both tables stay consistent if a job is interrupted.
        if not self.calendar.holds(last_load_id):
            updated_calendar = self._with_days(self.series.read_load(last_load_id))
            self.calendar.upsert(updated_calendar.filter("is_touched"), last_load_id)
        months = self._with_days(days).withColumn("is_near", lit(False))
        day_count = bit_count("days")
        cumulative_days = col("passed")
        for sort_order in (asc("dt"), desc("dt")):
            running_window = Window.partitionBy("ticker").orderBy(sort_order)
            days_between = (
                cumulative_days
                - day_count
                - F.max(when(col("is_touched"), cumulative_days)).over(running_window)
            )
            months = months.withColumn(
                "passed", F.sum(day_count).over(running_window)
            ).withColumn(
                "is_near", col("is_near") | (days_between < volume.SPIKE_WINDOW - 1)
            )
        return _read_matching_months(self.series, materialize(months.filter("is_near")))

    def _with_days(self, days: DataFrame) -> DataFrame:
        """Return the calendar rows for the tickers in ``days``, with those dates merged in.

        In the result, ``dt`` is the first day of the month.
        """
        new_entries = days.select(
            "ticker",
            trunc("dt", "month").alias("dt"),
            expr("shiftleft(1L, coalesce(day(dt), 0)) AS days"),
            lit(True).alias("is_touched"),
        )
        return (
            self.calendar.read(within=days.select("ticker"))
            .unionByName(new_entries, allowMissingColumns=True)
            .groupBy(*_DAY_KEY)
            .agg(bit_or("days").alias("days"), F.max("is_touched").alias("is_touched"))
        )

    def add(self, report: DataFrame, load_id: str) -> None:
        """Add a volume report to the daily totals and recompute the affected moving averages.

        Only the months around the report's trade dates are read, and only changed rows are written.
        """
        if self.series.holds(load_id):
            return
        new_totals = materialize(
            volume.aggregate_daily_volume(volume.project_volume(report))
        )
        totals = (
            self.around(new_totals)
            .unionByName(
                new_totals.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            .repartition("ticker")
            .groupBy("ticker", "dt")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("tot_vol").alias("tot_vol"),
                F.max("ma20").alias("stored_ma20"),
                F.max("is_new").alias("has_new_lines"),
            )
        )
        # Unaffected rows may have incomplete windows here, but their stored averages remain valid.
        moving_avg_window = prices.ticker_date_window().rowsBetween(
            1 - volume.SPIKE_WINDOW, 0
        )
        totals = totals.withColumn(
            "is_affected", F.max("has_new_lines").over(moving_avg_window)
        )
        is_changed = col("has_new_lines") | ~col("ma20").eqNullSafe(col("stored_ma20"))
        updates = volume.with_spike_flags(totals).filter(
            col("is_affected") & is_changed
        )
        self.series.upsert(updates, load_id)


class RiskScores:
    """Maintains the ``scores`` table: each quote's flags and label, synced with a price history."""

    def __init__(self, spark: SparkSession, base_path: str):
        flags_ddl = ", ".join(f"{flag} int" for flag in FLAG_NAMES)
        schema = f"""quote_id bigint, ticker string, name string, {flags_ddl}, score int, risk string,
            old_score int, old_risk string"""
        self.history = MarketHistory(spark, base_path)
        keys = ("ticker", "quote_id")
        self.scores = StoredTable(
            spark, f"{base_path}/scores", schema, keys, sorted_by=keys
        )

    def add_quotes(self, cleaned_quotes: DataFrame, load_id: str) -> None:
        """Score quotes against the stored price history and upsert the results."""
        scored = score_chain(cleaned_quotes, self.history.market())
        null_old_values = {"old_score": lit(None), "old_risk": lit(None)}
        self.scores.upsert(scored.withColumns(null_old_values), load_id)

    def add_prices(
        self, new_bars: DataFrame, cleaned_quotes: DataFrame, load_id: str
    ) -> DataFrame:
        """Merge new bars, rescore only their tickers' quotes and return those whose score changed.

        The old score is stored alongside the new one, so retrying a load returns the same rows.
        """
        self.history.merge(new_bars, load_id)
        if not self.scores.holds(load_id):
            market = materialize(self.history.market_after(load_id))
            tickers = market.select("ticker")
            flags = struct(*FLAG_NAMES)
            old_scores = self.scores.read(within=tickers).select(
                "ticker",
                "quote_id",
                flags.alias("old_flags"),
                col("score").alias("old_score"),
                col("risk").alias("old_risk"),
            )
            new_scores = score_chain(
                lookup_join(cleaned_quotes, tickers, ["ticker"], "left_semi"), market
            )
            joined = new_scores.join(old_scores, ["ticker", "quote_id"], "left")
            self.scores.upsert(
                joined.filter(~flags.eqNullSafe(col("old_flags"))), load_id
            )
        return (
            self.scores.read_load(load_id)
            .filter(col("score") != col("old_score"))
            .withColumnsRenamed({"score": "new_score", "risk": "new_risk"})
            .select(
                "quote_id",
                "ticker",
                "name",
                "old_score",
                "new_score",
                "old_risk",
                "new_risk",
            )
        )
