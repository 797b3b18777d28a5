"""Transform raw price records into daily bars, returns, volatility and per-ticker market state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    last,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    try_element_at,
    var_pop,
    when,
    width_bucket,
    zeroifnull,
)

from strikelens.functions.numbers import (
    annualized_volatility,
    finite_or_null,
    safe_divide,
)
from strikelens.operators.ordering import newest
from strikelens.settings import VOLATILITY_WINDOWS

BAR_KEY = ("ticker", "dt")
BAR_PRECEDENCE = ("loaded_at", "bar_id")
BAR_NUMERIC_COLUMNS = ("open", "high", "low", "close", "adj", "stk_vol")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date, for tables unique on both."""
    return Window.partitionBy("ticker").orderBy("dt")


def clean_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the numeric columns with null."""
    return raw_bars_df.withColumns(
        {name: finite_or_null(col(name)) for name in BAR_NUMERIC_COLUMNS}
    )


def deduplicate_bars(
    raw_bars_df: DataFrame, precedence: Sequence[str] = BAR_PRECEDENCE
) -> DataFrame:
    """Keep the latest record per ticker and day, without merging fields. Null dates are dropped."""
    return clean_bars(
        newest(raw_bars_df.filter(col("dt").isNotNull()), BAR_KEY, precedence)
    )


def with_previous_close(bars_df: DataFrame) -> DataFrame:
    """Add ``prev``, the close of the ticker's previous bar, even if it is stale or null."""
    return bars_df.withColumn("prev", lag("close").over(ticker_date_window()))


def _with_return(bars_df: DataFrame) -> DataFrame:
    return with_previous_close(bars_df).withColumn(
        "ret", log(try_divide("close", "prev"))
    )


def compute_log_returns(bars_df: DataFrame) -> DataFrame:
    """Add ``prev`` and ``ret = ln(close / prev)``, dropping bars without a return.

    Closes are unadjusted, so a split shows up as a large return. A null or zero close invalidates
    both its own return and the next one.
    """
    return _with_return(bars_df).filter(col("ret").isNotNull())


def market_state(
    bars_df: DataFrame, *, recent_windows: Sequence[int] = ()
) -> DataFrame:
    """Compute the valuation inputs for each underlying, one row per ticker.

    The latest bar provides the valuation date ``val_dt`` and the spot price ``s``. The date range,
    mean and sample standard deviation cover all ``n`` historical returns, and ``hist_vol`` is the
    annualized standard deviation. Each size in ``recent_windows`` adds a column such as ``vol20``,
    computed over that many most recent returns. The interest rate is not included; it is chosen
    when contracts are valued.
    """
    ret = col("ret")
    return_date = when(ret.isNotNull(), col("dt"))
    age = count("ret").over(Window.partitionBy("ticker")) - count("ret").over(
        ticker_date_window()
    )

    def compute_recent_volatility(window_size: int) -> Column:
        stddev = stddev_samp(when(col("age") < window_size, ret))
        return annualized_volatility(stddev).alias(f"vol{window_size}")

    return (
        _with_return(bars_df)
        .withColumn("age", age)
        .groupBy("ticker")
        .agg(
            F.max("dt").alias("val_dt"),
            max_by("close", "dt").alias("s"),
            count("ret").alias("n"),
            F.min(return_date).alias("start_dt"),
            F.max(return_date).alias("end_dt"),
            avg("ret").alias("avg_ret"),
            stddev_samp("ret").alias("day_vol"),
            annualized_volatility(stddev_samp("ret")).alias("hist_vol"),
            *map(compute_recent_volatility, recent_windows),
        )
    )


def compute_monthly_summaries(bars_df: DataFrame) -> DataFrame:
    """Compute partial market state aggregates per ticker and ``month``, from that month's bars only."""
    month_window = Window.partitionBy("ticker", "month").orderBy("dt")
    return (
        bars_df.withColumn("month", trunc("dt", "month"))
        .withColumn("ret", log(try_divide("close", lag("close").over(month_window))))
        .groupBy("ticker", "month")
        .agg(
            min_by("close", "dt").alias("first_close"),
            max_by("close", "dt").alias("last_close"),
            F.max("dt").alias("last_dt"),
            count("ret").alias("n"),
            avg("ret").alias("mean"),
            var_pop("ret").alias("variance"),
        )
    )


def merge_monthly_summaries(monthly_df: DataFrame) -> DataFrame:
    """Merge monthly summaries into the market state's ``val_dt``, ``s``, ``n`` and ``hist_vol``."""
    ticker_window = Window.partitionBy("ticker")
    n = col("n")
    boundary_return = col("bridge")
    prev_month_close = lag("last_close").over(ticker_window.orderBy("month"))
    return_count = F.sum(n + boundary_return.isNotNull().cast("long"))
    return_sum = F.sum(zeroifnull(n * col("mean")) + zeroifnull(boundary_return))
    month_sum_sq = n * (col("variance") + (col("mean") - col("centre")) ** 2)
    total_sum_sq = F.sum(
        zeroifnull(month_sum_sq) + zeroifnull((boundary_return - col("centre")) ** 2)
    )
    return (
        monthly_df.withColumn(
            "bridge", log(try_divide("first_close", prev_month_close))
        )
        .withColumn(
            "centre",
            safe_divide(
                return_sum.over(ticker_window), return_count.over(ticker_window)
            ),
        )
        .groupBy("ticker")
        .agg(
            F.max("last_dt").alias("val_dt"),
            max_by("last_close", "month").alias("s"),
            return_count.alias("n"),
            annualized_volatility(
                sqrt(safe_divide(total_sum_sq, return_count - 1))
            ).alias("hist_vol"),
        )
    )


def compute_rolling_volatility(
    returns_df: DataFrame, window_sizes: Sequence[int] = VOLATILITY_WINDOWS
) -> DataFrame:
    """Return the price series with a rolling volatility per window size, such as ``vol20`` and ``vol60``.

    Window sizes count returns rather than days, and partial windows are allowed.
    """

    def compute_volatility(window_size: int) -> Column:
        stddev = stddev_samp("ret").over(
            ticker_date_window().rowsBetween(1 - window_size, 0)
        )
        return annualized_volatility(stddev).alias(f"vol{window_size}")

    return returns_df.select(
        "ticker", "dt", "close", "ret", *map(compute_volatility, window_sizes)
    )


def detect_corporate_actions(bars_df: DataFrame) -> DataFrame:
    """Detect splits and dividends from changes in the ratio of close to adjusted close.

    A two-for-one split has a ``factor`` of 2. A log change above 15% in either direction is a
    ``split``, a smaller decrease in the ratio is a ``dividend`` with its amount per share, and a
    smaller increase is ``unexplained``. Changes within the error of rounding to cents are ignored.
    """
    lag_columns = {
        f"prev_{name}": lag(name).over(ticker_date_window())
        for name in ("dt", "close", "adj")
    }
    factor = (col("prev_close") / col("prev_adj")) / (col("close") / col("adj"))
    abs_log_change = F.abs(log("factor"))
    rounding_tolerance = 0.005 * sum(
        1 / col(name) for name in ("close", "adj", "prev_close", "prev_adj")
    )
    action_type = (
        when(abs_log_change > 0.15, "split")
        .when(factor > 1, "dividend")
        .otherwise("unexplained")
    )
    dividend = when(action_type == "dividend", col("prev_close") * (1 - 1 / factor))
    return (
        bars_df.filter("close > 0 AND adj > 0")
        .withColumns(lag_columns)
        .withColumn("factor", factor)
        .filter(abs_log_change > rounding_tolerance)
        .select(
            "ticker",
            "dt",
            "prev_dt",
            action_type.alias("kind"),
            "factor",
            dividend.alias("dividend"),
        )
    )


def compute_return_histogram(returns_df: DataFrame, num_bins: int = 35) -> DataFrame:
    """Count each ticker's returns in equal-width bins from its min to its max, including empty bins.

    Each bin covers ``lo <= ret < hi``, and the last also includes its upper edge. If all returns are
    equal, the bins span a range of width 1 centered on that value.
    """
    min_return = F.min("ret").over(Window.partitionBy("ticker"))
    max_return = F.max("ret").over(Window.partitionBy("ticker"))
    padding = when(min_return == max_return, 0.5).otherwise(0.0)
    bounds_df = returns_df.select(
        "ticker",
        "ret",
        (min_return - padding).alias("start"),
        (max_return + padding).alias("end"),
    )
    bin_number = least(
        width_bucket("ret", "start", "end", lit(num_bins)), lit(num_bins)
    ).cast("int")
    counts_df = (
        bounds_df.groupBy("ticker", "start", "end", bin_number.alias("bin"))
        .count()
        .groupBy("ticker", "start", "end")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    bin_width = (col("end") - col("start")) / num_bins
    return counts_df.withColumn("bin", explode(sequence(lit(1), lit(num_bins)))).select(
        "ticker",
        "bin",
        (col("start") + (col("bin") - 1) * bin_width).alias("lo"),
        (col("start") + col("bin") * bin_width).alias("hi"),
        coalesce(try_element_at("counts", "bin"), lit(0)).alias("n"),
    )


def asof_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Perform an as-of join of two tables that each have one row per ticker and day.

    Each ``left`` row gets the ticker's latest ``right`` row on or before its date as the struct
    ``latest``, and the first one after its date as ``following``. The tables are unioned into one
    timeline and windowed, so no row is ever matched with more than these two.
    """
    timeline_df = right.select(
        *BAR_KEY, struct(*right.drop("ticker").columns).alias("_row")
    )
    timeline_df = timeline_df.unionByName(left, allowMissingColumns=True)
    is_left_row = col("_row").isNull()
    running_window = Window.partitionBy("ticker").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_right_row = last("_row", ignorenulls=True)
    match_columns = {
        "latest": last_right_row.over(running_window.orderBy("dt", is_left_row)),
        "following": last_right_row.over(
            running_window.orderBy(desc("dt"), is_left_row.desc())
        ),
    }
    return timeline_df.withColumns(match_columns).filter(is_left_row).drop("_row")
