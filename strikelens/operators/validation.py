"""Data quality checks on the inputs, and the common schema for rejected records."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    when,
)

from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import with_row_numbers
from strikelens.operators.prices import (
    BAR_KEY,
    ticker_date_window,
    clean_bars,
    deduplicate_bars,
)
from strikelens.settings import OPTION_TYPES


class ValidationResult(NamedTuple):
    """The result of validating raw input: the accepted ``rows`` and the ``rejects``."""

    rows: DataFrame
    rejects: DataFrame


def as_rejects(df: DataFrame, reason: Column, detail: Column) -> DataFrame:
    """Project to the reject schema: ``source``, ``row_no`` if known, ``reason`` and ``detail``."""
    row_no = col("row_no") if "row_no" in df.columns else lit(None).cast("long")
    return df.select(
        "source", row_no.alias("row_no"), reason.alias("reason"), detail.alias("detail")
    )


def _violates(constraint: Column) -> Column:
    """Return true where ``constraint`` is false or null."""
    return ~constraint.eqNullSafe(True)


def _build_reasons_array(checks: Mapping[str, Column]) -> Column:
    """Build an array with the name of each failed check, and null for the others."""
    return array(*(when(failed, name) for name, failed in checks.items()))


def _quote_checks() -> dict[str, Column]:
    """Return the failure condition of each check on a quote with market state attached."""
    bid, ask = col("bid"), col("ask")
    return {
        "bad_type": _violates(col("type").isin(*OPTION_TYPES)),
        "bad_strike": _violates(col("k") > 0),
        "no_expiry": isnull("exp"),
        "expired": col("exp") <= col("val_dt"),
        "no_market": _violates((col("s") > 0) & (col("hist_vol") > 0)),
        "no_quote": _violates((bid >= 0) & (ask >= 0) & (bid + ask > 0)),
        "crossed": bid > ask,
        "no_iv": _violates(col("iv") > 0),
        "no_liquidity": isnull("oi") | isnull("opt_vol"),
    }


def is_valid_quote() -> Column:
    """Return whether a quote passes all ``find_quote_faults`` checks, so its label is reliable."""
    return ~greatest(*_quote_checks().values())


def find_quote_faults(attached: DataFrame) -> DataFrame:
    """Return one row per quote and failed check (``reason``) that makes its flags unreliable."""
    checks = _quote_checks()
    invalid_df = attached.filter(greatest(*checks.values()))
    return invalid_df.withColumn(
        "reason", explode(_build_reasons_array(checks))
    ).dropna(subset=["reason"])


def find_bar_faults(raw_bars: DataFrame) -> DataFrame:
    """Return the raw bars that are unused or would distort returns, with a ``reasons`` array.

    A raw bar is ``undated``, or ``superseded`` by a later version, or it is retained by
    deduplication and checked for ``bad_close``, ``bad_range`` and ``bad_volume``.
    """
    latest_ids = deduplicate_bars(raw_bars).select("bar_id", lit(True).alias("_is_bar"))
    is_latest = isnotnull("_is_bar")
    above_high = greatest("low", "open", "close") > col("high")
    below_low = least("open", "close") < col("low")
    checks = {
        "undated": isnull("dt"),
        "superseded": isnotnull("dt") & ~is_latest,
        "bad_close": is_latest & _violates(col("close") > 0),
        "bad_range": is_latest & (above_high | below_low),
        "bad_volume": is_latest & _violates(col("stk_vol") >= 0),
    }
    return (
        clean_bars(raw_bars)
        .join(latest_ids, "bar_id", "left")
        .filter(greatest(*checks.values()))
        .select(
            *raw_bars.columns,
            array_compact(_build_reasons_array(checks)).alias("reasons")
        )
    )


def count_bar_faults(raw_bars: DataFrame, faults: DataFrame) -> DataFrame:
    """Count raw bars, deduplicated bars and ``find_bar_faults`` results by reason, per ticker."""
    fault_counts = {
        reason: count_if(array_contains("reasons", reason))
        for reason in ("undated", "superseded", "bad_close", "bad_range", "bad_volume")
    }
    raw_count = count_if(isnull("reasons"))
    return (
        raw_bars.select("ticker")
        .unionByName(faults.select("ticker", "reasons"), allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            raw_count.alias("n_rows"),
            fault_counts["undated"].alias("n_undated"),
            fault_counts["superseded"].alias("n_superseded"),
            (raw_count - fault_counts["undated"] - fault_counts["superseded"]).alias(
                "n_bars"
            ),
            fault_counts["bad_close"].alias("n_bad_close"),
            fault_counts["bad_range"].alias("n_bad_range"),
            fault_counts["bad_volume"].alias("n_bad_volume"),
        )
    )


def find_history_gaps(raw_bars: DataFrame) -> DataFrame:
    """Find gaps in each ticker's history, where a single return spans several trading days.

    A trading day is any date on which at least one ticker has a bar.
    """
    ticker_dates = raw_bars.select(*BAR_KEY).dropna(subset=["dt"])
    calendar = with_row_numbers(
        ticker_dates.select("dt").distinct(), [], ["dt"]
    ).select("dt", "pos")
    return (
        lookup_join(ticker_dates.distinct(), calendar, ["dt"])
        .select(
            "ticker",
            col("dt").alias("last_dt"),
            lead("dt").over(ticker_date_window()).alias("next_dt"),
            (lead("pos").over(ticker_date_window()) - col("pos") - 1).alias(
                "missing_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count ``n`` of each named table."""
    counts = (
        table.agg(lit(name).alias("table_name"), count("*").alias("n"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
