"""Clean option quotes and select the latest quote for each contract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from strikelens.functions.numbers import finite_or_null
from strikelens.operators.ordering import with_running_extreme, newest
from strikelens.settings import OPTION_TYPES

CONTRACT_KEY = ("ticker", "name")
QUOTE_PRECEDENCE = ("quoted_at", "quote_id")
QUOTE_NUMERIC_COLUMNS = (
    "k",
    "last_px",
    "bid",
    "ask",
    "chg",
    "pct_chg",
    "opt_vol",
    "oi",
    "iv",
)


def clean_quotes(quotes_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the numeric columns with null.

    Spark orders NaN above all numbers, so a remaining NaN would trigger flags and corrupt averages.
    """
    return quotes_df.withColumns(
        {name: finite_or_null(col(name)) for name in QUOTE_NUMERIC_COLUMNS}
    )


def get_latest_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the latest quote for each contract, by download time rather than arrival time."""
    return newest(quotes_df, CONTRACT_KEY, QUOTE_PRECEDENCE)


def with_previous_quote(quotes_df: DataFrame, *columns: str) -> DataFrame:
    """Add the timestamp, ID and ``columns`` of the contract's previous quote, prefixed with ``prev_``."""
    lag_values = {"_previous": struct(*QUOTE_PRECEDENCE, *columns)}
    lagged_df = with_running_extreme(
        quotes_df, CONTRACT_KEY, QUOTE_PRECEDENCE, lag_values, greatest=True
    )
    prev_columns = {
        f"prev_{name}": col("_previous")[name] for name in (*QUOTE_PRECEDENCE, *columns)
    }
    return lagged_df.withColumns(prev_columns).drop("_previous")


def filter_calls_and_puts(quotes_df: DataFrame) -> DataFrame:
    """Keep rows whose type is exactly ``call`` or ``put``."""
    return quotes_df.filter(col("type").isin(*OPTION_TYPES))
