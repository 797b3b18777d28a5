"""The temporary views ``opts``, ``prices`` and ``rets``, and SQL reports that query them."""

from pyspark.sql import DataFrame, SparkSession

from strikelens.operators.prices import compute_log_returns
from strikelens.operators.reports import RISK_LIST_COLUMNS


def register_price_views(bars: DataFrame) -> None:
    """Register daily bars as the view ``prices`` and their log returns as ``rets``."""
    bars.createOrReplaceTempView("prices")
    compute_log_returns(bars).createOrReplaceTempView("rets")


def register_chain_view(scored_df: DataFrame) -> None:
    """Register a scored chain as the view ``opts``."""
    scored_df.createOrReplaceTempView("opts")


def price_summary(spark: SparkSession) -> DataFrame:
    """Return each ticker's date range and close statistics, rounded to cents, from ``prices``."""
    return spark.sql("""
        SELECT ticker, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n,
               round(avg(close), 2) AS avg_close,
               round(min(close), 2) AS min_close,
               round(max(close), 2) AS max_close
        FROM prices
        GROUP BY ticker
        """)


def risk_summary(spark: SparkSession) -> DataFrame:
    """Return counts and rounded averages per ticker, type and risk label, from ``opts``."""
    return spark.sql("""
        SELECT ticker, type, risk, count(*) AS n,
               round(avg(score), 2) AS avg_score,
               round(avg(spr), 3) AS avg_spread,
               round(avg(itm_prob), 3) AS avg_itm_prob
        FROM opts
        GROUP BY ALL
        """)


def query_market_top_risk(
    spark: SparkSession, n: int = 10, row_key: tuple[str, ...] = ("quote_id",)
) -> DataFrame:
    """Return the ``n`` riskiest contracts across all tickers, from ``opts``.

    Each task keeps only its local top ``n`` rows, and row numbers are assigned after the limit.
    """
    key_cols = ", ".join(row_key)
    order_by = f"score DESC, spr DESC NULLS LAST, ticker, name, {key_cols}"
    return spark.sql(
        f"""
        WITH riskiest AS (
            SELECT ticker, {key_cols}, {", ".join(RISK_LIST_COLUMNS)}
            FROM opts ORDER BY {order_by} LIMIT :count
        )
        SELECT row_number() OVER (ORDER BY {order_by}) AS pos, * FROM riskiest
        """,
        args={"count": n},
    )
