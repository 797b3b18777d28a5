"""Per-ticker daily returns as unit vectors, whose dot products are correlations."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from strikelens.operators.volatility import build_return_histories

_MAX_CELLS_PER_CHUNK = 4_000_000


def build_unit_return_vectors(returns: DataFrame, min_returns: int) -> DataFrame:
    """Build mean-centred, L2-normalized sparse vectors, stored as ``days`` and ``rets``.

    Tickers with fewer than ``min_returns`` returns, or with constant returns, are excluded.
    """
    ticker_window = Window.partitionBy("ticker")
    count = F.count("*").over(ticker_window)
    norm = when(count >= min_returns, sqrt(var_pop("ret").over(ticker_window) * count))
    normalized = try_divide(col("ret") - avg("ret").over(ticker_window), norm)
    return build_return_histories(
        returns.select("ticker", "dt", normalized.alias("ret")).dropna()
    )


def get_distinct_days(vectors: pd.DataFrame) -> np.ndarray:
    """Return the sorted distinct days on which any vector in the batch has a return."""
    return np.unique(np.concatenate(vectors["days"].to_numpy()))


def to_dense_matrix(vectors: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column per day of sorted ``calendar``."""
    row_indices = np.repeat(np.arange(len(vectors)), vectors["days"].map(len))
    column_indices = np.searchsorted(
        calendar, np.concatenate(vectors["days"].to_numpy())
    )
    matrix = np.zeros((len(vectors), calendar.size))
    matrix[row_indices, column_indices] = np.concatenate(vectors["rets"].to_numpy())
    return matrix


def iter_dense_matrices(
    vectors: pd.DataFrame, calendar: np.ndarray, product_width: int = 1
) -> Iterator[np.ndarray]:
    """Yield ``to_dense_matrix`` results in row chunks to limit memory use.

    The chunk size also accounts for a matrix product with ``product_width`` columns.
    """
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // max(calendar.size, product_width))
    for start in range(0, len(vectors), chunk_size):
        yield to_dense_matrix(vectors.iloc[start : start + chunk_size], calendar)
