"""Common factors of daily returns, computed as the top principal components of return vectors."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pandas_udf, posexplode, struct

from strikelens.models.return_vectors import (
    iter_dense_matrices,
    build_unit_return_vectors,
)
from strikelens.workspace import materialize


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A'A @ basis``, where the rows of ``A`` are the return vectors.

    Partial products are summed within each partition, then aggregated by day.
    """

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(basis)
        for batch in batches:
            for matrix in iter_dense_matrices(batch, calendar):
                total += matrix.T @ (matrix @ basis)
        yield pd.DataFrame({"day": calendar, "row": list(total)})

    rows = (
        vectors.mapInPandas(compute_partial_product, "day int, row array<double>")
        .groupBy("day")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("row"))))
        .collect()
    )
    return np.array([row for _, row in sorted(rows)])


def _compute_top_eigenpairs(
    vectors: DataFrame,
    calendar: np.ndarray,
    num_factors: int,
    basis_cells: int,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``num_factors`` eigenpairs of ``A'A`` by subspace iteration.

    The subspace is as large as ``basis_cells`` allows. If it spans all days, one pass is exact.
    """
    subspace_dim = min(
        calendar.size, max(basis_cells // calendar.size, 4 * num_factors)
    )
    gram_product = np.random.default_rng(0).standard_normal(
        (calendar.size, subspace_dim)
    )
    for _ in range(max_passes):
        basis = np.linalg.qr(gram_product).Q
        gram_product = _multiply_gram_matrix(vectors, calendar, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_product)
        eigenvalues = eigenvalues[::-1][:num_factors]
        rotation = rotation[:, ::-1][:, :num_factors]
        eigenvectors = basis @ rotation
        noise_floor = 1e-12 * eigenvalues[0]
        residuals = np.linalg.norm(
            gram_product @ rotation - eigenvectors * eigenvalues, axis=0
        )
        if (residuals <= 1e-6 * eigenvalues + noise_floor).all():
            is_nonzero = eigenvalues > noise_floor
            return np.where(is_nonzero, eigenvalues, 0.0), np.where(
                is_nonzero, eigenvectors, 0.0
            )
    raise ArithmeticError(
        f"The factors have not converged after {max_passes} passes, with residuals {residuals}. "
        "Raise basis_cells or max_passes."
    )


def compute_return_factors(
    returns: DataFrame,
    num_factors: int = 3,
    min_returns: int = 60,
    basis_cells: int = 1_000_000,
    max_passes: int = 1000,
) -> DataFrame:
    """Compute each ticker's ``loading`` on the top ``num_factors`` factors.

    ``explained`` is each factor's explained variance ratio. Only arrays indexed by trading day are
    collected to the driver, never arrays indexed by ticker. Factors beyond the rank of the return
    matrix are all zero. Raises ``ArithmeticError`` if the factors have not converged after
    ``max_passes``.
    """
    vectors = materialize(
        build_unit_return_vectors(returns, max(min_returns, num_factors))
    )
    days = vectors.select(explode("days")).distinct().collect()
    if not days:
        schema = "ticker string, factor int, loading double, explained double"
        return returns.sparkSession.createDataFrame([], schema)
    calendar = np.sort([day for (day,) in days])
    eigenvalues, eigenvectors = _compute_top_eigenpairs(
        vectors, calendar, num_factors, basis_cells, max_passes
    )

    @pandas_udf("array<double>")
    def compute_loadings(batch: pd.DataFrame) -> pd.Series:
        loadings = [
            matrix @ eigenvectors for matrix in iter_dense_matrices(batch, calendar)
        ]
        return pd.Series(list(np.concatenate(loadings)))

    explained_variance_ratio = lit((eigenvalues / vectors.count()).tolist())
    return vectors.select(
        "ticker", posexplode(compute_loadings(struct("days", "rets")))
    ).select(
        "ticker",
        (col("pos") + 1).alias("factor"),
        col("col").alias("loading"),
        explained_variance_ratio[col("pos")].alias("explained"),
    )
