"""Benchmark of how the screen's runtime scales with option chain size, for cluster sizing."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strikelens.operators.joins import replicate_rows
from strikelens.operators.regression import with_fitted_values, fit_linear_regression
from strikelens.operators.scoring import score_attached
from strikelens.sources.publishing import publishing
from strikelens.sources.sinks import save_csv
from strikelens.workspace import materialize, repartition_across_cores


def run_capacity_test(
    enriched_quotes: DataFrame,
    output: str,
    scale_factors: Sequence[int] = (1, 10, 50, 100),
) -> DataFrame:
    """Time the scoring of a chain at each scale factor and regress runtime on row count.

    Writes the CSV exports ``timings`` and ``fit`` (the regression line), and returns the timings.
    The noop sink forces every column of every replicated row to be computed; a count would not.
    """
    chain = materialize(repartition_across_cores(enriched_quotes))
    row_count = chain.count()
    measurements = []
    for factor in scale_factors:
        scored = score_attached(replicate_rows(chain, factor))
        start_time = time.perf_counter()
        scored.write.format("noop").mode("append").save()
        measurements.append(
            (factor, factor * row_count, time.perf_counter() - start_time)
        )

    timings = enriched_quotes.sparkSession.createDataFrame(
        measurements, "mult int, rows bigint, secs double"
    )
    timings = timings.coalesce(1).withColumn("rows_per_sec", col("rows") / col("secs"))
    with publishing(enriched_quotes.sparkSession, output) as run_dir:
        save_csv(fit_linear_regression(timings, "rows", "secs"), f"{run_dir}/fit")
        return save_csv(
            with_fitted_values(timings, "rows", "secs"), f"{run_dir}/timings"
        )
