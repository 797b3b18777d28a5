"""Backfill helpers that replay historical data through the incremental and streaming jobs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    xxhash64,
)

from strikelens.sources.folders import count_files, has_success_marker
from strikelens.sources.sinks import create_write_once_writer, save_table

DEFAULT_LOADS = 3


class InputChangedError(ValueError):
    """Raised when a backfill is resumed with input that differs from its first run."""


def pin_backfill_input(df: DataFrame, manifest_path: str, *aggregates: Column) -> list:
    """Pin a backfill's input to ``df``, and return ``aggregates`` as computed by its first run.

    The first run writes a checksum to ``manifest_path``. A resumed backfill skips loads that are
    already applied, so changed input would give wrong results and raises ``InputChangedError``.
    """
    spark = df.sparkSession
    row_hash = xxhash64(*df.columns).cast("decimal(20)")
    stats_df = df.agg(
        struct(count("*"), F.sum(row_hash)).alias("checksum"), *aggregates
    )
    if not has_success_marker(spark, manifest_path):
        return list(save_table(stats_df, manifest_path).first()[1:])
    checksum, *saved_values = (
        spark.read.schema(stats_df.schema).parquet(manifest_path).first()
    )
    if checksum != stats_df.first().checksum:
        raise InputChangedError(
            f"The input differs from that recorded in {manifest_path}; use a new folder."
        )
    return saved_values


def _assign_load_number(
    df: DataFrame, manifest_path: str | None, arrival_col: str, num_loads: int
) -> Column:
    """Bucket rows by arrival time into at most ``num_loads`` loads of roughly equal size."""
    arrival_micros = unix_micros(arrival_col)
    quantiles = [step / num_loads for step in range(1, num_loads + 1)]
    bounds_agg = percentile_approx(arrival_micros, quantiles, 100).alias("cuts")
    (bounds,) = (
        pin_backfill_input(df, manifest_path, bounds_agg)
        if manifest_path
        else df.agg(bounds_agg).first()
    )
    return sum(
        ((arrival_micros > bound).cast("int") for bound in (bounds or [])[:-1]), lit(0)
    )


def split_into_loads(
    df: DataFrame,
    manifest_path: str | None,
    arrival_col: str = "loaded_at",
    num_loads: int = DEFAULT_LOADS,
) -> dict[str, DataFrame]:
    """Split ``df`` into ``num_loads`` named loads, ordered by the timestamp ``arrival_col``.

    The input and load boundaries are pinned in ``manifest_path``, so a load name always refers to
    the same rows. Pass ``None`` only if the job doesn't rely on load names.
    """
    load_number = _assign_load_number(df, manifest_path, arrival_col, num_loads)
    return {
        f"backfill-{index}": df.filter(load_number == index)
        for index in range(num_loads)
    }


def replay_as_stream(
    df: DataFrame, inbox: str, num_batches: int = DEFAULT_LOADS
) -> DataFrame:
    """Write ``df`` to ``inbox``, partitioned by ``loaded_at`` range, and read it back as a stream.

    A resumed backfill doesn't rewrite a complete inbox, so no file is processed twice.
    """
    spark = df.sparkSession
    period = _assign_load_number(df, f"{inbox}-input", "loaded_at", num_batches)
    if not has_success_marker(spark, inbox):
        create_write_once_writer(df.withColumn("period", period), inbox).partitionBy(
            "period"
        ).save()
    num_data_files = count_files(spark, inbox) - 1
    return (
        spark.readStream.schema(df.schema)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=math.ceil(num_data_files / num_batches) or 1,
        )
        .parquet(inbox)
    )
