"""Utilities for materializing intermediate results on shared storage and managing parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from strikelens.sources.folders import ManagedFolder, qualify_path

_active_scratch_space: ContextVar[str | None] = ContextVar(
    "scratch_space", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="strikelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_scratch_root(spark: SparkSession) -> str:
    return _active_scratch_space.get() or get_shared_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage, under the active ``scratch_space`` if any."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Store the block's intermediate tables in a new folder that is deleted on exit.

    DataFrames created in the block may read those tables, so write or collect results before it
    exits. Intermediate tables created outside any block remain in the shared folder.
    """
    folder = ManagedFolder(spark, _get_scratch_root(spark), "scratch")
    token = _active_scratch_space.set(folder.path)
    try:
        yield folder.path
    finally:
        _active_scratch_space.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table at a path from ``new_scratch_path``.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, which
    Spark uses to choose join strategies. Size estimates would grow without bound across iterations.
    """
    return _materialize_to_folder(rows, new_scratch_path(rows.sparkSession, "table"))


def _materialize_to_folder(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize_parquet``, but bucketed so joins and aggregations on ``key`` avoid a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered and then
    dropped immediately. The data files are kept.
    """
    spark = rows.sparkSession
    table_name = f"strikelens_{uuid.uuid4().hex}"
    folder = qualify_path(spark, new_scratch_path(spark, "table"))
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=folder)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class IterationCheckpointer:
    """Checkpoint a DataFrame between loop iterations, keeping only the latest version on storage."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: ManagedFolder | None = None

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> None:
        """Materialize ``step(rows)`` as the new ``rows``, then delete the old version and scratch data.

        The new table is fully written first, so recovery from executor loss never needs deleted data.
        """
        spark = self.rows.sparkSession
        folder = ManagedFolder(spark, _get_scratch_root(spark), "step")
        with scratch_space(spark):
            self.rows = _materialize_to_folder(step(self.rows), f"{folder.path}/table")
        if self._folder:
            self._folder.remove()
        self._folder = folder


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per core, or the shuffle partition count if higher."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores, by ``keys`` if given, before a compute-heavy step.

    Spark sizes partitions by bytes, which gives too few tasks when the per-row cost is high. The
    input is materialized first so that its partition count is known and never reduced.
    """
    rows = materialize(rows)
    return rows.repartition(
        max(get_parallelism(rows.sparkSession), rows.rdd.getNumPartitions()), *keys
    )


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan only if its partitions would occupy at most half of the cores."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() <= num_cores
        else scan_df
    )


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs, so that small ones don't leave cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
