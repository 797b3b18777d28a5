"""Test repartitioning and the materialization of intermediate results to shared storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from strikelens.workspace import (
    IterationCheckpointer,
    ensure_min_partitions,
    materialize,
    new_scratch_path,
    scratch_space,
    get_shared_folder,
    run_concurrently,
    repartition_across_cores,
    materialize_parquet,
)
from tests.stopping import Stopped


def mock_unconfigured_session(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_configured_folder():
    session = mock_unconfigured_session("yarn")
    session.conf.get.return_value = "hdfs:///shared/"
    first, second = (new_scratch_path(session, "run") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/run-")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_unconfigured_session("yarn"))


def test_local_mode_defaults_to_temp_checkpoint_dir():
    session = mock_unconfigured_session("local[4]")
    folder = get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/source")
    materialized_df = materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(3).write.mode("overwrite").parquet(f"{tmp_path}/source")
    assert materialized_df.count() == 10


def test_ensure_min_partitions_repartitions_only_below_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=3 * cores)
    assert ensure_min_partitions(df) is df
    assert ensure_min_partitions(df.coalesce(1)).rdd.getNumPartitions() == cores


def test_repartition_across_cores_never_reduces_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_across_cores(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        >= cores
    )
    assert (
        repartition_across_cores(
            spark.range(100, numPartitions=9 * cores)
        ).rdd.getNumPartitions()
        == 9 * cores
    )


def to_local_path(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def test_scratch_space_is_shared_across_threads_and_cleans_up_only_its_own_tables(
    spark,
):
    outside_df = materialize_parquet(spark.range(3))
    with pytest.raises(Stopped), scratch_space(spark) as folder:
        materialize_parquet(spark.range(1))
        run_concurrently(
            spark,
            lambda: materialize_parquet(spark.range(1)),
            lambda: materialize_parquet(spark.range(1)),
        )
        assert len(list(to_local_path(folder).iterdir())) == 3
        raise Stopped
    assert not to_local_path(folder).exists()
    assert outside_df.count() == 3 and not new_scratch_path(spark, "later").startswith(
        folder
    )


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    with scratch_space(spark) as folder:
        checkpointer = IterationCheckpointer(spark.range(1))
        for _ in range(4):
            checkpointer.advance(lambda df: materialize_parquet(df.union(df)))
            assert len(list(to_local_path(folder).rglob("_SUCCESS"))) == 1
        assert checkpointer.rows.count() == 16
