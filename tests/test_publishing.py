"""Tests for atomic publishing: readers see a complete run despite failed or concurrent writes."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import assert_true, col, expr, lit

from strikelens.cli import main
from strikelens.plans import runs
from strikelens.sources.publishing import publishing, restore_run
from strikelens.sources.sinks import (
    OutputSnapshot,
    read_csv,
    read_partitioned_chain,
    save_partitioned_chain,
    save_table,
    write_csv,
    write_partitioned_chain,
    write_table,
    write_tables,
)
from tests.comparing import to_sorted_tuples
from tests.stopping import Stopped

CHAIN_SCHEMA = "id bigint, version int, type string, exp date"


class SimulatedCrash(BaseException):
    """Aborts a run without cleanup to simulate a machine failure."""


def make_chain(spark, version: int, num_rows: int = 120):
    """Build quotes in six (type, exp) partitions, four of which overlap with the next version."""
    return spark.range(num_rows, numPartitions=4).select(
        "id",
        lit(version).alias("version"),
        expr("if(id % 2 = 0, 'call', 'put') AS type"),
        expr(f"date_add(DATE '2024-11-01', int(id % 3) + {version}) AS exp"),
    )


def inject_task_failure(df, fail_at_id: int):
    """Fail the task that reaches ``fail_at_id`` in ``df``, while other tasks have written files."""
    return df.filter(assert_true(col("id") < fail_at_id, "stopped").isNull())


def snapshot_files(folder: Path) -> dict[Path, tuple[int, int]]:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {file: (file.stat().st_ino, file.stat().st_mtime_ns) for file in files}


def read_back(spark, write, folder: Path):
    if write is write_csv:
        return read_csv(spark, str(folder), CHAIN_SCHEMA)
    return read_partitioned_chain(spark, str(folder), schema=CHAIN_SCHEMA)


@pytest.mark.parametrize("write", [write_csv, write_partitioned_chain, write_table])
def test_failed_rerun_preserves_previous_table(spark, tmp_path, write):
    write(make_chain(spark, 1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write(inject_task_failure(make_chain(spark, 2), 119), str(tmp_path))
    assert to_sorted_tuples(read_back(spark, write, tmp_path)) == to_sorted_tuples(
        make_chain(spark, 1)
    )
    write(make_chain(spark, 3), str(tmp_path))
    assert to_sorted_tuples(read_back(spark, write, tmp_path)) == to_sorted_tuples(
        make_chain(spark, 3)
    )


@pytest.mark.parametrize("write", [write_csv, write_partitioned_chain])
def test_rerun_does_not_affect_existing_files_or_readers(spark, tmp_path, write):
    write(make_chain(spark, 1), str(tmp_path))
    files_before = snapshot_files(tmp_path)
    previous_df = read_back(spark, write, tmp_path)
    write(make_chain(spark, 2), str(tmp_path))
    assert files_before.items() < snapshot_files(tmp_path).items()
    assert to_sorted_tuples(previous_df) == to_sorted_tuples(make_chain(spark, 1))
    assert to_sorted_tuples(read_back(spark, write, tmp_path)) == to_sorted_tuples(
        make_chain(spark, 2)
    )


def test_run_that_crashes_between_partitions_is_not_visible(spark, tmp_path):
    write_partitioned_chain(make_chain(spark, 1), str(tmp_path))
    with pytest.raises(SimulatedCrash), publishing(spark, str(tmp_path)) as folder:
        save_partitioned_chain(make_chain(spark, 2).filter("type = 'call'"), folder)
        raise SimulatedCrash
    assert list(Path(folder).glob("type=call/*/*.parquet"))
    assert to_sorted_tuples(
        read_back(spark, write_partitioned_chain, tmp_path)
    ) == to_sorted_tuples(make_chain(spark, 1))
    _, crashed_run = OutputSnapshot(spark, str(tmp_path)).history()
    assert (crashed_run.state, crashed_run.folder) == ("unpublished", folder)
    with pytest.raises(FileNotFoundError):
        restore_run(spark, str(tmp_path), crashed_run.run)


def test_failure_just_before_publish_preserves_previous_table(spark, tmp_path):
    write_csv(make_chain(spark, 1), str(tmp_path))
    with patch("strikelens.sources.folders.touch", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        write_csv(make_chain(spark, 2), str(tmp_path))
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path), CHAIN_SCHEMA)
    ) == to_sorted_tuples(make_chain(spark, 1))


def test_concurrent_reader_sees_only_complete_versions(spark, tmp_path):
    write_partitioned_chain(make_chain(spark, 0), str(tmp_path))
    writes_done = threading.Event()

    def count_by_version() -> tuple:
        stored_df = read_partitioned_chain(spark, str(tmp_path), schema=CHAIN_SCHEMA)
        return tuple(to_sorted_tuples(stored_df.groupBy("version").count()))

    def poll_version_counts() -> list[tuple]:
        observed = [count_by_version()]
        while not writes_done.is_set():
            observed.append(count_by_version())
        return [*observed, count_by_version()]

    with ThreadPoolExecutor(1) as pool:
        reader_future = pool.submit(poll_version_counts)
        try:
            for version in range(1, 5):
                write_partitioned_chain(make_chain(spark, version), str(tmp_path))
        finally:
            writes_done.set()
    observed = reader_future.result()
    assert set(observed) <= {((version, 120),) for version in range(5)}
    assert observed == sorted(observed) and observed[-1] == ((4, 120),)


def test_multi_table_write_is_atomic(spark, tmp_path):
    write_tables({"a": make_chain(spark, 1), "b": make_chain(spark, 1)}, str(tmp_path))
    before_failure = OutputSnapshot(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_tables(
            {
                "a": make_chain(spark, 2),
                "b": inject_task_failure(make_chain(spark, 2), 119),
            },
            str(tmp_path),
        )
    after_failure = OutputSnapshot(spark, str(tmp_path))
    write_tables({"a": make_chain(spark, 3), "b": make_chain(spark, 3)}, str(tmp_path))
    snapshots = before_failure, after_failure, OutputSnapshot(spark, str(tmp_path))
    versions = [
        [snapshot.table(name).first().version for name in "ab"]
        for snapshot in snapshots
    ]
    assert versions == [[1, 1], [1, 1], [3, 3]]


def test_report_failure_on_last_table_preserves_previous_run(
    spark, awkward_dir, small_dir, tmp_path
):
    manifest = runs.risk_report_job(spark, awkward_dir, str(tmp_path)).collect()
    files_before = snapshot_files(tmp_path)
    with patch("strikelens.jobs.charts.save_table", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        runs.risk_report_job(spark, small_dir, str(tmp_path))
    assert snapshot_files(tmp_path) == files_before
    snapshot = OutputSnapshot(spark, str(tmp_path))
    assert all(
        snapshot.table(entry.dataset).count() == entry.n_rows for entry in manifest
    )


def test_last_commit_wins_for_concurrent_runs(spark, tmp_path):
    with publishing(spark, str(tmp_path)) as folder:
        save_table(make_chain(spark, 1), f"{folder}/scores")
        write_table(make_chain(spark, 2), str(tmp_path), "scores")
        assert OutputSnapshot(spark, str(tmp_path)).table("scores").first().version == 2
    assert to_sorted_tuples(
        OutputSnapshot(spark, str(tmp_path)).table("scores")
    ) == to_sorted_tuples(make_chain(spark, 1))


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    stored_df = write_partitioned_chain(make_chain(spark, 1), str(tmp_path))
    assert (
        write_partitioned_chain(stored_df.filter("type = 'put'"), str(tmp_path)).count()
        == 60
    )


def test_jobs_and_unrelated_files_can_share_output_folder(spark, tmp_path):
    folder = tmp_path / "out [2024] {a,b}"
    folder.mkdir()
    (folder / "notes.txt").write_text("keep me")
    for version, name in enumerate(["a", "b", "b"]):
        write_table(make_chain(spark, version), f"{folder}/", name)
    snapshot = OutputSnapshot(spark, str(folder))
    assert [snapshot.table(name).first().version for name in "ab"] == [0, 2]
    assert [run.state for run in snapshot.history()] == [
        "current",
        "superseded",
        "current",
    ]
    assert (folder / "notes.txt").read_text() == "keep me"
    with pytest.raises(FileNotFoundError):
        snapshot.locate("c")


def test_unversioned_table_is_read_until_superseded_by_run(spark, tmp_path, caplog):
    make_chain(spark, 1).write.parquet(f"{tmp_path}/scores")
    assert OutputSnapshot(spark, str(tmp_path)).table("scores").first().version == 1
    write_table(make_chain(spark, 2), str(tmp_path), "scores")
    assert OutputSnapshot(spark, str(tmp_path)).table("scores").first().version == 2
    assert f"{tmp_path}/scores is out of date" in caplog.text


def test_cli_lists_restores_and_locates_runs(spark, tmp_path, capsys):
    for version in (1, 2):
        write_csv(make_chain(spark, version), str(tmp_path), "scores")
    main(["history", "--output", str(tmp_path)])
    (_, newer_state, _), (older_run_id, older_state, folder) = map(
        str.split, capsys.readouterr().out.splitlines()
    )
    assert (newer_state, older_state) == ("current", "superseded")
    main(["restore", "--output", str(tmp_path), older_run_id])
    main(["locate", "--output", str(tmp_path), "scores"])
    assert capsys.readouterr().out == f"{folder}/scores\n"
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path), CHAIN_SCHEMA, "scores")
    ) == to_sorted_tuples(make_chain(spark, 1))
