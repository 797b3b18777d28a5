"""Atomic publishing: a run's tables become visible together, and only once all are complete.

    out/_runs/20241015T183000-1f0c2a9e77b3/scores/part-00000-....csv
    out/_runs/20241015T183000-1f0c2a9e77b3/rejects/part-00000-....parquet
    out/_published/00000002-20241015T183000-1f0c2a9e77b3

Each run writes to its own folder and is committed by an empty, numbered marker file that names it.
Creating the marker is atomic on any storage system. Nothing is moved, copied or overwritten, so the
cost of publishing is independent of output size, and readers of an earlier run are unaffected.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from strikelens.sources import folders

logger = logging.getLogger(__name__)

# Readers ignore names with a leading underscore, which prevents accidentally combining two runs.
_RUNS, _PUBLISHED = "_runs", "_published"


class RunState(NamedTuple):
    """A run's folder and its state: ``current``, ``superseded`` or ``unpublished``."""

    run: str
    state: str
    folder: str


class Published:
    """A point-in-time snapshot of an output folder, unaffected by runs published later.

    Tables are looked up by name; the empty name refers to a folder's only table. Each resolves to
    the latest published run that wrote it, so different jobs can share an output folder.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")
        newest_first = sorted(_list_markers(spark, self.output), reverse=True)
        self._runs = list(dict.fromkeys(run_id for _, run_id in newest_first))

    def locate(self, table_name: str = "") -> str:
        """Return the path of a table: a plain folder of CSV or Parquet files that any tool can read.

        If no run has published the table, fall back to one written directly to the output folder.
        """
        for base_path in (*map(self._folder, self._runs), self.output):
            table_path = get_table_path(base_path, table_name)
            if folders.has_success_marker(self.spark, table_path):
                return table_path
        raise FileNotFoundError(
            f"Nothing is published as {get_table_path(self.output, table_name)}"
        )

    def history(self) -> list[RunState]:
        """List the runs whose folders still exist, most recently published first.

        New readers never resolve to a superseded run, so its folder may be deleted. An unpublished
        run is either still writing or was killed.
        """
        existing_runs = set(
            folders.list_entry_names(self.spark, f"{self.output}/{_RUNS}")
        )
        states, seen_tables = {}, set()
        for run_id in filter(existing_runs.__contains__, self._runs):
            tables = _list_table_names(self.spark, self._folder(run_id))
            states[run_id] = "current" if tables - seen_tables else "superseded"
            seen_tables |= tables
        states |= dict.fromkeys(
            sorted(existing_runs - states.keys(), reverse=True), "unpublished"
        )
        return [
            RunState(run_id, state, self._folder(run_id))
            for run_id, state in states.items()
        ]

    def _folder(self, run_id: str) -> str:
        return f"{self.output}/{_RUNS}/{run_id}"


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new run folder, and publish its tables in ``output`` if the block succeeds.

    On failure, the run folder is removed and the output is unchanged. Runs may be concurrent: each
    is published atomically, and the last to finish wins.
    """
    output = output.rstrip("/")
    run = folders.ManagedFolder(
        spark, f"{output}/{_RUNS}", f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )
    try:
        yield run.path
    except Exception:
        run.remove()
        raise
    _publish(spark, output, run.name)
    for name in _list_table_names(spark, run.path) & _list_table_names(spark, output):
        logger.warning(
            "%s is out of date; see %s", get_table_path(output, name), run.path
        )


def restore_run(spark: SparkSession, output: str, run_id: str) -> None:
    """Republish the earlier run ``run_id``, for example to roll back a rerun on bad input."""
    history = Published(spark, output).history()
    if not any(
        entry.run == run_id and entry.state != "unpublished" for entry in history
    ):
        raise FileNotFoundError(f"{output} holds no complete run called {run_id}")
    _publish(spark, output.rstrip("/"), run_id)


def validate_output_folder(spark: SparkSession, output: str) -> None:
    """Raise ``FileExistsError`` if a single-table output folder contains unrelated files."""
    if folders.has_unexpected_files(spark, output, _RUNS, _PUBLISHED):
        raise FileExistsError(
            f"{output} holds files that are not the output of an earlier run"
        )


def get_table_path(base_path: str, table_name: str) -> str:
    """Return the path of the table ``table_name`` under ``base_path``."""
    return f"{base_path}/{table_name}" if table_name else base_path


def _publish(spark: SparkSession, output: str, run_id: str) -> None:
    """Write a run's commit marker, using a sequence number so clock skew can't affect ordering."""
    version = 1 + max(
        (version for version, _ in _list_markers(spark, output)), default=0
    )
    folders.touch(spark, f"{output}/{_PUBLISHED}/{version:08d}-{run_id}")
    logger.info("Published run %s in %s", run_id, output)


def _list_markers(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    names = folders.list_entry_names(
        spark, f"{output}/{_PUBLISHED}", 8 * "[0-9]" + "-*"
    )
    return [
        (int(version), run_id)
        for version, run_id in (name.split("-", 1) for name in names)
    ]


def _list_table_names(spark: SparkSession, base_path: str) -> set[str]:
    unnamed = [""] if folders.has_success_marker(spark, base_path) else []
    return {*unnamed, *folders.finished_subfolders(spark, base_path)}
