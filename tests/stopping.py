"""Fault injection helpers that simulate a job crash at a given table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from strikelens.sources.stored_table import StoredTable


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def _inject_upsert_failure(
    table_name: str, after: int, write_first: bool
) -> Iterator[None]:
    original_upsert = StoredTable.upsert
    write_counter = count()

    def failing_upsert(table: StoredTable, *args, **kwargs) -> None:
        should_fail = (
            table.folder.endswith(f"/{table_name}") and next(write_counter) == after
        )
        if write_first or not should_fail:
            original_upsert(table, *args, **kwargs)
        if should_fail:
            raise Stopped(table_name)

    with patch.object(StoredTable, "upsert", failing_upsert):
        yield


def fail_before_write(table_name: str, after: int = 0):
    """Allow ``after`` upserts into the table, then raise just before the next one is written."""
    return _inject_upsert_failure(table_name, after, write_first=False)


def fail_after_write(table_name: str, after: int = 0):
    """Allow ``after`` upserts into the table, then raise just after the next one is written."""
    return _inject_upsert_failure(table_name, after, write_first=True)
