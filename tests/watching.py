"""Test helper for measuring how many rows a job scans from a stored table."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.parquet as pq

from strikelens.sources.stored_table import StoredTable


@contextmanager
def rows_scanned(table_name: str) -> Iterator[list[int]]:
    """Yield a list that records the total row count of the input files for each table read."""
    original_read, row_counts = StoredTable.read, []

    def spy_read(table: StoredTable, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        if table.folder.endswith(f"/{table_name}"):
            row_counts.append(
                sum(pq.read_metadata(file).num_rows for file in df.inputFiles())
            )
        return df

    with patch.object(StoredTable, "read", spy_read):
        yield row_counts
