"""Decode .xlsx workbooks on the executors into a single DataFrame of sheet rows."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get,
    isnotnull,
    isnull,
    lit,
    split,
)
from pyspark.sql.types import StructType

from strikelens.operators.validation import ValidationResult, as_rejects
from strikelens.sources.archive import list_files
from strikelens.sources.folders import relative_path
from strikelens.sources.xlsx import UnreadableWorkbookError, first_sheet_rows
from strikelens.workspace import ensure_min_partitions, materialize

_ROWS_PER_BATCH = 2048
_DECODED_SCHEMA = pa.schema(
    {"row_no": pa.int64(), "cells": pa.list_(pa.string()), "error": pa.string()}
)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder laid out as ``<kind>/<ticker>/<name>`` into a ``workbooks`` table.

    The kinds are ``price`` and ``chain``.
    """
    raw_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    scanned_df = raw_df.select(
        relative_path(spark, col("_metadata.file_path"), folder).alias("stored_as"),
        "modificationTime",
        "content",
    )
    listing_df = list_files(raw_df, folder)
    empty_files_df = listing_df.join(
        scanned_df.select("stored_as"), "stored_as", "left_anti"
    )
    files_df = ensure_min_partitions(scanned_df).union(
        empty_files_df.select("stored_as", current_timestamp(), lit(b""))
    )

    path_parts = split("stored_as", "/")
    metadata_exprs = {
        "path": col("stored_as"),
        "kind": get(path_parts, 0),
        "ticker": get(path_parts, 1),
        "modified_at": col("modificationTime"),
    }
    if override_cols := metadata_exprs.keys() & listing_df.columns:
        files_df = files_df.join(listing_df, "stored_as", "left")
        metadata_exprs |= {
            name: coalesce(name, metadata_exprs[name]) for name in override_cols
        }
    return files_df.select(
        *(expr.alias(name) for name, expr in metadata_exprs.items()), "content"
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter workbooks or sheet rows to ``kind`` (``price`` or ``chain``), and drop that column."""
    return df.filter(col("kind") == kind).drop("kind")


def _read_sheet_batches(content: bytes) -> list[pa.RecordBatch]:
    """Return a file's sheet rows in small batches, or a single ``error`` row if it is unreadable.

    Corruption may only be detected at the end of a sheet, so batches are buffered until then.
    """
    try:
        return [
            pa.record_batch(
                [*zip(*rows, strict=True), [None] * len(rows)], _DECODED_SCHEMA
            )
            for rows in batched(first_sheet_rows(content), _ROWS_PER_BATCH)
        ]
    except UnreadableWorkbookError as error:
        return [pa.record_batch([[None], [None], [str(error)]], _DECODED_SCHEMA)]


def _decode_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            for sheet_batch in _read_sheet_batches(content.as_py()):
                columns = (
                    metadata.take([index] * len(sheet_batch)).columns
                    + sheet_batch.columns
                )
                yield pa.record_batch(
                    columns, metadata.schema.names + sheet_batch.schema.names
                )


def read_sheet_grid(workbooks_df: DataFrame) -> ValidationResult:
    """Decode the first sheet of every workbook into rows of ``row_no`` and ``cells``.

    The file's ``path`` is renamed to ``source``, and its other columns are repeated on each row.
    Unreadable files are returned as rejects. Decoding is expensive, so it runs once, eagerly,
    in the tasks that read the files.
    """
    files_df = workbooks_df.withColumnRenamed("path", "source")
    decoded_fields = StructType.fromDDL(
        "row_no bigint, cells array<string>, error string"
    )
    schema = StructType([*files_df.drop("content").schema, *decoded_fields])
    decoded_df = materialize(files_df.mapInArrow(_decode_workbook_batches, schema))
    return ValidationResult(
        decoded_df.filter(isnull("error")).drop("error"),
        as_rejects(
            decoded_df.filter(isnotnull("error")), lit("unreadable"), col("error")
        ),
    )
