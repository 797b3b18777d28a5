"""Writers and readers for output tables.

The ``write_`` functions publish their output, atomically replacing any earlier table of the same
name. The ``save_`` functions only write to a new folder; a job calls several of them inside one
``publishing`` block. Both kinds return DataFrames that read from the newly written files.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from strikelens.sources import folders
from strikelens.sources.publishing import (
    Published,
    validate_output_folder,
    publishing,
    get_table_path,
)
from strikelens.sources.tables import SCHEMAS
from strikelens.workspace import run_concurrently

logger = logging.getLogger(__name__)

Schema = StructType | str

# Standard RFC 4180 CSV, with whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip needs no native library. FILTERED skips short matches, which hurt compression of numeric data.
_CSV_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "zlib.compress.strategy": "FILTERED",
}
# Values may contain newlines, so CSV files aren't splittable; cap file size to keep read tasks short.
_MAX_ROWS_PER_CSV_FILE = 1_000_000
_CHAIN_PARTITION_COLUMNS = ("type", "exp")


class OutputSnapshot(Published):
    """Reads the tables of an output folder as of the time the snapshot was created."""

    def table(self, name: str = "", schema: Schema | None = None) -> DataFrame:
        """Read a Parquet table."""
        return _read_parquet(self.spark, self.locate(name), schema)

    def csv(self, name: str, schema: Schema) -> DataFrame:
        """Read a CSV export, failing if its header doesn't match ``schema``."""
        return _read_csv(self.spark, self.locate(name), schema)


def read_csv(
    spark: SparkSession, output: str, schema: Schema, name: str = ""
) -> DataFrame:
    """Read the latest export published by ``write_csv``."""
    return OutputSnapshot(spark, output).csv(name, schema)


def read_partitioned_chain(
    spark: SparkSession,
    output: str,
    name: str = "",
    schema: Schema = SCHEMAS["option_quotes"],
) -> DataFrame:
    """Read the latest option chain published by ``write_partitioned_chain``.

    Filters on ``type`` or ``exp`` use partition pruning. The schema is explicit because folder
    names don't preserve the partition column types, and an empty chain has no files to infer from.
    """
    return OutputSnapshot(spark, output).table(name, schema)


def write_table(rows: DataFrame, output: str, name: str = "") -> DataFrame:
    """Publish ``rows`` as the Parquet table ``name``, or as the only table of ``output``."""
    return _write(save_table, rows, output, name)


def write_tables(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Publish several named Parquet tables atomically; if any write fails, none is published."""
    with publishing(_get_session(tables), output) as folder:
        return save_tables(tables, folder)


def write_csv(
    rows: DataFrame, output: str, name: str = "", *, compressed: bool = False
) -> DataFrame:
    """Publish ``rows`` as the CSV export ``name``, or as the only table of ``output``."""
    return _write(partial(save_csv, compressed=compressed), rows, output, name)


def write_partitioned_chain(
    quotes: DataFrame, output: str, name: str = ""
) -> DataFrame:
    """Publish quotes partitioned by type and expiry, replacing all partitions of earlier runs."""
    return _write(save_partitioned_chain, quotes, output, name)


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet."""
    create_write_once_writer(rows, folder).save()
    logger.info("Wrote %s", folder)
    return _read_parquet(rows.sparkSession, folder, rows.schema)


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``save_table``, each to a subfolder named after it."""
    save_fns = (
        partial(save_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(
        zip(tables, run_concurrently(_get_session(tables), *save_fns), strict=True)
    )


def save_csv(rows: DataFrame, folder: str, *, compressed: bool = False) -> DataFrame:
    """Write ``rows`` as CSV files with a header, using ``.csv.gz`` if ``compressed`` is set.

    Nulls are written as empty fields and empty strings as ``""``, so both survive a round trip.
    """
    options = {"maxRecordsPerFile": _MAX_ROWS_PER_CSV_FILE, **_CSV_DIALECT}
    if compressed:
        options |= _CSV_GZIP
    create_write_once_writer(rows, folder).save(format="csv", **options)
    logger.info("Wrote %s", folder)
    return _read_csv(rows.sparkSession, folder, rows.schema)


def save_partitioned_chain(quotes: DataFrame, folder: str) -> DataFrame:
    """Write quotes as Parquet, partitioned by type and expiry.

    Rebalancing writes each small partition as one file and splits large ones across tasks.
    """
    rebalanced_df = quotes.hint("rebalance", *_CHAIN_PARTITION_COLUMNS)
    create_write_once_writer(rebalanced_df, folder).partitionBy(
        *_CHAIN_PARTITION_COLUMNS
    ).save()
    logger.info("Wrote %s", folder)
    return _read_parquet(quotes.sparkSession, folder, quotes.schema)


def create_write_once_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Create a Parquet writer for a folder that is committed only once it has a success marker.

    Partial output from an interrupted attempt is moved to a sibling ``_superseded`` folder. Raises
    if the folder is already committed or has unrelated files, so readers never lose a table.
    """
    spark = rows.sparkSession
    if folders.has_success_marker(spark, folder) or folders.has_unexpected_files(
        spark, folder
    ):
        raise FileExistsError(
            f"{folder} holds more than the remains of a stopped write"
        )
    if superseded_path := folders.move_to_superseded(spark, folder):
        logger.info(
            "Kept the remains of a stopped write to %s in %s", folder, superseded_path
        )
    return (
        rows.write.format("parquet")
        .mode("append")
        .option("path", folder)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def _write(
    save_fn: Callable[[DataFrame, str], DataFrame],
    rows: DataFrame,
    output: str,
    name: str,
) -> DataFrame:
    if not name:
        validate_output_folder(rows.sparkSession, output)
    with publishing(rows.sparkSession, output) as folder:
        return save_fn(rows, get_table_path(folder, name))


def _get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _read_parquet(spark: SparkSession, folder: str, schema: Schema | None) -> DataFrame:
    """Read Parquet, restoring ``schema`` column order since Spark puts partition columns last."""
    if schema is None:
        return spark.read.parquet(folders.escape_glob(folder))
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(struct_type).parquet(folders.escape_glob(folder))
    return df if df.columns == struct_type.names else df.select(*struct_type.names)


def _read_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    # With the default nullValue (an empty string), Spark would also read a quoted "" as null.
    null_sentinel = uuid.uuid4().hex
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        **_CSV_DIALECT,
    }
    reader = spark.read.schema(schema).options(nullValue=null_sentinel, **options)
    return reader.csv(folders.escape_glob(folder))
