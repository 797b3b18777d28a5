"""Readers for exchange volume report CSV files, whose column order may vary.

Spark's CSV source applies one column order to all files and would misread files with reordered
columns. This module splits files into lines and parses each line using its own file's header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
)

from strikelens.functions import parsing
from strikelens.operators.joins import lookup_join
from strikelens.operators.projection import with_isolated_expressions
from strikelens.operators.validation import ValidationResult, as_rejects
from strikelens.operators.volume import project_volume
from strikelens.sources.archive import list_files
from strikelens.sources.compressed import is_compressed, read_compressed_lines
from strikelens.sources.folders import relative_path
from strikelens.workspace import ensure_min_partitions, materialize

# Maps each report column to its accepted header names. All columns are required.
VOLUME_HEADERS = {
    "trade_date": ("Trade Date",),
    "options_class": ("Options Class",),
    "underlying": ("Underlying",),
    "product_type": ("Product Type",),
    "exchange": ("Exchange",),
    "volume": ("Volume",),
}
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_CHUNK_LENGTH = 32_768


def _with_column_positions(files_df: DataFrame) -> DataFrame:
    """Add ``positions``: each column's index in ``header``, or null if any column is missing."""
    fields = parsing.split_csv_line(col("header"))
    header_names = transform(fields, parsing.csv_field_value)
    positions_df = files_df.withColumn(
        "positions",
        parsing.find_header_positions(header_names, VOLUME_HEADERS.values()),
    )
    has_all_columns = forall("positions", isnotnull)
    return positions_df.withColumn("positions", when(has_all_columns, col("positions")))


def _parse_lines(lines_df: DataFrame, files_df: DataFrame) -> ValidationResult:
    """Parse and materialize the lines of valid files; both inputs need ``path`` and ``positions``."""
    line = col("line")
    fields_df = lines_df.filter(line != "").withColumn(
        "fields", parsing.split_csv_line(line)
    )
    column_exprs = {
        name: parsing.csv_field_value(get("fields", col("positions")[index]))
        for index, name in enumerate(VOLUME_HEADERS)
    }
    report_df = with_isolated_expressions(fields_df, column_exprs)
    is_valid = isnull("volume") | parsing.is_decimal(col("volume"), exponent=False)
    flagged_df = report_df.withColumn("bad_line", when(~is_valid, line))
    typed_df = materialize(project_volume(flagged_df, "path", "bad_line"))

    # Header lines also fail the volume check. Exclude one per file so only repeats are rejected.
    source = col("path").alias("source")
    bad_lines_df = (
        typed_df.select(source, "bad_line")
        .dropna()
        .exceptAll(files_df.select(source, "header"))
    )
    bad_files_df = files_df.filter(isnull("positions")).select(
        source, "header", "error"
    )
    reject_reason = when(isnull("error"), "missing_column").otherwise("unreadable")
    rejects_df = as_rejects(bad_lines_df, lit("bad_volume"), col("bad_line")).union(
        as_rejects(bad_files_df, reject_reason, coalesce("error", "header"))
    )
    return ValidationResult(
        typed_df.filter(isnull("bad_line")).drop("bad_line"), rejects_df
    )


def read_volume_files(volume_files_df: DataFrame) -> ValidationResult:
    """Parse typed rows from a DataFrame with the ``path`` and full ``content`` of each file.

    Files with a missing column and lines with a non-numeric volume are rejected.
    """
    first_line = substring_index("content", "\n", 1)
    header = regexp_replace(first_line, rf"{_BYTE_ORDER_MARK}|\r\z", "")
    files_df = _with_column_positions(volume_files_df.withColumn("header", header))
    # Split into chunks at line boundaries so that a large file can be parsed in parallel.
    text = regexp_replace("content", _BYTE_ORDER_MARK, "")
    chunks = regexp_extract_all(text, lit(rf"(?s).{{1,{_CHUNK_LENGTH}}}+[^\n]*+"), 0)
    chunks_df = files_df.dropna(subset=["positions"]).select(
        "path", "positions", explode(chunks).alias("piece")
    )
    lines_df = ensure_min_partitions(chunks_df).select(
        "path", "positions", explode(split("piece", r"\r?\n|\r\z")).alias("line")
    )
    return _parse_lines(
        lines_df, files_df.withColumn("error", lit(None).cast("string"))
    )


def read_volume_folder(spark: SparkSession, folder: str) -> ValidationResult:
    """Parse all files under ``folder`` like ``read_volume_files``, reading large ones in splits.

    Files may be compressed. A file that can't be fully decompressed is rejected entirely.
    """
    raw_df = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    plain_text_df = raw_df.filter(~is_compressed()).select(
        col("_metadata.file_path").alias("uri"),
        (col("_metadata.file_block_start") == 0).alias("is_near_start"),
        "value",
    )
    decompressed_df = materialize(read_compressed_lines(spark, folder))
    lines_df = plain_text_df.unionByName(
        decompressed_df, allowMissingColumns=True
    ).withColumn("line", regexp_replace("value", r"\r\z", ""))
    headers_df = (
        lines_df.filter("is_near_start")
        .withColumn("reading_order", monotonically_increasing_id())
        .groupBy("uri", "error")
        .agg(min_by("line", "reading_order").alias("header"))
        .withColumn("path", relative_path(spark, col("uri"), folder))
    )
    listing_df = list_files(raw_df, folder).select(col("stored_as").alias("path"))
    files_df = materialize(
        _with_column_positions(
            headers_df.join(listing_df, "path", "full").fillna("", "header")
        )
    )
    valid_files_df = files_df.dropna(subset=["positions"]).select(
        "uri", "path", "positions"
    )
    return _parse_lines(
        lookup_join(lines_df.select("uri", "line"), valid_files_df, ["uri"], "inner"),
        files_df,
    )
