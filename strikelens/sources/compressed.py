"""Read lines from compressed text files that may be corrupt.

On a corrupt file, Spark's text source either fails the job or silently drops the remaining lines.
"""

import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, substring_index

# File extensions that Spark decompresses, mapped to their codec (None if not a whole-file codec).
_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
    "deflate": None,
    "lz4": None,
    "snappy": None,
}
_LINES_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "is_near_start": pa.bool_(),
        "value": pa.string(),
        "error": pa.string(),
    }
)
_LINES_PER_BATCH = 10_000


def is_compressed() -> Column:
    """Return a predicate for compressed file extensions. Files it filters out are never opened."""
    return lower(substring_index("_metadata.file_name", ".", -1)).isin(*_CODECS)


def read_compressed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ``uri`` and ``value`` row per line, or a single ``error`` row per unreadable file.

    ``is_near_start`` is true for the first line of each file and for error rows.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return (
        files_df.filter(is_compressed())
        .select(col("_metadata.file_path").alias("uri"), "content")
        .mapInArrow(
            _decompress_batches,
            "uri string, is_near_start boolean, value string, error string",
        )
    )


def _open_decompressed(uri: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if not (codec := _CODECS.get(uri.rpartition(".")[2].lower())):
        raise OSError("this kind of compression is not supported")
    return pa.input_stream(content.as_buffer(), compression=codec)


def _iter_line_rows(uri: str, content: pa.BinaryScalar) -> Iterator[tuple]:
    try:
        with _open_decompressed(uri, content) as stream:
            while stream.read(2**20):
                continue
    except OSError as error:
        yield uri, True, None, str(error)
        return
    with io.TextIOWrapper(
        _open_decompressed(uri, content), "utf-8-sig", "replace", newline="\n"
    ) as lines:
        for line_index, line in enumerate(lines):
            yield uri, line_index == 0, line.removesuffix("\n"), None


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content in zip(
            batch["uri"].to_pylist(), batch["content"], strict=True
        ):
            for rows in batched(_iter_line_rows(uri, content), _LINES_PER_BATCH):
                yield pa.record_batch(list(zip(*rows, strict=True)), _LINES_SCHEMA)
