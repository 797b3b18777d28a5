"""Unpack an archive table of downloads (one row per file) into a folder.

The archive's other columns are written to a manifest, because copying a file loses metadata such
as the download time. When a manifest exists, folder readers prefer it to metadata inferred from
the files.
"""

import posixpath
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace

from strikelens.sources import folders
from strikelens.sources.sinks import OutputSnapshot, write_table

_MANIFEST = "_manifest/files"
# Percent-encode characters that allow path traversal or make Spark skip or fail on the file.
_PATH_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    ("^/|(?<=/)/|/$", "%2F"),
    (r"(?<![^/])\.", "%2E"),
    ("(?<![^/])_", "%5F"),
)
# Maps PyArrow S3 client options to the equivalent Hadoop config keys under "fs.s3a.".
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}


def resolve_arrow_filesystem(
    uri: str, get_conf: Callable[[str], str | None]
) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, using ``get_conf`` for S3 config."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme in ("s3", "s3a", "s3n"):
        options = {
            option: get_conf(f"fs.s3a.bucket.{parsed_uri.netloc}.{key}")
            or get_conf(f"fs.s3a.{key}")
            for option, key in _S3_SETTINGS.items()
        }
        configured_options = {
            option: value for option, value in options.items() if value
        }
        return S3FileSystem(**configured_options), parsed_uri.netloc + unquote(
            parsed_uri.path
        )
    try:
        return FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, OSError) as error:
        raise ValueError(f"Files can't be restored to {uri}: {error}") from error


def _escape_path(path: Column) -> Column:
    for pattern, replacement in _PATH_ESCAPES:
        path = regexp_replace(path, pattern, replacement)
    return path


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``folder``, on the executors.

    Writes are idempotent, so task retries are safe. Fails before any task starts if PyArrow can't
    resolve the folder's file system.
    """
    spark = archive_df.sparkSession
    file_system, root = resolve_arrow_filesystem(
        folders.to_uri(spark, folder),
        lambda key: folders.get_hadoop_setting(spark, key),
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path, content in zip(
                batch["stored_as"], batch["content"], strict=True
            ):
                target_path = f"{root}/{relative_path.as_py()}"
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content.as_py())
            yield batch.drop_columns("content")

    files_df = archive_df.withColumns(
        {
            "stored_as": _escape_path(col("path")),
            "content": col("content").cast("binary"),
        }
    )
    manifest_df = files_df.mapInArrow(write_files, files_df.drop("content").schema)
    write_table(manifest_df, f"{folder}/{_MANIFEST}")


def list_files(scan_df: DataFrame, folder: str) -> DataFrame:
    """List the files in ``folder`` with their relative path (``stored_as``) and any manifest columns.

    Unlike the rows of ``scan_df``, the listing includes empty files, which must also be reported.
    """
    spark = scan_df.sparkSession
    manifest_path = f"{folder}/{_MANIFEST}"
    if folders.exists(spark, manifest_path):
        return OutputSnapshot(spark, manifest_path).table()
    relative_path = folders.relative_path(spark, col("uri"), folder)
    return folders.input_files(scan_df).select(relative_path.alias("stored_as"))
