"""Path and listing utilities for any file system in the cluster's Hadoop configuration."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode

# Matches the success markers, staging directories and part files that Spark writers create.
_SPARK_OUTPUT_GLOB = (
    "_SUCCESS,_temporary,.spark-staging-*,part-[0-9]*-????????-????-????-????-*"
)
# Holds the output of interrupted writes. Spark readers skip names that start with an underscore.
_SUPERSEDED_DIR = "_superseded"


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


class ManagedFolder:
    """A folder with a unique random name, created on instantiation.

    The library only deletes folders of this kind, and only through the instance that created them,
    so a path taken from an argument, a config value or the data can never be deleted.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:12]}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._qualified = _resolve(spark, self.path)
        if exists(spark, self.path) or not self._file_system.mkdirs(self._qualified):
            raise OSError(f"{self.path} could not be made as a new folder")

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system.delete(self._qualified, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, qualified_path = _resolve(spark, path)
    return file_system.exists(qualified_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, without URI encoding."""
    return str(_resolve(spark, path)[1])


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute URI that resolves identically on every node."""
    return _resolve(spark, path)[1].toUri().toASCIIString()


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a value from the session's Hadoop configuration, or None if it is unset."""
    return spark._jsparkSession.sessionState().newHadoopConf().get(name)


def _glob_entries(spark: SparkSession, folder: str, pattern: str):
    """Return the entries under ``folder`` that match ``pattern``, treating ``folder`` literally."""
    file_system, glob_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(glob_path) or []


def has_unexpected_files(spark: SparkSession, folder: str, *expected: str) -> bool:
    """Check ``folder`` and its partitions for entries other than Spark output and ``expected``."""
    prefix, allowed_glob = "", "{" + ",".join([_SPARK_OUTPUT_GLOB, *expected]) + "}"
    while entries := _glob_entries(spark, folder, f"{prefix}*"):
        num_partitions = sum(
            entry.isDirectory()
            for entry in _glob_entries(spark, folder, f"{prefix}*=*")
        )
        if len(entries) > num_partitions + len(
            _glob_entries(spark, folder, prefix + allowed_glob)
        ):
            return True
        prefix += "*=*/"
    return False


def move_to_superseded(spark: SparkSession, folder: str) -> str | None:
    """Keep ``folder`` under a new name in ``_superseded`` next to it, and return that path.

    A missing or empty folder is left as it is, and gives None.
    """
    if not _glob_entries(spark, folder, "*"):
        return None
    file_system, source_path = _resolve(spark, folder)
    versioned_name = f"{source_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    target_path = _resolve(
        spark, f"{source_path.getParent()}/{_SUPERSEDED_DIR}/{versioned_name}"
    )[1]
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"{folder} could not be moved to {target_path}")
    return str(target_path)


def list_entry_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the matching file and folder names in ``folder``; empty if it doesn't exist."""
    return [
        entry.getPath().getName() for entry in _glob_entries(spark, folder, pattern)
    ]


def finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    success_markers = _glob_entries(spark, folder, "*/_SUCCESS")
    return sorted(marker.getPath().getParent().getName() for marker in success_markers)


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under ``folder`` recursively, without fetching their names."""
    file_system, qualified_path = _resolve(spark, folder)
    return file_system.getContentSummary(qualified_path).getFileCount()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders if the file doesn't exist."""
    file_system, qualified_path = _resolve(spark, path)
    file_system.createNewFile(qualified_path)


def input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``scan_df``, keeping the list in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def relative_path(spark: SparkSession, file_uri: Column, folder: str) -> Column:
    """Convert a file URI reported by Spark to a decoded path relative to ``folder``."""
    root = _resolve(spark, folder)[1].toUri().getPath().rstrip("/")
    encoded_path = regexp_replace(file_uri, "^[^/]*(//[^/]*)?", "")
    # Escape "+" first: url_decode treats it as a space (form encoding), but it is literal in paths.
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(decoded_path, lit(len(root) + 2))
