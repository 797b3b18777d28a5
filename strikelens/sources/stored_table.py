"""Upserts on plain Parquet, for jobs that update a table incrementally."""

from bisect import bisect_left
from collections.abc import Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import newest
from strikelens.sources import folders
from strikelens.sources.sinks import create_write_once_writer

_MAX_PUSHDOWN_VALUES = 200
_MERGED_LABEL = "merged"


class _Segment(NamedTuple):
    """A subfolder containing the changes from loads ``first`` through ``last``."""

    first: int
    last: int
    label: str


def _format_load_label(load_name: str) -> str:
    return f"load-{quote(load_name, safe='')}"


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~col("_withdrawn")).drop("_load", "_withdrawn")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, skewed_like: DataFrame | None
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of its columns.

    If the first key column has few distinct values, they are pushed down as a filter so that
    Parquet can skip pages that don't contain them.
    """
    first_key, *other_keys = keys_df.columns
    key_rows = (
        keys_df.select(first_key).distinct().limit(_MAX_PUSHDOWN_VALUES + 1).collect()
    )
    if len(key_rows) <= _MAX_PUSHDOWN_VALUES:
        values = [value for (value,) in key_rows if value is not None]
        is_match = col(first_key).isin(values)
        df = df.filter(
            is_match if len(values) == len(key_rows) else is_match | isnull(first_key)
        )
        if not other_keys:
            return df
    return lookup_join(
        df, keys_df.distinct(), keys_df.columns, "left_semi", skewed_like=skewed_like
    )


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table in which each load appends a numbered segment of changed rows.

    A load's cost is proportional to its changes. It is committed once Spark writes its success
    marker, so an interrupted job never exposes a partial load, and a load retried under the same
    name is skipped. Reads deduplicate on ``keys``, keeping the row with the greatest ``precedence``
    columns and breaking ties by latest load; without keys, all rows are kept. Files are sorted by
    ``sorted_by``, which should list the columns that readers filter on.

    ``shard`` is an integer SQL expression that is equal for all versions of a row, such as its
    month. Data is partitioned by it so that readers can prune shards. It must never change.

    To keep reads cheap, every ``fan_in`` segments are compacted into one, and compacted segments
    are merged recursively in the same way. Their source segments remain but are no longer read.
    Segments are looked up by number and loads by name, so the load history is never listed.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    shard: str | None = None
    fan_in: int = 16

    def holds(self, load_name: str) -> bool:
        """Return whether the named load has been applied."""
        return bool(self._parts_of(load_name))

    def last_load(self) -> str | None:
        """Return the name of the most recently applied load, if any."""
        segment = self._load_part(self._last_number())
        return segment and unquote(segment.label.removeprefix("load-"))

    def shards_of(self, df: DataFrame) -> set[int]:
        """Return the distinct shard values of the rows in ``df``."""
        return {shard for (shard,) in df.selectExpr(self.shard).distinct().collect()}

    def read(
        self,
        within: DataFrame | None = None,
        shards: Container[int] | None = None,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``shards`` and to the keys in ``within``.

        Filtering on many keys takes an extra scan to detect hot keys, unless they can be inferred
        from ``skewed_like``; see ``lookup_join``.
        """
        segments = self._covering(0, self._last_number())
        changes_df = self._scan(segments, shards)
        if segments and within is not None:
            changes_df = _filter_by_keys(changes_df, within, skewed_like)
        return _drop_tombstones(
            self._resolve(changes_df) if len(segments) > 1 else changes_df
        )

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows inserted or updated by one load."""
        return _drop_tombstones(self._scan(self._parts_of(load_name)))

    def upsert(
        self, df: DataFrame, load_name: str, withdraw: Column | bool = False
    ) -> None:
        """Upsert ``df``, which must have one row per key; delete keys where ``withdraw`` is true."""
        if self.holds(load_name):
            return
        load_number = self._last_number() + 1
        changes_df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ),
            lit(load_number).cast("long").alias("_load"),
            lit(withdraw).eqNullSafe(True).alias("_withdrawn"),
        )
        folders.touch(
            self.spark,
            f"{self.folder}/attempts/{_format_load_label(load_name)}/{load_number}",
        )
        self._write(
            changes_df,
            _Segment(load_number, load_number, _format_load_label(load_name)),
        )
        if load_number % self.fan_in == 0:
            start = load_number - self._span_ending_at(load_number)
            compaction_df = self._scan(self._covering(start, load_number))
            self._write(
                self._resolve(compaction_df),
                _Segment(start + 1, load_number, _MERGED_LABEL),
            )

    def _write(self, changes_df: DataFrame, segment: _Segment) -> None:
        partition_cols = ["shard"] if self.shard else []
        if self.shard:
            changes_df = changes_df.withColumn("shard", expr(self.shard)).hint(
                "rebalance", "shard"
            )
        if sort_cols := [*partition_cols, *self.sorted_by]:
            changes_df = changes_df.sortWithinPartitions(*sort_cols)
        create_write_once_writer(changes_df, self._path(segment)).partitionBy(
            partition_cols
        ).save()

    def _resolve(self, changes_df: DataFrame) -> DataFrame:
        return (
            newest(changes_df, self.keys, [*self.precedence, "_load"])
            if self.keys
            else changes_df
        )

    def _parts_of(self, load_name: str) -> list[_Segment]:
        """Return the committed segment, if any, among a load's recorded attempts."""
        label = _format_load_label(load_name)
        load_numbers = map(
            int, folders.list_entry_names(self.spark, f"{self.folder}/attempts/{label}")
        )
        return list(
            filter(self._is_finished, (_Segment(n, n, label) for n in load_numbers))
        )

    def _load_part(self, load_number: int) -> _Segment | None:
        labels = folders.finished_subfolders(
            self.spark, self._path(_Segment(load_number, load_number, ""))
        )
        return _Segment(load_number, load_number, labels[0]) if labels else None

    def _last_number(self) -> int:
        """Find the last load number by exponential search, which works as numbering has no gaps."""
        upper_bound = 1
        while self._load_part(upper_bound):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._load_part(n)
        )

    def _span_ending_at(self, load_number: int) -> int:
        span = 1
        while load_number % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _covering(self, start: int, end: int) -> list[_Segment]:
        """Return the fewest segments covering loads ``start`` (exclusive) to ``end`` (inclusive)."""
        segments = []
        while end > start:
            compacted = _Segment(
                end - self._span_ending_at(end) + 1, end, _MERGED_LABEL
            )
            is_compacted = compacted.first < end and self._is_finished(compacted)
            segments.append(compacted if is_compacted else self._load_part(end))
            end = segments[-1].first - 1
        return segments

    def _is_finished(self, segment: _Segment) -> bool:
        return folders.has_success_marker(self.spark, self._path(segment))

    def _path(self, segment: _Segment) -> str:
        return f"{self.folder}/{segment.first:08d}-{segment.last:08d}/{segment.label}"

    def _scan(
        self, segments: Sequence[_Segment], shards: Container[int] | None = None
    ) -> DataFrame:
        paths = list(map(self._path, segments))
        if shards is not None:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in folders.list_entry_names(self.spark, path, "shard=*")
                if int(name.removeprefix("shard=")) in shards
            ]
        reader = self.spark.read.schema(
            f"{self.schema}, _load bigint, _withdrawn boolean"
        )
        return reader.option("recursiveFileLookup", True).parquet(*paths)
