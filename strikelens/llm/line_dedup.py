"""Deduplicate repeated runs of lines using a suffix array over line ids.

Suffixes that start with the same run form a contiguous interval of the array. The interval's
minimum longest common prefix (LCP) is the longest run shared by all its members. The first
occurrence in the corpus is kept and the others are removed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    flatten,
    floor,
    isnotnull,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strikelens.llm.columns import bind_once, document_key, text_or_empty
from strikelens.llm.staging import join_salted, update_documents
from strikelens.llm.suffix_array import build_suffix_array
from strikelens.operators.ordering import with_running_extreme
from strikelens.workspace import materialize_parquet, get_parallelism

_SLICES_PER_TASK = 8
# Lines are keyed by two hashes: 128 bits make collisions within a corpus negligible.
_LINE_HASH_COLUMNS = ["first_hash", "second_hash"]


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    count_column: str = "n_removed_lines",
    min_occurrences: int = 10,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and count the removed lines.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, or occurs at
    least ``min_occurrences`` times in the corpus. This removes even short boilerplate but keeps
    lines that repeat by chance. Occurrences are ordered by ``doc_id`` (nulls first), then by
    position, so duplicates within a document are removed too; the first occurrence of every line is
    always kept. Lines are split on ``\\n`` and compared exactly. Blank lines neither count toward
    nor break a run, and are removed only from inside one.

    All rows and other columns are preserved; ``count_column`` overwrites any column of that name.
    Null text stays null, and a fully duplicated document becomes empty. Identical rows are treated
    as one document and get the same text. Texts and lines are never truncated, and empty input
    gives an empty result. With ``min_lines=1`` every duplicate line is removed.
    """
    removals = (
        find_duplicate_runs(docs, min_lines, min_chars, min_occurrences)
        .groupBy("doc")
        .agg(
            collect_list(struct("at", "n_lines")).alias("runs"),
            F.sum("n_lines").alias("n_lines"),
        )
    )

    def apply_removal(removal: Column) -> dict[str, Column]:
        deduplicated_text = bind_once(
            _split_lines(), lambda lines: _remove_runs(lines, removal["runs"])
        )
        return {
            "text": when(removal.isNull(), col("text")).otherwise(deduplicated_text),
            count_column: coalesce(removal["n_lines"], lit(0)),
        }

    return update_documents(docs, removals, apply_removal)


def find_duplicate_runs(
    docs: DataFrame, min_lines: int, min_chars: int, min_occurrences: int
) -> DataFrame:
    """Return the runs to remove from each ``doc``, as ``n_lines`` lines starting at index ``at``.

    Both count non-blank lines only. Overlapping runs are merged.
    """
    lines = materialize_parquet(
        _add_corpus_positions(_find_repeated_lines(docs), min_lines, min_chars)
    )
    members = _find_lcp_interval_members(
        build_suffix_array(lines.drop("doc", "at")), min_lines
    )
    position = col("place")
    meets_min_length = every(col("depth") >= col("least_run"))
    intervals = members.groupBy("interval", "depth", "salts").agg(
        F.min(position).alias("earliest"),
        F.min(when(col("slot") > col("interval"), col("lcp"))).alias("n_lines"),
        (meets_min_length | (count("*") >= min_occurrences)).alias("counts"),
    )
    duplicates = (
        join_salted(
            members, intervals.filter("counts").dropna(), ["interval", "depth"], "place"
        )
        .filter(position > col("earliest"))
        .select("end", "place", (position + col("n_lines")).alias("stop"))
    )
    segment_window = Window.partitionBy("end").orderBy("place")
    prev_max_stop = F.max("stop").over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        duplicates.withColumn("starts_run", position >= prev_max_stop)
        .withColumn("run", count_if("starts_run").over(segment_window))
        .groupBy("end", "run")
        .agg(
            F.min(position).alias("place"),
            (F.max("stop") - F.min(position)).alias("n_lines"),
        )
    )
    return runs.join(lines, "place").select("doc", "at", col("n_lines").cast("int"))


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) != ""


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return lines that occur more than once, with their id ``symbol`` and salt count ``salts``.

    A repeated run cannot span a unique line, so dropping unique lines only shortens the suffixes.
    """
    hashes = (xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS)
    lines = materialize_parquet(
        docs.select(
            document_key().alias("doc"),
            F.filter(_split_lines(), _is_non_blank).alias("lines"),
        )
        .select("doc", posexplode_outer("lines").alias("at", "line"))
        .filter(isnotnull("at"))
        .select("doc", "at", *hashes, length("line").alias("chars"))
    )
    salt_count = ceil(col("count") / _compute_slice_size(lines)).alias("salts")
    line_ids = materialize_parquet(
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .count()
        .filter(col("count") > 1)
        .select(
            *_LINE_HASH_COLUMNS,
            monotonically_increasing_id().alias("symbol"),
            salt_count,
        )
    )
    # Safe to broadcast: each hot key fills more than one slice, so there are fewer keys than slices.
    hot_keys = broadcast(line_ids.filter("salts > 1").drop("symbol"))
    lines = lines.join(hot_keys, _LINE_HASH_COLUMNS, "left").fillna(1, "salts")
    return (
        join_salted(lines, line_ids, _LINE_HASH_COLUMNS, "doc", "at")
        .drop(*_LINE_HASH_COLUMNS)
        .distinct()
    )


def _add_corpus_positions(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Add each line's corpus position ``place``, the ``start`` and ``end`` of its contiguous
    segment, and ``least_run``, the size of the shortest run from it that qualifies by length.
    """
    segment_window = Window.partitionBy("doc", "stretch")
    qualifying_lengths = (
        when(
            F.sum("chars").over(segment_window.orderBy("at").rowsBetween(0, n - 1))
            >= min_chars,
            n,
        )
        for n in range(1, min_lines)
    )
    return (
        lines.repartitionByRange("doc")
        .sortWithinPartitions("doc", "at")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("stretch", col("place") - col("at"))
        .withColumn("least_run", coalesce(*qualifying_lengths, lit(min_lines)))
        .withColumn("start", F.min("place").over(segment_window))
        .withColumn("end", F.max("place").over(segment_window) + 1)
        .drop("stretch", "chars")
    )


def _compute_slice_size(df: DataFrame) -> int:
    return math.ceil(
        (df.count() + 1) / (_SLICES_PER_TASK * get_parallelism(df.sparkSession))
    )


def _find_lcp_interval_members(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return one row per suffix and ``depth``, with the first slot of its LCP ``interval``.

    Suffixes in an interval share their first ``depth`` lines. Depths above ``min_lines`` would
    remove nothing more, because any longer run is covered by runs of ``min_lines`` lines.
    """
    depths = range(1, min_lines + 1)
    boundaries = {f"opened_{n}": when(col("lcp") < n, col("slot")) for n in depths}
    slice_id = floor(col("slot") / _compute_slice_size(suffixes))
    with_boundaries = with_running_extreme(
        suffixes, [], ["slot"], boundaries, greatest=True, slices=slice_id
    )
    interval_starts = array(
        *(coalesce(boundary, col(name)) for name, boundary in boundaries.items())
    )
    return (
        materialize_parquet(
            with_boundaries.select(*suffixes.columns, interval_starts.alias("firsts"))
        )
        .select(*suffixes.columns, posexplode("firsts").alias("depth", "interval"))
        .withColumn("depth", col("depth") + 1)
        .filter(col("depth") <= col("end") - col("place"))
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    all_indices = sequence(lit(0), size(lines) - 1)

    def expand_runs(non_blank_indices: Column) -> Column:
        return flatten(
            transform(
                runs,
                lambda run: sequence(
                    non_blank_indices[run["at"]],
                    non_blank_indices[run["at"] + run["n_lines"] - 1],
                ),
            )
        )

    removed_indices = bind_once(
        F.filter(all_indices, lambda i: _is_non_blank(lines[i])), expand_runs
    )
    remaining_lines = transform(
        array_except(all_indices, removed_indices), lambda i: lines[i]
    )
    return array_join(remaining_lines, "\n")
