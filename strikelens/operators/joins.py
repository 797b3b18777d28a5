"""Join strategies that handle data skew: broadcast, colocated and salted joins."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from strikelens.workspace import (
    materialize,
    repartition_across_cores,
    materialize_bucketed,
    get_parallelism,
)

# The bucketing column added by ``colocate``.
COLOCATION_COLUMN = "_place"

# Columns that distinguish rows within a hot key. Tables without any are salted on all columns.
_ROW_ID_COLUMNS = ("quote_id", "bar_id", "row_no", "name")
# Fraction of rows sampled to detect hot keys. It affects only partition balance, never the result.
_HOT_KEY_SAMPLE_FRACTION = 0.05
_ROWS_PER_BUCKET = 500_000
_SETTINGS_PER_PAGE = 128


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def measure_size_bytes(table: DataFrame) -> int:
    """Estimate the size of ``table``: eight bytes per row and per value, plus string and nested data."""
    row_bytes = lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def can_broadcast(table: DataFrame, spark: SparkSession) -> bool:
    """Return whether the measured size of ``table`` is within the session's broadcast threshold."""
    return measure_size_bytes(table) <= get_broadcast_threshold(spark)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    spread_out: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per key, using null-safe equality.

    Lookup tables grow with the market, so ``table`` is eagerly materialized and measured. If it is
    within the broadcast threshold, it is broadcast to avoid shuffling the facts. Otherwise, if the
    facts come from ``colocate``, the lookup rows are shuffled to their buckets; if not, both sides
    are shuffled with hot keys salted. ``how`` is ``left``, ``inner`` or ``left_semi``.

    Hot key detection evaluates ``facts`` a second time. If that is expensive, pass a cheaper
    DataFrame with a similar key distribution as ``skewed_like``. It affects only partition balance,
    never the result.

    ``spread_out`` repartitions the result across all cores, ahead of a step with a high per-row
    cost. This shuffles the facts once for both broadcast and salted joins, whereas a salted join
    would undo an earlier ``repartition_across_cores``. Colocated facts are already distributed.
    """
    table = materialize(table)
    if can_broadcast(table, facts.sparkSession):
        if spread_out:
            facts = repartition_across_cores(facts, *keys, *_get_row_id_columns(facts))
        return null_safe_join(facts, broadcast(table), keys, how)
    if COLOCATION_COLUMN in facts.columns and {*keys} <= {
        *facts.schema[COLOCATION_COLUMN].dataType.names
    }:
        colocation_keys_df = materialize(
            facts.select(COLOCATION_COLUMN, *keys).distinct()
        )
        lookup_df = materialize(
            salted_join(colocation_keys_df, table, keys, "inner").drop(*keys)
        )
        joined_df = facts.join(lookup_df.hint("shuffle_hash"), COLOCATION_COLUMN, how)
        return joined_df.select(*dict.fromkeys([*facts.columns, *joined_df.columns]))
    return salted_join(
        facts, table, keys, how, skewed_like=skewed_like, spread_out=spread_out
    )


def colocate(
    rows: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Bucket and materialize ``rows`` so that ``lookup_join`` on any of ``keys`` won't reshuffle them.

    This holds as long as the keys are unchanged and the added ``COLOCATION_COLUMN`` is retained.
    Rows with the same key share a bucket. Hot keys are salted across several buckets, but their rows
    with equal ``salt_columns`` stay together. A grouping that includes ``COLOCATION_COLUMN`` needs
    no shuffle. ``rows`` is read three times.
    """
    num_buckets = max(
        get_parallelism(rows.sparkSession), math.ceil(rows.count() / _ROWS_PER_BUCKET)
    )
    salt = pmod(xxhash64(*salt_columns), _salt_count()).alias("_salt")
    salted_df = null_safe_join(rows, hot_keys(rows, keys), keys, "left").select(
        *rows.columns, struct(*keys, salt).alias(COLOCATION_COLUMN)
    )
    return materialize_bucketed(salted_df, COLOCATION_COLUMN, num_buckets)


def get_colocation_columns(rows: DataFrame) -> list[str]:
    """Return the columns a select or groupBy must include to preserve colocation, if any."""
    return [COLOCATION_COLUMN] if COLOCATION_COLUMN in rows.columns else []


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose sampled row count exceeds the per-task average, with the ratio in ``_shares``.

    There are fewer hot keys than tasks, so the result is safe to broadcast and carries a broadcast hint.
    """
    sample_df = rows.select(*keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    key_counts_df = materialize(sample_df.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_task = (
        key_counts_df.agg(F.sum("_rows")).first()[0] or 1
    ) / get_parallelism(rows.sparkSession)
    key_skew_df = key_counts_df.select(
        *keys, (col("_rows") / rows_per_task).alias("_shares")
    )
    return broadcast(key_skew_df.filter(col("_shares") > 1))


def _salt_count() -> Column:
    return coalesce(ceil(4 * col("_shares")), lit(1))


def _get_row_id_columns(facts: DataFrame) -> list[str]:
    return [name for name in _ROW_ID_COLUMNS if name in facts.columns] or facts.columns


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    skewed_like: DataFrame | None = None,
    spread_out: bool = False,
) -> DataFrame:
    """Shuffle join with hot keys salted so that each salt gets about a quarter of an average task's rows.

    Spark skips its own skew join optimization when a later aggregation, such as a per-ticker report,
    could reuse the join's partitioning. The salt is a deterministic hash, so a retried task sends
    each row to the same partition. See ``lookup_join`` for the options.
    """
    if spread_out:
        facts = materialize(facts)
    hot_keys_df = hot_keys(facts if skewed_like is None else skewed_like, keys)
    num_salts = _salt_count()
    salted_facts_df = null_safe_join(facts, hot_keys_df, keys, "left").select(
        *facts.columns,
        pmod(xxhash64(*_get_row_id_columns(facts)), num_salts).alias("_salt"),
    )
    salted_table_df = null_safe_join(table, hot_keys_df, keys, "left").select(
        *table.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    join_keys = [*keys, "_salt"]
    if spread_out:
        num_partitions = max(
            get_parallelism(facts.sparkSession), facts.rdd.getNumPartitions()
        )
        return _repartition_and_join(
            salted_facts_df, salted_table_df, join_keys, how, num_partitions
        ).drop("_salt")
    return null_safe_join(salted_facts_df, salted_table_df, join_keys, how).drop(
        "_salt"
    )


def _repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Join like ``null_safe_join``, but in ``num_partitions`` partitions regardless of data size.

    The join key is a struct because struct equality also matches null fields. An explicit null-safe
    comparison would cause an extra shuffle.
    """
    left, right = (df.withColumn("_key", struct(*keys)) for df in (left, right))
    return (
        left.repartition(num_partitions, "_key")
        .join(right.drop(*keys), "_key", how)
        .drop("_key")
    )


def cross_join_settings(facts: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Cross join ``facts`` with a table of scenarios or rules, expanding each row within its partition.

    Up to one page of settings is inlined into the plan as a literal, which avoids the join entirely.
    A larger table is grouped into pages, which are joined to the facts by page number.
    """
    first_page = settings_df.limit(_SETTINGS_PER_PAGE + 1).collect()
    if len(first_page) <= _SETTINGS_PER_PAGE:
        page_literal = array(*(struct(*map(lit, row)) for row in first_page))
        return facts.select(
            "*",
            inline(page_literal.cast(f"array<{settings_df.schema.simpleString()}>")),
        )
    num_pages = math.ceil(settings_df.count() / _SETTINGS_PER_PAGE)
    pages_df = settings_df.groupBy(
        pmod(F.hash(*settings_df.columns), num_pages).alias("_page")
    ).agg(collect_list(struct(*settings_df.columns)).alias("_settings"))
    exploded_df = facts.withColumn(
        "_page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    return lookup_join(exploded_df, pages_df, ["_page"], "inner").select(
        *facts.columns, inline("_settings")
    )


def replicate_rows(rows: DataFrame, num_copies: int) -> DataFrame:
    """Return ``num_copies`` copies of each row, numbered from 0 in ``dup``, for capacity tests."""
    if num_copies < 1:
        raise ValueError(f"copies must be at least 1, not {num_copies}")
    copy_ids = sequence(lit(0).cast("long"), lit(num_copies - 1).cast("long"))
    return rows.withColumn("dup", explode(copy_ids))
