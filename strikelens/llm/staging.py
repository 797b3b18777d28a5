"""Helpers for document-key joins and skew-resistant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from strikelens.llm.columns import document_key
from strikelens.operators.joins import measure_size_bytes, salted_join
from strikelens.workspace import materialize_parquet, get_parallelism

# Broadcast threshold for an index of test items, templates or queries.
INDEX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(index: DataFrame, limit: int) -> DataFrame:
    """Add a broadcast hint to ``index`` if it is at most ``limit`` bytes; else it is shuffled."""
    return broadcast(index) if measure_size_bytes(index) <= limit else index


def join_index(
    df: DataFrame, index: DataFrame, keys: list[str], limit: int
) -> DataFrame:
    """Join ``df`` to ``index``, broadcasting up to ``limit`` bytes and salting otherwise.

    The salted shuffle join splits hot keys, such as shingles of a passage shared by many documents.
    """
    if measure_size_bytes(index) <= limit:
        return df.join(broadcast(index), keys)
    return salted_join(df, index, keys, "inner")


def add_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a ``_salt`` column that spreads each group across all tasks and is stable on retries."""
    return df.withColumn(
        "_salt", pmod(xxhash64(*hash_cols), get_parallelism(df.sparkSession))
    )


def with_group_min(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's minimum ``value_col``, pre-aggregating to one row per salt to avoid skew."""
    df = add_salt(df, value_col)
    partial_mins = df.groupBy(*keys, "_salt").agg(F.min(value_col).alias(output_col))
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*keys))
    )
    return df.join(group_mins, [*keys, "_salt"]).drop("_salt")


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *hash_cols: str
) -> DataFrame:
    """Run a salted join on ``keys``. Both sides need a ``salts`` column: the bucket count per key."""
    salted = df.withColumn("_salt", pmod(xxhash64(*hash_cols), col("salts")))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return salted.join(replicated.drop("salts"), [*keys, "_salt"]).drop("_salt")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_documents(docs: DataFrame, doc_keys: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop the rows of ``docs`` whose key appears in the ``doc`` column of ``doc_keys``."""
    key_col = unique_column_name(docs, "doc")
    distinct_keys = materialize_parquet(
        doc_keys.select(col("doc").alias(key_col)).distinct()
    )
    join_type = "left_semi" if keep else "left_anti"
    return (
        docs.withColumn(key_col, document_key())
        .join(distinct_keys, key_col, join_type)
        .drop(key_col)
    )


def update_documents(
    docs: DataFrame,
    updates: DataFrame,
    update_fn: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Set columns of ``docs`` from ``updates``, which must have at most one row per ``doc`` key.

    ``update_fn`` receives the matching row as a struct, or null if there is no match, so its field
    names cannot collide with the columns of ``docs``.
    """
    key_col = unique_column_name(docs, "doc")
    payload_col = unique_column_name(docs, "found")
    payload = struct(*updates.drop("doc").columns)
    keyed_updates = materialize_parquet(
        updates.select(col("doc").alias(key_col), payload.alias(payload_col))
    )
    joined = docs.withColumn(key_col, document_key()).join(
        keyed_updates, key_col, "left"
    )
    return joined.withColumns(update_fn(col(payload_col))).drop(key_col, payload_col)
