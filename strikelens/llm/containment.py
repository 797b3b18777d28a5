"""Exact shingle containment: the fraction of a short text's shingles found in a document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_set,
    explode,
    posexplode_outer,
    size,
    xxhash64,
)

from strikelens.llm.columns import (
    document_key,
    normalized_words,
    shingle_hashes,
    shingles,
    text_or_empty,
)
from strikelens.llm.staging import filter_documents, join_index
from strikelens.operators.joins import measure_size_bytes
from strikelens.workspace import materialize_parquet


def build_targets(
    texts_df: DataFrame, id_struct: Column, shingle_words: int
) -> DataFrame:
    """Return the ``target`` key, ``shingles`` and ``hashes`` of each distinct ``text`` with words."""
    words = normalized_words(text_or_empty())
    targets_df = texts_df.select(
        id_struct.withField("text_hash", xxhash64("text")).alias("target"),
        shingles(words, shingle_words).alias("shingles"),
        shingle_hashes(words, shingle_words).alias("hashes"),
    )
    return materialize_parquet(targets_df.distinct()).filter(size("shingles") > 0)


def min_shared_shingles(num_shingles: Column, threshold: float) -> Column:
    """Return the minimum overlap, out of ``num_shingles``, needed to meet ``threshold``."""
    return ceil(num_shingles * threshold - 1e-9)


def verify_containment(
    docs_df: DataFrame,
    targets_df: DataFrame,
    candidates_df: DataFrame,
    *,
    shingle_words: int,
    threshold: float,
    broadcast_bytes: int,
) -> DataFrame:
    """Return the candidate (``doc``, ``target``) pairs whose containment meets ``threshold``.

    ``targets_df`` holds the ``shingles`` of each ``target``. Shingles are compared as strings, not
    by hash, and each document is read once regardless of its number of candidates. The join key is
    (document, shingle), so only candidate pairs are compared and common shingles do not cause skew.
    The result adds ``containment`` and ``first_word``, the zero-based position of the first shared
    shingle.
    """
    candidates_df = materialize_parquet(candidates_df.select("doc", "target"))
    shingle_sets_df = targets_df.select(
        "target", array_distinct("shingles").alias("shingles")
    )
    candidate_shingles_df = join_index(
        candidates_df, shingle_sets_df, ["target"], broadcast_bytes
    ).select(
        "doc",
        "target",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    doc_shingles_df = (
        filter_documents(docs_df.select("doc_id", "text"), candidates_df, keep=True)
        .select(
            document_key().alias("doc"),
            shingles(normalized_words(text_or_empty()), shingle_words).alias(
                "shingles"
            ),
        )
        .select("doc", posexplode_outer("shingles").alias("word", "shingle"))
    )
    target_shingles_df = shingle_sets_df.select(explode("shingles").alias("shingle"))
    if measure_size_bytes(target_shingles_df) <= broadcast_bytes:
        doc_shingles_df = doc_shingles_df.join(
            broadcast(target_shingles_df), "shingle", "left_semi"
        )
    return (
        doc_shingles_df.join(candidate_shingles_df.hint("merge"), ["doc", "shingle"])
        .groupBy("doc", "target", "size")
        .agg(
            size(collect_set("shingle")).alias("shared"),
            F.min("word").alias("first_word"),
        )
        .filter(col("shared") >= min_shared_shingles(col("size"), threshold))
        .withColumn("containment", col("shared") / col("size"))
        .select("doc", "target", "containment", "first_word")
    )
