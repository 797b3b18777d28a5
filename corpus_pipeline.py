"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input schema, including any extra columns. Empty input produces empty output,
and texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from strikelens.llm.decontamination import drop_contaminated
from strikelens.llm.line_dedup import drop_repeated_lines
from strikelens.llm.queries import build_packed_sequences, fit_toxicity_model
from strikelens.llm.simhash import drop_near_duplicates
from strikelens.llm.staging import unique_column_name
from strikelens.llm.tables import read_table
from strikelens.llm.toxicity import drop_toxic
from strikelens.workspace import IterationCheckpointer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on ``sf_dir``'s labels. Null texts score as empty."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty.

    ``n_chars``, if present, is recomputed for modified texts. Texts that were already null or
    blank are kept.
    """
    removed_count_col = unique_column_name(docs, "n_removed_lines")
    is_unchanged = col(removed_count_col) == 0
    length = when(is_unchanged, col("n_chars")).otherwise(F.length("text"))
    return (
        drop_repeated_lines(docs, count_column=removed_count_col)
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumns({"n_chars": length} if "n_chars" in docs.columns else {})
        .drop(removed_count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster.

    Line deduplication reduces a near duplicate to just the lines that differ, so the original
    documents in ``sf_dir`` are also compared in order to drop those fragments.
    """
    original_docs = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, shingle_words=3, max_distance=3, uncut=original_docs
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item of five or more words. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. Each null or empty text yields one row with no sequence."""
    return build_packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    After each checkpoint, the stage's temporary tables and the previous checkpoint are deleted.
    """
    checkpointer = IterationCheckpointer(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpointer.advance(partial(stage, spark, sf_dir=sf_dir))
    return checkpointer.rows
