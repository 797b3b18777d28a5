"""Tests for the size of Arrow text batches sent to Python workers, using a synthetic corpus."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from strikelens.llm import simhash, token_counts, toxicity
from strikelens.llm.text_batches import limit_arrow_batch_size
from strikelens.llm.vocabularies import resolve_vocabulary_file
from tests.comparing import to_sorted_tuples
from tests.llm.made_up import random_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_ROWS = 2000


def corpus(spark):
    """Build a single-partition corpus of over 6 MB in a new session no operator has configured."""
    insult = when(col("id") % 4 == 0, "you idiot")
    text = concat_ws(" ", "id", insult, lit(random_text("batches", 500))).alias("text")
    return (
        spark.newSession()
        .range(NUM_ROWS, numPartitions=1)
        .select(col("id").alias("doc_id"), text)
    )


@pytest.fixture
def watch(spark, monkeypatch):
    """Return a helper that patches a worker function to reject large batches and count texts."""

    def patch_function(module, name: str):
        original_func = getattr(module, name)
        text_counter = spark.sparkContext.accumulator(0)

        def wrapper(*args):
            texts = next(arg for arg in args if isinstance(arg, pa.Array))
            if texts.nbytes > 3 * 2**20:
                raise ValueError(f"A batch of {texts.nbytes} bytes reached Python.")
            text_counter.add(len(texts))
            return original_func(*args)

        monkeypatch.setattr(module, name, wrapper)
        return text_counter

    return patch_function


def test_toxicity_training_and_scoring_use_small_batches(spark, watch):
    docs_df = corpus(spark)
    text_counter = watch(toxicity, "by_size")
    docs_df.sparkSession.conf.set("spark.sql.shuffle.partitions", "1")
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") % 4 == 0).cast("int").alias("toxic")
    )
    model = toxicity.train_toxicity_model(docs_df, labels_df, tree_count=1)
    assert text_counter.value == 2 * NUM_ROWS
    predictions = to_sorted_tuples(
        toxicity.score_toxicity(corpus(spark), model), "doc_id", "predicted"
    )
    non_toxic_ids = to_sorted_tuples(
        toxicity.drop_toxic(corpus(spark), model), "doc_id"
    )
    assert non_toxic_ids == [
        (doc_id,) for doc_id, predicted in predictions if not predicted
    ]
    assert text_counter.value == 4 * NUM_ROWS


def test_fingerprinting_uses_small_batches(spark, watch):
    text_counter = watch(simhash, "simhashes")
    assert (
        len(simhash.compute_fingerprints(corpus(spark)).collect())
        == text_counter.value
        == NUM_ROWS
    )


def test_token_counting_uses_small_batches(spark, watch):
    text_counter = watch(token_counts, "count_texts")
    counts_df = token_counts.count_tokens(
        corpus(spark), resolve_vocabulary_file("byte_bpe_50k.tiktoken")
    )
    assert len(counts_df.collect()) == text_counter.value == NUM_ROWS


def test_text_exceeding_batch_size_is_not_truncated(spark):
    texts = ["short", "a b c " * 2**19 + "x y z " * 2**20, ""]
    docs_df = spark.newSession().createDataFrame(
        enumerate(texts), "doc_id long, text string"
    )
    actual = sorted(simhash.compute_fingerprints(docs_df.coalesce(1)).collect())
    expected = simhash.simhashes(pa.array(texts, pa.binary())).tolist()
    assert [row.fingerprint for row in actual] == expected


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
