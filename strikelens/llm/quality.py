"""Quality filtering with two fixed rules and an isolation forest over heuristic rule statistics.

Fixed thresholds for symbols, capitals or word length only suit the corpus they were tuned on, so
the forest is fitted on good documents and the labels calibrate the anomaly score threshold. Texts
are read once and never shuffled; all later steps use about a dozen counts per document.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    every,
    greatest,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from strikelens.llm.columns import text_or_empty
from strikelens.llm.isolation_forest import IsolationForest, fit_isolation_forest
from strikelens.llm.rule_statistics import COUNT_FIELDS, compute_rule_counts
from strikelens.operators.joins import lookup_join
from strikelens.workspace import materialize_parquet

# Number of equal steps in the threshold search grid from 0 to 1.
_THRESHOLD_STEPS = 4096


@dataclass(frozen=True)
class BaseRules:
    """Rejects documents with under ``min_words`` or over ``max_repeat_percent`` repeated words."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, counts: Column) -> Column:
        """Return whether a document fails, given its ``compute_rule_counts`` struct."""
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Keeps documents that pass ``rules`` and have an anomaly score of at most ``threshold``."""

    rules: BaseRules = BaseRules()
    forest: IsolationForest | None = None
    threshold: float = 1.0

    def score(self, counts: Column) -> Column:
        """Return the anomaly score of the rule counts, from 0 to 1, or 0 if there is no forest."""
        return (
            self.forest.score(compute_rule_rates(counts)) if self.forest else lit(0.0)
        )

    def keeps(self, counts: Column) -> Column:
        """Return whether a document with these rule counts passes the filter."""
        return ~self.rules.failed(counts) & (self.score(counts) <= self.threshold)


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text rule ``counts``, materialized for reuse.

    Null text is treated as empty, so its counts are 0. Null and duplicate ids pass through, other
    columns are ignored, and empty input gives an empty result.
    """
    return materialize_parquet(
        docs.select("doc_id", compute_rule_counts(text_or_empty()).alias("counts"))
    )


def compute_rule_rates(counts: Column) -> Column:
    """Return the forest's features: duplicate lines per line, and every other count per word."""
    denominators = dict.fromkeys(COUNT_FIELDS[1:], "n_words") | {
        "n_dup_lines": "n_lines"
    }
    return array(
        *(
            counts[field] / greatest(counts[denominator], lit(1))
            for field, denominator in denominators.items()
        )
    )


def train_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    *,
    max_examples: int = 25_000,
    tree_count: int = 100,
    sample_size: int = 256,
    margin: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train on ``compute_document_stats`` output and ``quality`` labels of 1 (good) or 0 (bad).

    Only documents that pass ``rules`` are used. The forest is fitted on at most ``max_examples``
    good documents, sampled by hash, and is largely insensitive to rate differences below
    ``margin``. The threshold is calibrated on all labelled documents. Null ids and labels are
    ignored, and a document with conflicting labels is treated as bad. If there are no good
    documents, the model applies only the rules.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(every(col("quality") == 1).alias("is_good"))
    )
    passing_docs = doc_stats.filter(~rules.failed(col("counts")))
    labelled_docs = materialize_parquet(
        lookup_join(passing_docs, doc_labels, ["doc_id"], "inner")
    )
    good_docs = labelled_docs.filter("is_good")
    # Without this prefilter, every task would send up to ``max_examples`` rows to the driver.
    sample_key = pmod(
        xxhash64("doc_id", "counts", lit(seed)), max(good_docs.count(), 1)
    )
    examples = (
        good_docs.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "counts")
        .limit(max_examples)
        .select(compute_rule_rates(col("counts")))
        .collect()
    )
    if not examples:
        return QualityModel(rules)
    features = np.array([rates for (rates,) in examples])
    forest = fit_isolation_forest(features, tree_count, sample_size, margin, seed)
    scored_docs = labelled_docs.withColumn(
        "score", QualityModel(rules, forest).score(col("counts"))
    )
    return QualityModel(rules, forest, calibrate_threshold(scored_docs))


def calibrate_threshold(scored_docs: DataFrame) -> float:
    """Return the ``score`` threshold that minimizes misclassifications against ``is_good``.

    Ties resolve to the median threshold, which leaves a margin on both sides. Only one count per
    score bucket and label is collected to the driver.
    """
    score_bucket = ceil(col("score") * _THRESHOLD_STEPS)
    bad_counts, good_counts = histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for is_good, bucket, count in (
        scored_docs.groupBy("is_good", score_bucket).count().collect()
    ):
        histogram[int(is_good), bucket] = count
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_buckets = np.flatnonzero(errors == errors.min())
    return int(best_buckets[len(best_buckets) // 2]) / _THRESHOLD_STEPS


def predict_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the rule counts, ``base_failed``, ``kept`` and ``anomaly_score`` per row.

    Predictions depend only on the text, so duplicates get the same one. The threshold is inclusive.
    """
    counts = col("counts")
    return doc_stats.select(
        "doc_id",
        "counts.*",
        model.rules.failed(counts).alias("base_failed"),
        model.keeps(counts).alias("kept"),
        model.score(counts).alias("anomaly_score"),
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter ``docs`` to the rows ``model`` keeps, preserving all columns. Requires no shuffle."""
    return docs.filter(model.keeps(compute_rule_counts(text_or_empty())))
