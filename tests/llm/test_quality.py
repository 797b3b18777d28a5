"""Test quality metrics against a reference, and the isolation forest on held-out documents.

The low-quality documents are synthetic test data.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from strikelens.llm import queries
from strikelens.llm.isolation_forest import average_path_length, fit_isolation_forest
from strikelens.llm.quality import (
    QualityModel,
    calibrate_threshold,
    drop_low_quality,
    predict_quality,
    compute_document_stats,
    train_quality_model,
)
from strikelens.llm.tables import read_table
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm import made_up
from tests.llm.made_up import random_text

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_quality_metrics(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return doc_id, len(words), *counts, len(repeated_positions), failed


def test_sample_data_matches_reference_metrics(spark, medium_dir):
    docs = made_up.sample(medium_dir, "documents")
    result_df = queries.quality_rules(spark, medium_dir)
    assert to_sorted_tuples(result_df, *BASE_COLUMNS) == sorted(
        reference_quality_metrics(doc["doc_id"], doc["text"]) for doc in docs
    )
    assert set(to_sorted_tuples(result_df, "base_failed", "kept")) == {
        (0, 0),
        (0, 1),
        (1, 0),
    }


def test_classifies_held_out_documents(spark, medium_dir):
    stats_df = compute_document_stats(read_table(spark, medium_dir, "documents"))
    labels = read_table(spark, medium_dir, "labels")
    model = train_quality_model(stats_df, labels.filter("doc_id % 2 = 0"))
    held_out_df = predict_quality(stats_df, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions = to_sorted_tuples(
        held_out_df.filter("NOT base_failed"), "quality", "kept"
    )
    bad, good = (
        [kept for quality, kept in predictions if quality == label] for label in (0, 1)
    )
    assert len(bad) >= 10 and np.mean(bad) <= 0.05 and np.mean(good) >= 0.99


def test_edge_case_texts_match_reference_metrics(spark):
    rng = random.Random(0)
    repeated_text = f"{random_text(1, 25)} {random_text(1, 25)}"
    alphabet = [
        "a",
        "a",
        "b",
        "#",
        "😀",
        "\xa0",
        "\x1c",
        "\0",
        *" " * 4,
        *"\n\n\t\r\v\f",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a",
        "a a a a",
        "a\r\na\na\n\n",
        "x " * 600_000,
    ]
    texts += [
        random_text(0, 49),
        random_text(0, 50),
        f"{repeated_text} {random_text(2, 50)}",
        f"{repeated_text} {random_text(2, 49)}",
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(500)]
    docs = made_up.make_documents(spark, list(enumerate(texts)))
    result_df = predict_quality(compute_document_stats(docs), QualityModel())
    assert to_sorted_tuples(result_df, *BASE_COLUMNS) == [
        reference_quality_metrics(*row) for row in enumerate(texts)
    ]


def test_path_lengths_match_reference_tree_traversal():
    rng = np.random.default_rng(0)
    forest = fit_isolation_forest(rng.normal(size=(100, 3)), 5, 40, margin=0.05, seed=0)
    points = rng.normal(size=(30, 3)) * 3
    leaf_offset = forest.nodes.shape[1]

    def compute_path_length(tree: int, node: int, point: np.ndarray) -> float:
        if node >= leaf_offset:
            return forest.lengths[tree, node - leaf_offset]
        feature, split, low, high = forest.nodes[tree, node]
        value = point[feature]
        survival_prob = (
            1
            if low <= value <= high
            else (high - low) / (max(high, value) - min(low, value))
        )
        child_path_length = compute_path_length(
            tree, 2 * node + int(value >= split), point
        )
        return (
            survival_prob * child_path_length + (1 - survival_prob) * node.bit_length()
        )

    expected = [
        [compute_path_length(tree, 1, point) for tree in range(5)] for point in points
    ]
    np.testing.assert_allclose(forest.path_lengths(points), expected)
    assert [average_path_length(size) for size in (0, 1, 2)] == [0, 0, 1]
    assert average_path_length(256) == pytest.approx(10.25, abs=0.01)


def test_anomaly_scores_increase_with_distance_along_constant_feature():
    inliers = np.random.default_rng(0).normal(size=(500, 3)) * [0.1, 0.1, 0]
    points = np.array([[0, 0, distance] for distance in (0, 0.2, 1, 10)])
    assert (
        np.diff(fit_isolation_forest(inliers, 50, 256, 0.05, seed=0).scores(points)) > 0
    ).all()


def test_threshold_minimizes_errors_and_is_midpoint_between_scores(spark):
    rows = [
        (0.125, False),
        (0.25, True),
        (0.5, True),
        (0.75, False),
        (0.8, False),
        (0.9, True),
    ]
    scores_df = made_up.table(spark, "score double, is_good boolean", rows)
    assert calibrate_threshold(scores_df) == 0.625


def test_drops_unseen_low_quality_patterns_and_handles_edge_case_rows(spark):
    def make_low_quality_text(seed: int, separator: str) -> str:
        return random_text(seed, 80).replace(" ", separator)

    texts = [
        random_text(n, 60 + n) if n % 10 else make_low_quality_text(n, ", ")
        for n in range(200)
    ]
    label_rows = [(n, int(n % 10 > 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    stats_df = compute_document_stats(
        made_up.make_documents(spark, list(enumerate(texts)))
    )
    labels = made_up.table(spark, LABELS_SCHEMA, label_rows)
    model = train_quality_model(stats_df, labels, max_examples=150)
    retrained = train_quality_model(stats_df.repartition(3), labels, max_examples=150)
    assert (
        retrained.forest.nodes == model.forest.nodes
    ).all() and retrained.threshold == model.threshold

    good_rows = [
        (None, random_text("a", 90)),
        *[(1, random_text("b", 90))] * 2,
        (2, random_text("long", 100_000)),
    ]
    noisy_suffix_text = (
        f"{random_text('fine', 2000)} {random_text('late', 9000).replace(' ', '%% ')}"
    )
    bad_rows = [
        (3, None),
        (4, ""),
        (5, make_low_quality_text(5, " | ")),
        (6, make_low_quality_text(6, "!! ").upper()),
        (7, noisy_suffix_text),
    ]
    docs = made_up.make_documents(spark, good_rows + bad_rows)
    assert_same_rows(
        drop_low_quality(docs, model), made_up.make_documents(spark, good_rows)
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_falls_back_to_base_rules_with_too_few_labels(spark, marks):
    stats_df = compute_document_stats(
        made_up.make_documents(spark, [(1, random_text(1, 60)), (2, "too short")])
    )
    model = train_quality_model(stats_df, made_up.table(spark, LABELS_SCHEMA, marks))
    assert to_sorted_tuples(predict_quality(stats_df, model), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
