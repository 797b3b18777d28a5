"""Tests for language identification, using brute-force segmentation and held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikelens.llm import queries, segmentation
from strikelens.llm.language_id import identify_languages, train_language_model
from strikelens.llm.segmentation import Lattice, PieceVocabulary
from tests.comparing import to_sorted_tuples
from tests.llm import made_up

VOCABULARY = PieceVocabulary(
    ["a", "b", "c", "ab", "▁a", "▁Ab", "bca", "aa", "<s>", "7"]
)


def enumerate_segmentations(text: str) -> list[list[int]]:
    if not text:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if text.startswith(piece)
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("abc-", min_size=1, max_size=9), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    probs = np.random.default_rng(0).uniform(0.01, 0.3, (VOCABULARY.size, 2))
    lattice = Lattice(VOCABULARY, pa.array(words))
    expected_counts = Counter()
    for word, log_likelihood in zip(words, lattice.log_likelihoods(np.log(probs))):
        paths = enumerate_segmentations(
            "".join(f"▁{run}" for run in word.split("-") if run)
        )
        weights = [probs[path].prod(0) for path in paths]
        assert log_likelihood == pytest.approx(np.log(sum(weights)))
        for path, weight in zip(paths, weights):
            for piece_id in path:
                expected_counts[piece_id] += weight[0] / sum(weights)[0]
    counts = np.bincount(
        lattice.pieces, lattice.edge_shares(np.log(probs[:, 0])), VOCABULARY.size
    )
    assert counts == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(VOCABULARY.size)]
    )


def test_per_edge_and_vectorized_sums_match_on_long_runs(monkeypatch):
    log_probs = np.log(
        np.random.default_rng(0).uniform(0.01, 0.3, (VOCABULARY.size, 2))
    )
    lattice = Lattice(VOCABULARY, pa.array(["a" * 300, "ab", "abc" * 90 + "a" * 65]))
    actual = lattice.log_likelihoods(log_probs), lattice.edge_shares(log_probs[:, 0])
    monkeypatch.setattr(segmentation, "_ARRAY_DEPTH", math.inf)
    np.testing.assert_allclose(actual[0], lattice.log_likelihoods(log_probs))
    np.testing.assert_allclose(actual[1], lattice.edge_shares(log_probs[:, 0]))


def test_training_and_prediction_match_brute_force(spark):
    examples = [(1, "aab ab aaa", "x"), (2, "abca aab", "x"), (3, "bca cab bcab", "y")]
    piece_probs = {
        language: np.full(VOCABULARY.size, 1 / VOCABULARY.size) for language in "xy"
    }

    def get_weighted_paths(word: str, language: str) -> list[tuple[list[int], float]]:
        return [
            (path, piece_probs[language][path].prod())
            for path in enumerate_segmentations(f"▁{word}")
        ]

    def likelihood(word: str, language: str) -> float:
        return sum(weight for _, weight in get_weighted_paths(word, language))

    for _ in range(2):
        counts = {language: np.zeros(VOCABULARY.size) for language in piece_probs}
        for word, language in (
            (w, lang) for _, text, lang in examples for w in text.split()
        ):
            for path, weight in get_weighted_paths(word, language):
                np.add.at(counts[language], path, weight / likelihood(word, language))
        piece_probs = {
            lang: 0.999 * n / n.sum() + 0.001 / len(n) for lang, n in counts.items()
        }

    model = train_language_model(
        made_up.make_documents(spark, examples), VOCABULARY, passes=2
    )
    np.testing.assert_allclose(
        np.exp(model.log_probabilities).T, list(piece_probs.values())
    )
    texts = ["abc", "cab ab", "bcaa a", "b"]
    docs_df = made_up.make_documents(spark, list(enumerate(texts)))
    for doc_id, predicted_lang, score in identify_languages(docs_df, model).collect():
        joint = {
            language: prior
            * math.prod(likelihood(w, language) for w in texts[doc_id].split())
            for language, prior in (("x", 2), ("y", 1))
        }
        assert predicted_lang == max(joint, key=joint.get)
        assert score == pytest.approx(joint[predicted_lang] / sum(joint.values()))


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in made_up.sample(medium_dir, "documents")
    }
    predictions = queries.language_id(spark, medium_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )


def test_handles_edge_case_rows(spark):
    examples = [
        (1, "aa aaa", "x"),
        (2, "bca bca", "y"),
        (3, "cc", None),
        (4, None, "z"),
    ]
    model = train_language_model(made_up.make_documents(spark, examples), VOCABULARY)
    texts = [
        None,
        "",
        "12 ?!",
        "AA, aa!",
        "aa " * 50 + "bca " * 100_000,
        "a" * 10**6,
        "語 bca",
    ]
    docs_df = made_up.make_documents(
        spark, [*enumerate(texts), (3, texts[3]), (None, "bca")]
    )
    predictions = to_sorted_tuples(identify_languages(docs_df, model))
    assert [row[:2] for row in predictions] == [
        (None, "y"),
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (3, "x"),
        (3, "x"),
        (4, "y"),
        (5, "x"),
        (6, "y"),
    ]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score in predictions
    )


def test_breaks_ties_alphabetically(spark):
    docs_df = made_up.make_documents(spark, [(1, "ab", "y"), (2, "ab", "x")])
    model = train_language_model(docs_df, VOCABULARY, passes=1)
    assert math.isclose(np.exp(model.log_probabilities).sum(), 2)
    assert to_sorted_tuples(identify_languages(docs_df, model)) == [
        (1, "x", 0.5),
        (2, "x", 0.5),
    ]


def test_predicts_undetermined_without_labelled_examples(spark):
    docs_df = made_up.make_documents(spark, [(1, "ab")])
    model = train_language_model(docs_df, VOCABULARY)
    assert to_sorted_tuples(identify_languages(docs_df, model)) == [(1, "und", 0.0)]
