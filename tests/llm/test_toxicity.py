"""Tests for toxicity feature extraction and held-out scoring. The insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from strikelens.llm import queries
from strikelens.llm.tables import SCHEMAS
from strikelens.llm.toxicity import (
    _build_training_examples,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from strikelens.llm.toxicity_features import (
    Lexicon,
    extract_distinct_terms,
    extract_text_features,
)
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm import made_up
from tests.llm.made_up import random_text


def test_extracts_expected_features():
    texts = [
        "YOU are an 1d10t, a st*upid m.o.r.o.n!!",
        "idiot " + "so " * 6 + "you",
        "Zork?",
        "",
    ]
    lexicon = Lexicon(pa.array(["zork"]), np.array([[0.0, 0.5]]))
    features = extract_text_features(
        pa.array([*texts, "zork"]), lexicon, np.array([1, 1, 1, 1, 0])
    )
    expected = {
        "insults": [3, 1, 0, 0, 0],
        "tier_1_rate": [3 / 7, 1 / 8, 1, 0, 0],
        "tier_2": [3, 1, 0, 0, 0],
        "closeness": [1 / 3 + 1 / 5 + 1 / 6, 1 / 7, 0, 0, 0],
        "aimed": [1, 0, 0, 0, 0],
        "disguised_rate": [3 / 7, 0, 0, 0, 0],
        "shouted_rate": [1 / 7, 0, 0, 0, 0],
        "exclamations_rate": [2 / 7, 0, 0, 0, 0],
        "questions_rate": [0, 0, 1, 0, 0],
    }
    for name, values in expected.items():
        assert features[name] == pytest.approx(values), name


def test_features_match_reference_implementation_on_random_texts():
    rng = random.Random(0)
    weights = {"idiot": 1.0, "zork": 0.5, "blarg": 0.2}
    vocabulary = [
        "you",
        "You!",
        "IDIOT",
        "idiot?",
        "Zork",
        "blarg,",
        "so",
        "OK",
        "a",
        "--",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(300)]
    lexicon = Lexicon(pa.array(["zork", "blarg"]), np.array([[0.5], [0.2]]))
    features = extract_text_features(
        pa.array(texts), lexicon, np.zeros(len(texts), int)
    )
    for text_idx, words in enumerate(map(str.split, texts)):
        terms = [word.lower().strip("!?,-") for word in words]
        pronoun_positions = [pos for pos, term in enumerate(terms) if term == "you"]
        hit_weights = {
            pos: weights[term] for pos, term in enumerate(terms) if term in weights
        }
        distances = [
            min(
                (abs(pos - pronoun_pos) for pronoun_pos in pronoun_positions),
                default=np.inf,
            )
            for pos in hit_weights
        ]
        totals = {
            "insults": terms.count("idiot"),
            "tier_0": len(hit_weights),
            "tier_1": sum(weight >= 0.35 for weight in hit_weights.values()),
            "weight": sum(weight**2 for weight in hit_weights.values()),
            "aimed": sum(distance <= 4 for distance in distances),
            "closeness": sum(1 / distance for distance in distances),
            "second_person": len(pronoun_positions),
            "shouted": sum(map(str.isupper, words)),
            "capitalised": sum(word != word.lower() for word in words),
            "signs": len("".join(words)) - len("".join(terms)),
        }
        for name, total in totals.items():
            assert features[f"{name}_rate"][text_idx] == pytest.approx(
                total / max(len(words), 1)
            ), name


def test_detects_non_english_insults_without_training_labels():
    texts = [
        "Du Trottel!",
        "tu es un CRÉTIN",
        "¡Eres un estúp1do!",
        "du bist klug, con gusto",
    ]
    empty_lexicon = Lexicon(pa.array([], pa.string()), np.zeros((0, 1)))
    features = extract_text_features(
        pa.array(texts), empty_lexicon, np.zeros(len(texts), int)
    )
    assert features["aimed"].tolist() == [1, 1, 1, 0]


def test_normalizes_obfuscated_spellings_to_one_term():
    terms = extract_distinct_terms(
        pa.array(["Stupid, stuuupid! stup1d s-t-u-p-i-d", ""])
    )
    assert terms.to_pylist() == [["stupid"], []]


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in made_up.sample(large_dir, "labels")
    }
    scored_rows = queries.toxicity(spark, large_dir).collect()
    assert len(scored_rows) == len(made_up.sample(large_dir, "documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    toxic_preds, clean_preds = (
        [row.predicted for row in held_out_rows if labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert (
        len(toxic_preds) > 50
        and np.mean(toxic_preds) >= 0.9
        and np.mean(clean_preds) <= 0.01
    )


def test_learns_new_insult_and_scores_edge_case_rows(spark):
    texts = [
        f"{random_text(n, 20)} {'zork ' * 2 * (n % 4 == 0)}{random_text(-n - 1, 9)}"
        for n in range(200)
    ]
    duplicate_text = f"{random_text('copied', 60)} zork zork harmless"
    docs_df = made_up.make_documents(
        spark, list(enumerate([*texts, *[duplicate_text] * 40]))
    )
    label_rows = [(n, int(n % 4 == 0 or n >= 200)) for n in range(240)]
    labels_df = made_up.table(
        spark, SCHEMAS["labels"], [*label_rows, (0, 0), (1, None), (None, 1)]
    )
    model = train_toxicity_model(docs_df, labels_df, max_examples=220, tree_count=3)
    assert model.lexicon.terms.to_pylist() == ["zork"]

    toxic_suffix_text = f"{random_text('long', 50_000)} {'ZORK! z0rk ' * 2000}"
    rows = [
        (None, "zork zork"),
        (1, None),
        (2, ""),
        (3, "harmless"),
        (3, "harmless"),
        (4, toxic_suffix_text),
    ]
    edge_case_df = made_up.make_documents(spark, rows)
    assert to_sorted_tuples(
        score_toxicity(edge_case_df, model), "doc_id", "predicted"
    ) == [(None, 1), (1, 0), (2, 0), (3, 0), (3, 0), (4, 1)]
    assert_same_rows(
        drop_toxic(edge_case_df, model), edge_case_df.filter("doc_id <= 3")
    )


def test_downweights_near_duplicates_but_not_texts_sharing_a_passage(spark):
    distinct_texts = [
        f"{random_text(n, 30)} {random_text('passage', 40)}" for n in range(60)
    ]
    near_duplicates = [
        f"{random_text('copied', 200)} {random_text('passage', 40)} {n % 20}"
        for n in range(40)
    ]
    docs_df = made_up.make_documents(
        spark, list(enumerate([*distinct_texts, *near_duplicates]))
    )
    labels_df = made_up.table(
        spark, SCHEMAS["labels"], [(n, int(n == 99)) for n in range(100)]
    )
    expected = [(text, 0, 1) for text in distinct_texts] + [
        (text, 0, 1 / 39) for text in near_duplicates[:-1]
    ]
    actual = to_sorted_tuples(
        _build_training_examples(docs_df, labels_df, 100), "text", "label", "weight"
    )
    assert actual == sorted([*expected, (near_duplicates[-1], 1, 1)])


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, score):
    docs_df = made_up.make_documents(spark, [(1, "idiot"), (2, None)])
    model = train_toxicity_model(
        docs_df, made_up.table(spark, SCHEMAS["labels"], marks)
    )
    assert to_sorted_tuples(score_toxicity(docs_df, model), "score") == [(score,)] * 2
