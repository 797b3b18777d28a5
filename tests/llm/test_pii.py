"""Test PII detection against reference regexes and on held-out sentences.

All addresses, numbers, keys and passwords here are synthetic test data.
"""

import hashlib
import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, size, transform

from strikelens.llm import queries
from strikelens.llm.pii import detect_pii, train_span_model
from strikelens.llm.pii_candidates import PII_KINDS, candidate_spans, span_features
from strikelens.llm.pii_examples import generate_synthetic_examples
from tests.comparing import to_sorted_tuples
from tests.llm import made_up
from tests.llm.written_sentences import SENTENCES

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_unambiguous_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def find(spark, model, texts: list[str], **options) -> list:
    docs = made_up.make_documents(spark, list(enumerate(texts)))
    return sorted(detect_pii(docs, model, **options).collect())


def test_sample_data_matches_reference_regexes(spark, medium_dir, model):
    texts = {
        row["doc_id"]: row["text"] for row in made_up.sample(medium_dir, "documents")
    }
    with patch.object(queries, "train_span_model", return_value=model):
        results = queries.personal_data(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        text, spans = texts[row.doc_id], find_unambiguous_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'token = "(\w+)"', text)
        ]
        assert {*serialized_spans, *secret_spans} <= set(row.spans.split(","))
        assert not row.spans or spans or re.search(r"\w{16}.*[0-9]|[0-9]\w{15}|@", text)


def test_unambiguous_spans_match_reference_regexes(spark, model):
    fragments = [
        *"0123456789",
        *"..@@+- ()_aé\n",
        "\N{GRINNING FACE}",
        "a@b.c",
        "10.0.0.255",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199", "0" * 12]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    for text, row in zip(texts, find(spark, model, texts)):
        assert [
            span[:3] for span in row.spans if span.kind in PATTERNS
        ] == find_unambiguous_spans(text)


def test_redaction_depends_on_context_and_format(spark, model):
    cases = {
        "You can call her on 2025550147 tonight": "You can call her on [PHONE_LIKE] tonight",
        "We shipped order 2025550147 today": None,
        "Mine is (202) 555-0147, thanks": "Mine is [PHONE_LIKE], thanks",
        "She was born on 1984-02-17 in Lyon": "She was born on [BIRTH_DATE] in Lyon",
        "The law passed on 1984-02-17 in Lyon": None,
        f'api_key = "{"9f3a" * 10}"': 'api_key = "[SECRET]"',
        f"Fixed in commit {'9f3a' * 10}": None,
        "Try jo.doe [at] mail [dot] example now": "Try [EMAIL_LIKE] now",
        "Ask josé.ruiz@mail.example or 192.0.2.7": "Ask [EMAIL_LIKE] or [IP]",
        "His SSN is 000-12-3456 they say": "His SSN is [NATIONAL_ID] they say",
        "Seen from 2001:db8::8a2e:370 at 12:30:45": "Seen from [IPV6] at 12:30:45",
        "Version 2.0 of 1999 cost 1,250.00 in all": None,
    }
    redacted = [row.redacted for row in find(spark, model, list(cases))]
    assert redacted == [expected or text for text, expected in cases.items()]
    strict_results = find(
        spark, model, list(cases), thresholds={"phone_like": 1.1, "ip": 1.1}
    )
    assert (
        "[PHONE_LIKE]" not in strict_results[0].redacted
        and "[IP]" in strict_results[8].redacted
    )


def test_precision_recall_and_calibration_on_held_out_sentences(spark, model):
    held_out = generate_synthetic_examples(spark, 14_000).tail(2000)
    results = find(spark, model, [example.text for example in held_out])
    true_spans = {
        (n, *span[1:]) for n, example in enumerate(held_out) for span in example.spans
    }
    spans = {
        (row.doc_id, span.start, span.end): span
        for row in results
        for span in row.spans
    }
    model_spans = {
        location: span for location, span in spans.items() if span.kind not in PATTERNS
    }
    precision = len(model_spans.keys() & true_spans) / len(model_spans)
    assert len(true_spans & spans.keys()) > 0.95 * len(true_spans) and precision > 0.95
    mean_confidence = sum(span.probability for span in model_spans.values()) / len(
        model_spans
    )
    assert mean_confidence == pytest.approx(precision, abs=0.02)


@pytest.fixture(scope="module")
def written(spark, model) -> list[tuple]:
    """Return (text, candidate spans with features, detected spans) for each of SENTENCES."""
    texts = [re.sub("[⟦⟧]", "", sentence) for sentence in SENTENCES]
    candidates_with_features = transform(
        candidate_spans(col("text")),
        lambda span: span.withField("features", span_features(span)),
    )
    docs = made_up.make_documents(spark, list(enumerate(texts)))
    candidates = dict(docs.select("doc_id", candidates_with_features).collect())
    return [
        (texts[n], candidates[n], spans) for n, spans, _ in find(spark, model, texts)
    ]


def test_error_rates_on_annotated_sentences_in_four_languages(written):
    candidate_misses = []
    false_negatives = []
    false_positives = []
    true_count = 0
    for sentence, (text, candidates, detected) in zip(SENTENCES, written):
        start, end = sentence.find("⟦"), sentence.find("⟧") - 1
        false_positives += [
            text[s.start : s.end] for s in detected if s.end <= start or s.start >= end
        ]
        true_count += start >= 0
        for spans, failures in (
            (candidates + detected, candidate_misses),
            (detected, false_negatives),
        ):
            if start >= 0 and not any(s.start <= start and end <= s.end for s in spans):
                failures.append(sentence)
    assert len(candidate_misses) <= 0.05 * true_count, candidate_misses
    assert len(false_negatives) <= 0.1 * true_count, false_negatives
    assert len(false_positives) <= 0.1 * sum(
        len(detected) for *_, detected in written
    ), false_positives


def test_model_spans_match_reference_tree_traversal(written, model):
    def predict_probability(features: list[float]) -> float:
        margin = 0.0
        for tree in model.trees:
            node = tree[0]
            while "feature" in node:
                node = tree[
                    node[
                        "low" if features[node["feature"]] <= node["value"] else "high"
                    ]
                ]
            margin += node["value"]
        ramp_terms = (
            (r["rise"], (margin - r["start"]) / r["width"]) for r in model.ramps
        )
        return model.floor + sum(
            rise * min(max(fraction, 0), 1) for rise, fraction in ramp_terms
        )

    for text, candidates, detected in written:
        regex_spans = find_unambiguous_spans(text)
        model_spans = [
            span[:3] for span in candidates if predict_probability(span.features) >= 0.5
        ]
        ranked = sorted(
            regex_spans + model_spans,
            key=lambda s: (s[1], -s[2], PII_KINDS.index(s[0])),
        )
        outermost = [
            s for n, s in enumerate(ranked) if all(s[2] > end for *_, end in ranked[:n])
        ]
        assert {span[:3] for span in detected} == {*regex_spans, *outermost}


def test_edge_case_rows(spark, model):
    pathological_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 100_000,
    ]
    rows = [
        (None, "a@b.c"),
        (1, None),
        (2, ""),
        (3, "a@b.c"),
        (3, "a@b.c"),
        *enumerate(pathological_texts, 4),
    ]
    docs = made_up.make_documents(spark, [*rows, (8, "é a@b.c\n" * 20_000)])
    result_df = detect_pii(docs, model).select("doc_id", size("spans"), "redacted")
    assert to_sorted_tuples(result_df.toDF("doc_id", "size", "redacted")) == [
        (None, 1, "[EMAIL]"),
        (1, 0, ""),
        (2, 0, ""),
        *[(3, 1, "[EMAIL]")] * 2,
        *[(doc_id, 0, text) for doc_id, text in enumerate(pathological_texts[:3], 4)],
        (7, 1, "[EMAIL]."),
        (8, 20_000, "é [EMAIL]\n" * 20_000),
    ]
