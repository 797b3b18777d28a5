"""Test license scanning against a brute-force reference and on injected notices."""

import math
import random
import re

import pytest

from strikelens.llm import queries
from strikelens.llm.license_templates import (
    NOTICES,
    LICENSE_TEXTS_DIR,
    load_standard_templates,
)
from strikelens.llm.licenses import LicenseScanConfig, scan_licenses
from tests.comparing import to_sorted_tuples
from tests.llm import made_up
from tests.llm.made_up import random_text

TEMPLATES = [
    (name, text)
    for family in NOTICES.values()
    for name, texts in family.items()
    for text in texts
]
FULL_LICENSE_TEXTS = {
    file.stem: file.read_text() for file in LICENSE_TEXTS_DIR.iterdir()
}


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.upper())


def make_shingles(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], words[2:]))


def best_containment(
    template: str, template_words: list[str], doc_words: list[str]
) -> float:
    """Return the highest shingle containment among windows that have all required phrases."""
    phrases = [
        f" {' '.join(tokenize_words(part))} "
        for part in re.findall("{{(.*?)}}", template)
    ]
    step = math.ceil((len(template_words) - 2) / 8)
    windows = (
        doc_words[i : i + len(template_words) + 2 * step]
        for i in range(0, len(doc_words), step)
    )
    candidates = (
        w for w in windows if all(phrase in f" {' '.join(w)} " for phrase in phrases)
    )
    return max(
        (
            len(make_shingles(template_words) & make_shingles(w))
            / len(make_shingles(template_words))
            for w in candidates
        ),
        default=0,
    )


def assert_equals_brute_force(results: list, texts: dict[int, str]) -> None:
    assert sorted(row.doc_id for row in results) == sorted(texts)
    templates = [(name, text, tokenize_words(text)) for name, text in TEMPLATES]
    templates = [
        (name, text, [""] * (3 - len(template_words)) + template_words)
        for name, text, template_words in templates
    ]
    for row in results:
        doc_words = ["", "", *tokenize_words(texts[row.doc_id])]
        doc_shingles = make_shingles(doc_words)
        scores = {
            (name, best_containment(text, template_words, doc_words))
            for name, text, template_words in templates
            if make_shingles(template_words) & doc_shingles
        }
        expected = {(name, score) for name, score in scores if score >= 0.8}
        assert {(match.license, match.containment) for match in row.matches} == expected


def test_sample_data_matches_brute_force(spark, medium_dir):
    results = queries.license_scan(spark, medium_dir).collect()
    texts = {
        row["doc_id"]: row["text"] for row in made_up.sample(medium_dir, "documents")
    }
    assert_equals_brute_force(results, texts)
    assert len({name for row in results for name in row.licenses}) >= 3


@pytest.mark.parametrize("size", range(1, 10))
def test_lsh_banding_meets_miss_rate_for_each_passage_size(size):
    config = LicenseScanConfig()
    rows, bands = config.banding(size)
    assert (1 - config.least_similarity(size) ** rows) ** bands <= config.miss_rate


def test_detects_notices_at_any_offset_and_with_one_word_changed(spark):
    rng = random.Random(0)
    texts = {}
    expected_licenses = {}
    for name, notice in TEMPLATES:
        for offset in range(17 if len(tokenize_words(notice)) >= 3 else 1):
            expected_licenses[len(texts)] = name
            prefix = random_text(len(texts), offset)
            suffix = random_text(name, offset % 3 * 9)
            texts[len(texts)] = f"{prefix} {notice} {suffix}"
        words = notice.split()
        words[rng.randrange(len(words))] = "changed"
        texts[len(texts)] = (
            f"{random_text(notice, 20)} {'\n * '.join(words).lower()} {random_text(name, 20)}"
        )
    docs = made_up.make_documents(spark, list(texts.items()))
    results = scan_licenses(docs, load_standard_templates(spark)).collect()
    assert_equals_brute_force(results, texts)
    licenses_by_doc = {row.doc_id: row.licenses for row in results}
    assert all(
        licenses_by_doc[doc_id] == [name] for doc_id, name in expected_licenses.items()
    )


def test_identifies_real_licenses_without_false_positives(spark):
    gpl_grant = "under the terms of the GNU General Public License as published by the Free Software "
    mit_shingles = (
        " ".join(shingle)
        for shingle in sorted(make_shingles(tokenize_words(FULL_LICENSE_TEXTS["MIT"])))
    )
    noisy_apache_words = [
        word if n % 20 else "worn"
        for n, word in enumerate(tokenize_words(FULL_LICENSE_TEXTS["Apache-2.0"]))
    ]
    cases = {
        f"{random_text(name, n)}\n{text}": [name]
        for n, (name, text) in enumerate(FULL_LICENSE_TEXTS.items())
    }
    cases |= {
        FULL_LICENSE_TEXTS["LGPL-3.0"]
        + FULL_LICENSE_TEXTS["GPL-3.0"]: ["GPL-3.0", "LGPL-3.0"],
        f"{FULL_LICENSE_TEXTS['MPL-2.0']} Or {gpl_grant}Foundation, either version 2": [
            "MPL-2.0",
            "GPL-2.0",
        ],
        FULL_LICENSE_TEXTS["BSD-3-Clause"].replace("copyright holder", "University"): [
            "BSD-3-Clause"
        ],
        " ".join(noisy_apache_words): ["Apache-2.0"],
        f"{gpl_grant}Foundation; either version 1, or any later version": ["GPL-1.0"],
        f"{gpl_grant}Foundation; either version 7 of the License": [],
        "/* SPDX-License-Identifier: MIT */": ["MIT"],
        "code\n# SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "# MIT License\n\nCopyright somebody": ["MIT"],
        f" {random_text('gap', 4)} ".join(mit_shingles): [],
        "Apache License, Version one. Its license version 2 came before version 2.0": [],
    }
    docs = made_up.make_documents(spark, list(enumerate(cases)))
    actual = to_sorted_tuples(
        scan_licenses(docs, load_standard_templates(spark)).drop("matches")
    )
    expected = [
        (sorted(names), names[0] if names else None) for names in cases.values()
    ]
    assert [row[1:] for row in actual] == expected


def test_shortest_notice_stays_within_configured_miss_rate(spark):
    texts = (
        f"{random_text(n, 16 + n % 8)} All rights reserved {random_text(-n, 16)}"
        for n in range(20_000)
    )
    rows = list(enumerate(texts))
    result_df = scan_licenses(
        made_up.make_documents(spark, rows), load_standard_templates(spark)
    )
    assert result_df.filter(
        "size(licenses) = 0"
    ).count() <= LicenseScanConfig.miss_rate * len(rows)


@pytest.mark.parametrize(
    "search", [LicenseScanConfig(), LicenseScanConfig(broadcast_bytes=0)]
)
def test_edge_case_rows_with_custom_templates(spark, as_if_large, search):
    notice = "shared under the made-up house terms"
    template_rows = [
        ("H", "A", notice),
        ("H", "A", notice),
        ("H", "B", notice),
        (None, "C", None),
    ]
    templates = made_up.table(
        spark, "family string, license string, text string", template_rows
    )
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (4, "house terms"),
    ]
    docs = made_up.make_documents(
        spark, [*rows, (5, f"{random_text(0, 20_000)} {notice}")]
    )
    result_df = scan_licenses(docs, templates, search)
    assert to_sorted_tuples(result_df, "doc_id", "licenses", "matches.first_word") == [
        (None, ["A", "B"], [0, 0]),
        (1, [], []),
        (2, [], []),
        *[(3, ["A", "B"], [0, 0])] * 2,
        (4, [], []),
        (5, ["A", "B"], [20_000, 20_000]),
    ]
