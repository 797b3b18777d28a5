"""Test suffix array construction and line deduplication against brute-force references."""

import math
import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from strikelens.llm import queries, queries_sql
from strikelens.llm.line_dedup import drop_repeated_lines
from strikelens.llm.suffix_array import build_suffix_array
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm import made_up


def reference_line_dedup(
    texts: list[str], min_lines: int, min_chars: int, min_occurrences: float
) -> list[str]:
    """Deduplicate runs of non-blank lines by brute force.

    For each run that meets any threshold, remove all occurrences after the first.
    """
    documents = [text.split("\n") for text in texts]
    occurrences_by_run = defaultdict(list)
    removed = set()
    for doc_id, lines in enumerate(documents):
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[line_no] for line_no in non_blank[start:stop])
                occurrences_by_run[run].append(
                    [
                        (doc_id, n)
                        for n in range(non_blank[start], non_blank[stop - 1] + 1)
                    ]
                )
    for run, occurrences in occurrences_by_run.items():
        if (
            len(run) >= min_lines
            or len("".join(run)) >= min_chars
            or len(occurrences) >= min_occurrences
        ):
            removed.update(*occurrences[1:])
    return [
        "\n".join(line for n, line in enumerate(lines) if (doc_id, n) not in removed)
        for doc_id, lines in enumerate(documents)
    ]


def test_suffix_array_is_sorted_with_exact_lcp_values(spark, as_if_large):
    rng = random.Random(0)
    base = rng.choices(range(3), k=30)
    sequences = [base, base, base[:23] + [7] + base[24:], [1] * 16, [0, 1] * 6, [2]]
    rows, suffixes = [], []
    for symbols in sequences:
        start, end = len(rows), len(rows) + len(symbols)
        rows += [(start + i, start, end, s, 1 + s) for i, s in enumerate(symbols)]
        suffixes += [(symbols[i:], start + i) for i in range(len(symbols))]
    suffixes.sort()
    expected = [
        (rank, position, len(commonprefix([suffix, previous[0]])))
        for rank, ((suffix, position), previous) in enumerate(
            zip(suffixes, [([],), *suffixes]), 1
        )
    ]
    schema = "place bigint, start bigint, end bigint, symbol int, salts bigint"
    result_df = build_suffix_array(made_up.table(spark, schema, rows))
    assert to_sorted_tuples(result_df, "slot", "place", "lcp") == expected


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "min_occurrences"),
    [(3, 12, math.inf), (5, 1000, math.inf), (3, 50, 10), (3, 50, 140)],
)
def test_removes_only_later_occurrences_of_repeated_runs(
    spark, min_lines, min_chars, min_occurrences
):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "medium", "middling", "a rather long line", "", " "]
    texts = [
        "\n".join(rng.choices([*lines, f"only in {n}"], k=rng.randint(1, 16)))
        for n in range(150)
    ]
    docs = made_up.make_documents(spark, list(enumerate(texts)))
    expected = reference_line_dedup(texts, min_lines, min_chars, min_occurrences)
    result_df = drop_repeated_lines(
        docs, min_lines, min_chars, min_occurrences=min_occurrences
    )
    assert (
        to_sorted_tuples(result_df, "doc_id", "text") == list(enumerate(expected))
        and expected != texts
    )


def test_keeps_only_first_occurrences_when_min_lines_is_one(spark):
    rng, seen = random.Random(0), set()
    texts = ["\n".join(map(str, rng.choices(range(200), k=n % 9))) for n in range(150)]
    expected = []
    for text in texts:
        new_lines = [line for line in dict.fromkeys(text.split()) if line not in seen]
        expected.append("\n".join(new_lines))
        seen.update(new_lines)
    result_df = drop_repeated_lines(
        made_up.make_documents(spark, list(enumerate(texts))), min_lines=1
    )
    assert to_sorted_tuples(result_df, "doc_id", "text") == list(enumerate(expected))


def test_removes_short_boilerplate_but_keeps_infrequent_short_duplicates(spark):
    bodies = [f"only in {n}" + "\nYes." * (n < 9) for n in range(10)]
    rows = [(n, f"Share this\n{body}") for n, body in enumerate(bodies)]
    result_df = drop_repeated_lines(made_up.make_documents(spark, [rows[0], *rows]))
    assert to_sorted_tuples(result_df, "doc_id", "text", "n_removed_lines") == [
        *[(*rows[0], 0)] * 2,
        *[(n, bodies[n], 1) for n in range(1, 10)],
    ]


def test_sample_data_matches_reference_sql(spark, small_dir):
    expected = made_up.run_sql(queries_sql.LINE_DEDUP_SQL, small_dir)
    assert_same_rows(queries.line_dedup(spark, small_dir), expected)


def test_edge_case_rows(spark):
    line = made_up.random_text(0, 60)
    long_line = made_up.random_text(1, 50_000)
    unique_lines = [f"line {line_no}" for line_no in range(20_000)]
    rows = [
        (None, line),
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, long_line),
        (4, long_line),
        (5, long_line),
    ]
    docs = made_up.make_documents(spark, [*rows, (6, f"\n{line}\n".join(unique_lines))])
    result_df = drop_repeated_lines(docs)
    assert result_df.columns == docs.columns
    assert to_sorted_tuples(
        result_df, "doc_id", "text", "n_removed_lines", "found"
    ) == [
        *[(doc_id, text, 0, "found") for doc_id, text in rows[:6]],
        (5, "", 1, "found"),
        (6, "\n".join(unique_lines), 19_999, "found"),
    ]
