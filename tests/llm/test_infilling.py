"""Tests for the fill-in-the-middle (FIM) transform, using a slicing reference and round trips."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from strikelens.llm import queries, queries_sql
from strikelens.llm.boundary_sets import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from strikelens.llm.infilling import (
    InfillingConfig,
    boundaries,
    apply_fim_transform,
    invert_fim_transform,
)
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm import made_up
from tests.llm.made_up import random_text

PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}


def reference_infill(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    text = text or ""
    units = re.findall(PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, rate_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or rate_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = dict(zip("psm", map(str.__add__, config.markers, (prefix, suffix, middle))))
    form = "spm" if order_hash % 100 < config.spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(parts.get, form)),
    )


def test_matches_reference_sql_on_sample_data(spark, medium_dir):
    expected = made_up.run_sql(queries_sql.INFILLING_SPLITS_SQL, medium_dir)
    assert_same_rows(queries.fill_in_middle(spark, medium_dir), expected)


def test_boundary_set_uses_smallest_containers_and_selects_every_rank():
    samples = np.random.default_rng(0).random(CHUNK_SIZE)
    chunks = [
        samples < 0.01,
        samples < 0,
        samples < 0.3,
        samples < 1,
        np.arange(5000) % 100 > 20,
    ]
    offsets = BoundarySet(chunks)
    expected = np.flatnonzero(np.concatenate(chunks))
    expected_types = [ArrayContainer, BitmapContainer, RunContainer, RunContainer]
    assert list(map(type, offsets.containers)) == expected_types
    assert [offsets.select(rank) for rank in range(len(offsets))] == expected.tolist()
    for rank in (-1, len(expected)):
        with pytest.raises(IndexError):
            offsets.select(rank)


@settings(deadline=None)
@given(
    st.text("a \n\r\0é😀", max_size=8),
    st.integers(0, 8),
    st.sampled_from(["line", "word"]),
)
def test_boundaries_match_regex_at_chunk_edge(tail, chars_before_edge, unit):
    text = "x" * (CHUNK_SIZE - chars_before_edge) + tail
    offsets = boundaries(text, unit)
    expected = [0, *(match.end() for match in re.finditer(PATTERNS[unit], text))]
    assert [offsets.select(rank) for rank in range(len(offsets))] == expected


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig("word", seed=1, percent=60, spm_percent=20),
        InfillingConfig("character", markers=("<|pre|>", "<|suf|>", "«mid»")),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, how):
    short_texts = [
        None,
        "",
        "\n",
        "one",
        "a\r\nb\rc\x85d e\n\n",
        "😀\né\n😀\0\n",
        "a\n<M>\nb",
    ]
    short_texts += [
        "<\nP>\n<P\n>\n<",
        "<p> <s> <|pre| mid»",
        " \t leading and trailing \n ",
    ]
    long_texts = [
        random_text(0, 40_000).replace("e ", "é\n"),
        "\n" * 200_000,
        "x" * CHUNK_SIZE,
    ]
    rows = [
        *enumerate(short_texts * 8 + long_texts * 2, -3),
        (None, "a\nb\nc"),
        *[(2**62, "a\nb")] * 2,
    ]
    fim_df = apply_fim_transform(made_up.make_documents(spark, rows), how)
    assert sorted(to_sorted_tuples(fim_df), key=repr) == sorted(
        (reference_infill(*r, how) for r in rows), key=repr
    )
    restored_df = fim_df.select(
        "doc_id", invert_fim_transform(col("output"), col("form"), how).alias("text")
    )
    assert dict(to_sorted_tuples(restored_df)) == {
        doc_id: text or "" for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "markers", [("a", "a", "b"), ("", "b", "c"), ("<a<", "b", "c")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(markers=markers)
