"""Tests that chunked token counts match the reference tokenizer's count for the full text."""

import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strikelens.llm import queries
from strikelens.llm.encoders import count_texts, load_encoder
from strikelens.llm.token_counts import count_tokens
from strikelens.llm.vocabularies import resolve_vocabulary_file
from tests.comparing import to_sorted_tuples
from tests.llm import made_up

# Fragments whose tokenization depends on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "the",
        "é",
        "語",
        "7",
        "2024",
        "\N{GRINNING FACE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
        "\0",
    ),
    *("'", "'s", "'ll", "l", ".", "!!!", "<|", "|>", "<|endoftext|>"),
]


def reference_token_count(text: str | None, tokenizer: Tokenizer) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_file("byte_bpe_50k.json")))


def test_sample_counts_match_reference(spark, medium_dir, tokenizer):
    expected = []
    for row in made_up.sample(medium_dir, "documents"):
        count = reference_token_count(row["text"], tokenizer)
        expected.append((row["doc_id"], len(row["text"].encode()), count, count > 1024))
    assert to_sorted_tuples(
        queries.token_counts(spark, medium_dir).drop("n_chunks")
    ) == sorted(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_counts_are_exact_for_arbitrary_chunk_boundaries(spark, tokenizer, name):
    tokenizer.encode_special_tokens = name.endswith(".tiktoken")
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 150)))
        for _ in range(1500)
    ]
    docs_df = made_up.make_documents(spark, list(enumerate(texts)))
    counts_df = count_tokens(
        docs_df, resolve_vocabulary_file(name), chunk_chars=37, overlap_chars=23
    )
    _, _, token_counts, chunk_counts = zip(*to_sorted_tuples(counts_df))
    assert list(token_counts) == [
        reference_token_count(text, tokenizer) for text in texts
    ]
    assert sum(chunk_counts) > 3 * len(texts)


def test_per_word_counting_matches_reference(tokenizer):
    encoder = load_encoder(resolve_vocabulary_file("byte_bpe_50k.json"))()
    rng = random.Random(1)
    fragments = EDGE_CASE_FRAGMENTS * 8 + list(map(chr, range(300)))
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(20_000)]
    counts = count_texts(encoder, pa.array(["skipped", *texts])[1:])
    assert counts.tolist() == [reference_token_count(text, tokenizer) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_counts_match_reference_for_all_boundary_character_combinations(
    tokenizer, name
):
    texts = list(map("".join, product(" \n.,'sé×1{\xa0\u2003", repeat=4)))
    counts = count_texts(load_encoder(resolve_vocabulary_file(name))(), pa.array(texts))
    assert counts.tolist() == [reference_token_count(text, tokenizer) for text in texts]


def test_rejects_special_tokens_that_could_span_a_split_boundary(tokenizer, tmp_path):
    tokenizer.add_special_tokens(["<file.py>"])
    tokenizer.save(str(tmp_path / "extended.json"))
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(tmp_path / "extended.json")


def test_overlap_grows_only_when_chunks_do_not_align(spark, tokenizer):
    words = made_up.random_text(0, 1000)[:5000]
    texts = [words + words, words + "x" * 300 + words[:4700], "ab" * 5000, " " * 10_000]
    docs_df = made_up.make_documents(spark, list(enumerate(texts)))
    vocabulary_file = resolve_vocabulary_file("byte_bpe_50k.json")
    actual = to_sorted_tuples(
        count_tokens(docs_df, vocabulary_file, chunk_chars=100, overlap_chars=50)
    )
    assert [row[2] for row in actual] == [
        reference_token_count(text, tokenizer) for text in texts
    ]
    assert [row[3] for row in actual] == [100, 25, 1, 1]


def test_handles_null_empty_duplicate_and_long_documents(spark, tokenizer):
    long_text = made_up.random_text(1, 30_000) + "a\N{GRINNING FACE}" * 20_000
    rows = [
        (None, "b"),
        (None, long_text),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, "é"),
    ]
    counts_df = count_tokens(
        made_up.make_documents(spark, rows),
        resolve_vocabulary_file("byte_bpe_50k.json"),
    )
    assert to_sorted_tuples(counts_df.drop("n_chunks")) == [
        (doc_id, len((text or "").encode()), reference_token_count(text, tokenizer))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_tokenizers_that_cannot_guarantee_exact_chunked_counts(spark, name):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(made_up.make_documents(spark, []), resolve_vocabulary_file(name))
