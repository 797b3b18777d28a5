"""Text statistics for common quality rules, computed over full texts in a single pass."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from strikelens.llm.word_batches import Words, by_size

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Each field counts the words that match its pattern.
_WORD_COUNT_PATTERNS = {
    "n_letterless_words": r"^\PL*$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "n_punctuated_words": r"[\pP\pS]",
}
COUNT_FIELDS = (
    *("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stuttered_words"),
    *_WORD_COUNT_PATTERNS,
    *("n_lines", "n_dup_lines"),
)
_TEXT_BATCH_BYTES = 2 * 2**20


def compute_rule_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for non-null text, splitting words on ASCII whitespace.

    * ``word_chars`` counts code points in words; ``n_symbols`` counts ``SYMBOL_PATTERN`` matches.
    * ``n_repeat_words`` counts words in a repeated trigram, including its first occurrence.
    * ``n_stuttered_words`` counts words equal to the preceding word.
    * ``n_letterless_words``, ``n_shouted_words`` and ``n_punctuated_words`` count words with no
      letters, all-caps words, and words containing punctuation or a symbol, respectively.
    * ``n_lines`` counts non-blank lines; ``n_dup_lines`` counts those duplicating an earlier line.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNT_FIELDS))
    def rule_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_counts(texts[batch])
                for batch in by_size(texts, _TEXT_BATCH_BYTES)
            ]
        )

    return rule_counts_udf(text)


def _compute_batch_counts(texts: pa.Array) -> pa.StructArray:
    counts = _compute_word_counts(
        Words.of(texts, _split_ascii_whitespace)
    ) | _compute_line_counts(Words.of(texts, _split_lines))
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _split_ascii_whitespace(texts: pa.Array) -> pa.ListArray:
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _split_lines(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts, "\n")


def _compute_word_counts(words: Words) -> dict[str, np.ndarray]:
    per_word = {
        "word_chars": pc.utf8_length(words.distinct),
        "n_symbols": pc.count_substring_regex(words.distinct, SYMBOL_PATTERN),
    } | {
        name: pc.match_substring_regex(words.distinct, pattern)
        for name, pattern in _WORD_COUNT_PATTERNS.items()
    }
    totals = {
        name: words.total(np.asarray(values)) for name, values in per_word.items()
    }

    word_counts = np.diff(words.bounds)
    text_indices = words.owners()
    # Unigram IDs are scoped to one text, so a trigram spanning two texts never counts as a repeat.
    unigram_ids = _factorize_pairs(text_indices, words.codes)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(unigram_ids[:-2], unigram_ids[1:-1]), unigram_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeat = np.zeros(len(unigram_ids), bool)
    in_repeat[np.concatenate([repeat_starts, repeat_starts + 1, repeat_starts + 2])] = (
        True
    )
    adjacent_duplicates = np.flatnonzero(unigram_ids[1:] == unigram_ids[:-1])
    return totals | {
        "n_words": word_counts,
        "n_repeat_words": np.bincount(
            text_indices[in_repeat], minlength=len(word_counts)
        ),
        "n_stuttered_words": np.bincount(
            text_indices[adjacent_duplicates], minlength=len(word_counts)
        ),
    }


def _compute_line_counts(lines: Words) -> dict[str, np.ndarray]:
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines.distinct), ""))
    line_counts = lines.total(has_word)
    text_indices = lines.owners()
    is_duplicate = (
        pd.Index(_factorize_pairs(text_indices, lines.codes)).duplicated()
        & has_word[lines.codes]
    )
    return {
        "n_lines": line_counts,
        "n_dup_lines": np.bincount(
            text_indices[is_duplicate], minlength=len(line_counts)
        ),
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense ID to each distinct pair. IDs never collide, so counts are exact."""
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]
