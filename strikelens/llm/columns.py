"""Column expressions for words, shingles and arrays. All of them run in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat_ws,
    floor,
    from_json,
    get,
    greatest,
    left,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    An intermediate column is not enough: the optimizer inlines column expressions during predicate
    pushdown, so a text would be tokenized again for each of its words.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array, such as a running sum, in O(n log n) instead of O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), floor(log2(greatest(size(array), lit(1)))))
        return aggregate(levels, array, scan_step)

    return bind_once(values, scan)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a composite document key that sorts by ``doc_id`` and is null-safe in joins."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of the text, wide enough to make collisions in a corpus negligible."""
    return unhex(left(sha2(text, 256), lit(32)))


def blocks(text: Column, length: int) -> Column:
    """Split text into chunks of ``length`` code points in one pass; the last may be shorter."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{length}}}+"), 0)


def normalized_words(text: Column) -> Column:
    """Tokenize text into uppercase alphanumeric words. Uppercasing also equates sharp s and ss."""
    return array_remove(split(upper(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(words: Column, width: int) -> Column:
    """Return the space-joined n-grams of ``width`` consecutive words, in order.

    An array with fewer than ``width`` words yields a single shingle, and an empty array yields none.
    """
    return _map_ngrams(words, width, lambda *tokens: concat_ws(" ", *tokens))


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each shingle without building the shingle strings."""
    return _map_ngrams(words, width, xxhash64)


def _map_ngrams(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    def build_ngrams(tokens: Column) -> Column:
        def build_ngram(first_token: Column, i: Column) -> Column:
            return combine(
                first_token, *(get(tokens, i + offset) for offset in range(1, width))
            )

        num_ngrams = greatest(size(tokens) - (width - 1), lit(1))
        return transform(F.slice(tokens, 1, num_ngrams), build_ngram)

    return bind_once(words, build_ngrams)
