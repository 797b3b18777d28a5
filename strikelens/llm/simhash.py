"""Near-duplicate detection and deduplication using SimHash fingerprints."""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    row_number,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from strikelens.llm.columns import document_key, text_or_empty
from strikelens.llm.components import connected_components
from strikelens.llm.covering import find_spanning_edges
from strikelens.llm.span_hashes import hash_spans
from strikelens.llm.staging import filter_documents, unique_column_name
from strikelens.llm.text_batches import limit_arrow_batch_size
from strikelens.operators.joins import lookup_join
from strikelens.workspace import materialize_parquet

# Matches the seed of Spark's xxhash64, so any shingle hash can be reproduced in SQL.
_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
_BLANKS = re.compile(b"   *")
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    (string.ascii_lowercase + 5 * " ").encode(),
)
# Hashing uses about 20x the text size in memory, so texts are processed in pages.
_PAGE_BYTES = 2**18
_ROWS_PER_ARRAY = 4096


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's key ``doc``, 64-bit ``fingerprint`` and row count ``rows``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting repeats. Ties and texts with no words give 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    @arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(simhashes(texts, shingle_words))

    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
    fingerprints = docs.select(document_key().alias("doc"), fingerprint)
    return fingerprints.groupBy("doc", "fingerprint").agg(count("*").alias("rows"))


def simhashes(
    texts: pa.Array, shingle_words: int = 3, page_bytes: int = _PAGE_BYTES
) -> np.ndarray:
    """Return the signed SimHash of each binary UTF-8 text. ``page_bytes`` does not affect it."""
    bit_votes = np.zeros((len(texts), 64), np.int64)
    text_indices, pages, buffered_bytes = [], [], 0
    for text_index, text in enumerate(texts):
        for page in _iter_normalized_pages(text.as_py(), shingle_words, page_bytes):
            if buffered_bytes > page_bytes:
                np.add.at(
                    bit_votes, text_indices, _compute_bit_votes(pages, shingle_words)
                )
                text_indices, pages, buffered_bytes = [], [], 0
            text_indices.append(text_index)
            pages.append(page)
            buffered_bytes += len(page)
    if pages:
        np.add.at(bit_votes, text_indices, _compute_bit_votes(pages, shingle_words))
    return np.packbits(bit_votes > 0).view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, with no false negatives. ``component_id`` is the minimum ID in the connected
    component, and is null only if all its IDs are null. Null texts and texts with no words have
    fingerprint 0 and are linked like any other. Fingerprints are deduplicated before the search, so
    a group of exact duplicates costs no more than one document. Texts are never truncated, and
    empty input returns an empty result.
    """
    last_row = least(col("first") + _ROWS_PER_ARRAY - 1, "rows")
    return (
        _group_fingerprints(docs, shingle_words, max_distance)
        .withColumn("first", explode(sequence(lit(1), "rows", lit(_ROWS_PER_ARRAY))))
        .withColumn("row", explode(sequence("first", last_row)))
        .select("doc.doc_id", "fingerprint", "component_id")
    )


def assign_near_duplicate_clusters(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return a ``cluster`` ID per ``doc`` key, grouped as in ``find_near_duplicate_groups``.

    Unlike ``component_id``, it is unique per group even when document IDs are null or duplicated.
    """
    return _group_fingerprints(docs, shingle_words, max_distance).select(
        "doc", col("root").alias("cluster")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the minimum ID in each near-duplicate group, preserving all columns.

    After its shared lines are removed, a near duplicate no longer resembles its original. To handle
    this, pass the same documents before line removal as ``uncut``. Rows of ``docs`` that were near
    duplicates in ``uncut`` are dropped first, then the rest are deduplicated on their current text.

    Only the keys to drop are joined to ``docs``, so texts are shuffled only if there are many.
    """
    fingerprints = materialize_parquet(compute_fingerprints(docs, shingle_words))
    original_fingerprints = fingerprints.select("doc", "fingerprint").limit(0)
    if uncut is not None:
        original_fingerprints = materialize_parquet(
            _original_text_fingerprints(docs, uncut, shingle_words)
        )
    all_fingerprints = materialize_parquet(
        fingerprints.select("fingerprint")
        .union(original_fingerprints.select("fingerprint"))
        .distinct()
    )
    components = connected_components(
        find_spanning_edges(all_fingerprints, max_distance)
    )
    original_duplicates = original_fingerprints.join(
        _firsts(original_fingerprints, components), "doc", "left_anti"
    )
    representatives = _firsts(
        fingerprints.join(original_duplicates, "doc", "left_anti"), components
    )
    duplicate_keys = materialize_parquet(
        fingerprints.join(representatives, "doc", "left").filter(
            "root IS NULL OR rows > 1"
        )
    )
    unique_docs = filter_documents(docs, duplicate_keys, keep=False)
    repeated_keys = duplicate_keys.dropna(subset=["root"])
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        _deduplicate_rows(filter_documents(docs, repeated_keys, keep=True))
    )


def _iter_normalized_pages(text: bytes, width: int, page_bytes: int) -> Iterator[bytes]:
    """Yield pages of lowercased, single-spaced words that overlap by ``width - 1`` words."""
    carryover, start, is_short = [], 0, True
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + page_bytes)
        stop = separator.end() if separator else len(text)
        normalized = b" ".join(
            [*carryover, text[start:stop].translate(_NORMALIZATION_TABLE)]
        )
        page = _BLANKS.sub(b" ", normalized).strip()
        carryover = page.rsplit(None, width - 1)
        start = stop
        if len(carryover) == width:
            yield page
            carryover, is_short = carryover[1:], False
    if carryover and is_short:
        yield b" ".join(carryover)


def _compute_bit_votes(pages: list[bytes], width: int) -> np.ndarray:
    """Return, per page and bit, the number of shingle hashes with the bit set minus unset."""
    data = b" ".join([b"", *pages, b""])
    space_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    word_bounds = space_offsets.searchsorted(
        np.cumsum([0, *(len(page) + 1 for page in pages)])
    )
    word_counts = np.diff(word_bounds)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    page_starts = shingle_counts.cumsum() - shingle_counts
    shingle_starts = np.arange(shingle_counts.sum()) + np.repeat(
        word_bounds[:-1] - page_starts, shingle_counts
    )
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, width), shingle_counts
    )
    hashes = hash_spans(
        data, space_offsets[shingle_starts] + 1, space_offsets[shingle_ends], _SEED
    )
    # With one byte per bit, a uint64 addition sums eight counters at once, for up to 255 shingles.
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    block_starts = np.union1d(page_starts, np.arange(0, len(hashes), 255))
    partial_sums = np.add.reduceat(bits, block_starts).view(np.uint8).astype(np.int64)
    return (
        2 * np.add.reduceat(partial_sums, block_starts.searchsorted(page_starts))
        - shingle_counts[:, None]
    )


def _original_text_fingerprints(
    docs: DataFrame, uncut: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the fingerprint of each ``doc``'s original text in ``uncut``.

    A document is included only if its ID has exactly one original text and that text contains all
    its lines. All bits are inverted, which preserves Hamming distances among these fingerprints
    while separating them from the current ones, so a single search covers both sets.
    """
    line_hashes = transform(split(text_or_empty(), "\n"), lambda line: xxhash64(line))
    by_id = compute_fingerprints(uncut, shingle_words).groupBy(
        col("doc.doc_id").alias("doc_id")
    )
    inverted_fingerprint = bitwise_not(F.min("fingerprint")).alias("fingerprint")
    originals = (
        by_id.agg(inverted_fingerprint, count("*").alias("texts"))
        .filter("texts = 1")
        .join(
            uncut.groupBy("doc_id").agg(first(line_hashes).alias("uncut_lines")),
            "doc_id",
        )
    )
    current_docs = docs.select(
        "doc_id", document_key().alias("doc"), line_hashes.alias("lines")
    )
    is_subset = size(array_except("lines", "uncut_lines")) == 0
    return (
        current_docs.distinct()
        .join(originals, "doc_id")
        .filter(is_subset)
        .select("doc", "fingerprint")
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc.doc_id").isNull().alias("lacks_id"), "doc")


def _firsts(fingerprints: DataFrame, components: DataFrame) -> DataFrame:
    """Return the first ``doc`` per ``root``. Partial aggregation reduces large groups' shuffle."""
    return (
        fingerprints.groupBy("fingerprint")
        .agg(F.min(_dedup_sort_key()).alias("first"))
        .join(components, col("fingerprint") == col("node"), "left")
        .groupBy(coalesce("root", "fingerprint").alias("root"))
        .agg(F.min("first")["doc"].alias("doc"))
    )


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Keep one row per document key, breaking ties by a hash of the non-text columns."""
    row_number_col = unique_column_name(docs, "copy")
    other_columns = to_json(struct("*").dropFields("text"))
    dedup_window = Window.partitionBy(document_key()).orderBy(xxhash64(other_columns))
    numbered = docs.withColumn(row_number_col, row_number().over(dedup_window))
    return numbered.filter(col(row_number_col) == 1).drop(row_number_col)


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``compute_fingerprints`` rows with their group's ``root`` and ``component_id``."""
    fingerprints = materialize_parquet(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(_dedup_sort_key()).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = materialize_parquet(
        distinct_fingerprints.join(
            components, col("fingerprint") == col("node"), "left"
        ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    by_fingerprint = lookup_join(members.drop("first"), representatives, ["root"])
    return lookup_join(fingerprints, by_fingerprint, ["fingerprint"]).select(
        *fingerprints.columns, "root", col("first.doc.doc_id").alias("component_id")
    )
