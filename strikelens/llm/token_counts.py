"""Exact token counts, with very large documents encoded in overlapping chunks across the cluster.

A chunk that starts mid-text may be tokenized incorrectly near its start and end. The encoder has no
lookbehind, so from any pre-token boundary shared with the previous chunk, its output matches the
encoding of the full text. Adjacent chunks are merged at their first shared boundary that is outside
the encoder's lookahead distance from the cut. If there is none, the text is retried with a larger
overlap.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    col,
    concat_ws,
    count,
    every,
    get,
    lead,
    left,
    lit,
    map_keys,
    octet_length,
    posexplode,
    struct,
    transform,
    when,
)

from strikelens.llm.columns import bind_once, blocks, text_digest, text_or_empty
from strikelens.llm.encoders import (
    Encoder,
    count_texts,
    load_encoder,
    find_head_tail_boundaries,
)
from strikelens.llm.text_batches import limit_arrow_batch_size
from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import top_n_per_group
from strikelens.workspace import materialize_parquet

_CHUNK_GROWTH_FACTOR = 8
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, and byte, token and chunk counts for each row.

    ``n_bytes`` is the UTF-8 size, ``n_tokens`` the token count of the full text, and ``n_chunks``
    the number of chunks merged. Null text is treated as empty and has no tokens. Null and duplicate
    IDs pass through. Texts that fit in one chunk are counted without a shuffle, and identical longer
    texts are encoded only once. Empty input returns an empty result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    encoder_factory = load_encoder(tokenizer_file)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_encoder = cache(encoder_factory)
        for texts in batches:
            yield pa.array(count_texts(get_encoder(), texts))

    limit_arrow_batch_size(docs.sparkSession)
    sized_docs = docs.select(
        struct("doc_id", *keep).alias("kept"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty().alias("text"),
    )
    short_counts = sized_docs.filter(col("n_bytes") <= chunk_chars).select(
        "kept.*",
        "n_bytes",
        count_tokens_udf("text").alias("n_tokens"),
        lit(1).alias("n_chunks"),
    )
    long_docs = materialize_parquet(
        sized_docs.filter(col("n_bytes") > chunk_chars).withColumn(
            "digest", text_digest(col("text"))
        )
    )
    counts_by_digest = _count_long_text_tokens(
        long_docs, encoder_factory, chunk_chars, overlap_chars
    )
    long_counts = lookup_join(long_docs.drop("text"), counts_by_digest, ["digest"])
    return short_counts.union(
        long_counts.select("kept.*", "n_bytes", "n_tokens", "n_chunks")
    )


def _count_long_text_tokens(
    texts: DataFrame, encoder_factory: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per ``digest``. At worst, a text becomes one chunk."""
    attempts, pending = [], texts
    while True:
        attempts.append(
            materialize_parquet(
                _merge_chunk_counts(
                    _encode_chunks(pending, encoder_factory, stride, overlap)
                )
            )
        )
        failed = attempts[-1].filter(~col("aligned"))
        if failed.isEmpty():
            return reduce(DataFrame.union, attempts).filter("aligned").drop("aligned")
        pending = texts.join(failed, "digest", "left_semi")
        overlap *= _CHUNK_GROWTH_FACTOR
        stride = max(stride, overlap)


def _encode_chunks(
    texts: DataFrame, encoder_factory: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Chunk texts every ``stride`` characters, then deduplicate, shuffle and encode the chunks."""

    @arrow_udf("n_tokens long, head map<long, long>, tail map<long, long>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_encoder = cache(encoder_factory)
        for chunks in batches:
            yield pa.array(
                _tokenize_chunks(get_encoder(), chunks.to_pylist(), stride, overlap),
                _ENCODED_CHUNK_TYPE,
            )

    def add_overlaps(text_blocks: Column) -> Column:
        def extend_block(block: Column, index: Column) -> Column:
            return concat_ws("", block, left(get(text_blocks, index + 1), lit(overlap)))

        return transform(text_blocks, extend_block)

    exploded_chunks = posexplode(
        bind_once(blocks(col("text"), stride), add_overlaps)
    ).alias("number", "chunk")
    distinct_chunks = top_n_per_group(
        texts.select("digest", exploded_chunks), ["digest", "number"], ["number"], 1
    )
    return distinct_chunks.select(
        "digest", "number", encode_udf("chunk").alias("encoded")
    )


def _tokenize_chunks(
    encoder: Encoder, chunks: list[str], stride: int, overlap: int
) -> Iterator[dict]:
    """Yield each chunk's token count and the cumulative count at each safe overlap boundary."""
    for chunk, (offsets, tokens_before) in zip(
        chunks, find_head_tail_boundaries(encoder, chunks, overlap, stride)
    ):
        reaches_text_end = len(chunk) < stride + overlap
        is_safe = offsets <= len(chunk) - (0 if reaches_text_end else encoder.lookahead)
        head_mask = is_safe & (offsets <= overlap)
        tail_mask = is_safe & (offsets >= stride)
        yield {
            "n_tokens": tokens_before[-1],
            "head": list(zip(offsets[head_mask], tokens_before[head_mask])),
            "tail": list(zip(offsets[tail_mask] - stride, tokens_before[tail_mask])),
        }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum tokens between merge points per text. ``aligned`` is true if every overlap has one."""
    text_window = Window.partitionBy("digest").orderBy("number")
    adjacent_chunks = chunks.select(
        "digest", "encoded.*", lead("encoded.head").over(text_window).alias("next")
    )
    merge_offset = array_min(array_intersect(map_keys("tail"), map_keys("next")))
    net_tokens = when(col("next").isNull(), col("n_tokens")).otherwise(
        col("tail")[merge_offset] - col("next")[merge_offset]
    )
    return adjacent_chunks.groupBy("digest").agg(
        F.sum(net_tokens).alias("n_tokens"),
        count("*").cast("int").alias("n_chunks"),
        every(net_tokens.isNotNull()).alias("aligned"),
    )
