"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Conflicts arise only within a bin, so pieces are hash-partitioned into fixed-size
shards that are packed independently. A large source or cluster is spread across all shards.

Pieces from a shard's most frequent source each need their own bin anyway, so they are placed first
and the remaining pieces fill those bins. Both groups are packed in descending order of length.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from strikelens.workspace import materialize_parquet

_PIECE_COLUMNS = [
    "doc_id",
    "piece",
    "token_start",
    "n_tokens",
    "source",
    "cluster",
    "text_hash",
]
_BINS_PER_SHARD = 2**24


def pack_documents(
    doc_lengths: DataFrame, capacity: int = 2048, shard_size: int = 8192
) -> DataFrame:
    """Pack documents, given as ``doc_id``, ``n_tokens``, ``source`` and ``cluster``, into bins.

    The result has one row per ``piece``, numbered from 0. A piece covers ``n_tokens`` tokens of a
    document starting at ``token_start``, and is placed in ``bin_id`` at ``bin_offset``. No bin holds
    more than ``capacity`` tokens, or two pieces from the same source or duplicate cluster. A null
    source or cluster never conflicts, so an all-null column disables that constraint.

    A document with a null or zero token count gets one row with a null bin, and empty input gives
    an empty result. Rows are deduplicated, so different texts with the same or null ids need a
    ``text_hash`` column to distinguish them; it is carried through to their pieces. Ties are broken
    by id for pieces and by creation order for bins, regardless of input partitioning.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    last_piece = greatest(ceil(col("total") / capacity) - 1, lit(0))
    text_hash = (
        col("text_hash")
        if "text_hash" in doc_lengths.columns
        else lit(None).cast("long")
    )
    pieces = materialize_parquet(
        doc_lengths.select(
            "doc_id", "source", "cluster", text_hash.alias("text_hash"), total_tokens
        )
        .distinct()
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .withColumn("token_start", col("piece") * capacity)
        .withColumn("n_tokens", least(col("total") - col("token_start"), lit(capacity)))
        .select(*_PIECE_COLUMNS)
    )
    null_long = lit(None).cast("long")
    empty_pieces = pieces.filter("n_tokens = 0").withColumns(
        {"bin_id": null_long, "bin_offset": null_long}
    )

    def pack_shard(shard_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = _sort_for_packing(table.select(_PIECE_COLUMNS))
        sizes = table["n_tokens"].to_pylist()
        assignments = pack_best_fit(
            sizes,
            _encode_as_bitmasks(table["source"]),
            _encode_as_bitmasks(table["cluster"]),
            capacity,
        )
        bins, offsets = np.array(assignments, np.int64).T
        table = table.append_column(
            "bin_id", pa.array(shard_key[0].as_py() * _BINS_PER_SHARD + bins)
        )
        return table.append_column("bin_offset", pa.array(offsets))

    shard_count = max(math.ceil(pieces.count() / shard_size), 1)
    sharded = pieces.filter("n_tokens > 0").withColumn(
        "shard", pmod(xxhash64(*_PIECE_COLUMNS), shard_count)
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, empty_pieces.schema)
        .union(empty_pieces)
    )


def pack_best_fit(
    sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Return each piece's bin and offset, packing in input order; sources and clusters are bitmasks.

    Open bins are sorted by remaining capacity. The search starts at the first bin the piece fits in
    and continues until it finds one with no conflicting bits. A source that has opened every bin
    skips the search, which would otherwise be quadratic in its number of pieces.
    """
    open_bins = []
    assignments = []
    bin_count = 0
    sources_in_all_bins = ~0
    for size, source, cluster in zip(sizes, sources, clusters):
        start = (
            len(open_bins)
            if source & sources_in_all_bins
            else bisect_left(open_bins, (size,))
        )
        for i in range(start, len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[i]
            if not (bin_sources & source or bin_clusters & cluster):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = bin_count
            bin_sources = 0
            bin_clusters = 0
            bin_count += 1
            sources_in_all_bins &= source
        assignments.append((bin_id, capacity - remaining))
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    bin_sources | source,
                    bin_clusters | cluster,
                ),
            )
    return assignments


def _sort_for_packing(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_COLUMNS)]
    )
    sources = pieces["source"].to_pylist()
    most_frequent = dict(
        Counter(source for source in sources if source is not None).most_common(1)
    )
    return pieces.take(
        np.argsort([source not in most_frequent for source in sources], kind="stable")
    )


def _encode_as_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each value that repeats within the shard to its own bit, and unique or null values to 0."""
    counts = values.drop_null().value_counts().to_pylist()
    repeated_values = [entry["values"] for entry in counts if entry["counts"] > 1]
    mask_by_value = {value: 1 << i for i, value in enumerate(repeated_values)}
    return [mask_by_value.get(value, 0) for value in values.to_pylist()]
