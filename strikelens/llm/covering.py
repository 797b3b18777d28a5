"""Connect all 64-bit fingerprints within a Hamming radius using covering LSH.

Each bit position is assigned a non-zero binary vector of length ``radius + 1``. Each such vector
defines a mask of the positions whose vectors have an odd dot product with it. Any ``radius``
vectors are all orthogonal to some non-zero vector, so for any two fingerprints within the radius,
at least one mask excludes every bit in which they differ (Pagh, "Locality-sensitive Hashing
without False Negatives", 2016).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, explode, lit, sort_array

from strikelens.operators.joins import lookup_join
from strikelens.workspace import materialize_parquet

_BUCKET_KEYS = ["mask", "key"]


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks that cover the bits outside ``base_mask``, each ORed with ``base_mask``."""
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Unit vectors sort first, so every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    return [
        base_mask
        | sum(
            -(1 << bit) if bit == 63 else 1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int = 512
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as all pairs within ``radius``.

    ``fingerprints_df`` must have unique ``fingerprint`` values, which serve as node IDs. Each bucket
    emits fewer edges than it has members. Buckets larger than ``bucket_limit`` are never collected:
    their members already agree on the masked bits, so they are repartitioned with covering masks
    over the remaining bits, which introduces no false negatives.
    """
    if bucket_limit < 2**radius:
        raise ValueError(f"A radius of {radius} needs buckets of at least {2**radius}.")

    @arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            build_covering_masks(radius, mask)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    edge_dfs = []
    entries_df = _assign_buckets(fingerprints_df, lit(build_covering_masks(radius)))
    while True:
        bucket_sizes_df = (
            entries_df.groupBy(*_BUCKET_KEYS).count().filter(col("count") > 1)
        )
        collisions_df = materialize_parquet(
            lookup_join(entries_df, bucket_sizes_df, _BUCKET_KEYS, "inner")
        )
        buckets_df = (
            collisions_df.filter(col("count") <= bucket_limit)
            .groupBy(*_BUCKET_KEYS)
            .agg(sort_array(collect_list("fingerprint")).alias("members"))
        )
        edge_dfs.append(
            buckets_df.mapInArrow(
                partial(_link_within_buckets, radius), "node bigint, other bigint"
            )
        )
        oversized_df = collisions_df.filter(col("count") > bucket_limit)
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        entries_df = materialize_parquet(
            _assign_buckets(oversized_df, refine_masks("mask")).distinct()
        )


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = df.select(
        "fingerprint", explode(masks.cast("array<bigint>")).alias("mask")
    )
    return exploded_df.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _link_within_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each member to the minimum of its connected component within its bucket, using union-find."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_ids = np.append(batch["members"].value_parent_indices().to_numpy(), -1)
        bits = members.view(np.uint64)
        indices = np.arange(len(members))
        parents, left, offset = indices.copy(), indices, 1
        while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            _union_sets(parents, matches, matches + offset)
            offset += 1
        roots = _find_roots(parents, indices)
        is_non_root = roots != indices
        yield pa.record_batch(
            {"node": members[is_non_root], "other": members[roots[is_non_root]]}
        )


def _find_roots(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    roots = parents[indices]
    while (parents[roots] != roots).any():
        roots = parents[indices] = parents[roots]
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
