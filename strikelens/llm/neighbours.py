"""Euclidean nearest-neighbour search using one-bit quantization and exact reranking.

Queries are broadcast to the index partitions in size-limited blocks. Distances are estimated from
the bit codes, and the exact distance is computed only if a vector's lower bound could place it in
the task's current top k. Vectors are stored alongside their codes, so neither vectors nor candidate
pairs are shuffled, only each task's top k per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, pmod, size, xxhash64

from strikelens.llm.bit_codes import BitCodes, random_rotation
from strikelens.llm.staging import INDEX_BROADCAST_BYTES
from strikelens.operators.ordering import top_n_per_group
from strikelens.workspace import new_scratch_path, materialize_parquet

_INDEX_SCHEMA = """
    dimensions int, ids array<bigint>, centre array<double>, codes binary, lengths array<double>,
    cosines array<double>, vectors array<double>"""
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 16


@dataclass(frozen=True)
class VectorIndex:
    """A DataFrame with one row per block of encoded vectors, plus the rotation parameters."""

    blocks: DataFrame
    least_bits: int
    seed: int


def build_index(
    vectors: DataFrame, least_bits: int = 256, block_size: int = 4096, seed: int = 0
) -> VectorIndex:
    """Encode each valid ``vec_id`` and ``embedding`` row, with no shuffle or training step.

    Codes have one bit per dimension, with a minimum of ``least_bits``, since more bits tighten the
    error bounds. Rows with a null id, or a null, zero or non-finite vector, are dropped.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(partial(random_rotation, least_bits=least_bits, seed=seed))
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                same_dim_rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
                for start in range(0, len(same_dim_rows), block_size):
                    yield _encode_block(
                        same_dim_rows[start : start + block_size],
                        get_rotation(dimensions),
                    )

    return VectorIndex(
        _filter_valid_vectors(vectors).mapInArrow(encode_partition, _INDEX_SCHEMA),
        least_bits,
        seed,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 10,
    *,
    deviations: float = 3.0,
    broadcast_bytes: int = INDEX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each query.

    The result has ``query_id``, ``rank``, ``vec_id`` and the distance ``score``. ``queries`` has
    the same columns as the indexed table, and invalid rows are dropped in the same way. A query is
    compared with all vectors of the same dimension, except those with its own id; if there are
    fewer than ``count``, all are returned. Ties are broken by the smaller id. Queries are
    deduplicated by id, and a duplicate ``vec_id`` appears once, with its minimum distance. A true
    neighbour is missed only if its distance is overestimated by more than ``deviations`` standard
    deviations (under 1 in 700 at 3). The result is empty if there are no queries or no vectors.
    """
    candidates = top_k_per_partition(index, queries, count, deviations, broadcast_bytes)
    min_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(min_scores, ["query_id"], ["score", "vec_id"], count)
    return ranked.select("query_id", col("pos").alias("rank"), "vec_id", "score")


def top_k_per_partition(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    deviations: float,
    broadcast_bytes: int,
) -> DataFrame:
    """Return at most ``count`` neighbours per query and index partition.

    The index is scanned once per query block, and each block's result is written before the next is
    broadcast, so the driver and executors hold only one block in memory at a time.
    """
    spark = queries.sparkSession
    least_bits = index.least_bits
    seed = index.seed

    def search_partition(
        broadcast_queries: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(partial(random_rotation, least_bits=least_bits, seed=seed))
        query_dims = broadcast_queries.value["dimensions"]
        accumulators = {
            dim: _TopKAccumulator(
                broadcast_queries.value.filter(pc.equal(query_dims, dim)), count
            )
            for dim in query_dims.unique().to_pylist()
        }
        for batch in batches:
            for i, dim in enumerate(batch["dimensions"].to_pylist()):
                if dim in accumulators:
                    accumulators[dim].scan(
                        batch[i : i + 1], get_rotation(dim), deviations
                    )
        yield from (accumulator.as_batch() for accumulator in accumulators.values())

    output_path = new_scratch_path(spark, "neighbours")
    for block in _iter_query_blocks(queries, broadcast_bytes):
        broadcast_queries = spark.sparkContext.broadcast(block)
        candidates = index.blocks.mapInArrow(
            partial(search_partition, broadcast_queries), _RESULT_SCHEMA
        )
        candidates.write.mode("append").parquet(output_path)
        broadcast_queries.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = exists(vector, lambda value: value != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )


def _iter_query_blocks(queries: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate queries and split them into blocks of at most ``max_bytes``, or a single query."""
    queries = materialize_parquet(
        top_n_per_group(_filter_valid_vectors(queries), ["vec_id"], ["vector"], 1).drop(
            "pos"
        )
    )
    too_large = (F.sum(8 * (col("dimensions") + 2)) > max_bytes) & (F.count("*") > 1)
    for block_count in (2**exponent for exponent in range(63)):
        block_id = pmod(xxhash64("vec_id"), block_count)
        if (
            queries.groupBy(block_id)
            .agg(too_large.alias("too_large"))
            .filter("too_large")
            .isEmpty()
        ):
            break
    return (queries.filter(block_id == i).toArrow() for i in range(block_count))


def _flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy()


def _encode_block(batch: pa.RecordBatch, rotation: np.ndarray) -> pa.RecordBatch:
    vectors = _flatten_to_numpy(batch["vector"])
    codes = BitCodes.of(vectors.reshape(len(batch), -1), rotation)
    return pa.record_batch(
        {
            "dimensions": batch["dimensions"][:1],
            "ids": [batch["vec_id"].to_numpy()],
            "centre": [codes.centre],
            "codes": [codes.words.tobytes()],
            "lengths": [codes.lengths],
            "cosines": [codes.cosines],
            "vectors": [vectors],
        }
    )


class _TopKAccumulator:
    """Tracks one task's top-k nearest vectors for each query in a block."""

    def __init__(self, queries: pa.Table, count: int):
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = _flatten_to_numpy(queries["vector"].combine_chunks()).reshape(
            len(queries), -1
        )
        self._count = count
        self._ids = [np.empty(0, np.int64)] * len(queries)
        self._distances = [np.empty(0)] * len(queries)

    def scan(
        self, block: pa.RecordBatch, rotation: np.ndarray, deviations: float
    ) -> None:
        """Rerank the vectors in an index block that could enter the current top k."""
        ids, centroid, norms, cosines = (
            _flatten_to_numpy(block[name])
            for name in ("ids", "centre", "lengths", "cosines")
        )
        vectors = _flatten_to_numpy(block["vectors"]).reshape(len(ids), -1)
        words = np.frombuffer(block["codes"][0].as_py(), np.uint64).reshape(
            -1, len(ids)
        )
        codes = BitCodes(centroid, words, norms, cosines)
        for start in range(0, len(self._queries), _QUERY_BATCH_SIZE):
            query_batch = self._queries[start : start + _QUERY_BATCH_SIZE]
            estimates = zip(*codes.squared_distances(query_batch, rotation))
            for query_idx, (estimate, stddev) in enumerate(estimates, start):
                if self._bar(query_idx) == math.inf:
                    initial_indices = np.argsort(estimate)[: 2 * self._count]
                    self._rerank(
                        query_idx, ids[initial_indices], vectors[initial_indices]
                    )
                is_candidate = estimate - deviations * stddev <= self._bar(query_idx)
                self._rerank(query_idx, ids[is_candidate], vectors[is_candidate])

    def _bar(self, query_idx: int) -> float:
        """Return the squared-distance pruning threshold, with a rounding tolerance to keep ties."""
        distances = self._distances[query_idx]
        return (
            distances[-1] ** 2 * (1 + 1e-9)
            if len(distances) == self._count
            else math.inf
        )

    def _rerank(self, query_idx: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        not_self = ids != self._query_ids[query_idx]
        exact_distances = np.sqrt(
            np.square(vectors[not_self] - self._queries[query_idx]).sum(1)
        )
        ids = np.concatenate([self._ids[query_idx], ids[not_self]])
        distances = np.concatenate([self._distances[query_idx], exact_distances])
        order = np.lexsort((ids, distances))
        top_k = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self._count]
        ]
        self._ids[query_idx], self._distances[query_idx] = ids[top_k], distances[top_k]

    def as_batch(self) -> pa.RecordBatch:
        """Return the current top k, with one row per query and neighbour."""
        return pa.record_batch(
            {
                "query_id": np.repeat(self._query_ids, [len(ids) for ids in self._ids]),
                "vec_id": np.concatenate(self._ids),
                "score": np.concatenate(self._distances),
            }
        )
