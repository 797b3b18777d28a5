"""Compute the SHA-256 of each group's sorted ids, for groups too large to collect into an array."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_DIGESTS_PER_BATCH = 10_000


def compute_id_list_digests(
    members: DataFrame, group_column: str, id_column: str
) -> DataFrame:
    """Return the ``sha256`` of the sorted, comma-separated ids for each binary ``group_column`` key.

    Null ids sort first and are serialized as empty strings. A large group is sorted and serialized
    across many tasks, in chunks of one batch each. SHA-256 can't be parallelized, so the chunks are
    then streamed through a single task, which holds only one batch of them in memory at a time.
    """
    chunks = (
        members.select(
            col(group_column).alias("group"), col(id_column).cast("long").alias("first")
        )
        .repartitionByRange("group", "first")
        .sortWithinPartitions("group", "first")
        .mapInArrow(_join_id_chunks, "group binary, first bigint, ids string")
    )
    return (
        chunks.repartition("group")
        .sortWithinPartitions("group", "first")
        .mapInArrow(_hash_groups, "group binary, sha256 string")
        .withColumnRenamed("group", group_column)
    )


def _join_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch["group"]).run_ends.to_pylist()]
        id_lists = pa.ListArray.from_arrays(
            offsets, batch["first"].cast(pa.string()).fill_null("")
        )
        yield batch.take(offsets[:-1]).append_column(
            "ids", pc.binary_join(id_lists, ",")
        )


def _hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['ids']}".encode())
        return hasher.hexdigest()

    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("group")
    )
    digests = (
        {"group": group, "sha256": hash_chunks(chunks)} for group, chunks in groups
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(digest_batch))
