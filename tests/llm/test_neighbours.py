"""Test nearest-neighbour search against a brute-force reference."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from strikelens.llm import queries
from strikelens.llm.bit_codes import BitCodes, random_rotation
from strikelens.llm.neighbours import (
    top_k_per_partition,
    build_index,
    find_nearest_neighbours,
)
from strikelens.llm.tables import SCHEMAS
from tests.comparing import to_sorted_tuples
from tests.llm import made_up


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int]
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, d)
            for rank, (d, i) in enumerate(sorted(candidates)[:10], 1)
        ]
    return rows


def assert_recall(
    actual: list[tuple], vectors: dict[int, list[float]], query_step: int
) -> None:
    expected = brute_force_neighbours(
        vectors, [i for i in sorted(vectors) if i % query_step == 0]
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.99 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )


def test_distance_estimates_are_unbiased_and_error_bounds_prune_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(5, 1, (4000, 64))
    query_vectors = rng.normal(5, 1, (20, 64))
    rotation = random_rotation(64, 256, seed=0)
    codes = BitCodes.of(vectors, rotation)
    estimates, std_devs = codes.squared_distances(query_vectors, rotation)
    exact = np.square(query_vectors[:, None] - vectors).sum(2)
    z_scores = (estimates - exact) / std_devs
    assert codes.words.nbytes == 4000 * 32
    assert (
        abs(z_scores.mean()) < 0.02
        and 0.9 < z_scores.std() < 1.05
        and (z_scores > 3).mean() < 0.002
    )
    assert (estimates - 3 * std_devs <= np.sort(exact)[:, 9:10]).mean() < 0.1


def test_recall_on_sample_data(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in made_up.sample(medium_dir, "embeddings")
    }
    assert_recall(
        to_sorted_tuples(queries.embedding_neighbours(spark, medium_dir)), vectors, 100
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 4000])
def test_recall_across_many_blocks_with_duplicate_vectors(spark, broadcast_bytes):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1200, 20)) * rng.uniform(0.1, 3, (1200, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = made_up.table(
        spark, SCHEMAS["embeddings"], list(vectors.items())
    ).repartition(3)
    result_df = find_nearest_neighbours(
        build_index(embeddings_df, block_size=150),
        embeddings_df.filter("vec_id % 20 = 0"),
        broadcast_bytes=broadcast_bytes,
    )
    assert_recall(to_sorted_tuples(result_df), vectors, 20)


def test_partition_emits_k_rows_per_query_regardless_of_block_count(spark):
    points = np.random.default_rng(3).normal(size=(2000, 8)).tolist()
    embeddings_df = made_up.table(
        spark, SCHEMAS["embeddings"], list(enumerate(points))
    ).coalesce(1)
    index = build_index(embeddings_df, block_size=100)
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        result_df = top_k_per_partition(
            index, embeddings_df.filter("vec_id % 25 = 0"), 10, 3.0, 3000
        )
    assert Counter(row.query_id for row in result_df.collect()) == dict.fromkeys(
        range(0, 2000, 25), 10
    )
    broadcast_sizes = [call.args[0].nbytes for call in broadcast_spy.call_args_list]
    assert len(broadcast_sizes) > 2 and max(broadcast_sizes) <= 3000


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (1, [1.0, -1.0]),
    ]
    rows += [(None, [1.0, 0.0]), (3, [1.0] * 3000), *enumerate(invalid_vectors, 4)]
    embeddings_df = made_up.table(spark, SCHEMAS["embeddings"], rows).selectExpr(
        "*", "1 score", "2 vector"
    )
    result_df = find_nearest_neighbours(
        build_index(embeddings_df.filter("vec_id <=> 3 IS FALSE")), embeddings_df
    )
    assert to_sorted_tuples(result_df.filter("query_id NOT IN (1, 2)")) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
    ]
