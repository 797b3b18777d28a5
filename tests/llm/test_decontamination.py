"""Tests for benchmark decontamination, using brute-force references and injected leaks."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct

from strikelens.llm import queries, queries_sql
from strikelens.llm.columns import normalized_words, shingle_hashes
from strikelens.llm.containment import build_targets
from strikelens.llm.decontamination import (
    DecontaminationConfig,
    find_candidate_pairs,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    compute_signatures,
    hoeffding_min_hits,
)
from strikelens.llm.staging import join_index
from strikelens.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm import made_up
from tests.llm.made_up import random_text


def test_matches_reference_sql_on_sample_data(spark, medium_dir):
    actual = queries.decontamination(spark, medium_dir).toArrow()
    assert_same_rows(actual, made_up.run_sql(queries_sql.LEAKED_ITEMS_SQL, medium_dir))
    assert any(actual["contaminated"].to_pylist())


@pytest.mark.parametrize("trials", [9, 20, 45, 400])
def test_min_hits_bounds_false_negative_rate(trials):
    hit_prob = 1 - 1e-6 ** (1 / 8)
    min_hits = hoeffding_min_hits(trials, hit_prob, 1e-6)
    tail_probs = (
        math.comb(trials, n) * hit_prob**n * (1 - hit_prob) ** (trials - n)
        for n in range(min_hits)
    )
    assert sum(tail_probs) <= 1.001e-6 and min_hits >= trials // 5


def test_signatures_are_min_hashes_of_windows_that_grow_with_partition(spark):
    assert [DecontaminationConfig().signing(n).window for n in range(10)] == [
        1,
        1,
        2,
        4,
        4,
        4,
        4,
        8,
        16,
        16,
    ]
    docs_df = made_up.make_documents(spark, [(0, random_text(0, 1005))])
    (hashes,) = docs_df.select(shingle_hashes(normalized_words(col("text")), 5)).first()
    expected = [
        (w, min(hashes[start : start + w]))
        for w in (4, 16)
        for start in range(0, 1001, w)
    ]
    assert to_sorted_tuples(
        compute_signatures(docs_df, 5, [4, 16]), "window", "hash"
    ) == sorted(expected)


def test_short_item_does_not_affect_candidates_of_other_items(spark):
    words = random_text("long", 300).split()
    rows = [
        (n, f"{random_text(n, 40)} {' '.join(words[n : n + 5])}") for n in range(200)
    ]
    docs_df = made_up.make_documents(spark, rows)
    candidates = []
    for extra_items in ([], [(1, random_text("tiny", 6))]):
        benchmark_df = made_up.table(
            spark, SCHEMAS["benchmark"], [(0, " ".join(words)), *extra_items]
        )
        targets = build_targets(benchmark_df, struct("item_id"), 5)
        candidates.append(
            to_sorted_tuples(
                find_candidate_pairs(docs_df, targets, DecontaminationConfig()),
                "doc.doc_id",
            )
        )
    assert candidates[0] == candidates[1] and len(candidates[0]) < len(rows) / 5


def test_edited_and_reordered_copies_match_brute_force(spark):
    rng, texts = random.Random(0), []
    items = [
        random_text(n, size).split()
        for n, size in enumerate([5, 7, 12, 19, 24, 44, 90, 150, 600])
    ]
    for n in range(900):
        words = list(items[n % len(items)])
        for _ in range(rng.randint(0, 1 + len(words) // 20)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_text(
                (n, pos), rng.randint(0, 9)
            ).split()
        rotation = rng.choice([0, rng.randrange(len(words))])
        texts.append(
            random_text(-n - 1, n % 23).split() + words[rotation:] + words[:rotation]
        )
    shingles_by_item, shingles_by_doc = (
        [set(zip(*(w[n:] for n in range(5)))) for w in ws] for ws in (items, texts)
    )
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(shingles_by_doc)
        for item_id, item_shingles in enumerate(shingles_by_item)
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    docs_df = made_up.make_documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = made_up.table(
        spark, SCHEMAS["benchmark"], list(enumerate(map(" ".join, items)))
    )
    assert (
        to_sorted_tuples(
            find_leaks(docs_df, benchmark_df), "doc.doc_id", "item_id", "containment"
        )
        == expected
    )
    assert 300 < len(expected) < 850


def test_skewed_shingle_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr(
        "id AS doc", "if(id % 3 = 0, 0, id) AS hash"
    )
    joined_df = join_index(
        skewed_df, spark.range(30_000).toDF("hash"), ["hash"], limit=0
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == 30_000
        and max(partition_sizes.values()) < 2 * 30_000 / 8
    )


@pytest.mark.parametrize(
    "search", [DecontaminationConfig(), DecontaminationConfig(broadcast_bytes=0)]
)
def test_flags_items_of_any_size_at_or_above_threshold(spark, as_if_large, search):
    items = {size: random_text(size, size + 4).split() for size in (10, 15, 40, 200)}
    rows, expected = [], []
    for size, words in items.items():
        for padding in (0, 50, 20_000):
            for overlap in (size, size * 4 // 5, size * 4 // 5 - 1):
                leaked_text = ", ".join(words[: overlap + 4]).upper()
                expected_match = (
                    ([size], overlap / size) if overlap >= 0.8 * size else ([], None)
                )
                expected.append(
                    (len(rows), bool(expected_match[0]), *expected_match, [])
                )
                rows.append(
                    (len(rows), f"{random_text(padding, padding)}\n{leaked_text}!")
                )
    benchmark_df = made_up.table(
        spark,
        SCHEMAS["benchmark"],
        [(size, " ".join(words)) for size, words in items.items()],
    )
    assert (
        to_sorted_tuples(
            flag_contaminated(made_up.make_documents(spark, rows), benchmark_df, search)
        )
        == expected
    )


@pytest.mark.parametrize(
    "search", [DecontaminationConfig(), DecontaminationConfig(broadcast_bytes=0)]
)
def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark, search):
    items = [(size, random_text(size, size)) for size in range(1, 6)]
    rows = [
        (size, f"{random_text('a', 30)} {text.upper()}, {random_text('b', 30)}")
        for size, text in items
    ]
    rows += [
        (6, items[3][1].replace(" ", " not ", 1)),
        (7, f"{items[0][1]} {items[2][1]}"),
    ]
    benchmark_df = made_up.table(spark, SCHEMAS["benchmark"], items)
    assert to_sorted_tuples(
        flag_contaminated(made_up.make_documents(spark, rows), benchmark_df, search)
    ) == [
        *[(size, False, [], None, [size]) for size in range(1, 5)],
        (5, True, [5], 1.0, []),
        (6, False, [], None, []),
        (7, False, [], None, [1, 3]),
    ]


def test_handles_edge_case_rows(spark):
    item = "die große Straße " + random_text(0, 12)
    null_id_item = random_text(1, 20)
    items = [
        (7, item),
        (7, item),
        (8, item),
        (None, null_id_item),
        (9, None),
        (10, "?"),
        (11, "yes"),
    ]
    benchmark_df = made_up.table(spark, SCHEMAS["benchmark"], items)
    rows = [
        (None, item.upper()),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
    ]
    rows += [(4, null_id_item), (5, "Yes."), (6, "yes and no"), (7, "eyes and nose")]
    docs_df = made_up.make_documents(spark, rows)
    strict_config = DecontaminationConfig(short_items_count=True)
    assert to_sorted_tuples(
        flag_contaminated(docs_df, benchmark_df, strict_config).drop("containment")
    ) == [
        (None, False, [], []),
        (None, True, [7, 8], []),
        (1, False, [], []),
        (2, False, [], []),
        *[(3, True, [7, 8], [])] * 2,
        (4, True, [], []),
        (5, True, [], [11]),
        (6, True, [], [11]),
        (7, False, [], []),
    ]
    for config, clean_ids in (
        (strict_config, "1, 2, 7"),
        (DecontaminationConfig(), "1, 2, 5, 6, 7"),
    ):
        expected_df = docs_df.filter(f"doc_id IN ({clean_ids}) OR text = 'clean'")
        assert_same_rows(drop_contaminated(docs_df, benchmark_df, config), expected_df)
