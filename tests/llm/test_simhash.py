"""Test SimHash near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from strikelens.llm import queries
from strikelens.llm.components import connected_components
from strikelens.llm.covering import build_covering_masks, find_spanning_edges
from strikelens.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
    simhashes,
)
from tests.comparing import to_sorted_tuples
from tests.llm import made_up


def fingerprint(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = [b" ".join(words[start : start + width]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    roots = {}
    for start in sorted(fingerprints):
        queue = [] if start in roots else [start]
        roots.setdefault(start, start)
        for current in queue:
            for other, value in fingerprints.items():
                hamming_distance = ((value ^ fingerprints[current]) % 2**64).bit_count()
                if other not in roots and hamming_distance <= 3:
                    roots[other] = start
                    queue.append(other)
    return roots


def test_sample_data_matches_brute_force(spark, medium_dir):
    rows = made_up.sample(medium_dir, "documents")
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints).items()
    ]
    assert to_sorted_tuples(queries.simhash_groups(spark, medium_dir)) == sorted(
        expected
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aBÉ \t\n\v\f\r\0\x1c\x85\xa0😀")),
    st.integers(1, 5),
    st.integers(0, 40),
)
def test_fingerprints_are_independent_of_page_size(texts, width, page_bytes):
    actual = simhashes(pa.array(texts, pa.binary()), width, page_bytes)
    assert actual.view(np.uint64).tolist() == [
        fingerprint(text, width) for text in texts
    ]


def test_fingerprints_match_reference_across_shingle_lengths_and_counts():
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcxyz", k=length)) for length in range(70)]
    texts += [count * "é " for count in (256, 257, 258, 259, 200_000)]
    actual = simhashes(pa.array(texts, pa.binary()))
    assert actual.view(np.uint64).tolist() == list(map(fingerprint, texts))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    texts = ["a", "a b", "a b c", "é ß 😀", " ".join(3 * [40 * "x"])]
    docs = made_up.make_documents(spark, list(enumerate(texts)))
    result_df = compute_fingerprints(docs).select("doc.doc_id", "fingerprint")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        docs.select("doc_id", xxhash64("text"))
    )


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    for fixed_mask in (0, build_covering_masks(radius)[-1]):
        masks = build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert len(masks) == 2 ** (radius + 1) - 1 and fixed_mask not in masks
        for differing_bits in map(sum, combinations(free_bits, radius)):
            assert not all(mask & differing_bits for mask in masks)


def test_splitting_oversized_buckets_preserves_connectivity(spark, as_if_large):
    rng = random.Random(0)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), n % 7)) for n in range(900)
    )
    values = sorted({-123_456_789 ^ flip_mask for flip_mask in flip_masks})
    fingerprints_df = made_up.table(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    roots = dict(
        connected_components(
            find_spanning_edges(fingerprints_df, 3, bucket_limit=16)
        ).collect()
    )
    expected = reference_connected_components({value: value for value in values})
    assert {value: roots.get(value, value) for value in values} == expected
    assert 10 < len(set(expected.values())) < len(values) / 2


def test_long_path_forms_single_connected_component(spark):
    path = random.Random(1).sample(range(200), 200)
    edges_df = made_up.table(
        spark, "node bigint, other bigint", [*zip(path, path[1:]), (300, 300)]
    )
    assert to_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 200)
    ]


def test_edge_case_rows(spark):
    long_text = made_up.random_text(0, 50_000)
    rows = [
        (None, "no id here"),
        (None, "A\tB"),
        (1, None),
        (2, ""),
        (3, " \x0b\n"),
        (4, "a b"),
    ]
    rows += [(4, "a b"), (5, "É a\xa0b c"), (6, "é a\xa0b c"), (7, "a b c d")]
    rows += [(8, long_text + " more"), (9, long_text)]
    docs = made_up.make_documents(spark, rows)
    roots = {
        (doc_id, value % 2**64): root
        for doc_id, value, root in find_near_duplicate_groups(docs).collect()
    }
    assert [roots[doc_id, fingerprint(text)] for doc_id, text in rows] == [
        None,
        4,
        1,
        1,
        1,
        4,
        4,
        5,
        6,
        7,
        8,
        8,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for doc_id, _ in to_sorted_tuples(deduplicated_df, "doc_id", "doc")
    ] == [None, 1, 4, 5, 6, 7, 8]
