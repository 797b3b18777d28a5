"""Test sequence packing against an exhaustive bin search and by reassembling the documents."""

import random
import statistics
import time
from collections import defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from strikelens.llm import queries
from strikelens.llm.packing import pack_best_fit, pack_documents
from strikelens.llm.tables import SCHEMAS
from tests.comparing import to_sorted_tuples
from tests.llm import made_up

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"
PIECES = st.tuples(
    st.integers(1, 10), st.sampled_from([0, 1, 2, 4]), st.sampled_from([0, 0, 1, 2])
)


@settings(deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=40))
def test_assigns_each_chunk_to_best_fit_bin_without_conflicts(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidate_bins = [
            (-used, bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if (used := sum(chunk[0] for chunk in bin_chunks)) + size <= 10
            and not any(chunk[1] & source or chunk[2] & cluster for chunk in bin_chunks)
        ]
        negative_used, bin_id = min(candidate_bins)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negative_used))
    assert pack_best_fit(*zip(*chunks), capacity=10) == expected


def test_single_source_opens_new_bins_without_scanning_existing_bins():
    count, start_time = 50_000, time.process_time()
    assignments = pack_best_fit([1] * count, [1] * count, [0] * count, capacity=10)
    assert assignments == [(bin_id, 0) for bin_id in range(count)]
    assert time.process_time() - start_time < 5


def assert_valid_packing(
    chunks: list, lengths: dict[int, int], capacity: int, min_fill_ratio: float
) -> None:
    by_document = defaultdict(list)
    by_bin = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        by_document[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
        by_bin[chunk.bin_id].append(chunk)
    assert {doc_id: sorted(spans) for doc_id, spans in by_document.items()} == {
        doc_id: [
            (start, min(capacity, total - start)) for start in range(0, total, capacity)
        ]
        for doc_id, total in lengths.items()
    }
    for bin_chunks in by_bin.values():
        *offsets, used = accumulate((chunk.n_tokens for chunk in bin_chunks), initial=0)
        assert (
            offsets == [chunk.bin_offset for chunk in bin_chunks] and used <= capacity
        )
        assert (
            len({c.source for c in bin_chunks})
            == len({c.cluster for c in bin_chunks})
            == len(bin_chunks)
        )
    assert sum(lengths.values()) >= min_fill_ratio * capacity * len(by_bin)


def test_sample_data_matches_reference_best_fit(spark, medium_dir):
    lengths = dict(
        queries.token_counts(spark, medium_dir).select("doc_id", "n_tokens").collect()
    )
    chunks = queries.sequence_packing(spark, medium_dir).collect()
    assert_valid_packing(chunks, lengths, 2048, 0.95)

    most_common_source = statistics.mode(chunk.source for chunk in chunks)
    bins = defaultdict(list)
    chunks.sort(
        key=lambda c: (c.source != most_common_source, -c.n_tokens, c.doc_id, c.piece)
    )
    for chunk in chunks:
        candidate_bins = [
            (used, -bin_id)
            for bin_id, bin_chunks in enumerate([*bins.values(), []])
            if (used := sum(c.n_tokens for c in bin_chunks)) + chunk.n_tokens <= 2048
            if all(
                chunk.source != c.source and chunk.cluster != c.cluster
                for c in bin_chunks
            )
        ]
        assert (chunk.bin_offset, -chunk.bin_id) == max(candidate_bins)
        bins[chunk.bin_id].append(chunk)


def test_preserves_tokens_of_distinct_texts_with_duplicate_or_null_ids(spark):
    rows = [
        (None, "red cat"),
        (None, "old dog"),
        (7, "big car"),
        (7, "new hat"),
        (7, "new hat"),
    ]
    packed = queries.build_packed_sequences(
        made_up.table(spark, "doc_id bigint, text string", rows)
    )
    assert to_sorted_tuples(packed, "doc_id", "n_tokens") == [
        (None, 2),
        (None, 2),
        (7, 2),
        (7, 2),
    ]
    single_cluster_df = packed.selectExpr(
        "doc_id", "n_tokens", "source", "text_hash", "0 AS cluster"
    )
    assert to_sorted_tuples(pack_documents(single_cluster_df), "bin_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    text = " ".join([made_up.random_text(0, 5)] * 21)
    unrelated_text = made_up.random_text(1, 20)
    texts = [
        (1, text),
        (2, f"{text} more"),
        (None, f"so {text}"),
        (3, unrelated_text),
        (4, None),
    ]
    rows = [(doc_id, text, None, f"s{n}") for n, (doc_id, text) in enumerate(texts)]
    made_up.table(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed = to_sorted_tuples(
        queries.sequence_packing(spark, str(tmp_path)), "doc_id", "bin_id"
    )
    assert [doc_id for doc_id, _ in packed] == [None, 1, 2, 3, 4]
    bin_ids = [bin_id for _, bin_id in packed]
    assert (
        len(set(bin_ids[:3])) == 3 and bin_ids[3] in bin_ids[:3] and bin_ids[4] is None
    )


def test_packing_is_valid_and_deterministic_with_skewed_source_and_cluster(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.randint(1, 250),
            f"s{n % 3 and n % 20}",
            n if n % 3 == 1 or n % 2 else -1,
        )
        for n in range(3000)
    ]
    lengths_df = made_up.table(spark, LENGTHS_SCHEMA, rows)
    packed = pack_documents(lengths_df, capacity=100, shard_size=500).collect()
    assert_valid_packing(packed, {row[0]: row[1] for row in rows}, 100, 0.9)
    repacked = pack_documents(
        lengths_df.repartition(5), capacity=100, shard_size=500
    ).collect()
    assert sorted(repacked) == sorted(packed)


def test_fills_bins_opened_by_dominant_source(spark):
    rows = [(n, 50, f"s{n}") if n % 2 else (n, 10, "large") for n in range(400)]
    packed = pack_documents(made_up.table(spark, LENGTHS_SCHEMA, rows), capacity=100)
    assert packed.select("bin_id").distinct().count() == 200


def test_edge_case_rows(spark):
    rows = [
        (None, 3),
        (1, None),
        (2, 0),
        (3, 3),
        (3, 3),
        (4, 3, "a"),
        (5, 1, "a"),
        (6, 20),
    ]
    lengths_df = made_up.table(spark, LENGTHS_SCHEMA, rows).selectExpr(
        "*", "1 piece", "2 shard", "3 total"
    )
    packed = pack_documents(lengths_df, capacity=10)
    assert to_sorted_tuples(
        packed, "doc_id", "piece", "n_tokens", "bin_id", "bin_offset"
    ) == [
        (None, 0, 3, 0, 6),
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
        (3, 0, 3, 0, 3),
        (4, 0, 3, 0, 0),
        (5, 0, 1, 1, 0),
        (6, 0, 10, 2, 0),
        (6, 1, 10, 3, 0),
    ]
