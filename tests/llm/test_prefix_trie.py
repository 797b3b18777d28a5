"""Test the conversation prefix trie against a reference built turn by turn.

All chat turns are synthetic.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from strikelens.llm import centroid_rollup, queries, queries_sql
from strikelens.llm.prefix_trie import build_prefix_trie
from strikelens.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm import made_up


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_prefix_rows(
    conversations: dict[int | None, list[tuple[str, str]]],
) -> Counter:
    conv_ids_by_node = defaultdict(list)
    for conv_id in sorted(conversations, key=lambda key: (key is not None, key)):
        for depth in range(len(conversations[conv_id]) + 1):
            conv_ids_by_node[tuple(conversations[conv_id][:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    min_conv_ids = {
        node: next((i for i in ids if i is not None), None)
        for node, ids in conv_ids_by_node.items()
    }
    leaf_counts, saved_tokens = Counter(), Counter()
    for node, ids in conv_ids_by_node.items():
        n_words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (len(ids) - 1) * n_words

    def build_row(node: tuple) -> tuple:
        terminal_ids = (
            i for i in conv_ids_by_node[node] if len(conversations[i]) == len(node)
        )
        serialized_ids = ",".join(
            "" if conv_id is None else str(conv_id) for conv_id in terminal_ids
        )
        counts = (
            len(conv_ids_by_node[node]),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
        )
        return (
            min_conv_ids[node],
            len(node),
            min_conv_ids[node[:-1]] if node else None,
            *counts,
            sha256(serialized_ids),
        )

    return Counter(map(build_row, conv_ids_by_node))


def make_conversations_df(
    spark, conversations: dict[int | None, list[tuple[str, str]]]
):
    rows = [
        (i, 9 * n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return made_up.table(spark, SCHEMAS["conversations"], rows)


def test_sample_data_matches_reference_sql(spark, medium_dir):
    expected = made_up.run_sql(queries_sql.CONVERSATION_TRIE_SQL, medium_dir)
    assert_same_rows(queries.conversation_trie(spark, medium_dir), expected)


@pytest.mark.parametrize("reach", [1, 3, 5000])
def test_subtree_totals_take_logarithmic_rounds_for_deep_and_wide_trees(reach):
    rng, size = np.random.default_rng(reach), 5000
    parents = np.maximum(np.arange(size) - rng.integers(1, reach + 1, size), 0)
    parents[::2000] = np.arange(size)[::2000]
    node_values = np.column_stack(
        [rng.integers(1, 4, size), rng.integers(-9, 10**12, size)]
    )
    expected = node_values.copy()
    for node in np.flatnonzero(parents < np.arange(size))[::-1]:
        expected[parents[node]] += expected[node]
    with patch.object(
        centroid_rollup, "_tops", wraps=centroid_rollup._tops
    ) as tops_spy:
        assert (
            centroid_rollup.compute_subtree_totals_local(
                parents, expected[:, 0], node_values
            )
            == expected
        ).all()
    assert tops_spy.call_count / 2 <= 1 + np.log2(
        expected[:, 0].max()
    )  # Two calls per round.


def test_splits_hot_prefixes_duplicates_and_long_conversations_with_joins(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    system_prompt = ("system", "be brief and kind")

    def generate_turns(length: int) -> list[tuple[str, str]]:
        return [
            (rng.choice("ua"), rng.choice(["yes", "no thanks"])) for _ in range(length)
        ]

    long_conversation = generate_turns(300)
    conversations = {
        n: [system_prompt] * (n % 2) + generate_turns(1 + n % 7)
        for n in range(-50, 150)
    }
    conversations |= {n: [system_prompt, ("u", "hello")] for n in range(950, 1050)}
    conversations |= {
        2000: long_conversation,
        2001: long_conversation[:170] + generate_turns(40),
        2002: long_conversation[:64],
    }
    with patch.object(
        centroid_rollup, "_split", wraps=centroid_rollup._split
    ) as split_spy:
        trie = build_prefix_trie(
            make_conversations_df(spark, conversations), slice_turns=16, task_nodes=60
        )
    assert 2 <= split_spy.call_count <= 5
    assert Counter(
        to_sorted_tuples(queries.build_trie_report(trie))
    ) == reference_prefix_rows(conversations)


def test_edge_case_rows_without_broadcast_joins(spark, as_if_large):
    long_text = made_up.random_text(0, 50_000)
    two_words = "a\xa0b c"
    rows = [
        (1, None, None, None),
        (1, -5, "u", long_text),
        (2, 0, "", ""),
        (2, 1, "u", long_text),
    ]
    rows += [
        (3, 0, "", ""),
        (3, 1, "u", f"{long_text}."),
        *[(4, 0, "u", two_words)] * 2,
    ]
    rows += [
        (None, 3, "u", two_words),
        (None, 4, "a", "me"),
        (5, 0, "u:", "x"),
        (6, 0, "u", ":x"),
    ]
    conversations = defaultdict(list, {7: []})
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    conflicting_columns = (
        f"1 AS {name}"
        for name in "node top depth pos words content slice weight".split()
    )
    turns_df = made_up.table(spark, SCHEMAS["conversations"], rows[::-1]).selectExpr(
        "*", *conflicting_columns
    )
    conv_ids_df = made_up.table(spark, "conv_id bigint", [(7,), (7,), (1,)])
    trie = build_prefix_trie(turns_df, conv_ids_df, task_nodes=2)
    assert Counter(
        to_sorted_tuples(queries.build_trie_report(trie))
    ) == reference_prefix_rows(conversations)

    nodes = {bytes(row.node): row for row in trie.with_turns().collect()}
    for conv_id, node in trie.ends.collect():
        reconstructed = []
        while (row := nodes[bytes(node)]).depth:
            reconstructed.insert(0, (row.role, row.text))
            node = row.parent
        assert reconstructed == conversations[conv_id]


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "u", "a"),
        (1, 0, "u", "b"),
        (2, None, "u", "b"),
        (2, None, "u", "a"),
    ]
    nodes = build_prefix_trie(
        made_up.table(spark, SCHEMAS["conversations"], rows)
    ).nodes
    assert to_sorted_tuples(nodes, "depth", "n_convs", "saved_tokens") == [
        (0, 2, 2),
        (1, 2, 2),
        (2, 2, 1),
    ]
