"""Build a prefix trie over conversations to find shared prefixes and the tokens they save.

A trainer or serving cache that processes each shared prefix once needs the prefixes, their
conversations, and the tokens saved in each subtree. Texts are read once and hashed to 128-bit
digests, so they are never shuffled. A node id is the XOR of the hashes of its (depth, turn) pairs,
which allows even a single very long conversation to be scanned in parallel slices.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    isnotnull,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from strikelens.llm.centroid_rollup import compute_subtree_totals
from strikelens.llm.columns import text_digest, text_or_empty
from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import with_row_numbers, top_n_per_group
from strikelens.workspace import materialize_parquet

_ROOT_ID = bytes(16)
_HASH_HALVES = ("high", "low")
_TURN_ORDER = ("turn", "content", "serial")
_ROLLUP_COLUMNS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix; its members are the conversations sharing it.

    ``nodes`` has ``node``, ``parent``, ``depth``, the digest ``content`` of the last turn, and:

    * ``conv_id`` and ``parent_conv_id``: the minimum member id of the node and of its parent;
    * ``n_convs``, ``n_ends`` and ``n_children``: counts of members, members ending here, children;
    * ``n_leaves``: the number of leaves in its subtree, which includes the node itself;
    * ``saved_tokens``: the subtree sum of each last turn's word count times ``n_convs - 1``.

    ``ends`` maps each ``conv_id`` to its terminal ``node``, and ``turns`` maps each ``content``
    digest to its ``role`` and ``text``.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Join each node to its last turn. With ``ends``, this reconstructs every conversation."""
        return lookup_join(self.nodes, self.turns, ["content"])


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    *,
    slice_turns: int = 1024,
    task_nodes: int = 1024,
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows. The root has no text.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as
    separate turns. A null role or text is treated as empty, texts are compared in full regardless
    of length, and words are split on ASCII whitespace. Rows with a null id form one conversation; a
    node's ``conv_id`` is null only if that is its sole member. ``conv_ids`` may list conversations
    with no turns, which end at the root. Other columns are ignored. With no conversations, the trie
    is empty and has no root.

    No task holds more than ``slice_turns`` turns of a conversation or ``task_nodes`` nodes of a
    subtree. Neither setting affects the result.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    text = text_or_empty()
    content_digest = text_digest(concat_ws(":", length(role), role, text)).alias(
        "content"
    )
    word_count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).alias("words")
    row_id = monotonically_increasing_id().alias("serial")
    hashed_turns = materialize_parquet(
        conversations.select("conv_id", "turn", content_digest, word_count, row_id)
    )
    paths = _build_paths(hashed_turns, conv_ids, slice_turns)
    turns = conversations.select(content_digest, role.alias("role"), text.alias("text"))
    return PrefixTrie(
        _aggregate_nodes(paths, task_nodes),
        paths.filter("turns_left = 0").select("conv_id", "node"),
        top_n_per_group(turns, ["content"], ["role"], 1).drop("pos"),
    )


def _build_paths(
    turns: DataFrame, conv_ids: DataFrame | None, slice_turns: int
) -> DataFrame:
    """Return one row per conversation and ``node``, including the root, with ``turns_left``."""
    turn_counts = turns.select("conv_id", lit(1).alias("length"))
    if conv_ids is not None:
        turn_counts = turn_counts.union(conv_ids.select("conv_id", lit(0)))
    lengths = turn_counts.groupBy("conv_id").agg(F.sum("length").alias("length"))
    empty_or_long = materialize_parquet(
        lengths.filter(~col("length").between(1, slice_turns))
    )
    if empty_or_long.filter("length > 0").isEmpty():
        path_nodes = materialize_parquet(
            _assign_node_ids(_number_turns_single_slice(turns))
        )
    else:
        flagged_turns = lookup_join(turns, empty_or_long, ["conv_id"])
        is_long = isnotnull("length")
        long_path_nodes = _assign_node_ids(
            _number_turns_sliced(flagged_turns.filter(is_long), slice_turns)
        )
        path_nodes = materialize_parquet(
            long_path_nodes.union(
                _assign_node_ids(
                    _number_turns_single_slice(flagged_turns.filter(~is_long))
                )
            )
        )

    path_starts = path_nodes.filter("depth = 1").selectExpr(
        "conv_id", "turns_left + 1 AS turns_left"
    )
    root_columns = {
        "node": lit(_ROOT_ID),
        "top": lit(_ROOT_ID),
        "depth": lit(0),
        "words": lit(0),
    }
    root_rows = path_starts.union(empty_or_long.filter("length = 0")).withColumns(
        root_columns
    )
    return path_nodes.unionByName(root_rows, allowMissingColumns=True)


def _turn_hashes() -> dict[str, Column]:
    """Return each turn's XOR terms for the ``node`` id and its depth-1 ancestor id, ``top``."""
    hashes = {
        f"node_{half}": xxhash64(lit(half), "pos", "content") for half in _HASH_HALVES
    }
    is_first = (col("pos") == 1).cast("int")
    return hashes | {
        f"top_{half}": hashes[f"node_{half}"] * is_first for half in _HASH_HALVES
    }


def _number_turns_single_slice(turns: DataFrame) -> DataFrame:
    """Single-shuffle variant of ``_number_turns_sliced`` for conversations that fit one slice."""
    conv_window = Window.partitionBy("conv_id")
    return turns.select(
        "*",
        row_number().over(conv_window.orderBy(*_TURN_ORDER)).cast("long").alias("pos"),
        count("*").over(conv_window).alias("group_n"),
        lit(0).alias("slice"),
        *(lit(0).alias(f"carry_{name}") for name in _turn_hashes()),
    )


def _number_turns_sliced(turns: DataFrame, slice_turns: int) -> DataFrame:
    """Number the turns, and add their ``slice`` and the XOR of the hashes of all earlier slices."""
    numbered = with_row_numbers(turns, ["conv_id"], _TURN_ORDER)
    sliced = numbered.withColumn("slice", floor((col("pos") - 1) / slice_turns))
    hashes = {f"carry_{name}": turn_hash for name, turn_hash in _turn_hashes().items()}
    carry_window = Window.partitionBy("conv_id").orderBy("slice")
    carries = (
        sliced.groupBy("conv_id", (col("slice") + 1).alias("slice"))
        .agg(*(bit_xor(turn_hash).alias(name) for name, turn_hash in hashes.items()))
        .withColumns({name: bit_xor(name).over(carry_window) for name in hashes})
    )
    return lookup_join(sliced, carries, ["conv_id", "slice"])


def _assign_node_ids(numbered_turns: DataFrame) -> DataFrame:
    """Compute the ``node``, ``parent`` and ``top`` ids of each turn with a running XOR."""
    running_window = Window.partitionBy("conv_id", "slice").orderBy("pos")
    hashes = _turn_hashes()
    id_columns = {
        name: bit_xor(turn_hash)
        .over(running_window)
        .bitwiseXOR(zeroifnull(f"carry_{name}"))
        for name, turn_hash in hashes.items()
    }
    for half in _HASH_HALVES:
        id_columns[f"parent_{half}"] = id_columns[f"node_{half}"].bitwiseXOR(
            hashes[f"node_{half}"]
        )

    def to_binary_id(name: str) -> Column:
        halves = (lpad(F.hex(f"{name}_{half}"), 16, "0") for half in _HASH_HALVES)
        return unhex(concat(*halves)).alias(name)

    return numbered_turns.withColumns(id_columns).select(
        *"conv_id content words".split(),
        *map(to_binary_id, ("node", "parent", "top")),
        col("pos").alias("depth"),
        (col("group_n") - col("pos")).alias("turns_left"),
    )


def _aggregate_nodes(paths: DataFrame, task_nodes: int) -> DataFrame:
    """Aggregate paths into nodes. A node's weight is the number of path rows in its subtree."""
    nodes = materialize_parquet(
        paths.groupBy("node", "parent", "top", "depth", "content", "words").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            count_if(col("turns_left") == 0).alias("n_ends"),
            F.sum(col("turns_left") + 1).alias("weight"),
        )
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    # A parent with one member has the same minimum conv_id as its child, so it needs no lookup.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    parent_conv_id = when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    return (
        lookup_join(nodes, shared_parents, ["parent"])
        .join(_rollup_subtree_totals(nodes, paths, task_nodes), "node")
        .join(child_counts, "node", "left")
        .select(
            *"node parent depth content conv_id".split(),
            parent_conv_id.alias("parent_conv_id"),
            "n_convs",
            "n_ends",
            zeroifnull("n_children").alias("n_children"),
            *_ROLLUP_COLUMNS,
        )
    )


def _rollup_subtree_totals(
    nodes: DataFrame, paths: DataFrame, task_nodes: int
) -> DataFrame:
    """Compute subtree totals. The root gets the grand totals; the rest is rolled up as a forest."""
    node_metrics = {
        "n_leaves": (col("n_ends") == col("n_convs")).cast("long"),
        "saved_tokens": (col("n_convs") - 1) * col("words"),
    }
    grand_totals = nodes.agg(
        *(F.sum(value).alias(name) for name, value in node_metrics.items())
    ).first()
    is_root = col("depth") == 0
    forest = nodes.withColumns(
        {
            name: when(is_root, grand_totals[name]).otherwise(value)
            for name, value in node_metrics.items()
        }
    )
    return compute_subtree_totals(
        forest.withColumnRenamed("conv_id", "path"),
        paths.select(col("conv_id").alias("path"), "node"),
        _ROLLUP_COLUMNS,
        task_nodes,
    )
