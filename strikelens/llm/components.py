"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from strikelens.llm.staging import with_group_min
from strikelens.workspace import IterationCheckpointer, materialize_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component, given (``node``, ``other``) edges.

    Roots themselves are omitted. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
    never grows, and the number of iterations is logarithmic in the component size.
    """
    checkpointer = IterationCheckpointer(links)
    checkpointer.advance(_canonicalize_edges)
    while not _is_star_forest(checkpointer.rows):
        checkpointer.advance(
            lambda df: _small_star(materialize_parquet(_large_star(df)))
        )
    return checkpointer.rows.withColumnRenamed("other", "root")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``node`` > ``other``, and deduplicate them."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return links.filter(col("node") != col("other")).select(*endpoints).distinct()


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours_df = with_group_min(_symmetrize_edges(links), ["node"], "other", "least")
    return neighbours_df.filter(col("other") > col("node")).select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = with_group_min(links, ["node"], "other", "least")
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return _canonicalize_edges(
        neighbours_df.select(source_node.alias("node"), col("least").alias("other"))
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_smaller = bool_or(col("other") < col("node"))
    nodes_df = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg((has_smaller & (count("*") > 1)).alias("open"))
    )
    return nodes_df.filter("open").isEmpty()
