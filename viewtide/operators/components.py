"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the node with the lowest hash within two hops. A star or
clique contracts in one iteration, and even a long chain needs only a logarithmic number.
Neighbors are reduced with aggregations, so those of a high-degree node are never collected in a
single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.joins import skew_aware_join
from viewtide.session import checkpoint, work_table


def with_connected_components(
    nodes_df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    component_col: str,
    size_col: str,
) -> DataFrame:
    """Add each node's component id (the component's minimum node id) and component size.

    ``edges_df`` has two node id columns. Direction, duplicate edges and self-loops are ignored.
    """
    merge_dfs = _contract_graph(edges_df.toDF("a", "b"))
    if not merge_dfs:
        return nodes_df.withColumns(
            {component_col: F.col(node_col), size_col: F.lit(1).cast("long")}
        )
    roots_df = checkpoint(_resolve_merges(merge_dfs))
    components_df = roots_df.groupBy("into").agg(
        F.min("node").alias(component_col), F.count("*").alias(size_col)
    )
    labels_df = skew_aware_join(roots_df, components_df, ["into"]).select(
        F.col("node").alias(node_col), component_col, size_col
    )
    return nodes_df.join(labels_df, node_col, "left").withColumns(
        {
            component_col: F.coalesce(component_col, node_col),
            size_col: F.coalesce(size_col, F.lit(1)),
        }
    )


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return work_table(
        edges_df.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _contract_graph(edges_df: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain; return each iteration's (``node``, ``into``) mapping."""
    merge_dfs = []
    for iteration in count():
        edges_df = _simplify_edges(edges_df)
        if edges_df.isEmpty():
            return merge_dfs
        merge_df = checkpoint(_find_two_hop_minimum(edges_df, seed=iteration))
        merge_dfs.append(merge_df)
        for endpoint in "ab":
            joined_df = edges_df.join(
                merge_df.withColumnRenamed("node", endpoint), endpoint
            )
            edges_df = joined_df.drop(endpoint).withColumnRenamed("into", endpoint)


def _find_two_hop_minimum(edges_df: DataFrame, seed: int) -> DataFrame:
    key_a, key_b = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("into"))
        for endpoint in "ab"
    )
    min_key = F.min("first").alias("first")
    symmetric_edges_df = edges_df.union(edges_df.select("b", "a"))
    one_hop_min_df = (
        symmetric_edges_df.withColumn("first", F.least(key_a, key_b))
        .groupBy("b")
        .agg(min_key)
    )
    two_hop_min_df = (
        skew_aware_join(symmetric_edges_df, one_hop_min_df, ["b"])
        .groupBy("a")
        .agg(min_key)
    )
    return two_hop_min_df.select(F.col("a").alias("node"), "first.into")


def _resolve_merges(merge_dfs: list[DataFrame]) -> DataFrame:
    """Map each node to its final root. Iterating in reverse keeps all but the last join small."""
    roots_df = merge_dfs[-1]
    for merge_df in reversed(merge_dfs[:-1]):
        joined_df = merge_df.join(roots_df.toDF("into", "root"), "into", "left")
        roots_df = joined_df.select("node", F.coalesce("root", "into").alias("into"))
    return roots_df
