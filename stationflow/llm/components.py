"""Compute connected components at scale using iterative local contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.runtime import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each endpoint of the undirected edges ``(a, b)``.

    Each iteration assigns random priorities and merges every node into the minimum-priority node within two hops.
    The graph shrinks by a constant fraction per iteration, so even long chains converge quickly (Lacki, Mirrokni
    and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). High-degree nodes only pass
    through aggregations with map-side combine and joins whose skewed partitions adaptive execution can split.
    """
    mappings = []
    edges = store(edges.filter(F.col("a") != F.col("b")))
    while not edges.isEmpty():
        mappings.append(
            store(_min_priority_within_two_hops(edges, len(mappings), store))
        )
        contracted = relabel(
            relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter(F.col("a") != F.col("b"))
        edges = store(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    if not mappings:
        return edges.toDF("node", "component")
    return reduce(
        lambda acc, mapping: relabel(mapping, "component", acc), reversed(mappings)
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component ID; nodes missing from ``components`` are unchanged."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("_relabelled")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_relabelled", column))
        .select(*df.columns)
    )


def _min_priority_within_two_hops(
    edges: DataFrame, seed: int, store: Store
) -> DataFrame:
    def sort_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("priority"), F.col(node).alias("node")
        )

    def edge_struct(node: str, neighbour: str) -> Column:
        return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))

    adjacency = edges.select(
        F.inline(F.array(edge_struct("a", "b"), edge_struct("b", "a")))
    )
    one_hop = adjacency.groupBy("neighbour").agg(
        F.min(F.least(sort_key("node"), sort_key("neighbour"))).alias("best")
    )
    # Materialize first: skewed partitions cannot be split in a join that reuses an aggregate's partitioning.
    return (
        adjacency.join(store(one_hop), "neighbour")
        .groupBy("node")
        .agg(F.min("best")["node"].alias("component"))
    )
