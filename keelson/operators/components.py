"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per node of ``links``; component is its smallest reachable node.

    Alternates two steps until nothing changes.  The large-star step links each
    node's larger neighbours to its smallest one, the small-star step its
    smaller neighbours.  Chains halve with each pair of steps, so the number of
    rounds grows with the logarithm of the longest chain, and the number of
    links never grows.  Neighbourhoods are reduced to their minimum by
    aggregation, so a node with very many links needs no task of its own.
    """
    # Links point from the larger to the smaller node.
    edges = materialize(
        links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = _digest(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .distinct()
        )
        smallest = F.col("v") == F.col("m")
        edges = materialize(
            large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
            .select(F.when(smallest, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        after = _digest(edges)
        if after == before:  # each node points to the smallest of its component
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    """Count and hash of a set of links: equal when the sets are."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
