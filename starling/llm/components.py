"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (src, dst); component is the smallest node reachable.

    Alternating large-star and small-star steps turn every component into a
    star around its smallest node in a logarithmic number of rounds.  Each
    round aggregates the smallest neighbour per node and joins it back, so a
    node with very many neighbours is pre-aggregated and its join partition
    can be split.  Rows with a null end and loops are ignored.
    """
    current = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = store(current.filter("src > dst").distinct(), "components")
    before = _state(current)
    while before[0]:
        current = store(_small_star(_large_star(current)), "components")
        after = _state(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return stars.unionByName(current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    linked = both.filter("dst > src").join(least, "src")
    return linked.select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").filter("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()
