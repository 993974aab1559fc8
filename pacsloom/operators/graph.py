"""Connected components of large graphs with very uneven nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .skew import DEFAULT_HOT_ROWS, hot_keys, lookup_join


def connected_components(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(node, root)`` for every node of the undirected edges ``(a, b)``; the root is the least node.

    Two steps alternate until only stars are left: every node first hands its greater
    neighbours to the least one, then its lesser ones. That turns a component into a
    star in about log(length) rounds, also when it is one long chain. Links are
    checkpointed each round. A node with over ``hot_rows`` links is not looked up in one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = _to_lesser(edges).distinct().checkpoint()
    while True:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        open_nodes, most = _progress(around)
        if not open_nodes:
            break
        # The first step gives no node more lesser neighbours than it had, so one list serves both.
        hot = hot_keys(around, "a", hot_rows) if most >= hot_rows else []
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        greater = lookup_join(around.filter("b > a"), least, "a", "inner", hot=hot)
        links = _to_lesser(greater.select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        lesser = lookup_join(links, least, "a", "inner", hot=hot).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _to_lesser(lesser.union(least)).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _to_lesser(edges: DataFrame) -> DataFrame:
    """Every edge from its greater to its lesser end, without loops."""
    return edges.toDF("a", "b").filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _progress(around: DataFrame) -> tuple[int, int]:
    """How many nodes are no part of a star around its least node yet, and the most links of a node."""
    lesser = F.count_if(F.col("b") < F.col("a"))
    nodes = around.groupBy("a").agg(lesser.alias("lesser"), F.count(F.lit(1)).alias("links"))
    still_open = (F.col("lesser") > 0) & (F.col("links") > 1)
    return tuple(nodes.agg(F.count_if(still_open), F.coalesce(F.max("links"), F.lit(0))).first())
