"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import staged


def _settled(edges: DataFrame) -> bool:
    """Whether the links (a, b) are stars: no ``a`` has two links, none is another's ``b``."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.agg(F.count_if((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0] == 0


def _hooked(rows: DataFrame, least: DataFrame) -> DataFrame:
    """Rows (node, other) with the least neighbour of ``node``.

    Both sides are read from storage, so adaptive execution may split a node with
    very many neighbours over several tasks.
    """
    return rows.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (columns a, b) its component's smallest node: (node, root).

    Alternates two steps until only stars are left: each node hands its larger
    neighbours to its least neighbour, then its smaller ones. The links shrink to
    stars around the roots in a number of passes that grows with the logarithm of
    the graph. Repeated links and self-links are allowed; no links give no rows.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _settled(edges):
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = staged(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least")
        large = staged(_hooked(both.where("other > node"), least).where("other <> least")
                       .select(F.col("other").alias("a"), F.col("least").alias("b")), "links")
        least = staged(large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")), "least")
        smaller = _hooked(large.select(F.col("a").alias("node"), F.col("b").alias("other")), least)
        edges = staged(smaller.where("other <> least").select(F.col("other").alias("a"), F.col("least").alias("b"))
                       .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
