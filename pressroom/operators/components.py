"""Connected components of an edge table, by alternating stars.

Each round first links every node's larger neighbours to the smallest node next
to it, then every node and its smaller neighbours to the smallest of these.
Components shrink to stars around their smallest node in a number of rounds that
grows with the logarithm of their size, not with their longest chain.  A round
never makes more edges than it was given, and the driver sees two numbers of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.session import ensure_checkpoint_dir


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``u, v`` with ``m``, the smallest ``v`` of each ``u``; a node with very many edges is split by the join."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _with_smallest(edges)
    return linked.select("u", F.col("m").alias("v")).union(
        linked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of one orderable type).

    The component is its smallest node.  Loops and repeated edges are allowed;
    a node that only has loops, or an edge with a null end, has no row.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a != b).distinct().checkpoint()
    seen = None
    while True:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
