"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node reachable, for each node on an edge (``a``, ``b``).

    Each pass hangs neighbours on the smallest node nearby; the number of
    passes grows with the logarithm of the longest chain. Only the number of
    edges and one checksum come to the driver. Edges from a node to itself
    and repeated edges change nothing; nodes must not be null.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                     .filter("u != v").distinct(), "edges")
    before = None
    while True:
        # Large star: every node hangs its larger neighbours on the smallest node it knows.
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        current = _hang(both, both.filter("v > u"))
        # Small star: every node hangs its smaller neighbours, and itself, on the smallest of them.
        own = current.select("u", F.col("u").alias("v"))
        current = _hang(current, current.unionByName(own))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        before = state


def _hang(known: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``v`` of each moved edge to the smallest node known at its ``u``.

    The minima are stored first: the join then has plain shuffles on both
    sides, and Spark can split the rows of a node with very many neighbours.
    """
    least = stored(known.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least")), "least")
    linked = moved.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return stored(linked.filter("u != v").distinct(), "edges")
