"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (a, b); ``root`` is the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest node it
    knows, then every node links its smaller neighbours and itself to the smallest of them. Both keep the
    components whole and never hold more edges than before, and the number of rounds grows with the logarithm of
    the graph. Minima are pre-aggregated before each shuffle, so a node with very many neighbours is no hot spot.
    An empty edge table gives an empty result; self-loops and repeated edges have no effect.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = _stored(edges)
    while True:
        edges, after = _stored(_link_smaller(_link_larger(edges)))
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = after


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges, stored, and figures that tell whether the edge set changed."""
    edges = stored(edges)
    return edges, tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("low"))
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = edges.join(least, F.col("a") == F.col("node")).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).distinct()
