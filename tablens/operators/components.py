"""Connected components of a graph given as a table of links, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablens.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (columns ``a``, ``b``).

    Alternating star contraction: each round hangs every node's larger neighbours on its smallest
    neighbour, then does the same among its smaller ones, until the graph is a set of stars.  Smallest neighbours are
    partial aggregates and are joined back, so a node with very many links isn't gathered in one place.  Loops
    and repeated links are harmless, links with a null end are ignored, and an empty table gives an empty one.
    """
    edges = materialize(_downward(links.select("a", "b")), "components")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        edges = _downward(large)
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(_downward(small), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.groupBy("a").agg(F.min("b").alias("root"))
    return roots.select(F.col("a").alias("node"), "root").union(roots.select("root", "root").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mark = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark.cast("decimal(38,0)")), F.bit_xor(mark)).first())
