"""Connected components of a graph of any size, by alternating star contractions.

Each round reattaches every neighbour of a node to the smallest node it can see (first the larger
neighbours, then the smaller ones), so trees flatten quickly: even a chain of n nodes needs only
about log(n) rounds. The rounds go on until the edges stop changing. Edges stay distributed and
never grow in number; each round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import staged


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component), the component named by its smallest node.

    ``nodes`` has a column ``node`` of any orderable type, ``edges`` has ``src`` and ``dst`` in
    either direction. Nodes without an edge are their own component, edges with a null end are
    ignored, and repeated nodes or edges change nothing.
    """
    links = staged(_downward(edges), "links")
    seen = _fingerprint(links)
    while seen[0]:
        links = staged(_small_star(_large_star(links)), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("src").alias("node"), F.col("dst").alias("_root"))
    return nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("_root", "node").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest node around it."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("_low"))
    # A node is src of its edges downward; its larger neighbours are the edges that end in it.
    moved = links.withColumnRenamed("dst", "_at").join(lowest.withColumnRenamed("src", "_at"), "_at", "left")
    return _downward(moved.select("src", F.coalesce("_low", "_at").alias("dst")))


def _small_star(links: DataFrame) -> DataFrame:
    """Join the smaller neighbours of a node, and the node itself, to the smallest of them."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = links.join(lowest, "src").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    return _downward(moved.unionByName(lowest.withColumnRenamed("_low", "dst")))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("x")).first()
    return row["n"], row["x"]
