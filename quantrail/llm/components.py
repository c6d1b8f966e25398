"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quantrail.session import materialize


def summary(links: DataFrame) -> Row:
    """The number of links and the sum of their hashes; a pass that changes neither is the last."""
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node with an edge to another node.

    The component is its smallest node.  Edges with a null end are ignored and
    repeated ones count once.  Each pass first links the larger neighbours of a
    node to its smallest one, then its smaller neighbours; the passes needed
    grow with the logarithm of the graph's size.  A pass is written to the
    shared folder, so a lost executor costs one pass at most.  Nothing is
    gathered per node but a minimum.
    """
    ends = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    links = materialize(ends.where((F.col(left) != F.col(right))).distinct(), "links")
    state = summary(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(smaller.union(lowest).distinct(), "links")
        before, state = state, summary(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
