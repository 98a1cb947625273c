"""Connected components of a graph by alternating large-star and small-star steps.

Each step is an aggregation and a join over edges, so neither a component nor the set of
components is ever gathered in one place. The edges after each round are written to the
shared work folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge, ``component`` being the smallest
    node that can be reached. Loops and edges with a missing end are ignored, so a node
    with nothing else is absent."""
    u, v = F.col("u"), F.col("v")
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a) == F.col(b)).alias("loop"))
    links = materialize(pairs.filter("NOT loop").drop("loop").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter(v > u).join(least, "u").select(v.alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        inner = large.join(least, "u").filter(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
        links = materialize(inner.union(least).distinct(), "links")
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(v.alias("node"), v.alias("component")).distinct()
    return links.select(u.alias("node"), v.alias("component")).union(roots)
