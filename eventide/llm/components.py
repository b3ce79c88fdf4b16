"""Connected components of a link table, by alternating star contractions.

Links are re-hung on the smallest neighbour until every node points straight
at the smallest node of its component; the number of steps grows with the
logarithm of the longest chain. Each step is two joins-free aggregations and a
join that Spark can split on busy nodes, written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import materialize


def _star(directed: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours ``v`` of each ``u`` on the smallest of them all."""
    lowest = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    hung = directed.join(lowest, "u")
    if larger_only:
        return hung.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = lowest.select("u", F.col("m").alias("v"))
    return hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """From links (u, v) of longs to ``node, root``: every linked node and the smallest node it can reach."""
    clean = lambda df: df.where(F.col("u") != F.col("v")).distinct()
    sum_of = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())
    edges = materialize(clean(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))), "links")
    before = sum_of(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = materialize(clean(_star(both, larger_only=True)), "links")
        edges = materialize(clean(_star(large, larger_only=False)), "links")
        after = sum_of(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
