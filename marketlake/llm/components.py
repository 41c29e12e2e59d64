"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.ids import MAX_SENT_IDS
from marketlake.session import discard, stored


def components(edges: DataFrame) -> DataFrame:
    """Each vertex of ``edges`` (u, v) that is not the least of its component, with that least vertex: node, root.

    Alternates two steps until all components are stars: every vertex links its larger
    neighbours, and then its smaller ones, to the least vertex it sees. The number of steps
    grows with the logarithm of the longest path. Each step takes grouped minima, which are
    combined before the shuffle, and a join on the vertex, so that a vertex with very many
    edges is spread over tasks; the minima of a small graph are sent to all tasks, which
    saves the shuffles. The edges of each round are stored, which cuts the lineage; so is
    the result, which ``discard`` removes.
    """
    held = stored(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    while True:
        both = held.union(held.select("v", "u"))
        seen = stored(both.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")), "component_neighbours")
        if seen.filter("low < u AND low < high").isEmpty():  # who has a smaller neighbour has no other
            discard(seen)
            roots = held.toDF("node", "root")
            roots.stored_at = held.stored_at
            return roots
        few = seen.count() <= MAX_SENT_IDS
        least = seen.select(F.col("u").alias("v"), F.least("u", "low").alias("least"))
        larger = held.join(F.broadcast(least) if few else least, "v").select("u", F.col("least").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = (larger.join(F.broadcast(least) if few else least, "u")
                   .select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("edge")))
        last, held = held, stored(smaller.select("edge.*").filter("u != v").distinct(), "components")
        discard(last, seen)
