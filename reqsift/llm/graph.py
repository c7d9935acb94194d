"""Connected components of a graph that no machine holds as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.tables import written


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; the root is a component's smallest node.

    Each pass hangs every node's larger neighbours on its smallest one, then does
    the same downwards, until only stars are left. A node with very many
    neighbours costs no more than its edges, since minima are combined before
    the shuffle and its rows are never gathered.
    """
    a, b = F.col("a"), F.col("b")
    now = written(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), job)
    state = None
    while True:
        latest = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if latest == state:
            return now.select(a.alias("node"), b.alias("root"))
        state = latest
        both = now.union(now.select("b", "a"))
        # Read from a table, so that Spark may broadcast it or split the join at a node with very many neighbours.
        low = written(both.groupBy("a").agg(F.min("b").alias("m")), f"{job}-lowest")
        up = both.join(low, "a").where(b > a).select(b.alias("a"), F.least("a", "m").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(lowest, "a").where(b != F.col("m")).select("b", "m").union(lowest.select("a", "m"))
        now = written(down.toDF("a", "b").distinct(), job)
