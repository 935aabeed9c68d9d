"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hearth.llm.joins import written

# Edges that one task writes in each round; few tasks keep the rounds of a small graph short.
EDGES_PER_TASK = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its least node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its least one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest path, no step gathers a
    component in one place, and every round is written to the checkpoint folder.
    ``edges`` is read twice, so it should come from a written table.
    Loops and repeated edges are harmless; an empty table gives an empty result.
    """
    tasks = 1 + edges.count() // EDGES_PER_TASK
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = written(links.distinct().coalesce(tasks))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = written(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct().coalesce(tasks))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
