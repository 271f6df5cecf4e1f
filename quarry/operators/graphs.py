"""Computations that follow the links of a graph until they settle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import checkpoint_dir


def link_ranks(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, steps: int = 5, most: int = 1000
) -> DataFrame:
    """Share of a random walk's time at every node: ``id`` and ``rank``, all positive, adding up to 1.

    ``nodes`` has each ``id`` once; ``links`` has ``source``, ``target`` and a positive ``weight``, repeated
    links adding up. From a node the walk follows a link by its weight with probability
    ``damping``, else it jumps to any node; from a node without links it always jumps.

    Jumps lead to all nodes alike, so they only scale the result. Each step is therefore ``1 +
    damping * what the links bring``, and one sum at the end scales it. A step shuffles the ranks
    sent, added up per task. Every ``steps`` steps the ranks are checkpointed, so neither plan
    nor recomputation grows, and scaled to what all nodes together must have, which leaves only
    their differences to settle. It ends once what can still change, falling by ``damping`` a
    step, is below ``tolerance`` of every rank.
    """
    checkpoint_dir(nodes.sparkSession)
    weights = links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    totals = weights.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = (
        weights.join(totals, "source")
        .select("source", "target", (F.col("weight") / F.col("total") * damping).alias("share"))
        .repartition("source")
        .checkpoint()
    )
    linked = shares.select(F.col("source").alias("id"), F.lit(True).alias("linked")).distinct()
    ids = nodes.select("id").join(linked, "id", "left").repartition("id").checkpoint()
    start = ids.select("id", F.lit(1.0).alias("rank"))
    sums = (F.count("*"), F.sum("rank"), F.coalesce(F.sum(F.when(F.col("linked"), F.col("rank"))), F.lit(0.0)))
    ahead = damping**steps / (1 - damping**steps)
    for _ in range(0, most, steps):
        n, total, sent = start.join(ids, "id").agg(*sums).first()
        if not n:
            return start
        scale = n / (total - damping * sent)
        start = ranks = start.withColumn("rank", F.col("rank") * scale)
        for _ in range(steps):
            brought = ranks.join(shares, F.col("id") == F.col("source")).groupBy("target").agg(
                F.sum(F.col("rank") * F.col("share")).alias("brought")
            )
            ranks = ids.join(brought, F.col("id") == F.col("target"), "left").select(
                "id", (1 + F.coalesce("brought", F.lit(0.0))).alias("rank")
            )
        ranks = ranks.checkpoint()
        before = start.withColumnRenamed("rank", "before")
        change, total = ranks.join(before, "id").agg(F.max(F.abs(1 - F.col("before") / F.col("rank"))), F.sum("rank")).first()
        if change * ahead <= tolerance:
            return ranks.withColumn("rank", F.col("rank") / total)
        start = ranks
    raise RuntimeError(f"ranks did not settle within {most} steps")
