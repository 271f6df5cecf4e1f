"""Mixing sources to target weights.

Sources get shares of the corpus by weight, no more than a given number of passes over
their own text. Documents are dealt over shards; in each shard the sources get whole
blocks of equally many words by Sainte-Lague apportionment: block after block goes to the
source with the highest quotient ``target / (2 * blocks so far + 1)``. A source's blocks
follow one another through its documents in a seeded order, so a quota cuts one document
at most, and a quota beyond the source's text starts again from the front.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.llm.common import documents, put_back, set_aside, staged, word_count
from quarry.operators.ids import assign_dense_ids


def source_targets(sizes: DataFrame, weights: tuple[float, ...], passes: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share the total
    size by them. No target exceeds ``passes`` times its source's size: the excess goes to
    the other sources by weight until none is above. Each round gathers two sums only.
    """
    ordered = assign_dense_ids(sizes, [F.col("source").isNull(), F.col("source")], id_col="place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(passes))
    weighed = staged(ordered.select("source", "source_size", weight.cast("double").alias("weight"), cap.alias("cap")), "weights")
    total = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    share, full_before = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(share)
        n, capped, open_weight = weighed.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full_before or not open_weight:
            break
        share, full_before = (total - capped) / open_weight, n
    return weighed.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(share)).alias("target"))


def apportion(targets: list[float], limits: list[int], seats: int) -> list[int]:
    """Sainte-Lague: ``seats`` by highest quotient, none beyond its limit, ties to the first.

    Rounding every target by one common divisor gives the same seats as that many rounds
    of quotients, so only the last few seats are dealt one by one.
    """
    total, n = sum(targets), len(targets)
    got = [0] * n
    if seats > n and total > 0:
        got = [min(limit, int(t * (seats - n / 2 - 1) / total + 0.5)) for t, limit in zip(targets, limits)]
    heap = [(-t / (2 * g + 1), i) for i, (t, g, limit) in enumerate(zip(targets, got, limits)) if t > 0 and g < limit]
    heapq.heapify(heap)
    for _ in range(seats - sum(got)):
        if not heap:
            break
        _, i = heapq.heappop(heap)
        got[i] += 1
        if got[i] < limits[i]:
            heapq.heappush(heap, (-targets[i] / (2 * got[i] + 1), i))
    return got


def mixing_plan(
    sized: DataFrame, weights: tuple[float, ...], passes: int, block_words: int, shard_documents: int
) -> tuple[DataFrame, int]:
    """How much each source gives in each shard, and the number of shards.

    ``sized`` has ``source``, ``size`` and the seeded ``place`` of each document. A row of
    the plan says: take every document ``times`` times, those before ``cut_place`` once
    more, and ``cut_words`` words more of the one there.
    """
    shards = max(1, -(-sized.count() // shard_documents))
    sized = sized.withColumn("shard", shard_of(shards))
    cells = sized.groupBy("shard", "source").agg(F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, passes)
    cells = cells.join(targets, cells["source"].eqNullSafe(targets["source"])).select(
        "shard", cells["source"], "words", "source_size", "target",
        F.coalesce(F.try_divide(F.col("target") * F.col("words"), "source_size"), F.lit(0.0)).alias("cell_target"),
    )

    def quotas(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("source", na_position="last")
        most = shard["words"] * passes
        seats = apportion(
            shard["cell_target"].tolist(), (-(-most // block_words)).tolist(), round(shard["cell_target"].sum() / block_words)
        )
        return shard.assign(quota=[min(s * block_words, m) for s, m in zip(seats, most)])

    schema = "shard bigint, source string, words bigint, source_size bigint, target double, cell_target double, quota bigint"
    quota = staged(cells.groupBy("shard").applyInPandas(quotas, schema), "quotas")
    extra = F.when(F.col("words") > 0, F.col("quota") % F.col("words")).otherwise(0)
    quota = quota.withColumn("times", F.coalesce(F.try_divide(F.col("quota") - extra, "words"), F.lit(0)).cast("bigint"))
    # The document in which the last block ends. Equal places, as of repeated rows, count as one.
    places = sized.groupBy("shard", "source", "place").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    running = Window.partitionBy("shard", "source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    same = (places["shard"] == quota["shard"]) & places["source"].eqNullSafe(quota["source"])
    inside = (F.col("before") <= extra) & (extra < F.col("before") + F.col("size"))
    cuts = places.join(quota, same).where(inside).select(
        places["shard"], places["source"], F.col("place").alias("cut_place"),
        F.floor((extra - F.col("before")) / F.col("rows")).cast("bigint").alias("cut_words"),
    )
    same = (cuts["shard"] == quota["shard"]) & cuts["source"].eqNullSafe(quota["source"])
    plan = quota.join(cuts, same, "left").select(
        quota["shard"].alias("plan_shard"), quota["source"].alias("plan_source"), "source_size", "target", "times", "cut_place", "cut_words"
    )
    return staged(plan, "mixing-plan"), shards


def shard_of(shards: int) -> Column:
    return F.pmod(F.col("place"), F.lit(shards)).cast("bigint")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    passes: int = 3,
    seed: int = 7,
    block_words: int = 16,
    shard_documents: int = 1_000_000,
) -> DataFrame:
    """Add to every document what the mix takes of it.

    New columns, replacing any of the same name (``place`` too): ``size`` (words), ``source_size`` and
    ``target`` of its source, ``times`` (whole copies), ``part`` (words more, from the
    front) and ``taken`` (words in all). Null texts have no words. An empty table gives an
    empty result. The same rows give the same mix in every run.
    """
    own = ["size", "source_size", "target", "times", "part", "taken"]
    keyed = docs.drop(*own).withColumn("size", word_count(F.col("text"))).withColumn(
        "place", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    sized = staged(keyed.select("source", "size", "place"), "sizes")
    plan, shards = mixing_plan(sized, weights, passes, block_words, shard_documents)
    same = (shard_of(shards) == F.col("plan_shard")) & F.col("source").eqNullSafe(F.col("plan_source"))
    part = F.when(F.col("place") < F.col("cut_place"), F.col("size")).when(
        F.col("place") == F.col("cut_place"), F.col("cut_words")
    ).otherwise(0)
    mixed = keyed.join(plan, same, "left").withColumn("part", part)
    mixed = mixed.withColumn("taken", F.col("times") * F.col("size") + F.col("part"))
    return mixed.select(*[c for c in docs.columns if c not in own], *own)


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them; a partly taken one ends at a word's end."""
    mixed = mix(set_aside(docs))
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each with the space before it
    cut = F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")
    copies = F.concat(
        F.array_repeat(F.col("text"), F.col("times").cast("int") + F.when(F.col("part") == F.col("size"), 1).otherwise(0)),
        F.when((F.col("part") > 0) & (F.col("part") < F.col("size")), F.array(cut)).otherwise(F.array()),
    )
    copied = mixed.withColumn("copy", F.explode(copies))
    return put_back(copied, docs, F.col("copy"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all stored documents takes of each."""
    return mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")
