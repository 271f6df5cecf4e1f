"""Finding the closest names to mistyped ones without comparing everything with everything.

A name cut into one part more than the mistakes allowed has at least one part without a
mistake, which stands in the other name too, moved by as many characters as were inserted or
deleted before it. Names are therefore looked up by length, part and text of the part, and only
those found this way are compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _start(part: Column, length: Column, parts: int) -> Column:
    return F.floor(part * length / parts).cast("int")


def closest_names(terms: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """For each of ``terms`` (``term``) the closest of ``names`` (``player``), all that tie, with their ``distance``.

    The distance is the smallest number of characters to insert, delete or replace, in lower
    case. A term with no name within ``most`` has no row. Nulls are left out; repeated rows count once.
    """
    parts = most + 1
    spans = [(part, size, shift) for part in range(parts) for size in range(-most, most + 1) for shift in range(-most, most + 1)]
    tries = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(s, ("part", "size", "shift"))]) for s in spans]))
    part_key = lambda text, length, part, shift: F.struct(
        length.alias("length"), part.alias("part"),
        F.substring(text, _start(part, length, parts) + shift + 1, _start(part + 1, length, parts) - _start(part, length, parts)).alias("text"),
    )
    stored = names.select("player").dropna().distinct().select("player", F.lower("player").alias("_name"))
    stored = stored.withColumn("_part", F.explode(F.array(*[F.lit(i) for i in range(parts)]))).select(
        "player", "_name", part_key(F.col("_name"), F.length("_name"), F.col("_part"), F.lit(0)).alias("_key")
    )
    asked = terms.select("term").dropna().distinct().select("term", F.lower("term").alias("_term"))
    asked = asked.select("term", "_term", tries.alias("_try")).select("term", "_term", "_try.*").withColumn("_length", F.length("_term") + F.col("size"))
    start = _start(F.col("part"), F.col("_length"), parts) + F.col("shift")
    end = _start(F.col("part") + 1, F.col("_length"), parts) + F.col("shift")
    asked = asked.where((F.col("_length") >= 0) & (start >= 0) & (end <= F.length("_term"))).select(
        "term", "_term", part_key(F.col("_term"), F.col("_length"), F.col("part"), F.col("shift")).alias("_key")
    ).distinct()
    near = asked.join(stored, "_key").select("term", "player", F.levenshtein("_term", "_name", most).alias("distance"))
    near = near.where("distance >= 0").distinct()
    least = near.groupBy("term").agg(F.min("distance").alias("distance"))
    return near.join(least, ["term", "distance"]).select("term", "player", "distance")
