"""A stored index that finds names by any part of them without reading all names.

Every name is stored under each run of up to three characters in it, and under the empty one.
A search looks up the rarest run of its term and compares only the names found there, so
a term costs what its rarest run costs, not a pass over all names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sinks.tables import append_rows, table_exists

LONGEST = 3  # characters in a run
ENTRIES_SCHEMA = "gram string, player string"
COUNTS_SCHEMA = "gram string, names bigint"


def grams_of(text: Column, sizes: range) -> Column:
    """Different runs of characters of the given sizes in ``text``, and the empty one."""

    def runs(size: int) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
        found = F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))
        return F.coalesce(found, F.array().cast("array<string>"))

    return F.array_distinct(F.concat(F.array(F.lit("")), *map(runs, sizes)))


def grams_to_ask(term: Column) -> Column:
    """Runs that every name matching ``term`` has: the longest ones between its wildcards."""
    parts = F.split(F.lower(term), "[%_]")
    long = lambda part: F.when(F.length(part) <= LONGEST, F.array(part)).otherwise(grams_of(part, range(LONGEST, LONGEST + 1)))
    return F.array_distinct(F.flatten(F.transform(parts, long)))


def matches(name: Column, term: Column) -> Column:
    """Whether ``name`` contains ``term`` in any case; ``%`` and ``_`` are wildcards, backslash is not special."""
    return F.like(F.lower(name), F.concat(F.lit("%"), F.replace(F.lower(term), F.lit("\\"), F.lit("\\\\")), F.lit("%")))


class NameIndex:
    """Names below ``folder``, each stored once. One load runs at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        return self.spark.read.schema(schema).parquet(path) if table_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def entries(self) -> DataFrame:
        return self._read("entries", ENTRIES_SCHEMA)

    def counts(self) -> DataFrame:
        """Names per run. A run missing here is only taken to be rare, never to have no names."""
        return self._read("counts", COUNTS_SCHEMA)

    def add(self, names: DataFrame) -> None:
        """Store those of ``names`` (``player``) that are new; nulls are left out."""
        stored = self.entries().where("gram = ''").select("player")
        new = names.select("player").dropna().distinct().join(stored, "player", "left_anti").checkpoint()
        entries = new.select(F.explode(grams_of(F.lower("player"), range(1, LONGEST + 1))).alias("gram"), "player")
        # In order of the runs, so that a search skips the files and row groups of others.
        append_rows(entries.repartitionByRange("gram", "player").sortWithinPartitions("gram", "player"), f"{self.folder}/entries")
        append_rows(entries.groupBy("gram").agg(F.count("*").alias("names")).coalesce(1), f"{self.folder}/counts")

    def _rarest(self, terms: DataFrame) -> DataFrame:
        """Each of ``terms`` (``term``) with the run to look it up by."""
        asked = terms.select("term").dropna().distinct().select("term", F.explode(grams_to_ask(F.col("term"))).alias("gram"))
        names = F.coalesce(F.sum("names"), F.lit(0))
        sizes = asked.join(self.counts(), "gram", "left").groupBy("term", "gram").agg(names.alias("names"))
        return sizes.groupBy("term").agg(F.min_by("gram", F.struct("names", "gram")).alias("gram"))

    def search(self, term: str) -> DataFrame:
        """``player``: the names that contain ``term``; reads the names of one run only."""
        (row,) = self._rarest(self.spark.createDataFrame([(term,)], "term string")).collect()
        return self.entries().where((F.col("gram") == row["gram"]) & matches(F.col("player"), F.lit(term))).select("player")

    def search_all(self, terms: DataFrame) -> DataFrame:
        """``(term, player)`` for every different one of ``terms`` (``term``) and each name that contains it."""
        return self._rarest(terms).join(self.entries(), "gram").where(matches(F.col("player"), F.col("term"))).select("term", "player")
