"""A stored table that takes every key once, however often and late it is delivered again.

Beside the rows, each load stores a Bloom filter of its keys: a table of 64-bit words, each for
about eight keys, of which every key sets four bits. A new delivery meets these words, two
bytes a key, by an ordinary join. Only keys that a filter knows, nearly all of them true
repetitions, are then looked up in the rows of that load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sinks.tables import append_rows, table_exists
from quarry.workspace import checkpoint_dir

STORED, REPEATED, INVALID = "stored", "repeated", "invalid"
FILTERS_SCHEMA = "load string, size int, word bigint, bits bigint"


def word_of(key: Column, size: Column) -> Column:
    """Number of a key's word among ``2 ** size``."""
    return F.pmod(F.xxhash64(key), F.call_function("shiftleft", F.lit(1).cast("bigint"), size))


def bits_of(key: Column) -> Column:
    """The four bits a key sets in its word, as one number."""
    other = F.xxhash64(key, F.lit(1))
    places = F.array(*[F.shiftright(other, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)])
    bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    return F.aggregate(places, F.lit(0).cast("bigint"), lambda done, place: done.bitwiseOR(bit(place)))


class OnceTable:
    """Rows below ``folder`` with different values of ``key``. One load runs at a time.

    A load counts once it is in the ledger, so one that failed is simply repeated.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key

    def loads(self) -> list[str]:
        """Loads that count."""
        if not table_exists(self.spark, f"{self.folder}/ledger"):
            return []
        return [r[0] for r in self.spark.read.parquet(f"{self.folder}/ledger").select("load").distinct().collect()]

    def ledger(self) -> DataFrame:
        """Per load and delivery the numbers of rows received, stored, repeated and invalid."""
        return self.spark.read.parquet(f"{self.folder}/ledger")

    def rows(self, status: str = STORED) -> DataFrame:
        """All stored rows, or those put aside as repeated or invalid."""
        return self._written(self.loads()).where(F.col("_status") == status).drop("_status")

    def _written(self, loads: list[str]) -> DataFrame:
        base = f"{self.folder}/rows"
        return self.spark.read.option("basePath", base).parquet(*[f"{base}/_load={load}" for load in loads]).drop("_load")

    def _known(self, keys: DataFrame) -> DataFrame:
        """Those of the different ``keys`` that earlier loads stored."""
        loads = self.loads()
        if not loads:
            return keys.limit(0)
        filters = self.spark.read.schema(FILTERS_SCHEMA).parquet(*[f"{self.folder}/filters/{load}" for load in loads])
        sizes = [r[0] for r in filters.select("size").distinct().collect()]
        asked = keys.withColumn("size", F.explode(F.array(*map(F.lit, sizes))) if sizes else F.lit(0))
        asked = asked.select(self.key, "size", word_of(F.col(self.key), F.col("size")).alias("word"), bits_of(F.col(self.key)).alias("own"))
        maybe = asked.join(filters, ["size", "word"]).where(F.col("bits").bitwiseAND(F.col("own")) == F.col("own")).select(self.key, "load").checkpoint()
        met = [r[0] for r in maybe.select("load").distinct().collect()]
        if not met:
            return keys.limit(0)
        stored = self._written(met).where(F.col("_status") == STORED)
        return maybe.select(self.key).distinct().join(stored.select(self.key), self.key, "left_semi")

    def add(self, rows: DataFrame, delivery: str) -> None:
        """Store the rows whose key is new; of several, one of the first ``delivery`` (a column).

        Rows without a key are invalid. They and the repetitions are kept apart with their status.
        """
        checkpoint_dir(self.spark)
        load, key = f"load-{uuid.uuid4().hex}", F.col(self.key)
        # Rows without a key need no order among them.
        spread = F.when(key.isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(10_000)))
        order = Window.partitionBy(self.key, "_spread").orderBy(delivery)
        known = self._known(rows.select(self.key).dropna().distinct()).withColumn("_known", F.lit(True))
        status = F.when(key.isNull(), INVALID).when((F.col("_place") > 1) | F.col("_known"), REPEATED).otherwise(STORED)
        placed = rows.withColumn("_spread", spread).withColumn("_place", F.row_number().over(order)).join(known, self.key, "left")
        placed.withColumn("_status", status).drop("_spread", "_place", "_known").write.partitionBy("_status").parquet(f"{self.folder}/rows/_load={load}")

        written = self._written([load])
        counts = written.groupBy(F.lit(load).alias("load"), F.col(delivery).alias("delivery")).agg(
            F.count("*").alias("received"), *[F.count_if(F.col("_status") == s).alias(s) for s in (STORED, REPEATED, INVALID)]
        ).checkpoint()
        stored = counts.agg(F.sum("stored")).first()[0] or 0
        size = F.lit(max(0, (stored // 8).bit_length()))
        new = written.where(F.col("_status") == STORED)
        words = new.groupBy(F.lit(load).alias("load"), size.alias("size"), word_of(key, size).alias("word")).agg(F.bit_or(bits_of(key)).alias("bits"))
        words.write.parquet(f"{self.folder}/filters/{load}")
        append_rows(counts.coalesce(1), f"{self.folder}/ledger")
