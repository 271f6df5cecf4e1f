"""Token ids of a corpus in compressed files that can be searched without unpacking.

Each shard is one file holding a wavelet matrix: one bit plane per bit of the ids, from
the highest down. A plane lists that bit of every token in the order the previous planes
left, and the next plane takes the tokens with a 0 first, then those with a 1, each in
order. With running counts of ones per block, a token is read, counted or located by
following one position through the planes.

A shard is a Parquet file with one row, written by Spark, so it can lie on any store that
Spark reaches, and a task that is run again leaves no second copy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import documents
from quarry.llm.tokenizing import WORD_PIECES, vocabulary, worker_encoder
from quarry.workspace import run_folder

END = (1).to_bytes(4, "little")
BLOCK = 512  # bits per running count
STRETCH = 1 << 14  # ids sorted by a bit at once, few enough for a processor's cache
SHARD_SCHEMA = (
    "part int, first bigint, n_tokens bigint, doc_ids array<string>, doc_tokens array<bigint>,"
    " zeros array<bigint>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """Ids as bit planes with rank and select."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.size, self.zeros, self.planes, self.ranks = int(size), [int(z) for z in zeros], planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        most = int(ids.max(initial=0))
        ids = ids.astype(np.min_scalar_type(most))
        for level in range(max(1, most.bit_length()) - 1, -1, -1):
            bits = ids & ids.dtype.type(1 << level) != 0
            packed = np.packbits(bits)
            ones = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
            ranks.append(np.concatenate([[0], ones.sum(axis=1).cumsum()]).astype("<u4").tobytes())
            planes.append(packed.tobytes())
            low, high = [ids[:0]], []
            for at in range(0, len(ids), STRETCH):
                some, bit = ids[at : at + STRETCH], bits[at : at + STRETCH]
                low.append(some[np.flatnonzero(~bit)])
                high.append(some[np.flatnonzero(bit)])
            zeros.append(sum(map(len, low)))
            ids = np.concatenate(low + high)
        return cls(len(ids), zeros, planes, ranks)

    def ids(self) -> np.ndarray:
        """All ids in their order: the planes undone from the last to the first."""
        out = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            out[zeros:] |= out.dtype.type(1 << level)
            bits = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size).view(bool)
            before, low, high = np.empty_like(out), 0, zeros
            for at in range(0, self.size, STRETCH):
                some, bit = before[at : at + STRETCH], bits[at : at + STRETCH]
                off, on = np.flatnonzero(~bit), np.flatnonzero(bit)
                some[off], some[on] = out[low : low + len(off)], out[high : high + len(on)]
                low, high = low + len(off), high + len(on)
            out = before
        return out

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK
        counted = int.from_bytes(self.ranks[level][4 * block : 4 * block + 4], "little")
        rest = self.planes[level][block * BLOCK // 8 : (end + 7) // 8]
        return counted + (int.from_bytes(rest, "big") >> -end % 8).bit_count()

    def _step(self, level: int, at: int, bit: int) -> int:
        ones = self._ones(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = plane[at // 8] >> 7 - at % 8 & 1
            value, at = value << 1 | bit, self._step(level, at, bit)
        return value

    def _bits(self, value: int) -> list[int]:
        return [value >> k & 1 for k in range(len(self.planes) - 1, -1, -1)]

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs among the first ``end`` ids."""
        if value >> len(self.planes):
            return 0
        start = 0
        for level, bit in enumerate(self._bits(value)):
            start, end = self._step(level, start, bit), self._step(level, end, bit)
        return end - start

    def select(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of ``value``, counted from 0; -1 if there are fewer."""
        if nth >= self.rank(value, self.size):
            return -1
        at = 0
        for level, bit in enumerate(self._bits(value)):
            at = self._step(level, at, bit)
        at += nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = self._bits(value)[level]
            nth, low, high = at - self.zeros[level] * bit, 0, self.size
            while low < high:  # the first end with more than nth such bits before it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > nth else (middle + 1, high)
            at = low
        return at


def write_token_files(docs: DataFrame, tokenizer: str, path: str, shard_tokens: int = 1 << 22) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) below ``path`` in ascending ``doc_id`` order.

    Each document ends with an end token, so a null or empty text is that token alone. A
    shard closes at the first document end after ``shard_tokens`` ids. Null ids come first;
    rows that repeat an id are ordered by text. Other columns are ignored.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, first = worker_encoder(tokenizer, WORD_PIECES), TaskContext.get().partitionId(), 0
        keys, lengths, held, size = [], [], [], 0

        def close() -> pd.DataFrame:
            w = WaveletMatrix.build(np.frombuffer(b"".join(held), "<u4").astype(np.uint32))
            row = (part, first, w.size, keys, lengths, w.zeros, w.planes, w.ranks)
            return pd.DataFrame([row], columns=[f.split()[0] for f in SHARD_SCHEMA.split(",")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_words(batch["text"].tolist())):
                held.append(ids + END)
                keys.append(doc_id)
                lengths.append(len(held[-1]) // 4)
                size += lengths[-1]
                if size >= shard_tokens:
                    yield close()
                    keys, lengths, held, size, first = [], [], [], 0, first + size
        if keys:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents as stored: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens``, ``ids``."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per task that wrote shards, so the running total and its broadcast stay small.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_first"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples(index=False):
                data = WaveletMatrix(s.n_tokens, s.zeros, s.planes, s.ranks).ids().astype("<u4").tobytes()
                ends = np.cumsum(s.doc_tokens)
                for at in range(0, len(ends), 2000):
                    n, end = s.doc_tokens[at : at + 2000], ends[at : at + 2000]
                    ids = [data[4 * (b - k) : 4 * b] for k, b in zip(n, end)]
                    start = s.part_first + s.first + end - n
                    yield pd.DataFrame({"doc_id": s.doc_ids[at : at + 2000], "start": start, "n_tokens": n, "ids": ids})

    located = shards.join(F.broadcast(offsets), "part")
    return located.mapInPandas(unpack, "doc_id string, start bigint, n_tokens bigint, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents' ids to files and describe each document as read back."""
    path = os.path.join(run_folder(spark, "tokens"), "shards")
    docs = documents(spark, data_dir)
    write_token_files(docs, vocabulary("word_bpe_49k.json"), path)
    return read_token_files(spark, path).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
