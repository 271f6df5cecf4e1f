"""Packing documents into training sequences of fixed length with little padding.

Each document is cut into full windows and one remainder. Remainders are combined by
minimum bin slack: for every window, a subset-sum dynamic programme over a bit set finds
the multiset of remaining lengths that comes closest to the capacity. It works on counts
per length, so its cost does not follow the number of documents, and each input partition
packs its own remainders, so nothing is shuffled. What is left at the end of a partition
is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents
from quarry.llm.tokenizing import BYTE_PIECES, vocabulary, worker_encoder

END = (1).to_bytes(4, "little")
# The document id travels as text, so that a null never turns its neighbours into floats.
SCHEMA = (
    "doc_id string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)
COLUMNS = [field.split()[0] for field in SCHEMA.split(",")]


class Piece(NamedTuple):
    doc_id: str | None
    start: int
    doc_tokens: int
    ids: bytes


def closest_fill(counts: Counter, capacity: int) -> Counter:
    """The multiset of the counted lengths whose sum is the largest within ``capacity``.

    Bit ``s`` of a set says that sum ``s`` can be reached. Lengths are added from the
    longest down until the capacity itself is reached; the sets kept on the way lead back
    to the lengths that made the best sum.
    """
    reach, steps, full = 1, [], 1 << capacity
    within = (full << 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            grown = (reach | reach << length) & within
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
            if reach & full:
                break
        if reach & full:
            break
    best, used = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> best & 1:
            used[length] += 1
            best -= length
    return used


def fill_windows(lengths: Counter, capacity: int) -> Iterator[tuple[Counter, int]]:
    """Fillings as ``(lengths in one window, number of such windows)`` until none is left."""
    left = Counter(lengths)
    while left:
        used = closest_fill(left, capacity)
        times = min(left[n] // k for n, k in used.items())
        left -= Counter({n: k * times for n, k in used.items()})
        yield used, times


def pack_remainders(pieces: list[Piece], capacity: int, slack: int) -> Iterator[list[Piece]]:
    """Combine pieces shorter than a window into sequences, each a list of pieces."""
    by_length: dict[int, list[Piece]] = {}
    for piece in pieces:
        by_length.setdefault(len(piece.ids) // 4, []).append(piece)
    loose = []
    for used, times in fill_windows(Counter({n: len(x) for n, x in by_length.items()}), capacity):
        short = capacity - sum(n * k for n, k in used.items())
        for _ in range(times):
            window = [by_length[n].pop() for n, k in used.items() for _ in range(k)]
            if short > slack:
                loose += window
            else:
                yield window
    left, sequence = sum(len(p.ids) // 4 for p in loose), []
    room = power = min(capacity, 1 << left.bit_length() - 1) if left else 0
    for piece in loose:
        while piece.ids:
            head, tail = piece.ids[: 4 * room], piece.ids[4 * room :]
            sequence.append(piece._replace(ids=head))
            piece = piece._replace(ids=tail, start=piece.start + len(head) // 4)
            room -= len(head) // 4
            if not room:
                yield sequence
                left, sequence = left - power, []
                room = power = min(capacity, 1 << left.bit_length() - 1) if left else 0


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, slack: int = 2, held_tokens: int = 1 << 24
) -> DataFrame:
    """Cut and pack every document of ``docs`` (``doc_id``, ``text``); one row per piece.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers, the last
    one of a document being the end token. A window that would stay more than ``slack``
    tokens short is cut up instead. Remainders are packed whenever ``held_tokens`` of them
    have gathered, which bounds memory. A null or empty text is one end token; repeated
    rows are packed like any others; other columns are ignored. ``capacity`` must be a
    power of two. Sequence ids are unique, not dense.
    """
    if capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[list[Piece]]:
        encoder, held, waiting = worker_encoder(tokenizer, BYTE_PIECES), [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids += END
                n = len(ids) // 4
                whole = n - n % capacity
                for start in range(0, whole, capacity):
                    yield [Piece(doc_id, start, n, ids[4 * start : 4 * (start + capacity)])]
                if n > whole:
                    held.append(Piece(doc_id, whole, n, ids[4 * whole :]))
                    waiting += n - whole
                if waiting >= held_tokens:
                    yield from pack_remainders(held, capacity, slack)
                    held, waiting = [], 0
        yield from pack_remainders(held, capacity, slack)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, sequence_id = [], TaskContext.get().partitionId() << 40
        for sequence in sequences(batches):
            offset = 0
            for p in sequence:
                length = len(p.ids) // 4
                rows.append((p.doc_id, p.start, length, p.doc_tokens, sequence_id, offset, p.ids))
                offset += length
            sequence_id += 1
            if len(rows) >= 5000:
                yield pd.DataFrame(rows, columns=COLUMNS)
                rows = []
        yield pd.DataFrame(rows, columns=COLUMNS)

    keyed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return keyed.mapInPandas(pack, SCHEMA).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each stored document lies in the packed sequences, with a checksum of its ids."""
    return pack_table(documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_table(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the byte-level vocabulary."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))
