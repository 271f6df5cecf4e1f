"""Finding text that repeats across documents without comparing everything with everything.

Every window of a fixed length gets an anchor: of the short grams inside it, the one with
the smallest hash. Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so a text is described by a few anchors. Only anchors found in several documents
are followed up: the text around them is gathered by anchor, and an exact search in each
group tells which windows also start in a document with a smaller id.

Hot groups never travel whole. Within a batch, an anchor known from two documents needs no
further count, and of equal pieces of text only the one with the smallest id is sent on.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import staged

# Stands for a null id, which counts as larger than any other.
NO_ID = 2**63 - 1
CHUNK = 1 << 20  # bytes of text handled at a time
# Bits of an anchor's hash that name it. Two anchors with one name cost time, not exactness.
KEY_BITS = (1 << 48) - 1
# ``tag`` holds an anchor's name and, in its last 16 bits, ``lead``; ``run`` holds ``start`` and ``count``.
PIECES = "tag bigint, doc bigint, text_hash bigint, run bigint, piece binary"


class Symbols(NamedTuple):
    """A chunk of documents as one sequence: a hash per symbol, and where each document ends."""

    hashes: np.ndarray
    ends: np.ndarray
    starts_at: np.ndarray  # first byte of each symbol
    ends_at: np.ndarray  # byte behind it
    data: bytes


class Method(NamedTuple):
    """What is compared: how to read symbols, window and gram lengths, and the exact search.

    ``solve`` gets pieces sorted by key and returns ``(row, first, count)`` arrays: runs of
    windows of a piece that also start in a document with a smaller id.
    """

    read: Callable[[list[bytes]], Symbols]
    window: int
    gram: int
    solve: Callable[[pd.DataFrame, int, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def gram_hashes(hashes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every ``gram`` consecutive symbols, by doubling."""
    powers, length, out, at = hashes, 1, None, 0
    for bit in range(gram.bit_length()):
        if gram >> bit & 1:
            part = powers[at:] if at else powers
            size = len(hashes) - at - length + 1
            out = part[:size] if out is None else out[:size] * np.uint64(0x9E3779B97F4A7C15 + 2 * at) + part[:size]
            at += length
        if 2 * length <= gram:
            powers = powers[:-length] * np.uint64(0xD6E8FEB86659FD93 + 2 * length) + powers[length:]
            length *= 2
    out = (out ^ out >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29)


def anchor_runs(s: Symbols, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``key``, ``doc`` (index), ``start``, ``count``, ``lead``.

    ``lead`` is the distance from the first window's start to the anchor.
    """
    n, width = len(s.hashes), window - gram + 1
    if n < window:
        return (np.zeros(0, np.int64),) * 5
    least = gram_hashes(s.hashes, gram)
    at, length = np.arange(len(least), dtype=np.int32), 1
    while length < width:  # the leftmost smallest of ``length`` grams, by doubling
        step = min(length, width - length)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        length += step
    starts = np.arange(len(least))
    doc = np.searchsorted(s.ends, starts, side="right")
    inside = np.flatnonzero(starts + window <= s.ends[np.minimum(doc, len(s.ends) - 1)])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 5
    anchor, of = at[inside], doc[inside]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])])
    start = inside[first]
    count = np.diff(np.r_[first, len(inside)])
    return (least[start] & np.uint64(KEY_BITS)).view(np.int64), of[first], start, count, anchor[first] - start


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``CHUNK`` bytes together, with the index of the first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK or i == len(texts) - 1:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0


def joined_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows with those that follow directly on one another made one."""
    doc, text, start, count = (runs[c].to_numpy() for c in ("doc", "text_hash", "start", "count"))
    follows = (doc[1:] == doc[:-1]) & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + count[:-1])
    first = np.flatnonzero(np.r_[True, ~follows])
    return runs.iloc[first].assign(count=np.add.reduceat(count, first))


def packed(p: pd.DataFrame) -> pd.DataFrame:
    """Pieces as they are shuffled: there are very many, and every column costs disk."""
    tag, run = p["key"].to_numpy() << 16 | p["lead"].to_numpy(), p["start"].to_numpy() << 32 | p["count"].to_numpy()
    return pd.DataFrame({"tag": tag, "doc": p["doc"], "text_hash": p["text_hash"], "run": run, "piece": p["piece"]})


def unpacked(p: pd.DataFrame) -> pd.DataFrame:
    tag, run = p["tag"].to_numpy(), p["run"].to_numpy()
    return p.assign(key=tag >> 16, lead=tag & 0xFFFF, start=run >> 32, count=run & 0xFFFFFFFF)


def shared_anchors(texts: DataFrame, method: Method) -> DataFrame:
    """``(doc, key)`` for the anchors that at least two documents have."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            docs, parts = batch["doc"].to_numpy(), []
            for first, some in chunks([t.encode() for t in batch["text"]]):
                key, doc, *_ = anchor_runs(method.read(some), method.window, method.gram)
                parts.append(pd.DataFrame({"key": key, "doc": docs[first + doc]}))
            rows = pd.concat(parts).drop_duplicates().sort_values(["key", "doc"], ignore_index=True)
            new = np.r_[True, np.diff(rows["key"]) != 0]
            settled = ~(new & np.r_[new[1:], True])
            yield rows.assign(settled=settled)
            # The others must still learn of a settled anchor from one of its documents.
            yield rows[new & settled].assign(settled=False)

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # key and document of the last row, and whether it was passed on
        for batch in batches:
            yield batch.loc[batch["settled"], ["doc", "key"]]
            rows = batch.loc[~batch["settled"], ["doc", "key"]].assign(done=False)
            if last is not None:
                rows = pd.concat([last, rows])
            if rows.empty:
                continue
            key, doc = rows["key"].to_numpy(), rows["doc"].to_numpy()
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            end = np.r_[first[1:], len(key)]
            several = np.repeat(doc[first] != doc[end - 1], end - first)
            yield rows.loc[several & ~rows["done"].to_numpy(), ["doc", "key"]]
            last = rows[-1:].assign(done=bool(several[-1]))

    keys = texts.mapInPandas(found, "key bigint, doc bigint, settled boolean")
    dealt = keys.repartition(F.when(F.col("settled"), F.xxhash64("doc", "key")).otherwise(F.col("key")))
    return dealt.sortWithinPartitions("settled", "key", "doc").mapInPandas(shared, "doc bigint, key bigint")


def repeated_windows(docs: DataFrame, method: Method) -> tuple[DataFrame, DataFrame]:
    """The texts as ``(doc, text)``, and each document's repeated windows.

    The second table has ``doc`` and ``spans``, an array of ``(text_hash, start, count)``:
    runs of windows that also start in a document with a smaller id. Where an id repeats,
    ``text_hash`` (``xxhash64`` of the text) tells its texts apart.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Written out, so that the much larger table of all anchors need not be kept.
    keys = staged(shared_anchors(texts, method), "anchors").groupBy("doc").agg(F.collect_set("key").alias("keys"))

    def compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[zlib.compress(t.encode(), 1) for t in batch["text"]])

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            docs, hashes, wanted = batch["doc"].to_numpy(), batch["text_hash"].to_numpy(), batch["keys"].to_numpy()
            parts = []
            for first, some in chunks([zlib.decompress(t) for t in batch["text"]]):
                s = method.read(some)
                key, doc, start, count, lead = anchor_runs(s, method.window, method.gram)
                # One number stands for a document's place in the chunk and an anchor.
                marks = np.arange(1, len(some) + 1) * np.int64(0x5851F42D4C957F2D)
                known = [np.asarray(k, np.int64) ^ mark for k, mark in zip(wanted[first : first + len(some)], marks)]
                hit = np.flatnonzero(np.isin(key ^ marks[doc], np.concatenate(known)))
                doc, start, count = doc[hit], start[hit], count[hit]
                begin, end = s.starts_at[start].tolist(), s.ends_at[start + count + method.window - 2].tolist()
                parts.append(
                    pd.DataFrame(
                        {
                            "key": key[hit], "doc": docs[first + doc], "text_hash": hashes[first + doc],
                            "start": start - np.r_[0, s.ends][doc], "count": count, "lead": lead[hit],
                            "piece": [s.data[i:j] for i, j in zip(begin, end)],
                        }
                    )
                )
            pieces = pd.concat(parts)
            # Pieces that a smaller document of the batch has whole are done.
            done = (pieces["doc"] > pieces.groupby("piece", sort=False)["doc"].transform("min")).to_numpy()
            yield packed(pieces[~done].drop_duplicates(["doc", "text_hash", "start"]))
            if done.any():
                yield packed(joined_runs(pieces[done]).assign(piece=None))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, held = ["doc", "text_hash", "start", "count"], None
        for batch in map(unpacked, batches):
            yield batch.loc[batch["piece"].isna(), out]
            rows = batch[batch["piece"].notna()]
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if len(held) >= 50_000 and held["key"].iat[0] != held["key"].iat[-1]:
                whole = held["key"] != held["key"].iat[-1]
                yield solved(held[whole], out)
                held = held[~whole]
        if held is not None and len(held):
            yield solved(held, out)

    def solved(pieces: pd.DataFrame, out: list[str]) -> pd.DataFrame:
        row, first, count = method.solve(pieces, method.window, method.gram)
        found = pieces.iloc[row]
        return found.assign(start=found["start"].to_numpy() + first, count=count)[out]

    # The texts stay on disk until all pieces are written too, so they are shuffled compressed.
    small = texts.select("doc", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(compressed, "doc bigint, text_hash bigint, text binary")
    pieces = small.join(keys, "doc").mapInPandas(gathered, PIECES)
    dealt = pieces.repartition(F.when(F.col("piece").isNull(), F.xxhash64("doc", "run")).otherwise(F.shiftright("tag", 16)))
    found = dealt.sortWithinPartitions("tag").mapInPandas(searched, "doc bigint, text_hash bigint, start int, count int")
    # Written out, so that the pieces are gone before runs and texts are shuffled.
    spans = staged(found, "repeats")
    # A document's runs lie in many tasks, few in each, so lists of them are made after the shuffle only.
    return texts, spans.repartition("doc").groupBy("doc").agg(F.collect_list(F.struct("text_hash", "start", "count")).alias("spans"))


def covered(spans, text_hash: int, size: int, window: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a repeated window of this text."""
    change = np.zeros(size + 1, np.int32)
    for span in spans if spans is not None else ():
        if span["text_hash"] == text_hash:
            change[span["start"]] += 1
            change[span["start"] + span["count"] + window - 1] -= 1
    return change[:-1].cumsum() > 0
