"""Finding and removing passages of benchmark items in training documents.

Both sides are reduced to lower-case words. The hashes of all item windows (runs of words of
a fixed length) go to every worker, where each window of a document is looked up and, where
its hash is known, compared word by word. Documents are never shuffled.

The items travel in blocks of bounded size, whatever the number of items: each further
block takes one more pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.anchors import chunks
from quarry.llm.common import documents, staged, unused_name
from quarry.llm.words import LETTERS, Words, words_of
from quarry.sources.readers import read_table

FOUND = (
    "n_words bigint, n_hit bigint, items array<string>,"
    " spans array<struct<first:int,last:int>>, rest string"
)


class Windows(NamedTuple):
    """Item windows of one length, sorted by hash: where each lies in ``Items.text``, and its item."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    item: np.ndarray


class Items(NamedTuple):
    names: list[str]
    text: bytes
    windows: dict[int, Windows]


def index_items(names: list[str], texts: list[str], window: int) -> Items:
    """Windows of all items; an item of fewer words is one window."""
    plain = [b" ".join(t.encode().translate(LETTERS).split()) for t in texts]
    parts: dict[int, list[tuple]] = {}
    at = 0
    for first, some in chunks(plain):
        words = words_of(some, LETTERS)
        sizes = np.diff(words.until, prepend=0)
        for length in np.unique(np.minimum(sizes, window)):
            if length == 0:
                continue
            for start, hashes in words.windows(int(length)):
                place = np.arange(start, start + len(hashes))
                item = np.searchsorted(words.until, place, side="right")
                fits = (place + length <= words.until[item]) & ((sizes[item] == length) | (length == window))
                place, item = place[fits], item[fits]
                parts.setdefault(int(length), []).append(
                    (hashes[fits], words.begin[place] + at, words.end[place + length - 1] + at, item + first)
                )
        at += len(words.data) + 1
    windows = {}
    for length, found in parts.items():
        columns = [np.concatenate(x) for x in zip(*found)]
        order = np.argsort(columns[0], kind="stable")
        windows[length] = Windows(*[c[order] for c in columns])
    return Items(names, b" ".join(plain), windows)


class Search:
    """Looks up windows by hash, then by their words."""

    def __init__(self, items: Items):
        self.items = items
        self.seen = {}
        for length, w in items.windows.items():
            # Most windows of a text are ruled out by a few bits of their hash.
            shift = np.uint64(64 - min(24, max(10, 6 + len(w.hashes).bit_length())))
            seen = np.zeros(1 << 64 - int(shift), bool)
            seen[w.hashes >> shift] = True
            self.seen[length] = shift, seen

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """First word, length and items of every window that some item has."""
        for length, w in self.items.windows.items():
            shift, seen = self.seen[length]
            known: dict[bytes, list[int]] = {}
            for first, hashes in words.windows(length):
                maybe = np.flatnonzero(seen[hashes >> shift])
                low = np.searchsorted(w.hashes, hashes[maybe])
                high = np.searchsorted(w.hashes, hashes[maybe], side="right")
                maybe, low, high = (x[high > low] for x in (maybe, low, high))
                place = maybe + first
                text = np.searchsorted(words.until, place, side="right")
                inside = place + length <= words.until[text]
                for i, a, b in zip(place[inside].tolist(), low[inside].tolist(), high[inside].tolist()):
                    found = b" ".join(words.data[words.begin[i] : words.end[i + length - 1]].split())
                    if found not in known:
                        known[found] = [w.item[k] for k in range(a, b) if self.items.text[w.begin[k] : w.end[k]] == found]
                    if known[found]:
                        yield i, length, known[found]


def marked(texts: list[bytes], search: Search, before: list) -> Iterator[tuple]:
    """For every text the columns of ``FOUND``; ``before`` has spans and items found by earlier passes."""
    words = words_of(texts, LETTERS)
    change = np.zeros(len(words.begin) + 1, np.int32)
    items: dict[int, set[str]] = {}
    starts = np.r_[0, words.until]
    hits = list(search.hits(words))
    places = np.searchsorted(words.until, np.array([i for i, _, _ in hits], np.int64), side="right")
    for text, (i, length, found) in zip(places.tolist(), hits):
        change[i] += 1
        change[i + length] -= 1
        items.setdefault(text, set()).update(search.items.names[k] for k in found)
    for text, (spans, names) in enumerate(before):
        for span in spans:
            change[starts[text] + span["first"]] += 1
            change[starts[text] + span["last"]] -= 1
        if len(names):
            items.setdefault(text, set()).update(names)
    hit = change[:-1].cumsum() > 0
    at = 0
    for text, data in enumerate(texts):
        first, last = starts[text], starts[text + 1]
        if text not in items:
            yield last - first, 0, [], [], None
        else:
            edges = np.flatnonzero(np.diff(hit[first:last], prepend=False, append=False))
            spans = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
            rest, kept = [], 0
            for a, b in spans:
                rest.append(data[kept : words.begin[first + a] - at])
                kept = words.end[first + b - 1] - at
            rest.append(data[kept:])
            yield last - first, hit[first:last].sum(), sorted(items[text]), spans, b"".join(rest).decode()
        at += len(data) + 1


def with_findings(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, name: str) -> DataFrame:
    """Add the struct ``name`` with the fields of ``FOUND`` to every document."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    none = F.struct(F.array().cast("array<struct<first:int,last:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        some["item_id"] = some["item_id"].fillna("")
        index = spark.sparkContext.broadcast(index_items(some["item_id"].tolist(), some["text"].tolist(), window))

        @F.pandas_udf(FOUND)
        def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            search = Search(index.value)
            for texts, before in batches:
                encoded = [(t or "").encode() for t in texts]
                earlier = list(zip(before["spans"], before["items"]))
                for first, part in chunks(encoded):
                    found = marked(part, search, earlier[first : first + len(part)])
                    yield pd.DataFrame(found, columns=["n_words", "n_hit", "items", "spans", "rest"])

        before = F.struct(f"{name}.spans", f"{name}.items") if block else none
        docs = docs.withColumn(name, find("text", before))
        if block < blocks - 1:
            # One block at a time in a worker's memory.
            docs = staged(docs, "benchmark-passages")
    return docs


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 1 << 24) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A word is hit if it lies in ``window`` consecutive words that also stand in an item of
    ``benchmark`` (``item_id``, ``text``); an item with fewer words counts if all of it
    occurs. ``items`` are the ids of those items, sorted as text, each once; ``spans`` are the
    runs of hit words as ``(first, last)`` from 0, ``last`` exclusive. Null texts have no
    words, a null item id is an empty name, and repeated rows are treated like any others.
    Other columns are ignored.
    """
    found = with_findings(docs.select("doc_id", "text"), benchmark, window, block_bytes, "found")
    return found.select("doc_id", *[F.col("found")[c].alias(c) for c in ("n_words", "n_hit", "items", "spans")])


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 1 << 24, whole: bool = False
) -> DataFrame:
    """``docs`` without benchmark passages, or with ``whole`` without the documents that hold any.

    A passage goes from its first to its last word. All columns but ``text`` stay as they are.
    """
    name = unused_name(docs, "found")
    found = with_findings(docs, benchmark, window, block_bytes, name)
    clean = F.col(name)["n_hit"] == 0
    if whole:
        return found.where(clean).select(*docs.columns)
    return found.withColumn("text", F.when(clean, F.col("text")).otherwise(F.col(name)["rest"])).select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document stands in benchmark items, and a checksum of their ids."""
    found = find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
