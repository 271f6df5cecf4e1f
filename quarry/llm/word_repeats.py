"""Removing passages that repeat across documents, found in suffix trees.

The suffixes that start in a shared window are split by prefix, longer and longer, until a
group has one document only (a leaf, dropped) or its prefix is as long as the window. Such
a deep node is a repeat: every suffix below it starts the same passage. Subtrees are grown
level by level from groups that share an anchor (see ``anchors``), each in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.anchors import NO_ID, Method, Symbols, covered, repeated_windows
from quarry.llm.common import documents

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RESULT = "doc bigint, n_words bigint, n_removed bigint, kept string"


def read_words(texts: list[bytes]) -> Symbols:
    """Words as symbols, each hashed from its bytes by differences of one running sum."""
    data = b" ".join(texts) + b" "
    codes = np.frombuffer(data, np.uint8)
    space = SPACES[codes]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    ends = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    factor = np.uint64(0x9E3779B97F4A7C15)
    powers = np.full(len(codes), factor).cumprod()
    # Dividing by the power at its start makes a word's hash the same wherever it stands.
    inverse = np.full(len(codes), np.uint64(pow(int(factor), -1, 2**64))).cumprod()
    total = np.r_[np.uint64(0), (powers * (codes.astype(np.uint64) + np.uint64(7))).cumsum()]
    hashes = (total[ends] - total[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Symbols(hashes, np.searchsorted(starts, text_ends), starts, ends, data)


def deep_nodes(pieces: pd.DataFrame, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow the subtrees of the pieces' suffixes down to ``window`` words.

    Returns the suffixes that share their deep node with a smaller document.
    """
    words = [piece.split() for piece in pieces["piece"]]
    codes, _ = pd.factorize(np.array([w for piece in words for w in piece], dtype=object))
    offset = np.r_[0, np.cumsum([len(w) for w in words])[:-1]]
    count = pieces["count"].to_numpy()
    row = np.repeat(np.arange(len(pieces)), count)
    first = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at, doc = offset[row] + first, pieces["doc"].to_numpy()[row]
    node = pd.factorize(pieces["key"])[0][row].astype(np.int64)
    least = doc
    for depth in range(window):
        node = pd.factorize(node * (codes.max() + 1) + codes[at + depth])[0]
        least = np.full(node.max(initial=-1) + 1, NO_ID)
        most = np.full(len(least), -NO_ID)
        np.minimum.at(least, node, doc)
        np.maximum.at(most, node, doc)
        inner = (least != most)[node]
        row, first, at, doc, node = row[inner], first[inner], at[inner], doc[inner], node[inner]
        if not len(row):
            return row, first, row
    later = doc > least[node]
    row, first = row[later], first[later]
    edge = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (first[1:] != first[:-1] + 1)][: len(row)])
    return row[edge], first[edge], np.diff(np.r_[edge, len(row)])


def remove_repeats(docs: DataFrame, window: int = 13, gram: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its other words joined by spaces.

    A word goes if any ``window`` words around it also start in a document with a smaller
    id. Null ids count as the largest, and documents with equal ids spare each other. Null
    texts have no words. Other columns are ignored.
    """
    texts, repeats = repeated_windows(docs, Method(read_words, window, gram, deep_nodes))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, text_hash, spans in batch.itertuples(index=False):
                words = text.encode().split()
                gone = covered(spans, text_hash, len(words), window)
                kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
                rows.append((doc, len(words), int(gone.sum()), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc", "n_words", "n_removed", "kept"])

    marked = texts.join(repeats, "doc", "left").select("doc", "text", F.xxhash64("text").alias("text_hash"), "spans")
    doc_id = F.nullif("doc", F.lit(NO_ID)).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return marked.mapInPandas(cut, RESULT).select(doc_id, "n_words", "n_removed", "kept")


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stored document loses as repeated passages, with a checksum of the rest."""
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
