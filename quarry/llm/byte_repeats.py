"""Removing byte strings that repeat across documents, by column-wise suffix sorting.

Pieces of text around a shared anchor (see ``anchors``) are laid below each other with the
anchor in one column. Going from the last column to the first, each round puts one symbol
in front of every piece's suffix and updates the sorted order of all suffixes with one
stable sort: in that order, the symbols of the next column are the collection's
Burrows-Wheeler transform. The common prefix of neighbours is updated alongside. Where it
reaches the window length, suffixes start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.anchors import NO_ID, Method, Symbols, covered, repeated_windows
from quarry.llm.common import documents

PAD = 255  # never a byte of UTF-8 text
RESULT = "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def read_bytes(texts: list[bytes]) -> Symbols:
    data = b"".join(texts)
    at = np.arange(len(data))
    hashes = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return Symbols(hashes, np.cumsum([len(t) for t in texts]), at, at + 1, data)


def sorted_columns(pieces: pd.DataFrame, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the pieces' suffixes column by column; return windows a smaller document has too."""
    found = [same_prefixes(part, window, gram, at) for at, part in bounded_groups(pieces)]
    return tuple(np.concatenate(x) for x in zip(*found))


def bounded_groups(pieces: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    """Whole groups of pieces with at most 2^16 keys, which sort by radix."""
    group = pd.factorize(pieces["key"])[0]
    edges = np.searchsorted(group, np.arange(0, group[-1] + 1, 1 << 16))
    for a, b in zip(edges, [*edges[1:], len(pieces)]):
        yield a, pieces[a:b].assign(key=(group[a:b] - group[a]).astype(np.uint16))


def same_prefixes(pieces: pd.DataFrame, window: int, gram: int, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, anchor = len(pieces), window - gram
    table = np.full((anchor + window, n), PAD, np.uint8)
    start, count = anchor - pieces["lead"].to_numpy(), pieces["count"].to_numpy()
    length = count + window - 1
    row = np.repeat(np.arange(n), length)
    column = np.arange(len(row)) - np.repeat(np.cumsum(length) - length - start, length)
    table[column, row] = np.frombuffer(b"".join(pieces["piece"]), np.uint8)
    group, doc = pieces["key"].to_numpy(), pieces["doc"].to_numpy()
    order, shared = np.arange(n), np.zeros(n + 1, np.int32)
    again = np.zeros((anchor + 2, n), bool)
    for c in range(len(table) - 1, -1, -1):
        symbol = table[c, order]
        by_symbol = np.argsort(symbol, kind="stable")
        moved = by_symbol[np.argsort(group[order[by_symbol]], kind="stable")]
        # Neighbours with equal symbols share one more than the least of what lay between them.
        between = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        order, symbol = order[moved], symbol[moved]
        same = (symbol[1:] == symbol[:-1]) & (group[order[1:]] == group[order[:-1]])
        if n > 1:
            between = between.reshape(-1, 2)[same].ravel()
            least = np.minimum.reduceat(shared, between)[::2] if len(between) else between
            shared = np.zeros(n + 1, np.int32)
            shared[1:n][same] = np.minimum(least + 1, window)
        if c <= anchor:
            first = np.flatnonzero(shared[:n] < window)
            smallest = np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.r_[first, n]))
            inside = (start[order] <= c) & (c < start[order] + count[order])
            again[c, order] = inside & (doc[order] > smallest)
    edge = np.diff(np.vstack([np.zeros(n, np.int8), again.astype(np.int8)]), axis=0).T
    row, first = np.nonzero(edge == 1)
    _, last = np.nonzero(edge == -1)
    return row + offset, first - start[row], last - first


def remove_repeats(docs: DataFrame, window: int = 50, gram: int = 16) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, its other bytes.

    A byte of the UTF-8 text goes if any ``window`` bytes around it also start in a document
    with a smaller id; ``n_spans`` counts the gaps this leaves. Null ids count as the
    largest, and documents with equal ids spare each other. Null texts are empty. Other
    columns are ignored.
    """
    texts, repeats = repeated_windows(docs, Method(read_bytes, window, gram, sorted_columns))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, text_hash, spans in batch.itertuples(index=False):
                data = text.encode()
                gone = covered(spans, text_hash, len(data), window)
                if gone.any():
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc, len(gone), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), data))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in RESULT.split(",")])

    marked = texts.join(repeats, "doc", "left").select("doc", "text", F.xxhash64("text").alias("text_hash"), "spans")
    doc_id = F.nullif("doc", F.lit(NO_ID)).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return marked.mapInPandas(cut, RESULT).select(doc_id, "n_bytes", "n_removed", "n_spans", "kept")


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stored document loses as repeated strings, with a checksum of the rest."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
