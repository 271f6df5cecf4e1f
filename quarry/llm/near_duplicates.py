"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most ``d`` bits agree on one of ``d + 1`` equal bands of
bits, so they are gathered by band. Each group is sorted by Gray rank, where neighbours
differ little, and gets a tree: a node holds the bits that everything below it shares. Two
nodes whose shared bits already differ in more than ``d`` places are left out with all
they hold; the search goes on below the others. Groups are joined into components by
passing on one link per fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, staged

FANOUT = 8
PAIRS_AT_ONCE = 1 << 20


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()  # bytes: A-Z only, ASCII white space only
    last = max(1, len(words) - shingle + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(at, min(last, at + (1 << 16)))]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit integer; without words it is zero."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint("text"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the sequence that changes one bit at a time."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, group: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of codes of one group that differ in at most ``bits`` bits.

    ``codes`` are sorted by ``group`` and Gray rank. Levels of nodes are built from the
    codes up; pairs of nodes are then followed from the roots down.
    """
    levels = []  # per level: shared bits, their values, first child, end of children
    mask, value, owner = np.full(len(codes), ~np.uint64(0)), codes, group
    begin = end = np.arange(len(codes))
    while True:
        levels.append((mask, value, begin, end))
        new = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        if len(new) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(new, np.diff(np.r_[new, len(owner)]))
        begin = np.flatnonzero(place % FANOUT == 0)
        end = np.r_[begin[1:], len(owner)]
        every, some = np.bitwise_and.reduceat(value, begin), np.bitwise_or.reduceat(value, begin)
        mask = np.bitwise_and.reduceat(mask, begin) & ~(every ^ some)
        value, owner = every & mask, owner[begin]
    roots = np.arange(len(levels[-1][0]))
    open_pairs = [(len(levels) - 1, roots, roots)]
    while open_pairs:
        level, a, b = open_pairs.pop()
        if not level:
            yield a[a != b], b[a != b]
            continue
        _, _, begin, end = levels[level]
        mask, value, *_ = levels[level - 1]
        for at in range(0, len(a), PAIRS_AT_ONCE // FANOUT**2):
            i, j = a[at : at + PAIRS_AT_ONCE // FANOUT**2], b[at : at + PAIRS_AT_ONCE // FANOUT**2]
            left = begin[i][:, None, None] + np.arange(FANOUT)[:, None] + np.zeros(FANOUT, int)
            right = begin[j][:, None, None] + np.arange(FANOUT) + np.zeros((FANOUT, 1), int)
            real = (left < end[i][:, None, None]) & (right < end[j][:, None, None]) & (left <= right)
            left, right = left[real], right[real]
            near = np.bitwise_count((value[left] ^ value[right]) & mask[left] & mask[right]) <= bits
            open_pairs.append((level - 1, left[near], right[near]))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the labels of linked positions; a label is the smallest position of its component."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, least = a[apart], b[apart], np.minimum(x, y)[apart]
        np.minimum.at(labels, x[apart], least)
        np.minimum.at(labels, y[apart], least)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def links(codes: DataFrame, bits: int, page: int = 1 << 14) -> DataFrame:
    """Links ``(u, v)`` that connect all ``fingerprint`` values within ``bits`` bits of each other.

    A band value with more than ``page`` fingerprints is split: they are dealt over parts,
    and every two parts meet in a group of their own.
    """
    edges = np.linspace(0, 64, bits + 2).astype(int)
    code = F.col("fingerprint")
    # The band's number above its value; at least two bands, so a value has 32 bits at most.
    bands = [
        F.shiftrightunsigned(F.shiftleft(code, int(64 - b)), int(64 - b + a)).bitwiseXOR(F.lit(i << 40)) for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    banded = codes.select("fingerprint", F.explode(F.array(*bands)).alias("band"))
    crowded = banded.groupBy("band").count().where(F.col("count") > page).select(
        "band", F.ceil(F.col("count") / page).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, part).alias("a"), F.greatest(k, part).alias("b")))
    dealt = banded.join(crowded, "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.select("fingerprint", F.explode(meets).alias("meet"), "band").select(
        "fingerprint", F.xxhash64("band", "meet.a", "meet.b").alias("place")
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) >= 1 << 17 and held["place"].iat[0] != held["place"].iat[-1]:
                whole = held["place"] != held["place"].iat[-1]
                yield forest(held[whole])
                held = held[~whole]
        if held is not None and len(held):
            yield forest(held)

    def forest(rows: pd.DataFrame) -> pd.DataFrame:
        codes, place = rows["fingerprint"].to_numpy().view(np.uint64), rows["place"].to_numpy()
        order = np.lexsort((gray_rank(codes), place))
        codes, place = codes[order], place[order]
        labels = np.arange(len(codes))
        for a, b in close_pairs(codes, place, bits):
            labels = join_labels(labels, a, b)
        signed, other = codes.view(np.int64), labels != np.arange(len(codes))
        return pd.DataFrame({"u": signed[other], "v": signed[labels[other]]})

    return dealt.repartition("place").sortWithinPartitions("place").mapInPandas(linked, "u bigint, v bigint")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, the root being the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest of them. Both keep the components and flatten them.
    """

    def star(pairs: DataFrame) -> DataFrame:
        """Each ``(u, v)`` as ``(v, least neighbour of u)``."""
        least = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        return pairs.join(least, "u")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    directed = lambda pairs: pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    pairs = staged(directed(edges), "links")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = directed(star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        small = star(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        pairs = staged(directed(small), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))


def link_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, directly or
    through others. ``root`` names the component; ``component_id`` is its smallest
    ``doc_id``, null if all are null. Null and empty texts have fingerprint zero and link
    like any others. Other columns are ignored.
    """
    marked = with_fingerprint(docs.select("doc_id", "text"), shingle)
    marked = staged(marked.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    codes = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "codes")
    roots = codes.join(components(links(codes, bits)), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(roots.select("fingerprint", "root").join(least, "root"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One document of each component: the one with the smallest id, null ids last."""
    linked = link_near_duplicates(docs, shingle, bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = linked.groupBy("root").agg(first).select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    kept = docs.withColumn("_text_hash", F.xxhash64("text")).join(chosen, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def hex_digits(code: Column) -> Column:
    return F.lpad(F.lower(F.hex(code)), 16, "0")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every stored document."""
    return link_near_duplicates(documents(spark, data_dir)).select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
