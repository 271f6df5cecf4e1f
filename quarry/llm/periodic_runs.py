"""Finding stretches of text that repeat with a period, such as a generator stuck in a loop.

Every run ends in a square, a word sequence written twice, whose next word breaks the period.
The two halves of that square are suffixes sharing exactly its period in words, so an enhanced
suffix array shows them: they lie in the interval of that common prefix, on different sides of
a boundary. For each boundary the suffixes of the smaller side are looked up one period ahead
and one behind. Squares are then rotated to the left as far as the period holds, and equal
stretches merge into one run with its smallest period. No tree is built.

Only words inside repeated stretches can belong to a run, so suffixes are sorted for those alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.anchors import chunks
from quarry.llm.words import Words, words_of

AT_ONCE = 1 << 20  # suffixes looked up together
FOUND = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class SuffixArray(NamedTuple):
    """Suffixes in order, the place of each, common prefixes of neighbours, and block names.

    ``blocks[k][i]`` names the ``2 ** k`` symbols from ``i``: equal names, equal symbols.
    """

    order: np.ndarray
    place: np.ndarray
    common: np.ndarray
    blocks: list[np.ndarray]


def named(values: np.ndarray) -> np.ndarray:
    """Numbers from 1 in the order of the values, equal for equal ones."""
    order = np.argsort(values, kind="stable")
    step = np.r_[True, values[order[1:]] != values[order[:-1]]]
    names = np.empty(len(values), np.int32)
    names[order] = np.cumsum(step)
    return names


def block_at(blocks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Block names at some places, 0 outside the text."""
    inside = (at >= 0) & (at < len(blocks))
    return np.where(inside, blocks[np.where(inside, at, 0)], 0)


def suffix_array(symbols: np.ndarray) -> SuffixArray:
    """Sort the suffixes of ``symbols`` by doubling the length compared until all differ."""
    n, blocks, length = len(symbols), [named(symbols)], 1
    while blocks[-1].max() < n:
        last = blocks[-1].astype(np.int64)
        ahead = np.r_[last[length:], np.zeros(min(length, n), np.int64)][:n]
        blocks.append(named(last * (n + 1) + ahead))
        length *= 2
    place = blocks[-1] - 1
    order = np.empty(n, np.int32)
    order[place] = np.arange(n, dtype=np.int32)
    common = np.zeros(n, np.int32)
    left, right = order[:-1].astype(np.int64), order[1:].astype(np.int64)
    for k in range(len(blocks) - 2, -1, -1):
        a, b = block_at(blocks[k], left + common[1:]), block_at(blocks[k], right + common[1:])
        common[1:] += ((a == b) & (a > 0) & (b > 0)).astype(np.int32) << k
    return SuffixArray(order, place, common, blocks)


def intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary between neighbours, the widest range of suffixes sharing as much.

    Of boundaries with equal common prefixes the first splits the whole interval, the next
    ones what is right of it.
    """
    depth, n = common.tolist(), len(common)
    low, high, open_ = [0] * n, [n] * n, []
    for i in range(1, n):
        while open_ and depth[open_[-1]] > depth[i]:
            high[open_.pop()] = i
        low[i] = open_[-1] if open_ else 0
        open_.append(i)
    return np.array(low), np.array(high)


def branching_squares(s: SuffixArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of every square whose next word breaks the period."""
    low, high = intervals(s.common)
    cut = np.flatnonzero(s.common > 0)
    low, high, depth = low[cut], high[cut], s.common[cut].astype(np.int64)
    left = cut - low <= high - cut
    size = np.where(left, cut - low, high - cut)
    total = np.cumsum(size)
    first = 0
    while first < len(cut):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + AT_ONCE)))
        part = slice(first, last)
        of = np.repeat(np.arange(first, min(last, len(cut))), size[part])
        begin = np.where(left[part], low[part], cut[part])
        inner = np.arange(len(of)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix = s.order[np.repeat(begin, size[part]) + inner].astype(np.int64)
        other_low, other_high = np.where(left, cut, low)[of], np.where(left, high, cut)[of]
        for start, partner in ((suffix, suffix + depth[of]), (suffix - depth[of], suffix - depth[of])):
            # Names of single suffixes are their places, counted from 1.
            there = block_at(s.blocks[-1], partner) - 1
            found = (there >= other_low) & (there < other_high)
            yield start[found], depth[of][found]
        first = last


def maximal_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """``(start, end, period)`` of every run, sorted; no word around a run continues its period."""
    s = suffix_array(symbols)
    parts = [np.zeros((0, 3), np.int64)]
    for start, period in branching_squares(s):
        end = start + 2 * period
        for k in range(len(s.blocks) - 1, -1, -1):
            a, b = block_at(s.blocks[k], start - (1 << k)), block_at(s.blocks[k], start + period - (1 << k))
            start = start - (((a == b) & (a > 0)).astype(np.int64) << k)
        long = end - start >= np.maximum(min_length, min_exponent * period)
        parts.append(np.unique(np.stack([start, end, period], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(parts), axis=0)
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]


def repeated_stretches(words: Words, text: np.ndarray, gram: int) -> np.ndarray:
    """Words that lie in ``gram`` consecutive words which their text has twice."""
    covered = np.zeros(len(text) + 1, np.int32)
    keys = np.concatenate([np.zeros(0, np.uint64), *[hashes for _, hashes in words.windows(gram)]])
    # A text's number goes into the hash, so that texts do not match each other.
    keys ^= text[: len(keys)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = order[(np.r_[same, False] | np.r_[False, same])[: len(keys)]]
    covered[twice] += 1
    np.subtract.at(covered, twice + gram, 1)
    return covered[:-1].cumsum() > 0


def runs_of(texts: list[bytes], min_length: int, min_exponent: int) -> Iterator[tuple]:
    """For every text the columns of ``FOUND``."""
    words = words_of(texts)
    n, starts = len(words.begin), np.r_[0, words.until]
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    # Two neighbouring periods of a run share at least so many words.
    step = min_length // min_exponent
    gram = max(1, min(min_length - step, (min_exponent - 1) * (step + 1)))
    at = np.flatnonzero(repeated_stretches(words, text, gram))
    runs = np.zeros((0, 3), np.int64)
    if len(at):
        codes = pd.factorize(np.array([words.data[a:b] for a, b in zip(words.begin[at], words.end[at])], object))[0]
        # Equal words of different stretches count as different, so no match leaves its stretch.
        stretch = np.cumsum(np.r_[True, (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]])])
        runs = maximal_runs(stretch * np.int64(codes.max() + 1) + codes, min_length, min_exponent)
        runs[:, 1] = at[runs[:, 1] - 1] + 1
        runs[:, 0] = at[runs[:, 0]]
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(change, runs[:, 1], 1)
    dropped = change[:-1].cumsum() > 0
    bounds = np.searchsorted(runs[:, 0], starts)
    for i, data in enumerate(texts):
        first, last = starts[i], starts[i + 1]
        own = runs[bounds[i] : bounds[i + 1]]
        kept = data.split()
        if len(own):
            kept = [w for w, gone in zip(kept, dropped[first:last]) if not gone]
        yield last - first, [(a - first, b - a, p) for a, b, p in own.tolist()], b" ".join(kept).decode()


def find_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of words of at least ``min_length`` words and ``min_exponent`` times its
    smallest period, as long as that period goes on. ``runs`` has them as ``(start, length,
    period)`` in words from 0, by start, then period. ``collapsed`` is the text with each run
    cut to its first period, words joined by single spaces. Null texts have no words; repeated
    rows are treated like any others. Other columns are ignored.
    """
    if min_exponent < 2:
        raise ValueError("a run holds its period at least twice")

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for _, part in chunks([(t or "").encode() for t in texts]):
                yield pd.DataFrame(runs_of(part, min_length, min_exponent), columns=["n_words", "runs", "collapsed"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repetitions, and checksums of all runs and the collapsed text."""
    # Repetitions as a double are exact enough to tell any two runs of under 100 million words apart.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("top")
    return find_runs(docs).select("*", F.array_min(ranked).alias("top")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
        top["period"].alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
