"""Runs against periods tried one by one."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import periodic_runs
from tests.llm.corpus import SCHEMA, rows


def expected(words, min_length, min_exponent):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                end = i + period
                if end - start >= max(min_length, min_exponent * period):
                    found.setdefault((start, end), period)
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looping(rng, n):
    """Invented words of a small alphabet with planted loops."""
    words = [rng.choice("ab") for _ in range(n)]
    for _ in range(3):
        at, period = rng.randrange(n), rng.randint(1, 9)
        for i in range(at + period, min(n, at + rng.randint(2, 60))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("min_length, min_exponent", [(2, 2), (6, 3), (24, 3), (5, 4)])
def test_runs_of_small_alphabets(min_length, min_exponent, monkeypatch):
    monkeypatch.setattr(periodic_runs, "AT_ONCE", 50)
    rng = random.Random(min_length)
    texts = [looping(rng, rng.randint(1, 90)) for _ in range(300)] + [[], ["a"], ["a"] * 70, ["a", "b"] * 40, ["a", "b", "a"] * 40]
    found = list(periodic_runs.runs_of([" ".join(t).encode() for t in texts], min_length, min_exponent))
    for words, (n, runs, collapsed) in zip(texts, found, strict=True):
        want = expected(words, min_length, min_exponent)
        assert (n, sorted(runs)) == (len(words), want)
        assert [(r[0], r[2]) for r in runs] == sorted((r[0], r[2]) for r in runs)
        gone = {i for s, length, p in want for i in range(s + p, s + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents(spark):
    rng = random.Random(3)
    loops = [(1000 + i, "\n ".join(looping(rng, 200)), "a", 1, None, None) for i in range(5)]
    docs = rows(1) + loops
    found = periodic_runs.find_runs(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    want = Counter((d[0], len((d[1] or "").split()), *expected((d[1] or "").split(), 24, 3)) for d in docs if len(d[1] or "") < 20000)
    assert Counter((r.doc_id, r.n_words, *map(tuple, r.runs)) for r in found if r.n_words < 3000) == want
    digests = periodic_runs.run_digests(spark.createDataFrame(docs, SCHEMA)).collect()
    most = {d[0]: max(((l / p, -s, -p) for s, l, p in expected((d[1] or "").split(), 24, 3)), default=None) for d in loops}
    for row in digests:
        if row.doc_id in most and most[row.doc_id]:
            exponent, start, period = most[row.doc_id]
            assert (row.start, row.period, row.exponent_milli) == (-start, -period, int(1000 * exponent))


def test_one_long_loop_takes_little_longer_than_its_words():
    text = " ".join(str(i) for i in range(40_000)).encode()
    (found,) = periodic_runs.runs_of([b" ".join([text] * 5)], 24, 3)
    assert found[:2] == (200_000, [(0, 200_000, 40_000)]) and found[2].encode() == text
    (found,) = periodic_runs.runs_of([b"na " * 200_000], 24, 3)
    assert found == (200_000, [(0, 200_000, 1)], "na")


def test_empty_table(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], SCHEMA)).collect() == []
