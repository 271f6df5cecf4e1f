"""Repeat removal against windows compared one by one."""

from collections import Counter, defaultdict

import pytest

from quarry.llm import byte_repeats, word_repeats
from tests.llm.corpus import SCHEMA, rows


def expected(docs, window, symbols):
    """Symbols, and which of them are covered, for every document."""
    least = defaultdict(lambda: 2**63)
    order = lambda d: 2**63 - 1 if d is None else d
    for doc, text in docs:
        s = symbols(text)
        for i in range(len(s) - window + 1):
            w = tuple(s[i : i + window])
            least[w] = min(least[w], order(doc))
    for doc, text in docs:
        s = symbols(text)
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if least[tuple(s[i : i + window])] < order(doc):
                gone[i : i + window] = [True] * window
        yield doc, s, gone


@pytest.mark.parametrize("seed", [0, 1])
def test_words(spark, seed):
    docs = rows(seed)
    result = word_repeats.remove_repeats(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    want = Counter(
        (doc, len(s), sum(gone), b" ".join(w for w, g in zip(s, gone) if not g).decode())
        for doc, s, gone in expected([d[:2] for d in docs], 13, lambda t: (t or "").encode().split())
    )
    assert Counter(tuple(r) for r in result) == want
    assert sum(r["n_removed"] > 0 for r in result) > 10


@pytest.mark.parametrize("seed", [0, 1])
def test_bytes(spark, seed):
    docs = rows(seed)
    result = byte_repeats.remove_repeats(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    want = Counter(
        (doc, len(s), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), bytes(b for b, g in zip(s, gone) if not g))
        for doc, s, gone in expected([d[:2] for d in docs], 50, lambda t: (t or "").encode())
    )
    assert Counter((*r[:4], bytes(r["kept"])) for r in result) == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_repeats.remove_repeats(empty).collect() == byte_repeats.remove_repeats(empty).collect() == []
