"""Benchmark passages against windows compared one by one."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import decontamination, words
from tests.llm.corpus import SCHEMA, rows

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def items_for(docs):
    """Invented items: passages of the documents in other case and punctuation, short, empty and repeated ones."""
    rng = random.Random(1)
    long = [t for _, t, *_ in docs if t and len(t.split()) > 30]
    items = [(str(i), ",  ".join(rng.choice(long).split()[k : k + 14]).upper()) for i, k in enumerate([0, 3, 9, 16])]
    return items + [
        ("short", long[0].split()[4] + "! " + long[0].split()[5]), ("null", None), ("blank", " ?"), ("0", items[0][1]),
        ("other", "words that no document has in this order at all times"), (None, long[1]), ("na", "na " * 11),
    ]


def expected(docs, items, window=10):
    for doc, text, *_ in docs:
        own, hit, names = plain(text), set(), set()
        for name, item in items:
            item = plain(item)
            length = min(window, len(item))
            for i in range(len(own) - length + 1 if length else 0):
                for k in range(len(item) - length + 1):
                    if own[i : i + length] == item[k : k + length]:
                        hit.update(range(i, i + length))
                        names.add(name or "")
        yield doc, len(own), len(hit), tuple(sorted(names)), tuple(w for i, w in enumerate(own) if i not in hit)


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_passages(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(words, "WORDS_AT_ONCE", 64)
    docs = rows(2)
    items = items_for(docs)
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = list(expected(docs, items))
    found = decontamination.find_contamination(table, benchmark, block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == Counter(w[:4] for w in want)
    assert all(sum(s.last - s.first for s in r.spans) == r.n_hit for r in found)
    assert sum(w[2] > 0 for w in want) > 5 and sum(w[2] == 0 for w in want) > 5

    cut = decontamination.remove_contamination(table, benchmark, block_bytes=block_bytes)
    assert cut.schema == table.schema
    assert Counter((r.doc_id, tuple(plain(r.text))) for r in cut.collect()) == Counter((w[0], w[4]) for w in want)
    clean = decontamination.remove_contamination(table, benchmark, whole=True).collect()
    hit = Counter((w[0], w[1]) for w in want if w[2])
    assert Counter(tuple(r) for r in clean) == Counter(d for d in docs if not hit[d[0], len(plain(d[1]))])


def test_empty_tables(spark):
    docs = spark.createDataFrame(rows(0), SCHEMA)
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_contamination(docs.limit(0), nothing).collect() == []
    assert Counter(decontamination.remove_contamination(docs, nothing).collect()) == Counter(docs.collect())
