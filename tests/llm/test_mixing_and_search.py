"""Source mixing against its definition, and vector search against all products."""

import math
import random

from quarry.llm import mixing, vector_search
from tests.llm.corpus import SCHEMA, rows


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in order if s not in capped) or 1
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


def test_mix(spark):
    docs = spark.createDataFrame(rows(9, 90), SCHEMA)
    found = mixing.mix(docs, shard_documents=40).collect()
    sizes, taken = {}, {}
    for r in found:
        assert r["size"] == len((r["text"] or "").encode().split()) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    want = plain_targets(sizes)
    for r in found:
        assert math.isclose(r["target"], want[r["source"]], rel_tol=1e-9) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - want[s]) <= 16 * 4 for s in sizes)
    again = mixing.mix(docs.repartition(5), shard_documents=40).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    corpus = mixing.mixed_corpus(docs)
    assert corpus.columns == docs.columns
    assert sum(len((r["text"] or "").encode().split()) for r in corpus.collect()) == sum(r["taken"] for r in mixing.mix(docs).collect())
    assert mixing.mix(docs.limit(0)).count() == mixing.mixed_corpus(docs.limit(0)).count() == 0


def test_apportionment_equals_quotients_dealt_one_by_one():
    rng = random.Random(4)
    for _ in range(60):
        targets = [rng.random() * 50 for _ in range(rng.randint(1, 9))]
        seats, got = rng.randint(0, 120), [0] * len(targets)
        for _ in range(seats):
            got[max(range(len(targets)), key=lambda i: (targets[i] / (2 * got[i] + 1), -i))] += 1
        assert mixing.apportion(targets, [999] * len(targets), seats) == got


def test_search(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.gauss(0, 0.3) + (i % 3) for _ in range(6)], "x") for i in range(400)]
    vectors += [(400, None, ""), (405, [float("nan")] * 6, ""), (410, [1.0, None] * 3, ""), (415, [float("inf")] * 6, "")]
    vectors += [(420, vectors[3][1], ""), (421, vectors[3][1], ""), (None, vectors[3][1], "")]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, score string")
    found = vector_search.top_k(table, vector_search.F.col("vec_id") % 5 == 0, 7, n_pivots=8, ring_size=20, rings_per_block=4, queries_per_block=30)
    codes = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in table.where("vec_id < 400 or vec_id > 415").collect()}
    want = []
    for q in (i for i in codes if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], codes[i])), i) for i in codes if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.top_k(table.limit(0), vector_search.F.lit(True), 3).count() == 0
