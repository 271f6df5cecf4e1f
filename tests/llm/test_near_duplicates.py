"""Fingerprints and components against plain definitions and all pairs."""

import random

import numpy as np
import xxhash

from quarry.llm import near_duplicates as nd
from tests.llm.corpus import SCHEMA, rows


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, bits=3):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in codes:
        for b in codes:
            if a < b and (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    return {c: find(c) for c in codes}


def test_documents(spark):
    docs = rows(3) + [(900 + i, f"The {w} Brown FOX É jumps over it", "a", 0, "", "") for i, w in enumerate(["quick", "quick", "slow"])]
    found = nd.link_near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    codes = {d[:2]: plain_fingerprint(d[1]) for d in docs}
    component = plain_components(set(codes.values()))
    least = {}
    for (doc, _), code in codes.items():
        if doc is not None:
            least[component[code]] = min(least.get(component[code], doc), doc)
    want = sorted((str(d[0]), codes[d[:2]], str(least.get(component[codes[d[:2]]]))) for d in docs)
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64, str(r["component_id"])) for r in found) == want


def test_crowded_bands(spark):
    """Clusters around a few centres, with bands so crowded that they are split."""
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(300)}
    table = spark.createDataFrame([(int(np.uint64(c).view(np.int64)),) for c in codes], "fingerprint bigint")
    found = {r["node"] % 2**64: r["root"] for r in nd.components(nd.links(table, 3, page=50)).collect()}
    groups = lambda of: {frozenset(c for c in codes if of(c) == r) for r in {of(c) for c in codes}}
    want = plain_components(codes)
    assert groups(want.get) == groups(lambda c: found.get(c, int(np.uint64(c).view(np.int64))))


def test_one_document_stays(spark):
    docs = spark.createDataFrame(rows(4), SCHEMA)
    kept = nd.drop_near_duplicates(docs)
    components = nd.link_near_duplicates(docs).select("root").distinct().count()
    assert kept.columns == docs.columns and kept.count() == components
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0
