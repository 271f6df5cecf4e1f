"""Name corrections against all distances, worked out cell by cell."""

import random

from quarry.operators.names import closest_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names(spark):
    rng = random.Random(0)
    word = lambda n: "".join(rng.choice("abAé 𝄞") for _ in range(n))
    names = {word(rng.randint(0, 9)) for _ in range(150)} | {"", "Ána Ivić", "ána ivić"}
    terms = {word(rng.randint(0, 10)) for _ in range(150)} | {"", "ana ivic", "Ana Ivic", "xyzxyz"}
    table = lambda values, column: spark.createDataFrame([(v,) for v in [*values, *values, None]], f"{column} string")
    want = set()
    for term in terms:
        found = {name: distance(term.lower(), name.lower()) for name in names}
        least = min(found.values())
        want |= {(term, name, d) for name, d in found.items() if d == least <= 2}
    rows = closest_names(table(terms, "term"), table(names, "player")).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
