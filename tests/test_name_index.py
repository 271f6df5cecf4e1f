"""Indexed name search against a scan of all names."""

import re

from quarry.operators.name_index import NameIndex
from quarry.plans import tennis
from tests.oracle import assert_same

# Made up for the test, odd ones included.
NAMES = ["Ana Ivić", "ANA", "an", "Joan_Hall", "100% Ann", "a\\b", "", "Li Na", "Élodie", "élan", "Bo", "𝄞 Bo", "  x  ", "Nadia Anan"]
TERMS = ["an", "AN", "ana", "anan", "a", "", "%", "_", "___", "a%n", "n_d", "n%a%n", "\\", "É", "él", "li na", "zzz", "bo", "𝄞", "na%ivi", " ", "o_h", "xyzan"]


def contained(name, term):
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term.lower())
    return re.search(pattern, name.lower(), re.DOTALL) is not None


def test_same_answers_as_a_scan(spark, tmp_dir):
    index = NameIndex(spark, tmp_dir)
    table = lambda values, column: spark.createDataFrame([(v,) for v in [*values, *values, None]], f"{column} string")
    assert index.search("an").collect() == []
    index.add(table(NAMES[:6], "player"))
    index.add(table(NAMES, "player"))  # a later load repeats the first
    want = sorted((term, name) for term in TERMS for name in NAMES if contained(name, term))
    assert sorted(map(tuple, index.search_all(table(TERMS, "term")).collect())) == want
    for term in ("an", "%", "n_d", "\\", "zzz"):
        assert sorted(r[0] for r in index.search(term).collect()) == [n for t, n in want if t == term]


def test_search_reads_one_run(spark, tmp_dir):
    index = NameIndex(spark, tmp_dir)
    index.add(spark.createDataFrame([(n,) for n in NAMES], "player string"))
    plan = index.search("ivi")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(gram,ivi)" in plan


def test_surnames_in_match_names(spark, sf001):
    assert_same(tennis.surnames_in_match_names(spark, sf001), sf001, tennis.SURNAMES_IN_MATCH_NAMES_SQL)
