"""Callers' columns and very many finds in one text."""

import time

from pyspark.sql import functions as F

from quarry.llm import license_scan, line_quality, mixing, secret_scan
from quarry.llm.common import before_each


def test_running_totals(spark):
    for n in (0, 1, 49, 50, 51, 120, 5000):
        row = spark.range(1).select(before_each(F.array_repeat(F.lit(2), n), lambda a, b: a + b, F.lit(0)).alias("x")).first()
        assert row.x == list(range(0, 2 * n, 2))


def test_callers_keep_their_columns(spark):
    """Names that operators use themselves, with values made up for the test."""
    line = lambda i, k: " ".join(f"word{i}x{k}x{n}" for n in range(12)) + "."
    names = ["secrets", "size", "kept", "place", "copy", "n_words", "cleaned", "target", "part", "times", "_base", "found"]
    rows = [(i, "\n".join(line(i, k) for k in range(9)), "a", *[f"{c}{i}" for c in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for stage in (line_quality.clean_documents, secret_scan.redact_secrets, mixing.mixed_corpus):
        out = stage(docs)
        assert out.columns == docs.columns
        found = out.collect()
        assert found and all(r[c] == f"{c}{r.doc_id}" for r in found for c in names)


def test_time_follows_the_number_of_finds(spark):
    """Made-up keys and notices, thousands of them in one text."""
    keys = lambda n: " ".join(f"password=abcdefgh{i:08x} {i * 7919:040x} Zq3{i * 104729:032X}xY" for i in range(n))
    notices = lambda n: "under the MIT license. Licensed under the Apache License, Version 2.0. " * n
    for scan, text, column in ((secret_scan.scan_secrets, keys, "secrets"), (license_scan.scan_licenses, notices, "licenses")):
        took = []
        for n in (100, 1000, 10_000):
            start = time.perf_counter()
            docs = spark.createDataFrame([(1, text(n), "a")], "doc_id int, text string, source string")
            assert scan(docs).select(F.size(column)).first()[0] >= 2 * n
            took.append(time.perf_counter() - start)
        assert took[2] < 15 * took[1] + 5, took
