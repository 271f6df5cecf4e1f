"""Finding secrets: named patterns, and strings too random to be language.

A candidate is a long run of key characters that mixes letters and digits. Its encoding
(hex, base32 or base64) gives the alphabet that a random key would use evenly, and a
battery of tests asks whether it does: chi-squared on the symbol counts, the number of
runs in the upper and lower half of the alphabet, and the correlation of neighbours.
Candidates that pass are compared with readable names and paths: these favour common
letters and keep to one kind of character (capitals, small letters, digits, separators)
for longer than a key of any encoding does. Short strings tell the two apart less surely,
so the accepted share of false finds is controlled among strings of similar length
(Benjamini and Hochberg's procedure).

Everything is built-in column functions.
"""

from __future__ import annotations

from math import log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import before_each, documents, once, put_back, set_aside

# Kind and pattern of the named secrets, and how long the decisive part must be.
ASSIGNED = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[\w+/-]{20,}"
# A colon or equals sign before eight characters of a value, which every assigned secret has.
VALUE = r"[:=]\x20*[\"']?[\w+/.=-]{8}"

KINDS = ["assign", "access", "hex", "random"]
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# Shares of the letters a to z in readable text, in percent.
LETTERS = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.3, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.3, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.4, 2.0, 0.3]
# How often a capital, small letter, digit or separator is followed by each of these in names and paths.
FOLLOWING = [(0.55, 0.35, 0.05, 0.05), (0.04, 0.80, 0.04, 0.12), (0.03, 0.10, 0.67, 0.20), (0.10, 0.70, 0.18, 0.02)]
SPANS = "array<struct<start:int,kind:int,end:int>>"


def found(text: Column, pattern: str) -> Column:
    """All matches from left to right as ``(start, end, match)``, in code points.

    The text between the matches gives their places.
    """
    pairs = F.arrays_zip(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))

    def placed(matched: Column) -> Column:
        before = before_each(F.transform(matched, lambda p: F.length(p["0"]) + F.length(p["1"])), add, F.lit(0))

        def span(pair: Column, at: Column) -> Column:
            start = at + F.length(pair["0"])
            return F.struct(start.alias("start"), (start + F.length(pair["1"])).alias("end"), pair["1"].alias("match"))

        return F.zip_with(matched, before, span)

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), once(F.filter(pairs, lambda p: p["1"].isNotNull()), placed)).otherwise(none)


def normal_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, by a logistic approximation good to four digits."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def text_steps() -> Column:
    """Logarithms of the probability of each base64 symbol in readable text, after each of the four kinds."""
    letters = [x / sum(LETTERS) for x in LETTERS]
    kinds = [letters, letters, [0.1] * 10, [0.5] * 2]
    return F.array(*[F.lit(log(share * p)) for row in FOLLOWING for share, kind in zip(row, kinds) for p in kind])


def text_bound(plain: Column, symbols: Column) -> Column:
    """Logarithm of a bound on how probably readable text looks as much like a key of ``symbols`` symbols.

    By Markov's inequality, text reaches a given ratio of the probability as a key to that
    as text at most once in so many cases. A key is as likely of each of four encodings
    (hex of both cases, base32, base64).
    """
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(ALPHABETS["base64"]), c) - 1)

    def summed(codes: Column) -> Column:
        # The first symbol follows a separator.
        before = F.concat(F.array(F.lit(63)), F.slice(codes, F.lit(1), F.size(codes) - 1))
        kind = lambda code: sum(((code >= first).cast("int") for first in (26, 52, 62)), F.lit(0))
        steps = F.zip_with(before, codes, lambda a, b: F.get(text_steps(), 64 * kind(a) + b))
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)

    as_text = F.element_at(F.transform(F.array(codes), summed), 1)
    return F.least(F.lit(0.0), as_text + F.length(plain) * F.log(symbols) + log(4))


def randomness(token: Column) -> Column:
    """For a candidate: its probability as a random key, and the logarithm of that as readable text."""
    plain = F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", "")
    is_hex, is_base32 = plain.rlike("^([0-9a-f]+|[0-9A-F]+)$"), plain.rlike("^[A-Z2-7]+$")

    def by_encoding(values: dict) -> Column:
        return F.when(is_hex, values["hex"]).when(is_base32, values["base32"]).otherwise(values["base64"])

    text = F.struct(
        F.when(is_hex, F.lower(plain)).otherwise(plain).alias("text"),
        by_encoding({k: F.lit(v) for k, v in ALPHABETS.items()}).alias("alphabet"),
        text_bound(plain, by_encoding({k: F.lit(float(len(v))) for k, v in ALPHABETS.items()})).alias("as_text"),
    )

    def coded(t: Column) -> Column:
        count = lambda symbol: F.length(t["text"]) - F.length(F.replace(t["text"], symbol, F.lit("")))
        squares = F.aggregate(F.split(t["alphabet"], ""), F.lit(0.0), lambda a, s: a + F.pow(count(s), F.lit(2)))
        codes = F.transform(F.split(t["text"], ""), lambda c: F.instr(t["alphabet"], c).cast("double") - 1)
        return F.struct(
            F.length(t["text"]).cast("double").alias("n"), F.length(t["alphabet"]).cast("double").alias("k"),
            squares.alias("squares"), codes.alias("codes"), t["as_text"].alias("as_text"),
        )

    def paired(t: Column) -> Column:
        """Changes between the alphabet's halves, and the products of neighbours."""
        middle = (t["k"] - 1) / 2
        after = F.slice(t["codes"], F.lit(2), F.size(t["codes"]))
        pairs = F.filter(F.zip_with(t["codes"], after, lambda a, b: F.struct(a.alias("0"), b.alias("1"))), lambda p: p["1"].isNotNull())
        zero = F.struct(F.lit(0.0).alias("changes"), F.lit(0.0).alias("product"))
        both = F.aggregate(pairs, zero, lambda a, p: F.struct(
            (a["changes"] + ((p["0"] > middle) != (p["1"] > middle)).cast("double")).alias("changes"),
            (a["product"] + (p["0"] - middle) * (p["1"] - middle)).alias("product"),
        ))
        return F.struct(t["n"].alias("n"), t["k"].alias("k"), t["squares"].alias("squares"), both.alias("both"), t["as_text"].alias("as_text"))

    def judged(t: Column) -> Column:
        n, k, df = t["n"], t["k"], t["k"] - 1
        chi = F.cbrt((t["squares"] * k / n - n) / df) - (1 - 2 / (9 * df))
        changes = (t["both"]["changes"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        correlation = t["both"]["product"] / ((k * k - 1) / 12) / F.sqrt(n - 1)
        tails = [normal_tail(chi / F.sqrt(2 / (9 * df))), 2 * normal_tail(F.abs(changes)), 2 * normal_tail(F.abs(correlation))]
        # Fisher's sum of the three, chi-squared with six degrees of freedom.
        half = -sum((F.log(tail) for tail in tails), F.lit(0.0))
        return F.struct((F.exp(-half) * (1 + half + half * half / 2)).alias("as_random"), t["as_text"].alias("as_text"))

    # One-element arrays hand each step's result on by name, so nothing is computed twice.
    steps = F.array(text)
    for step in (coded, paired, judged):
        steps = F.transform(steps, step)
    return F.element_at(steps, 1)


def may_hold_secrets(text: Column) -> Column:
    """False only for texts without any secret or candidate; cheaper than looking for each kind.

    Long hex strings are candidates too. The quickest search comes first.
    """
    return text.rlike(VALUE) | F.contains(text, F.lit("AKIA")) | text.rlike(CANDIDATE)


def scanned(docs: DataFrame) -> DataFrame:
    """Add ``_base`` (spans of the named kinds) and ``_candidates`` (tested strings outside them)."""

    def spans(kind: int, matches: Column) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    def scan(text: Column) -> Column:
        assigned = F.filter(found(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["match"], ASSIGNED, 2)) >= 8)
        base = F.concat(spans(0, assigned), spans(1, found(text, ACCESS)), spans(2, found(text, HEX)))
        mixed = F.filter(found(text, CANDIDATE), lambda m: m["match"].rlike("[0-9]") & m["match"].rlike("[A-Za-z]"))
        return once(F.struct(F.array_sort(base).alias("base"), mixed.alias("mixed")), test)

    def test(one: Column) -> Column:
        named = F.transform(one["base"], lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"), F.lit(None).cast("string").alias("match")))
        # A string lies apart if no named secret before it reaches it and it reaches none after it.
        both = once(F.array_sort(F.concat(named, one["mixed"])), with_neighbours)
        apart = F.filter(both, lambda m: m["all"]["match"].isNotNull() & (m["reach"] <= m["all"]["start"]) & (m["next"] >= m["all"]["end"]))
        tested = F.transform(
            apart, lambda m: F.struct(m["all"]["start"].alias("start"), m["all"]["end"].alias("end"), randomness(m["all"]["match"]).alias("p"))
        )
        return F.struct(one["base"].alias("base"), tested.alias("candidates"))

    def with_neighbours(spans: Column) -> Column:
        far = F.lit(2**31 - 1)
        ends = F.transform(spans, lambda s: F.when(s["match"].isNull(), s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["match"].isNull(), s["start"]).otherwise(far))
        return F.arrays_zip(
            spans.alias("all"), before_each(ends, F.greatest, F.lit(0)).alias("reach"), F.reverse(before_each(starts, F.least, far)).alias("next")
        )

    # An empty text stands for those that hold nothing, null ones among them.
    text = F.when(may_hold_secrets(F.col("text")), F.col("text")).otherwise("")
    out = docs.withColumn("_scan", once(text, scan))
    return out.withColumn("_base", F.col("_scan.base")).withColumn("_candidates", F.col("_scan.candidates")).drop("_scan")


def length_class(candidate: Column) -> Column:
    """Strings of similar length: the class grows by one with every half doubling, up to 40."""
    return F.least(F.lit(40), F.floor(2 * F.log2((candidate["end"] - candidate["start"]).cast("double")))).cast("int")


def level(candidate: Column, random_least: float) -> Column:
    """The text probability in steps of a tenth of a power of e, rounded up; 0 is the largest.

    Strings that are too uneven for a random key count as text.
    """
    steps = F.least(F.lit(400), F.floor(-10 * candidate["p"]["as_text"])).cast("int")
    return F.when(candidate["p"]["as_random"] >= random_least, steps).otherwise(0)


def accepted_levels(scans: DataFrame, false_share: float, random_least: float) -> dict[int, int]:
    """For each length class the first level at which at most ``false_share`` of the finds are false.

    Counts are gathered by class and level, 41 x 401 at most, whatever the size of the corpus.
    """
    one = scans.select(F.explode("_candidates").alias("c"))
    counts = one.groupBy(length_class(F.col("c")).alias("class"), level(F.col("c"), random_least).alias("level")).count().collect()
    accepted = {}
    for size in {r["class"] for r in counts}:
        levels = sorted(((r["level"], r["count"]) for r in counts if r["class"] == size), reverse=True)
        tested, so_far = sum(n for _, n in levels), 0
        for at, n in levels:
            so_far += n
            if 2.718281828 ** (-at / 10) * tested <= false_share * so_far:
                accepted[size] = at
    return accepted


def scan_secrets(docs: DataFrame, false_share: float = 0.01, random_least: float = 0.001) -> DataFrame:
    """Add ``secrets``: spans ``(start, kind, end)`` sorted, in code points, ``kind`` an index of ``KINDS``.

    Named kinds are always reported, random strings where they lie outside of those. A null
    text counts as empty. An existing column ``secrets`` is replaced.
    """
    scans = scanned(docs)
    accepted = accepted_levels(scans, false_share, random_least)
    if not accepted:
        return scans.withColumn("secrets", F.col("_base")).drop("_base", "_candidates")
    least = F.create_map(*[F.lit(x) for pair in accepted.items() for x in pair])
    random = F.filter("_candidates", lambda c: level(c, random_least) >= F.coalesce(least[length_class(c)], F.lit(999)))
    extra = F.transform(random, lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")))
    return scans.withColumn("secrets", F.array_sort(F.concat("_base", extra))).drop("_base", "_candidates")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every secret; overlapping ones become one mark."""
    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", none, cut, lambda d: F.concat(d["out"], F.substring(F.col("text"), d["at"] + 1, F.length("text"))))
    marked = scan_secrets(set_aside(docs))
    return put_back(marked, docs, F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every stored document: counts, a checksum of the named ones, and all spans."""
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return scan_secrets(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(described(base), 256).alias("base_sha256"), described(F.col("secrets")).alias("spans"),
    )
