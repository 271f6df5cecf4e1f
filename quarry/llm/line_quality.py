"""Line-first cleaning: drop bad lines, then reject documents that lost too much.

A line fails if it is navigation (links separated by bars), boilerplate (largely stock
phrases of web pages) or not prose by its punctuation (no sentence end, or strewn with
symbols). A long line may hold a few separators or stock phrases, as articles do. Text wrapped
at a fixed width ends its lines in mid-sentence, so a line of some words passes where its
paragraph has a sentence end, and scripts that mark none need none. What remains is the
cleaned text. Everything is built-in column functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import SPACE, WORD, documents, once, put_back, set_aside, word_count

SENTENCE_END = r"[.!?:…。！？؟।]"
# Scripts that end sentences with a space or with marks of their own.
UNMARKED = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
PARAGRAPH_END = r"\n(?=[\x20\x09\x0B-\x0D]*\n)"
WRAPPED_WORDS = 6  # A shorter line without a sentence end is a heading, a menu entry or a list.
SEPARATOR = r"[|»›>•·]"
NAVIGATION = rf"(?:{SEPARATOR}.*){{3}}"
QUOTED = r"«[^«»]*»|»[^«»]*«|‹[^‹›]*›|›[^‹›]*‹"
SYMBOLS = r"[#*$%&|<>]+"
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "cookie settings", "enable javascript",
    "privacy policy", "terms of service", "terms of use", "click here", "read more", "sign up", "log in",
    "subscribe to our newsletter", "share this", "back to top", "skip to content", "follow us on",
)
STOCK_PHRASE = rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}_])"


def visible(text: Column) -> Column:
    """Number of characters that are not ASCII white space."""
    return F.length(F.regexp_replace(text, SPACE, "")).cast("bigint")


def symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint")


def has_stock_phrase(text: Column) -> Column:
    # The function over one element lowers the text once for all phrases.
    return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, (F.contains(low, F.lit(p)) for p in BOILERPLATE)))


def is_boilerplate(line: Column) -> Column:
    """More than a third of the words belong to stock phrases."""
    phrases = F.regexp_extract_all(F.lower(line), F.lit(STOCK_PHRASE), F.lit(0))
    return has_stock_phrase(line) & (3 * word_count(F.array_join(phrases, " ")) > word_count(line))


def is_navigation(line: Column) -> Column:
    """At least three separators, and one for fewer than six words; quotation marks in pairs are none."""
    separators = F.regexp_count(F.regexp_replace(line, QUOTED, ""), F.lit(SEPARATOR))
    return line.rlike(NAVIGATION) & (separators >= 3) & (6 * separators > word_count(line))


def good_lines(text: Column, symbol_share: float) -> Column:
    """The lines that pass every rule; blank lines do."""
    def well_formed(line: Column, sentences: Column) -> Column:
        wrapped = sentences & (word_count(line) >= WRAPPED_WORDS)
        prose = (line.rlike(SENTENCE_END) | wrapped | line.rlike(UNMARKED)) & (symbols(line) <= symbol_share * F.length(line))
        return ~line.rlike(r"[^\x20\x09-\x0D]") | (prose & ~is_navigation(line))

    def formed_lines(paragraph: Column) -> Column:
        return once(paragraph.rlike(SENTENCE_END), lambda s: F.filter(F.split(paragraph, "\n"), lambda line: well_formed(line, s)))

    formed = F.flatten(F.transform(F.split(text, PARAGRAPH_END), formed_lines))
    # Most texts hold no stock phrase at all, which saves the search line by line.
    return F.when(has_stock_phrase(text), F.filter(formed, lambda line: ~is_boilerplate(line))).otherwise(formed)


def word_windows(words: Column) -> Column:
    """Every three-word window with its place, sorted, so that equal windows are neighbours."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    columns = [F.slice(words, F.lit(i), n) for i in (1, 2, 3)]
    return F.sort_array(F.arrays_zip(*columns, F.slice(F.sequence(F.lit(0), F.size(words)), F.lit(1), n)))


def measured(docs: DataFrame) -> DataFrame:
    """Add the document measures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).withColumn("_lines", lines)
    out = out.withColumn("_windows", word_windows(F.col("_words")))
    same = lambda a, b: (a["0"] == b["0"]) & (a["1"] == b["1"]) & (a["2"] == b["2"])
    twins = F.zip_with(
        "_windows", F.slice("_windows", F.lit(2), F.size("_windows")), lambda a, b: F.when(same(a, b), F.array(a["3"], b["3"]))
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    out = out.withColumn("_places", places)
    after = F.slice("_places", F.lit(2), F.size("_places"))
    covered = F.aggregate(
        F.zip_with("_places", after, lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))), F.lit(0), lambda a, b: a + b
    )
    return out.select(
        "*", F.size("_words").cast("bigint").alias("n_words"), visible(text).alias("word_chars"), symbols(text).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"),
    ).drop("_words", "_lines", "_windows", "_places")


def judge_lines(docs: DataFrame, most_lost: float = 0.5, symbol_share: float = 0.1) -> DataFrame:
    """Add the measures, ``base_failed``, ``cleaned`` (the lines that pass) and ``kept``.

    A document fails the base rules with fewer than 50 words, or with more than half of them
    in repeated three-word windows. Otherwise it is kept unless more than ``most_lost`` of
    its visible characters were in failing lines. Null texts have no words and fail.
    Columns of these names are replaced.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "kept"]
    out = measured(docs.drop(*own))
    out = out.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    text = F.coalesce("text", F.lit(""))
    out = out.withColumn("cleaned", F.array_join(good_lines(text, symbol_share), "\n"))
    lost = F.col("word_chars") - visible(F.col("cleaned"))
    return out.withColumn("kept", ~F.col("base_failed") & (lost <= most_lost * F.col("word_chars")))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, each with its cleaned text."""
    # Spark would copy the rules into a filter below the projections, once per mention of each
    # measure. It leaves filters alone that need a column which is new in every run.
    judged = judge_lines(set_aside(docs)).withColumn("_row", F.monotonically_increasing_id())
    kept = judged.where(F.col("kept") & (F.col("_row") >= 0))
    return put_back(kept, docs, F.col("cleaned"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return judge_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
