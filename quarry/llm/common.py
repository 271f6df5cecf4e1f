"""Pieces shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.readers import read_table
from quarry.workspace import run_folder

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
# With this setting Spark removes a query's shuffle files when it ends, not at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation of what
    came before, and what was computed once is not computed again. The shuffles behind the
    files are removed, so that disks hold those of one step at a time.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Number of words, 0 for null or blank text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace the text, and the character count where the table has one."""
    out = df.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(df.schema["n_chars"].dataType)) if "n_chars" in df.columns else out


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``source`` where there, and the other columns in one, safe from operators' own names."""
    own = [c for c in ("doc_id", "text", "source") if c in docs.columns]
    return docs.select(*own, F.struct(*[c for c in docs.columns if c != "text"]).alias("_caller"))


def put_back(df: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` as ``set_aside`` got them, with another text."""
    return with_text(df.select("_caller.*", text.alias("text")), F.col("text")).select(*docs.columns)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def before_each(values: Column, combine: Callable[[Column, Column], Column], start: Column) -> Column:
    """For each element of an array all earlier ones combined, ``start`` for the first.

    Growing an array copies it, so the elements are taken in parts, of about as many elements as
    there are parts. ``combine`` must not depend on grouping nor change a value combined with ``start``.
    """
    none = F.struct(start.alias("now"), F.array_repeat(start, 0).alias("all"))

    def scan(part: Column) -> Column:
        return F.aggregate(part, none, lambda done, v: F.struct(combine(done["now"], v).alias("now"), F.array_append(done["all"], done["now"]).alias("all")))

    def join(parts: Column) -> Column:
        earlier = scan(F.transform(parts, lambda p: p["now"]))["all"]
        return F.flatten(F.zip_with(parts, earlier, lambda p, before: F.transform(p["all"], lambda v: combine(before, v))))

    def split(v: Column) -> Column:
        size = F.greatest(F.lit(50), F.ceil(F.sqrt(F.size(v)))).cast("int")
        starts = F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), size)
        return once(F.transform(starts, lambda i: scan(F.slice(v, i, size))), join)

    return once(values, split)
