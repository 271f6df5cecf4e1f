"""File and literal sources.

All readers return lazy DataFrames; Catalyst pushes later filters and projections
into the Parquet scan, so callers select and filter after reading.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or many Parquet files or folders (globs allowed) as one table."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.parquet(*paths)


def _ntz(schema: T.StructType) -> T.StructType:
    """Turn inferred zoned timestamps into zoneless ones: raw exports carry local wall time."""
    return T.StructType(
        [
            T.StructField(f.name, T.TimestampNTZType(), f.nullable)
            if isinstance(f.dataType, T.TimestampType)
            else f
            for f in schema.fields
        ]
    )


def scan_csv(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """Read CSV with a header and inferred types; timestamps are read as zoneless."""
    opts = {"header": True, "inferSchema": True, "enforceSchema": False}
    opts.update(options)
    inferred = spark.read.options(**opts).csv(path).schema
    opts.pop("inferSchema")
    return spark.read.options(**opts).schema(_ntz(inferred)).csv(path)


def scan_csv_typed(
    spark: SparkSession, paths: str | Sequence[str], types: Mapping[str, T.DataType], **options
) -> DataFrame:
    """Read CSV inferring every column except those in ``types``, which are forced.

    Forcing happens in the read schema, not by a cast afterwards, so text such as a
    seed ``"07"`` or a date ``"20230102"`` keeps its exact characters.
    """
    opts = {"header": True, "inferSchema": True, "enforceSchema": False}
    opts.update(options)
    inferred = _ntz(spark.read.options(**opts).csv(paths).schema)
    unknown = set(types) - set(inferred.fieldNames())
    if unknown:
        raise ValueError(f"forced types name unknown columns: {sorted(unknown)}")
    patched = T.StructType(
        [T.StructField(f.name, types.get(f.name, f.dataType), True) for f in inferred.fields]
    )
    opts.pop("inferSchema")
    return spark.read.options(**opts).schema(patched).csv(paths)


def scan_csv_range(
    spark: SparkSession,
    template: str,
    start: int,
    stop: int,
    types: Mapping[str, T.DataType] | None = None,
    **options,
) -> DataFrame:
    """Read one CSV per value in ``range(start, stop)`` as a single table.

    ``template`` holds ``{}`` for the value, for example ``.../matches_{}.csv``. Headers
    are checked against the schema (``enforceSchema=False``), so a file whose columns are
    reordered fails the read instead of silently swapping values.
    """
    paths = [template.format(v) for v in range(start, stop)]
    if not paths:
        raise ValueError("empty range of files")
    return scan_csv_typed(spark, paths, types or {}, **options)


def scan_csv_named(
    spark: SparkSession, path: str | Sequence[str], names: Sequence[str], **options
) -> DataFrame:
    """Read a headerless CSV, naming its columns by position."""
    opts = {"header": False, "inferSchema": True}
    opts.update(options)
    df = spark.read.options(**opts).csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"file has {len(df.columns)} columns, {len(names)} names given")
    return df.toDF(*names)


def scan_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = "|",
    schema: T.StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read separator-delimited text with a header; commas inside fields stay data."""
    reader = spark.read.option("header", True).option("sep", sep).option("quote", "\u0000")
    reader = reader.options(**options)
    if schema is not None:
        reader = reader.option("enforceSchema", False).schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    multi_line: bool = True,
    **options,
) -> DataFrame:
    """Read JSON documents: one per file (``multi_line``) or per line.

    With ``lineSep`` set to a blank line, a file holds many documents over several lines each.
    """
    reader = spark.read.option("multiLine", multi_line).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str
) -> DataFrame:
    """A small dimension from literal rows (codes, labels, ranks)."""
    return spark.createDataFrame(list(rows), schema)
