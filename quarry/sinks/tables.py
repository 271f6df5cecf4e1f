"""Parquet tables addressed by folder.

Each write is one Spark job whose files become visible at job commit, so readers
never see a half-written set of files. Overwriting a folder that the same plan reads
would delete the input before it is read; every overwrite refuses such a target.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _norm(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
    return path.rstrip("/")


def _refuse_self_overwrite(df: DataFrame, path: str) -> None:
    target = _norm(path) + "/"
    for f in df.inputFiles():
        if _norm(f).startswith(target) or _norm(f) == target.rstrip("/"):
            raise ValueError(f"refusing to overwrite {path}: the query reads from it")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table, optionally with its declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    compression: str = "snappy",
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Publish a query result as a Parquet folder."""
    if mode == "overwrite":
        _refuse_self_overwrite(df, path)
    writer = df.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Create the table from ``df`` unless it exists; an existing table stays untouched.

    Returns True when the table was created by this call.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        return False
    # A folder without a table is what a failed write leaves; "ignore" would stop at it.
    df.write.mode("append").parquet(path)
    return True


def create_table(df: DataFrame, path: str) -> str:
    """Create the table; fail without changes if it already exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_table(df: DataFrame, path: str, max_records_per_file: int | None = None) -> str:
    """Full refresh: the table holds exactly the rows of ``df`` afterwards.

    Over an existing table the rows are first written beside it, so a query that fails
    leaves the old rows readable. Should the final copy be cut off, the complete new rows
    are still in ``<path>.new-<id>``.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        return write_parquet(df, path, max_records_per_file=max_records_per_file)
    _refuse_self_overwrite(df, path)
    beside = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    write_parquet(df, beside)
    write_parquet(spark.read.schema(df.schema).parquet(beside), path, max_records_per_file=max_records_per_file)
    folder = spark._jvm.org.apache.hadoop.fs.Path(beside)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return path


def append_rows(df: DataFrame, path: str, max_records_per_file: int | None = None) -> str:
    """Append the rows of ``df``; earlier rows are kept."""
    return write_parquet(df, path, mode="append", max_records_per_file=max_records_per_file)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing its rows."""
    df.createOrReplaceTempView(name)
    return df


def export_tables(tables: Sequence[tuple[str, DataFrame]], folder: str) -> dict[str, str]:
    """Write each table, in the given order (parents first), as ZSTD Parquet below ``folder``."""
    out = {}
    for name, df in tables:
        out[name] = write_parquet(df, f"{folder.rstrip('/')}/{name}", compression="zstd")
    return out


def restore_tables(
    spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType]
) -> dict[str, DataFrame]:
    """Read exported tables back with their declared schemas."""
    return {
        name: spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}")
        for name, schema in schemas.items()
    }
