"""Aggregations used by reports: conditional-count pivots, year spines, ordering by
calendar day, distinct values across role columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ids import assign_dense_ids


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    values: Sequence,
    names: Sequence[str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """One count column per value of ``on``; a value never seen still gets zeros.

    The values are given, so no extra job discovers them, and each cell is a
    conditional count inside one aggregation.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    cells = [F.count_if(F.col(on) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    if total:
        cells.append(F.count(F.lit(1)).alias(total))
    return df.groupBy(*keys).agg(*cells)


def year_spine(df: DataFrame, keys: Sequence[str], date_col: str, year_col: str = "year") -> DataFrame:
    """Per key group, every year from the first to one past the last, inclusive."""
    bounds = df.groupBy(*keys).agg(
        F.min(F.year(date_col)).alias("_lo"), F.max(F.year(date_col)).alias("_hi")
    ).where(F.col("_lo").isNotNull())
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", F.col("_hi") + 1)).alias(year_col))
    return spine.withColumn(year_col, F.col(year_col).cast("int"))


def month_day(date_col: str) -> Column:
    return F.date_format(F.col(date_col), "MM-dd")


def seasonal_order(df: DataFrame, category: str, date_col: str, *extra: Column) -> DataFrame:
    """Categories numbered 1, 2, ... by their earliest MM-DD in any year, then by name.

    ``extra`` aggregates are computed in the same grouping pass.
    """
    firsts = df.groupBy(category).agg(F.min(month_day(date_col)).alias("first_month_day"), *extra)
    numbered = assign_dense_ids(firsts, ["first_month_day", category], start=1, id_col="position")
    return numbered.withColumn("position", F.col("position").cast("int"))


def union_distinct(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Distinct non-NULL values found in any of ``cols`` (one scan, one aggregation)."""
    return (
        df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(out))
        .where(F.col(out).isNotNull())
        .distinct()
    )
