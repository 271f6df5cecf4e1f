"""Column-level operators: projection with renames, in-place replacement, exclusion,
selection by name pattern, and row filters with non-obvious semantics."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Select and rename: ``project(df, read_on="Date-Time")`` keeps only the named outputs."""
    return df.select(*[(F.col(f"`{v}`") if isinstance(v, str) else v).alias(k) for k, v in exprs.items()])


def replace_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Change columns' values (and types) in place, keeping their positions."""
    unknown = set(exprs) - set(df.columns)
    if unknown:
        raise ValueError(f"cannot replace unknown columns: {sorted(unknown)}")
    return df.withColumns(exprs)


def exclude_columns(df: DataFrame, *names: str) -> DataFrame:
    """All columns except ``names``; naming an unknown column is an error."""
    unknown = set(names) - set(df.columns)
    if unknown:
        raise ValueError(f"cannot exclude unknown columns: {sorted(unknown)}")
    return df.drop(*names)


def select_by_pattern(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Keep the columns whose names match none of the regular expressions.

    Matching is unanchored (``w_`` also drops ``draw_size``); anchor with ``^`` to avoid it.
    """
    patterns = [re.compile(p) for p in exclude]
    kept = [c for c in df.columns if not any(p.search(c) for p in patterns)]
    return df.select(*[F.col(f"`{c}`") for c in kept])


def filter_pair(df: DataFrame, cols: tuple[str, str], a: str, b: str) -> DataFrame:
    """Rows where the two role columns hold ``a`` and ``b`` in either order."""
    x, y = F.col(cols[0]), F.col(cols[1])
    return df.where(((x == a) & (y == b)) | ((x == b) & (y == a)))


def on_grid(ts: Column | str, minutes: Sequence[int] = (0, 15, 30, 45)) -> Column:
    """True when the minute of ``ts`` is one of ``minutes``; seconds are ignored."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.minute(c).isin(*minutes)
