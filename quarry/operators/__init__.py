"""DataFrame-to-DataFrame operators used by the jobs."""

from quarry.operators.aggregates import pivot_counts, seasonal_order, union_distinct, year_spine
from quarry.operators.columns import (
    exclude_columns,
    filter_pair,
    on_grid,
    project,
    replace_columns,
    select_by_pattern,
)
from quarry.operators.ids import assign_dense_ids, next_key
from quarry.operators.nested import (
    explode_records,
    flatten_records,
    zip_arrays_to_rows,
)

__all__ = [
    "assign_dense_ids",
    "exclude_columns",
    "explode_records",
    "filter_pair",
    "flatten_records",
    "next_key",
    "on_grid",
    "pivot_counts",
    "project",
    "replace_columns",
    "seasonal_order",
    "select_by_pattern",
    "union_distinct",
    "year_spine",
    "zip_arrays_to_rows",
]
