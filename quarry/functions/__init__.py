"""Column expressions built from Spark's own functions, so they stay inside code generation."""

from quarry.functions.columns import (
    clamp_non_negative,
    clean_numeric_text,
    contains_pattern,
    derive_full_name,
    first_line,
    half_up_div,
    is_decimal_text,
    milli_units,
    normalize_compact_dates,
    quarter_hour,
    repair_partial_dates,
    trim_blank,
    validate_month,
)

__all__ = [
    "clamp_non_negative",
    "clean_numeric_text",
    "contains_pattern",
    "derive_full_name",
    "first_line",
    "half_up_div",
    "is_decimal_text",
    "milli_units",
    "normalize_compact_dates",
    "quarter_hour",
    "repair_partial_dates",
    "trim_blank",
    "validate_month",
]
