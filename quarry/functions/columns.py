"""Scalar column expressions.

Exact arithmetic: power values are carried as integer thousandths (``milli_units``)
so that means and day totals are rounded once, half up, with no binary floating
point or double rounding on the way.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around scraped numbers: space, tab, carriage return, no-break space.
_EDGE_BLANKS = "[ \\t\\r\\u00a0]"
# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An archive month bound: four-digit year, slash, month 01 to 12.
_MONTH_BOUND = re.compile(r"^[0-9]{4}/(0[1-9]|1[0-2])$")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clamp_non_negative(col: Column | str) -> Column:
    """NULL and negative values become 0."""
    c = _c(col)
    return F.when(c.isNull() | (c < 0), F.lit(0.0)).otherwise(c)


def milli_units(col: Column | str) -> Column:
    """A non-negative decimal value taken to 3 decimals half up, as integer thousandths."""
    return (_c(col).cast("decimal(24,3)") * F.lit(1000)).cast("bigint")


def half_up_div(num: str, den: str) -> Column:
    """Exact integer quotient of two integer columns, rounded half up (``num >= 0``, ``den > 0``)."""
    return F.expr(f"(({num}) * 2 + ({den})) div (({den}) * 2)")


def quarter_hour(ts: Column | str) -> Column:
    """Start of the 15-minute bucket holding ``ts`` (seconds and fractions dropped)."""
    return F.window(_c(ts), "15 minutes").start


def trim_blank(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def normalize_compact_dates(col: Column | str) -> Column:
    """``YYYYMMDD`` text or integer to a date; text that does not parse fails the query."""
    return F.to_date(_c(col).cast("string"), "yyyyMMdd")


def repair_partial_dates(col: Column | str, strict: bool = True) -> Column:
    """Repair ``YYYY0000`` to 1 January of that year, then parse ``YYYYMMDD``.

    NULL stays NULL. With ``strict=False`` any other unparseable text gives NULL
    instead of failing, so callers can quarantine it.
    """
    s = _c(col).cast("string")
    repaired = F.when(
        F.substring(s, 5, 4) == "0000", F.concat(F.substring(s, 1, 4), F.lit("0101"))
    ).otherwise(s)
    if strict:
        return F.to_date(repaired, "yyyyMMdd")
    return F.try_to_date(repaired, "yyyyMMdd")


def derive_full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def first_line(col: Column | str) -> Column:
    """Text before the first line feed; NULL when the text has no line feed."""
    c = _c(col)
    return F.when(F.instr(c, "\n") > 0, F.substring_index(c, "\n", 1))


def is_decimal_text(col: Column | str) -> Column:
    return _c(col).rlike(_DECIMAL_TEXT)


def clean_numeric_text(col: Column | str) -> Column:
    """First line of a scraped cell, trimmed, with U+2212 as '-', as text (NULL if no line feed)."""
    line = first_line(col)
    trimmed = F.regexp_replace(line, f"^{_EDGE_BLANKS}+|{_EDGE_BLANKS}+$", "")
    return F.replace(trimmed, F.lit("−"), F.lit("-"))


def contains_pattern(col: Column | str, term: str) -> Column:
    """Case-insensitive containment where ``%`` and ``_`` in ``term`` are wildcards.

    Both sides are lower-cased by Spark; backslash in the term is an ordinary character.
    """
    escaped = term.replace("\\", "\\\\")
    pattern = F.concat(F.lit("%"), F.lower(F.lit(escaped)), F.lit("%"))
    return F.like(F.lower(_c(col)), pattern)


def validate_month(bound: str | None) -> str | None:
    """Check an optional ``YYYY/MM`` bound; raise ``ValueError`` on anything else."""
    if bound is None:
        return None
    if not isinstance(bound, str) or not _MONTH_BOUND.match(bound):
        raise ValueError(f"month bound must be YYYY/MM with month 01-12, got {bound!r}")
    return bound
