"""Readers: Parquet tables, CSV variants, JSON documents, literal lookups, fetched documents."""

from quarry.sources.readers import (
    lookup_table,
    read_table,
    scan_csv,
    scan_csv_named,
    scan_csv_range,
    scan_csv_typed,
    scan_delimited,
    scan_json,
    scan_parquet,
)

__all__ = [
    "lookup_table",
    "read_table",
    "scan_csv",
    "scan_csv_named",
    "scan_csv_range",
    "scan_csv_typed",
    "scan_delimited",
    "scan_json",
    "scan_parquet",
]
