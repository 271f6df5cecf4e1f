"""quarry: composable PySpark jobs that turn raw exports into clean, checked tables and reports.

Subpackages:

- ``sources``   readers for Parquet, CSV, JSON and fetched documents
- ``sinks``     table writes with explicit create / replace / append semantics
- ``functions`` column expressions (cleaning, clamping, date repair, search patterns)
- ``operators`` DataFrame-to-DataFrame operators (resampling, dense ids, range and
  as-of joins, pivots, conflict-aware inserts, quality checks)
- ``plans``     end-to-end jobs per domain (solar, tariffs, meters, irradiance, tennis,
  chess, weather, flowers, flights)
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
