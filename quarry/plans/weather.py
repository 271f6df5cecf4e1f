"""Weather stations: clean scraped station cells, bulk-reload measurements and report
minimum, mean and maximum temperature per station.

Means are exact: measurements are summed as integer tenths and the mean is rounded
once, half away from zero, to one decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import clean_numeric_text, half_up_div, is_decimal_text
from quarry.operators.changes import conform
from quarry.sinks import read_back, replace_table
from quarry.sources import read_table
from quarry.workspace import run_folder

WEATHER_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("measurement", T.DecimalType(3, 1))]
)
# Rows per output file of a bulk load.
BULK_FILE_ROWS = 5_000_000


def clean_stations(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numeric mean temperature per station cell, and the cells that cannot be cleaned."""
    text = stations.select("City", "Year", clean_numeric_text("Year").alias("_t"))
    good = text.where(F.col("_t").isNotNull() & is_decimal_text("_t"))
    bad = text.where(F.col("_t").isNull() | ~is_decimal_text("_t")).select(
        "City",
        "Year",
        F.when(F.col("_t").isNull(), "no line feed").otherwise("not a number").alias("reason"),
    )
    return good.select(F.col("City").alias("id"), F.col("_t").cast("double").alias("avg_temperature")), bad


def clean_station_text(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "weather-stations")
    good, bad = clean_stations(read_table(spark, data_dir, "station_text"))
    replace_table(bad, f"{run}/stations_quarantine")
    return good


def bulk_reload(measurements: DataFrame, path: str) -> DataFrame:
    """Replace the rows of the weather table, created if absent, with the measurements
    conformed to the declared types.

    A value that does not fit fails the load, and the earlier rows stay. Output files hold
    at most ``BULK_FILE_ROWS`` rows each.
    """
    spark = measurements.sparkSession
    rows = conform(measurements.select("id", "measurement"), WEATHER_SCHEMA)
    replace_table(rows, path, max_records_per_file=BULK_FILE_ROWS)
    return read_back(spark, path, WEATHER_SCHEMA)


def bulk_load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'weather')}/weather"
    return bulk_reload(read_table(spark, data_dir, "station_measurements"), path)


def half_away_tenths(total: Column, n: Column, total_name: str = "_s", n_name: str = "_n") -> Column:
    """Exact mean of integer tenths, rounded half away from zero; NULL when ``n`` is 0."""
    pos = half_up_div(total_name, n_name)
    neg = -half_up_div(f"-{total_name}", n_name)
    return F.when(n > 0, F.when(total >= 0, pos).otherwise(neg))


def summarize(weather: DataFrame) -> DataFrame:
    """Min, exact mean (one decimal, half away from zero) and max per station, by name."""
    sums = weather.groupBy(F.col("id").alias("station_name")).agg(
        F.min("measurement").alias("min"),
        F.max("measurement").alias("max"),
        F.sum((F.col("measurement") * 10).cast("bigint")).alias("_s"),
        F.count("measurement").alias("_n"),
    )
    tenths = half_away_tenths(F.col("_s"), F.col("_n"))
    return sums.select(
        "station_name",
        "min",
        (tenths.cast("decimal(20,0)") / 10).cast("decimal(8,1)").alias("mean"),
        "max",
    ).orderBy("station_name")


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "weather")
    _, bad = clean_stations(read_table(spark, data_dir, "station_text"))
    replace_table(bad, f"{run}/stations_quarantine")
    weather = bulk_reload(read_table(spark, data_dir, "station_measurements"), f"{run}/weather")
    return summarize(weather)


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per station (rank error below 0.1%)."""
    m = read_table(spark, data_dir, "station_measurements").where(F.col("measurement").isNotNull())
    return m.groupBy(F.col("id").alias("station_name")).agg(
        F.count(F.lit(1)).alias("measurements"),
        F.percentile_approx("measurement", [0.5, 0.9], 10000).alias("q"),
    ).select(
        "station_name",
        "measurements",
        F.col("q")[0].cast("decimal(3,1)").alias("p50"),
        F.col("q")[1].cast("decimal(3,1)").alias("p90"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EDGES = "'^[ ' || chr(9) || chr(13) || chr(160) || ']+|[ ' || chr(9) || chr(13) || chr(160) || ']+$'"

CLEAN_STATION_TEXT_SQL = f"""
SELECT City AS id, CAST(t AS DOUBLE) AS avg_temperature FROM (
    SELECT City, strpos(Year, chr(10)) > 0 AS has_lf,
           replace(regexp_replace(split_part(Year, chr(10), 1), {_EDGES}, '', 'g'), chr(8722), '-') AS t
    FROM station_text)
WHERE has_lf AND regexp_matches(t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
"""

BULK_LOAD_MEASUREMENTS_SQL = "SELECT id, CAST(measurement AS DECIMAL(3,1)) AS measurement FROM station_measurements"

STATION_SUMMARY_SQL = """
SELECT station_name, min, CAST(CASE WHEN n = 0 THEN NULL WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                                   ELSE -((2 * (-s) + n) // (2 * n)) END / 10 AS DECIMAL(8,1)) AS mean, max
FROM (SELECT id AS station_name, min(measurement) AS min, max(measurement) AS max,
             sum(CAST(measurement * 10 AS BIGINT)) AS s, count(measurement) AS n
      FROM station_measurements GROUP BY id)
"""
