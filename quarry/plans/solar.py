"""Solar readings: systems dimension, validated 15-minute readings and daily energy.

Raw inverter exports are dirty: NULL and negative power, arbitrary seconds, repeated
and late rows, and sites missing from the system listing. The job

1. builds the systems dimension (one usable name per system id),
2. clamps power to >= 0 at 3 decimals and resamples it to exact 15-minute means for
   known systems, quarantining readings of unknown systems,
3. checks the readings' key, not-null and power >= 0 constraints before writing,
4. reports kWh per system and day.

Power is carried as integer thousandths of a watt, so every mean and every daily
total is rounded exactly once, half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import clamp_non_negative, half_up_div, milli_units, quarter_hour, trim_blank
from quarry.operators.changes import delete_where
from quarry.operators.columns import on_grid
from quarry.operators.ids import assign_dense_ids
from quarry.operators.quality import (
    ForeignKey,
    NotNull,
    Predicate,
    SingleValuePerKey,
    Unique,
    quality_report,
    require_passed,
    same_rows,
)
from quarry.operators.resample import bucket_sums, mean_from_sums
from quarry.sinks import append_rows, export_tables, read_back, replace_table, restore_tables
from quarry.sources import read_table
from quarry.workspace import run_concurrently, run_folder

SYSTEMS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), False)]
)
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("system_id", T.LongType(), False),
        T.StructField("read_on", T.TimestampNTZType(), False),
        T.StructField("power", T.DecimalType(10, 3), False),
    ]
)
RAW_POWER_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("ac_power", T.DoubleType()),
    ]
)


def read_raw_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings read with their declared schema."""
    return spark.read.schema(RAW_POWER_SCHEMA).parquet(f"{data_dir.rstrip('/')}/power_raw.parquet")


# ---------------------------------------------------------------- systems


def build_systems(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Systems dimension from the repeated listing, and the systems quarantined.

    A name counts when it is not NULL and not blank after trimming. Of several usable
    names the smallest in binary order is kept, so reruns give the same table.
    """
    named = listing.select(
        F.col("system_id"), trim_blank("system_public_name").alias("name")
    )
    usable = F.when(F.col("name") != "", F.col("name"))
    per_system = named.groupBy("system_id").agg(F.min(usable).alias("name"))
    systems = per_system.where(F.col("name").isNotNull()).select(
        F.col("system_id").cast("bigint").alias("id"), "name"
    )
    quarantine = per_system.where(F.col("name").isNull()).select(
        F.col("system_id").alias("id"), F.lit("no usable name").alias("reason")
    )
    return systems, quarantine


def load_solar_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the systems table (replacing its rows) and quarantine unnamed systems."""
    run = run_folder(spark, "solar-systems")
    systems, quarantine = build_systems(read_table(spark, data_dir, "pv_systems"))
    replace_table(systems, f"{run}/systems")
    replace_table(quarantine, f"{run}/systems_quarantine")
    return read_back(spark, f"{run}/systems", SYSTEMS_SCHEMA)


# ---------------------------------------------------------------- readings


def _known(raw: DataFrame, systems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those of known systems and those quarantined.

    The systems dimension grows with the number of sites, not with readings, so Spark
    broadcasts it as long as it is small and the raw rows stay where they are.
    """
    ids = systems.select(F.col("id").alias("site_id"))
    known = raw.join(ids, "site_id", "left_semi")
    unknown = raw.join(ids, "site_id", "left_anti").withColumn(
        "reason", F.lit("unknown system")
    )
    return known, unknown


def resample_readings(known_raw: DataFrame) -> DataFrame:
    """15-minute mean of clamped power per system; empty buckets give no row."""
    sums = bucket_sums(
        known_raw.withColumnRenamed("site_id", "system_id"),
        ["system_id"],
        quarter_hour("date_time"),
        milli_units(clamp_non_negative("ac_power")),
    )
    return mean_from_sums(sums)


def readings_checks(readings: DataFrame) -> list:
    return [
        NotNull("system_id"),
        NotNull("read_on"),
        NotNull("power"),
        Predicate("check_power_non_negative", "power", F.col("power") >= 0),
        Unique(("system_id", "read_on")),
    ]


def build_readings(raw: DataFrame, systems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resampled readings of known systems and the quarantined raw rows."""
    known, unknown = _known(raw, systems)
    return resample_readings(known), unknown


def write_checked_readings(readings: DataFrame, path: str) -> DataFrame:
    """Materialize the readings once, refuse them if a constraint fails, then write.

    Files are written sorted by (system, time), so Parquet row-group statistics let
    later filters on a system or a period skip most of the table.
    """
    staged = readings.checkpoint(eager=True)
    require_passed(quality_report(staged, readings_checks(staged)), "readings batch")
    replace_table(staged.sortWithinPartitions("system_id", "read_on"), path)
    return read_back(readings.sparkSession, path, READINGS_SCHEMA)


def run_solar_job(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    """Systems, validated readings and the daily report, each written below ``run``."""
    raw = read_raw_power(spark, data_dir)
    systems, no_name = build_systems(read_table(spark, data_dir, "pv_systems"))
    replace_table(systems, f"{run}/systems")
    replace_table(no_name, f"{run}/systems_quarantine")
    systems = read_back(spark, f"{run}/systems", SYSTEMS_SCHEMA)
    readings, unknown = build_readings(raw, systems)
    replace_table(unknown, f"{run}/readings_quarantine")
    readings = write_checked_readings(readings, f"{run}/readings")
    replace_table(daily_energy(readings), f"{run}/daily_energy")
    return {
        "systems": systems,
        "readings": readings,
        "daily_energy": read_back(spark, f"{run}/daily_energy"),
    }


def daily_energy(readings: DataFrame) -> DataFrame:
    """kWh per system and calendar day: sum of 15-minute mean watts / 4 / 1000, 2 decimals half up."""
    sums = readings.groupBy("system_id", F.to_date("read_on").alias("day")).agg(
        F.sum((F.col("power") * 1000).cast("bigint")).alias("milli")
    )
    centi = half_up_div("milli", "40000")
    return sums.select(
        "system_id", "day", (centi.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("kwh")
    )


def load_power_readings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clean, resample, check and write the readings table (in ``folder``, if given); return it."""
    run = folder or run_folder(spark, "solar-readings")
    systems, _ = build_systems(read_table(spark, data_dir, "pv_systems"))
    readings, unknown = build_readings(read_raw_power(spark, data_dir), systems)
    replace_table(unknown, f"{run}/readings_quarantine")
    return write_checked_readings(readings, f"{run}/readings")


def solar_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole solar job; returns the daily kWh report."""
    return run_solar_job(spark, data_dir, run_folder(spark, "solar"))["daily_energy"]


def grid_readings(raw: DataFrame, systems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings kept as measured when their minute lies on the quarter-hour grid.

    Seconds are ignored, so 10:15:30 stays (with its seconds). Rows sharing a system
    and exact time become their exact mean.
    """
    known, unknown = _known(raw, systems)
    kept = delete_where(known, ~on_grid("date_time"))
    sums = (
        kept.select(
            F.col("site_id").alias("system_id"),
            F.col("date_time").alias("read_on"),
            milli_units(clamp_non_negative("ac_power")).alias("_milli"),
        )
        .groupBy("system_id", "read_on")
        .agg(F.sum("_milli").alias("sum_milli"), F.count(F.lit(1)).alias("rows"))
    )
    return mean_from_sums(sums), unknown


def load_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append on-grid readings to the readings table; quarantine unknown systems."""
    run = run_folder(spark, "solar-grid")
    systems, _ = build_systems(read_table(spark, data_dir, "pv_systems"))
    readings, unknown = grid_readings(read_raw_power(spark, data_dir), systems)
    replace_table(unknown, f"{run}/readings_quarantine")
    append_rows(readings, f"{run}/readings")
    return read_back(spark, f"{run}/readings", READINGS_SCHEMA)


# ---------------------------------------------------------------- checks


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Per system and day: quarter hours from the first to the last reading, how many
    hold a reading and how many are missing (logger outages within the day)."""
    per_day = readings.groupBy("system_id", F.to_date("read_on").alias("day")).agg(
        F.min("read_on").alias("first_reading"),
        F.max("read_on").alias("last_reading"),
        F.count(F.lit(1)).alias("present_slots"),
    )
    expected = (
        F.timestamp_diff("MINUTE", F.col("first_reading"), F.col("last_reading")) / 15 + 1
    ).cast("bigint")
    return per_day.select(
        "system_id",
        "day",
        "first_reading",
        "last_reading",
        expected.alias("expected_slots"),
        "present_slots",
        (expected - F.col("present_slots")).alias("missing_slots"),
    )


def readings_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing quarter hours per system and day in the resampled readings."""
    systems, _ = build_systems(read_table(spark, data_dir, "pv_systems"))
    readings, _ = build_readings(read_raw_power(spark, data_dir), systems)
    return reading_gaps(readings)



def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per site that has no entry in the systems dimension."""
    systems, _ = build_systems(read_table(spark, data_dir, "pv_systems"))
    _, unknown = _known(read_raw_power(spark, data_dir), systems)
    return unknown.groupBy("site_id").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """(site, exact time) keys occurring more than once, with their distinct power values.

    Two aggregation levels, each combined map-side before its shuffle: first per
    (key, power value), then per key. A key holding a large share of the rows is thus
    reduced inside every task before it is shuffled, never sent whole to one task.
    """
    per_value = raw.groupBy("site_id", "date_time", "ac_power").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("site_id", "date_time")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("power_values"))
        .where(F.col("row_count") > 1)
        .select(
            "site_id",
            F.col("date_time").alias("read_on"),
            F.col("row_count").cast("bigint"),
            F.col("power_values").cast("bigint"),
        )
    )


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(read_raw_power(spark, data_dir))


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings and systems constraints run against the raw data."""
    listing = read_table(spark, data_dir, "pv_systems")
    systems, _ = build_systems(listing)
    raw = read_raw_power(spark, data_dir).select(
        F.col("site_id").alias("system_id"),
        F.col("date_time").alias("read_on"),
        F.col("ac_power").alias("power"),
    )
    checks = readings_checks(raw)[:4] + [
        Unique(("system_id", "read_on"), target="system_id+read_on"),
        ForeignKey(("system_id",), systems, ("id",), target="system_id"),
    ]
    readings_part = quality_report(raw, checks)
    systems_part = quality_report(
        listing,
        [
            NotNull("system_public_name", target="systems.name"),
            SingleValuePerKey("system_id", "system_public_name", target="systems.id"),
        ],
    )
    return readings_part.unionByName(systems_part)


# ---------------------------------------------------------------- ids, export, quantiles


def assign_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings appended to an empty id-keyed table: dense ids from 0 in (system, time) order."""
    systems, _ = build_systems(read_table(spark, data_dir, "pv_systems"))
    readings, _ = build_readings(read_raw_power(spark, data_dir), systems)
    numbered = assign_dense_ids(readings, ["system_id", "read_on"], start=0)
    return numbered.select("id", "system_id", "read_on", "power")


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of positive power per site (rank error < 0.1%)."""
    raw = read_raw_power(spark, data_dir).where(F.col("ac_power") > 0)
    return raw.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("positive_rows"),
        F.percentile_approx("ac_power", [0.5, 0.95], 10000).alias("q"),
    ).select(
        "site_id",
        "positive_rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
    )


def export_solar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export systems, prices and readings as ZSTD Parquet (parents first) and restore them."""
    from quarry.plans.tariffs import PRICES_SCHEMA, load_prices

    run = run_folder(spark, "solar-export")
    tables, prices = run_concurrently(
        lambda: run_solar_job(spark, data_dir, f"{run}/tables"),
        lambda: load_prices(spark, data_dir, f"{run}/tables"),
    )
    written = [
        ("systems", tables["systems"]),
        ("prices", prices),
        ("readings", tables["readings"]),
    ]
    export_tables(written, f"{run}/export")
    schemas = {"systems": SYSTEMS_SCHEMA, "prices": PRICES_SCHEMA, "readings": READINGS_SCHEMA}
    restored = restore_tables(spark, f"{run}/export", schemas)
    rows = []
    for name, df in written:
        back = restored[name]
        rows.append((name, back.count(), same_rows(df, back)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, restored boolean")


# ---------------------------------------------------------------- reference SQL
# The same results written as plain SQL over the raw tables (DuckDB dialect), used
# by the test suite to check the Spark jobs.

_SYSTEMS_CTE = r"""
systems AS (
    SELECT CAST(system_id AS BIGINT) AS id,
           min(nullif(regexp_replace(system_public_name, '^\s+|\s+$', '', 'g'), '')) AS name
    FROM pv_systems
    GROUP BY system_id
    HAVING min(nullif(regexp_replace(system_public_name, '^\s+|\s+$', '', 'g'), '')) IS NOT NULL
)"""

_BUCKETS_CTE = """
buckets AS (
    SELECT site_id AS system_id,
           time_bucket(INTERVAL 15 MINUTE, date_time) AS read_on,
           sum(CAST(CAST(CASE WHEN ac_power IS NULL OR ac_power < 0 THEN 0 ELSE ac_power END
                         AS DECIMAL(24,3)) * 1000 AS BIGINT)) AS s,
           count(*) AS n
    FROM power_raw
    WHERE site_id IN (SELECT id FROM systems)
    GROUP BY ALL
),
readings AS (
    SELECT system_id, read_on, (2 * s + n) // (2 * n) AS milli FROM buckets
)"""

SYSTEMS_SQL = f"WITH {_SYSTEMS_CTE} SELECT id, name FROM systems"

READINGS_SQL = f"""
WITH {_SYSTEMS_CTE}, {_BUCKETS_CTE}
SELECT system_id, read_on, CAST(milli / 1000 AS DECIMAL(10,3)) AS power FROM readings
"""

DAILY_ENERGY_SQL = f"""
WITH {_SYSTEMS_CTE}, {_BUCKETS_CTE}
SELECT system_id, CAST(read_on AS DATE) AS day,
       CAST(((sum(milli) + 20000) // 40000) / 100 AS DECIMAL(18,2)) AS kwh
FROM readings GROUP BY ALL
"""

GRID_READINGS_SQL = f"""
WITH {_SYSTEMS_CTE},
grid AS (
    SELECT site_id AS system_id, date_time AS read_on,
           sum(CAST(CAST(CASE WHEN ac_power IS NULL OR ac_power < 0 THEN 0 ELSE ac_power END
                         AS DECIMAL(24,3)) * 1000 AS BIGINT)) AS s,
           count(*) AS n
    FROM power_raw
    WHERE site_id IN (SELECT id FROM systems) AND minute(date_time) IN (0, 15, 30, 45)
    GROUP BY ALL
)
SELECT system_id, read_on, CAST(((2 * s + n) // (2 * n)) / 1000 AS DECIMAL(10,3)) AS power FROM grid
"""

ORPHAN_READINGS_SQL = f"""
WITH {_SYSTEMS_CTE}
SELECT site_id, count(*) AS row_count FROM power_raw
WHERE site_id NOT IN (SELECT id FROM systems) GROUP BY site_id
"""

DUPLICATE_READING_KEYS_SQL = """
SELECT site_id, date_time AS read_on, count(*) AS row_count,
       count(DISTINCT ac_power) + max(CASE WHEN ac_power IS NULL THEN 1 ELSE 0 END) AS power_values
FROM power_raw GROUP BY site_id, date_time HAVING count(*) > 1
"""

READING_IDS_SQL = f"""
WITH {_SYSTEMS_CTE}, {_BUCKETS_CTE}
SELECT CAST(row_number() OVER (ORDER BY system_id, read_on) - 1 AS BIGINT) AS id,
       system_id, read_on, CAST(milli / 1000 AS DECIMAL(10,3)) AS power
FROM readings
"""

READINGS_QUALITY_SQL = f"""
WITH {_SYSTEMS_CTE},
checks AS (
    SELECT 'not_null' AS test, 'system_id' AS target, count(*) FILTER (WHERE site_id IS NULL) AS failures FROM power_raw
    UNION ALL SELECT 'not_null', 'read_on', count(*) FILTER (WHERE date_time IS NULL) FROM power_raw
    UNION ALL SELECT 'not_null', 'power', count(*) FILTER (WHERE ac_power IS NULL) FROM power_raw
    UNION ALL SELECT 'check_power_non_negative', 'power', count(*) FILTER (WHERE ac_power < 0) FROM power_raw
    UNION ALL SELECT 'unique', 'system_id+read_on', count(*) FROM (
        SELECT site_id, date_time FROM power_raw
        WHERE site_id IS NOT NULL AND date_time IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'foreign_key', 'system_id', count(*) FROM power_raw
        WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT id FROM systems)
    UNION ALL SELECT 'not_null', 'systems.name', count(*) FILTER (WHERE system_public_name IS NULL) FROM pv_systems
    UNION ALL SELECT 'unique', 'systems.id', count(*) FROM (
        SELECT system_id FROM pv_systems GROUP BY system_id
        HAVING count(DISTINCT system_public_name) + max(CASE WHEN system_public_name IS NULL THEN 1 ELSE 0 END) > 1)
)
SELECT test, target, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
"""

READINGS_GAP_REPORT_SQL = f"""
WITH {_SYSTEMS_CTE}, {_BUCKETS_CTE}
SELECT system_id, CAST(read_on AS DATE) AS day, min(read_on) AS first_reading, max(read_on) AS last_reading,
       CAST(date_diff('minute', min(read_on), max(read_on)) / 15 + 1 AS BIGINT) AS expected_slots,
       count(*) AS present_slots,
       CAST(date_diff('minute', min(read_on), max(read_on)) / 15 + 1 AS BIGINT) - count(*) AS missing_slots
FROM readings GROUP BY ALL
"""


def _export_sql() -> str:
    from quarry.plans.tariffs import _WALK_CTE

    return f"""
WITH RECURSIVE {_WALK_CTE}, {_SYSTEMS_CTE}, {_BUCKETS_CTE}
SELECT 'systems' AS table_name, (SELECT count(*) FROM systems) AS row_count, true AS restored
UNION ALL SELECT 'prices', (SELECT count(*) FROM prices), true
UNION ALL SELECT 'readings', (SELECT count(*) FROM readings), true
"""


EXPORT_SOLAR_TABLES_SQL = _export_sql()
