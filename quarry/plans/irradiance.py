"""Solar irradiance forecasts: one row per forecast hour, and forecast irradiance set
against measured power of the system at the document's location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.nested import zip_arrays_to_rows
from quarry.sources import read_table

# Forecast time stamps: local wall time without seconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
# A forecast belongs to the nearest system at most this far away, in degrees.
MOST_DEGREES = 0.05


def hourly_rows(docs: DataFrame) -> DataFrame:
    """Pair each document's hourly times and irradiance values by position."""
    rows = zip_arrays_to_rows(
        docs,
        {"_time": F.col("hourly.time"), "ghi": F.col("hourly.shortwave_radiation_instant")},
        ["latitude", "longitude", "timezone"],
    )
    return rows.select(
        "latitude",
        "longitude",
        "timezone",
        "position",
        F.to_timestamp_ntz(F.col("_time"), F.lit(TIME_FORMAT)).alias("time"),
        "ghi",
    )


def irradiance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_rows(read_table(spark, data_dir, "irradiance_docs"))


def _cell(deg: str):
    return F.floor(F.col(deg) / MOST_DEGREES).cast("bigint")


def nearest_systems(locations: DataFrame, systems: DataFrame) -> DataFrame:
    """For each (latitude, longitude), the nearest system within ``MOST_DEGREES``.

    Cells are as wide as that distance, so an equi-join on the cell finds every such system
    in the 3 x 3 cells around a location, and no pair of far-apart rows is ever compared.
    """
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probes = locations.select(
        "latitude",
        "longitude",
        F.explode(offsets).alias("_dy"),
    ).select(
        "*", F.explode(offsets).alias("_dx")
    ).select(
        "latitude",
        "longitude",
        (_cell("latitude") + F.col("_dy")).alias("_cy"),
        (_cell("longitude") + F.col("_dx")).alias("_cx"),
    )
    sites = systems.select(
        F.col("system_id"),
        F.col("latitude").alias("_slat"),
        F.col("longitude").alias("_slon"),
        "dc_capacity_kw",
        _cell("latitude").alias("_cy"),
        _cell("longitude").alias("_cx"),
    )
    near = probes.join(sites, ["_cy", "_cx"]).withColumn(
        "_d2",
        (F.col("latitude") - F.col("_slat")) ** 2 + (F.col("longitude") - F.col("_slon")) ** 2,
    )
    nearest = F.min_by(F.struct("system_id", "dc_capacity_kw"), F.struct("_d2", "system_id"))
    return (
        near.where(F.col("_d2") <= MOST_DEGREES**2)
        .groupBy("latitude", "longitude")
        .agg(nearest.alias("_nearest"))
        .select("latitude", "longitude", "_nearest.*")
    )


def hourly_power(readings: DataFrame) -> DataFrame:
    """Mean power in W per system and hour from 15-minute readings."""
    return readings.groupBy(
        "system_id", F.window("read_on", "1 hour").start.alias("time")
    ).agg(F.avg(F.col("power").cast("double")).alias("power_w"))


def irradiance_power_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast irradiance next to the measured hourly power of the nearest system.

    ``performance_ratio`` is (power / capacity) / (irradiance / 1000 W/m2): the share
    of the rated output that the sunlight would give; NULL without irradiance or
    capacity. Forecast times and readings are both taken as local wall time. Forecast hours
    without a system nearby, or without readings, stay with NULLs.
    """
    from quarry.plans.solar import load_power_readings

    hourly = hourly_rows(read_table(spark, data_dir, "irradiance_docs"))
    listing = read_table(spark, data_dir, "pv_systems").groupBy("system_id").agg(
        F.min(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))).alias("_place"),
        F.max("dc_capacity_kw").alias("dc_capacity_kw"),
    ).select("system_id", "_place.*", "dc_capacity_kw")
    sites = nearest_systems(hourly.select("latitude", "longitude").distinct(), listing)
    power = hourly_power(load_power_readings(spark, data_dir))
    joined = hourly.join(sites, ["latitude", "longitude"], "left").join(power, ["system_id", "time"], "left")
    ratio = (F.col("power_w") / 1000 / F.col("dc_capacity_kw")) / (F.col("ghi") / 1000)
    return joined.select(
        "system_id",
        "time",
        "ghi",
        "power_w",
        "dc_capacity_kw",
        F.when((F.col("ghi") > 0) & (F.col("dc_capacity_kw") > 0), ratio).alias("performance_ratio"),
    )


IRRADIANCE_HOURLY_SQL = """
SELECT latitude, longitude, timezone, CAST(i - 1 AS INTEGER) AS position,
       CAST(strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS time,
       hourly.shortwave_radiation_instant[i] AS ghi
FROM (SELECT *, unnest(generate_series(1, greatest(len(hourly.time), len(hourly.shortwave_radiation_instant)))) AS i
      FROM irradiance_docs)
"""
