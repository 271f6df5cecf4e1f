"""Forecasts of solar power for the next day, made for every day of the history to show how good they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.solar import load_power_readings

RECENT_DAYS = 30
ENOUGH = 10  # recent readings; the median of fewer says less than the mean of all


def median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the middle two; null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return (at((size - 1) / 2) + at(size / 2)) / 2


def day_ahead(readings: DataFrame) -> DataFrame:
    """``readings`` (``system_id``, ``read_on``, ``power``) with ``predicted``, known before that date began.

    It is the median of what the system gave at the same time on the last 30 days, which single
    spikes and cloudy days don't move. With fewer than 10 readings on these days it is the mean of all
    earlier ones at that time, for a new system that of all systems, and 0 on the first date.
    """
    known = readings.select(
        "system_id", "read_on", "power", F.col("power").cast("double").alias("_power"),
        F.date_diff(F.to_date("read_on"), F.lit("2000-01-01").cast("date")).alias("_day"), F.date_format("read_on", "HH:mm:ss").alias("_time"),
    )
    # One row per date in each of these, however many readings a system has.
    own = Window.partitionBy("system_id", "_time").orderBy("_day")
    all_systems = Window.partitionBy("_time").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    days = known.groupBy("_time", "_day").agg(F.sum("_power").alias("sum"), F.count("_power").alias("n"))
    others = days.select("_time", "_day", (F.sum("sum").over(all_systems) / F.sum("n").over(all_systems)).alias("_others"))
    recent = F.collect_list("_power").over(own.rangeBetween(-RECENT_DAYS, -1))
    earlier = F.avg("_power").over(own.rangeBetween(Window.unboundedPreceding, -1))
    placed = known.withColumn("_recent", recent).withColumn("_earlier", earlier).join(others, ["_time", "_day"])
    predicted = F.coalesce(F.when(F.size("_recent") >= ENOUGH, median(F.col("_recent"))), "_earlier", "_others", F.lit(0.0))
    return placed.select("system_id", "read_on", "power", predicted.alias("predicted"))


def solar_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_ahead(load_power_readings(spark, data_dir))
