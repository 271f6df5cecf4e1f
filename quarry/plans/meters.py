"""Household meters: align four single-channel series into one wide table and total
each channel's energy per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import half_up_div
from quarry.sources import read_table, scan_csv

# Meter channels, in output column order.
CHANNELS = ("consumption", "production", "import", "export")
# Samples are power over 5-minute slots: reading / 12 is the slot's energy in Wh.
SLOTS_PER_HOUR = 12


def align_channels(samples: DataFrame) -> DataFrame:
    """Full outer alignment of the channels on (meter, time) as one aggregation.

    Each cell is the largest non-NULL reading of its channel at that time. One shuffle
    replaces the three full outer joins a join chain would need.
    """
    known = samples.where(F.col("channel").isin(*CHANNELS))
    return known.groupBy("meter_id", "ts").agg(
        *[F.max(F.when(F.col("channel") == c, F.col("reading"))).alias(c) for c in CHANNELS]
    )


def meter_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_channels(read_table(spark, data_dir, "meter_samples"))


def daily_balance(aligned: DataFrame) -> DataFrame:
    """Wh per meter, day and channel (3 decimals half up) and self-use."""
    sums = aligned.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHANNELS]
    )
    wh = {
        f"{c}_wh": F.round(F.col(c).cast("decimal(30,0)") / SLOTS_PER_HOUR, 3).cast("decimal(20,3)")
        for c in CHANNELS
    }
    return sums.select("meter_id", "day", *[v.alias(k) for k, v in wh.items()]).withColumn(
        "self_use_wh", F.col("production_wh") - F.col("export_wh")
    )


def meter_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_balance(meter_alignment(spark, data_dir))


def read_channel_files(spark: SparkSession, folder: str) -> DataFrame:
    """Samples from one set of CSV files per channel; a channel's files may hold a header only."""
    samples = None
    for channel in CHANNELS:
        rows = scan_csv(spark, f"{folder}/{channel}").select(
            F.col("meter_id").cast("bigint"), F.lit(channel).alias("channel"), F.col("ts").cast("timestamp_ntz"),
            F.col("reading").cast("int"),
        )
        samples = rows if samples is None else samples.unionByName(rows)
    return samples


def load_profile(aligned: DataFrame) -> DataFrame:
    """Mean watts per meter, hour of the day and channel, rounded half away from zero."""
    sums = aligned.groupBy("meter_id", F.hour("ts").alias("hour")).agg(
        F.count("*").alias("slots"),
        *[F.sum(c).alias(f"{c}_sum") for c in CHANNELS], *[F.count(c).alias(f"{c}_n") for c in CHANNELS],
    )

    def mean(c: str) -> Column:
        tenths = half_up_div(f"abs({c}_sum) * 10", f"{c}_n") * F.signum(f"{c}_sum").cast("bigint")
        return F.when(F.col(f"{c}_n") > 0, (tenths.cast("decimal(20,0)") / 10).cast("decimal(12,1)")).alias(c)

    return sums.select("meter_id", "hour", "slots", *map(mean, CHANNELS))


def _kept_in(level: Column, capacity: Column) -> Column:
    return F.greatest(F.lit(0).cast("bigint"), F.least(capacity, level))


def battery_savings_by_month(aligned: DataFrame, capacity_wh: int = 1000) -> DataFrame:
    """What a battery of ``capacity_wh`` saves each meter per month, by replaying its readings in order.

    Surplus charges the battery, need discharges it; only what is left is exported or imported.
    ``stored_wh`` is its level after the month. Rows without production or consumption are left out.

    The level after a month is the level before it, moved by a fixed amount and kept within two
    bounds. So all months are first summed up side by side, then a short walk over each meter's
    months gives every month its starting level, and all months are replayed side by side.
    """
    full = F.lit(capacity_wh * SLOTS_PER_HOUR).cast("bigint")  # in watt slots, which are whole numbers
    zero = F.lit(0).cast("bigint")
    surplus = (F.col("production").cast("bigint") - F.col("consumption")).alias("surplus")
    known = aligned.where("production IS NOT NULL AND consumption IS NOT NULL")
    months = known.groupBy("meter_id", F.trunc("ts", "month").alias("month")).agg(
        F.array_sort(F.collect_list(F.struct("ts", surplus))).alias("slots")
    )

    def moved(by: Column, slot: Column) -> Column:
        ends = {end: _kept_in(by[end] + slot["surplus"], full).alias(end) for end in ("low", "high")}
        return F.struct((by["move"] + slot["surplus"]).alias("move"), ends["low"], ends["high"])

    still = F.struct(zero.alias("move"), zero.alias("low"), full.alias("high"))
    effects = months.select("meter_id", "month", F.aggregate("slots", still, moved).alias("effect"))

    def walked(done: Column, month: Column) -> Column:
        effect = month["effect"]
        after = F.greatest(effect["low"], F.least(effect["high"], done["level"] + effect["move"]))
        start = F.struct(month["month"].alias("month"), done["level"].alias("start"))
        return F.struct(after.alias("level"), F.array_append(done["starts"], start).alias("starts"))

    empty = F.struct(zero.alias("level"), F.array().cast("array<struct<month: date, start: bigint>>").alias("starts"))
    in_order = effects.groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("month", "effect"))).alias("months"))
    starts = in_order.select("meter_id", F.inline(F.aggregate("months", empty, walked, lambda done: done["starts"])))

    def replayed(done: Column, slot: Column) -> Column:
        wanted = done["level"] + slot["surplus"]
        return F.struct(
            _kept_in(wanted, full).alias("level"),
            (done["import"] + F.greatest(zero, -slot["surplus"])).alias("import"),
            (done["export"] + F.greatest(zero, slot["surplus"])).alias("export"),
            (done["battery_import"] + F.greatest(zero, -wanted)).alias("battery_import"),
            (done["battery_export"] + F.greatest(zero, wanted - full)).alias("battery_export"),
        )

    sums = ("import", "export", "battery_import", "battery_export")
    before = F.struct(F.col("start").alias("level"), *[zero.alias(c) for c in sums])
    replay = months.join(starts, ["meter_id", "month"]).select("meter_id", "month", F.aggregate("slots", before, replayed).alias("r"))
    wh = lambda c: F.round(F.col(f"r.{c}").cast("decimal(30,0)") / SLOTS_PER_HOUR, 3).cast("decimal(20,3)")
    return replay.select("meter_id", "month", *[wh(c).alias(f"{c}_wh") for c in sums], wh("level").alias("stored_wh"))


def battery_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return battery_savings_by_month(meter_alignment(spark, data_dir))


METER_ALIGNMENT_SQL = """
SELECT meter_id, ts,
       max(reading) FILTER (WHERE channel = 'consumption') AS consumption,
       max(reading) FILTER (WHERE channel = 'production') AS production,
       max(reading) FILTER (WHERE channel = 'import') AS import,
       max(reading) FILTER (WHERE channel = 'export') AS export
FROM meter_samples WHERE channel IN ('consumption', 'production', 'import', 'export')
GROUP BY meter_id, ts
"""

METER_DAILY_BALANCE_SQL = f"""
WITH a AS ({METER_ALIGNMENT_SQL}),
d AS (
    SELECT meter_id, CAST(ts AS DATE) AS day,
           CAST(round(coalesce(sum(consumption), 0) / 12, 3) AS DECIMAL(20,3)) AS consumption_wh,
           CAST(round(coalesce(sum(production), 0) / 12, 3) AS DECIMAL(20,3)) AS production_wh,
           CAST(round(coalesce(sum(import), 0) / 12, 3) AS DECIMAL(20,3)) AS import_wh,
           CAST(round(coalesce(sum(export), 0) / 12, 3) AS DECIMAL(20,3)) AS export_wh
    FROM a GROUP BY ALL
)
SELECT *, CAST(production_wh - export_wh AS DECIMAL(21,3)) AS self_use_wh FROM d
"""
