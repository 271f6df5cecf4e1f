"""Edge cases of the operators, on small rows built here (including NULLs and repeats)."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions import contains_pattern, derive_full_name, validate_month
from quarry.operators.aggregates import pivot_counts, year_spine
from quarry.operators.ids import assign_dense_ids, next_key
from quarry.plans import solar, tennis, weather
from quarry.sinks import replace_table
from quarry.sources import scan_csv_range

RAW = "site_id bigint, date_time timestamp_ntz, ac_power double"


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_clamped_mean_counts_null_and_negative_as_zero(spark):
    raw = spark.createDataFrame(
        [(1, ts("2020-01-01 10:01"), 90.0), (1, ts("2020-01-01 10:02"), -5.0), (1, ts("2020-01-01 10:03"), None)], RAW
    )
    [row] = solar.resample_readings(raw).collect()
    assert row.power == Decimal("30.000")
    assert row.read_on == ts("2020-01-01 10:00")


def test_bucket_boundaries(spark):
    raw = spark.createDataFrame(
        [(1, ts("2020-01-01 10:14:59.999999"), 1.0), (1, ts("2020-01-01 10:15:00"), 1.0)], RAW
    )
    got = sorted(r.read_on for r in solar.resample_readings(raw).collect())
    assert got == [ts("2020-01-01 10:00"), ts("2020-01-01 10:15")]


def test_daily_energy_rounds_half_up(spark):
    readings = spark.createDataFrame(
        [(1, ts("2020-01-01 10:00"), Decimal("4000.000")), (1, ts("2020-01-01 10:15"), Decimal("20.000"))],
        "system_id bigint, read_on timestamp_ntz, power decimal(10,3)",
    )
    [row] = solar.daily_energy(readings).collect()
    assert row.kwh == Decimal("1.01")


def test_grid_keeps_seconds_and_drops_off_grid(spark):
    raw = spark.createDataFrame(
        [(1, ts("2020-01-01 10:15:30"), 5.0), (1, ts("2020-01-01 10:16:00"), 5.0), (7, ts("2020-01-01 10:30"), 1.0)],
        RAW,
    )
    systems = spark.createDataFrame([(1, "a")], "id bigint, name string")
    readings, unknown = solar.grid_readings(raw, systems)
    assert [r.read_on for r in readings.collect()] == [ts("2020-01-01 10:15:30")]
    assert [r.site_id for r in unknown.collect()] == [7]


def test_systems_need_a_usable_name(spark):
    listing = spark.createDataFrame(
        [(1, "  Roof  "), (1, None), (2, "   "), (2, None), (3, "B"), (3, "A")],
        "system_id bigint, system_public_name string",
    )
    systems, quarantine = solar.build_systems(listing)
    assert sorted(map(tuple, systems.collect())) == [(1, "Roof"), (3, "A")]
    assert [r.id for r in quarantine.collect()] == [2]


def test_model_drops_statistics_columns_by_unanchored_pattern(spark):
    raw = spark.createDataFrame(
        [("20200101", 3, 4, 5, 9, "Hard")], "tourney_date string, w_ace int, l_ace int, draw_size int, winner_id int, surface string"
    )
    assert tennis.model_rows(raw).columns == ["tourney_date", "winner_id", "surface"]


def test_repair_partial_dates_and_quarantine(spark):
    raw = spark.createDataFrame(
        [(1, "A", "B", None), (2, "A", "B", "19700000"), (3, None, "B", "19700315"), (4, "A", "B", "19700300")],
        "player_id bigint, name_first string, name_last string, dob string",
    )
    good, bad = tennis.prepare_players(raw)
    rows = {r.player_id: (r.dob, r.name_full) for r in good.collect()}
    assert rows == {1: (None, "A B"), 2: (dt.date(1970, 1, 1), "A B"), 3: (dt.date(1970, 3, 15), None)}
    assert [r.player_id for r in bad.collect()] == [4]


def test_clean_numeric_text(spark):
    # made-up scraped cells: U+2212 minus, no-break spaces, CRLF, and a cell without a line break
    cells = spark.createDataFrame(
        [("a", "−3.5\n(25.7)"), ("b", "  4.0 \r\n(39.2)"), ("c", "7.5 (45.5)"), ("d", "n/a\n(x)")],
        "City string, Year string",
    )
    good, bad = weather.clean_stations(cells)
    assert sorted(map(tuple, good.collect())) == [("a", -3.5), ("b", 4.0)]
    assert sorted((r.City, r.reason) for r in bad.collect()) == [("c", "no line feed"), ("d", "not a number")]


def test_station_mean_rounds_half_away_from_zero(spark):
    m = spark.createDataFrame(
        [("x", Decimal("-0.1")), ("x", Decimal("-0.2")), ("y", Decimal("0.1")), ("y", Decimal("0.2")), ("z", None)],
        "id string, measurement decimal(3,1)",
    )
    got = {r.station_name: r.mean for r in weather.summarize(m).collect()}
    assert got == {"x": Decimal("-0.2"), "y": Decimal("0.2"), "z": None}


def test_contains_pattern_wildcards_and_backslash(spark):
    names = spark.createDataFrame([("Ana",), ("a%b",), ("x\\y",), ("Zed",), (None,)], "player string")
    hits = lambda term: sorted(r.player for r in names.where(contains_pattern("player", term)).collect())
    assert hits("AN") == ["Ana"]
    assert hits("a_b") == ["a%b"]
    assert hits("\\") == ["x\\y"]
    assert hits("") == ["Ana", "Zed", "a%b", "x\\y"]


def test_full_name_null_if_part_missing(spark):
    df = spark.createDataFrame([(None, "B"), ("A", "B")], "f string, l string")
    assert [r.n for r in df.select(derive_full_name("f", "l").alias("n")).collect()] == [None, "A B"]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for parts in (1, 3, 16):
        got = assign_dense_ids(df.repartition(parts), ["k"], start=5, partitions=parts)
        assert sorted((r.k, r.id) for r in got.collect()) == [(k, k + 5) for k in range(1000)]


def test_next_key_of_empty_table_is_zero(spark):
    assert next_key(spark.createDataFrame([], "id bigint"), "id").first().next_id == 0


FEED = "batch_no bigint, id bigint, value decimal(5,2), valid_from date, valid_until date"


def test_pivot_gives_zero_columns_for_players_without_wins(spark):
    rows = spark.createDataFrame([("T", "a.b"), ("T", "a.b")], "tourney_name string, winner_name string")
    [row] = pivot_counts(rows, ["tourney_name"], "winner_name", ["a.b", "c"], ["wins_a", "wins_b"]).collect()
    assert (row.wins_a, row.wins_b) == (2, 0)


def test_year_spine_runs_one_past_the_last(spark):
    rows = spark.createDataFrame([(dt.date(2004, 5, 1),), (dt.date(2006, 1, 1),)], "d date")
    assert [r.year for r in year_spine(rows, [], "d").orderBy("year").collect()] == [2004, 2005, 2006, 2007]


def test_reordered_headers_fail_the_read(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "m_1.csv"), "w") as fh:
        fh.write("a,b\n1,x\n")
    with open(os.path.join(tmp_dir, "m_2.csv"), "w") as fh:
        fh.write("b,a\ny,2\n")
    with pytest.raises(Exception):
        scan_csv_range(spark, os.path.join(tmp_dir, "m_{}.csv"), 1, 3).collect()


def test_replace_refuses_its_own_input(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(path).where("id > 1"), path)
    assert spark.read.parquet(path).count() == 5


def test_month_bounds_are_validated():
    assert validate_month("2022/11") == "2022/11"
    for bad in ("2022-11", "2022/13", "2022/00", "22/11", "2022/1"):
        with pytest.raises(ValueError):
            validate_month(bad)
