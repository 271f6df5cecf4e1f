"""Queries without an exact reference: checked against brute-force computations."""

import math

from pyspark.sql import functions as F

from quarry.plans import chess, irradiance, solar, tennis, weather
from quarry.sources import read_table


def _rank_ok(values, p, q, tolerance=0.01):
    """``p`` is a value whose nearest rank lies within ``tolerance * n`` of rank ``q``."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = sum(1 for v in values if v < p) + 1
    hi = sum(1 for v in values if v <= p)
    return p in values and lo - tolerance * n <= target <= hi + tolerance * n


def test_power_quantiles_are_within_one_percent_of_rank(spark, sf001):
    got = solar.approx_power_quantiles(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "power_raw").where("ac_power > 0").toPandas()
    for row in got.itertuples():
        values = raw.loc[raw.site_id == row.site_id, "ac_power"].tolist()
        assert row.positive_rows == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p95, 0.95)
    assert set(got.site_id) == set(raw.site_id)


def test_station_quantiles_are_within_one_percent_of_rank(spark, sf001):
    got = weather.approx_station_quantiles(spark, sf001).toPandas()
    m = read_table(spark, sf001, "station_measurements").where("measurement is not null").toPandas()
    groups = m.groupby("id")["measurement"].apply(list)
    for row in got.itertuples():
        values = groups[row.station_name]
        assert row.measurements == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p90, 0.9)


def test_distinct_players_per_year_within_five_percent(spark, sf001):
    got = tennis.approx_distinct_players_per_year(spark, sf001).toPandas().set_index("year")
    m = tennis.matches(spark, sf001).select(
        F.year("tourney_date").alias("year"), "winner_id", "loser_id"
    ).toPandas()
    for year, rows in m.groupby("year"):
        exact = len(set(rows.winner_id) | set(rows.loser_id))
        assert abs(got.loc[year, "players"] - exact) <= 0.05 * exact
        assert got.loc[year, "matches"] == len(rows)


def test_distinct_opponents_within_five_percent(spark, sf001):
    games = chess.ingest_chess_games(spark, sf001)
    got = chess.distinct_opponents(games).toPandas().set_index("username")
    sides = chess.sides(chess.unique_games(games)).toPandas()
    for user, rows in sides.groupby("username", dropna=False):
        exact = rows.opponent.dropna().nunique()
        key = user if isinstance(user, str) else None
        if key is None:
            continue
        assert got.loc[key, "games"] == len(rows)
        assert abs(got.loc[key, "opponents"] - exact) <= 0.05 * exact


def test_nearest_system_matches_brute_force(spark, sf001):
    docs = read_table(spark, sf001, "irradiance_docs").select("latitude", "longitude").distinct()
    listing = read_table(spark, sf001, "pv_systems").groupBy("system_id").agg(
        F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"),
        F.max("dc_capacity_kw").alias("dc_capacity_kw"),
    )
    got = irradiance.nearest_systems(docs, listing).toPandas()
    systems = listing.toPandas()
    for row in got.itertuples():
        d2 = (systems.latitude - row.latitude) ** 2 + (systems.longitude - row.longitude) ** 2
        best = systems.loc[d2 == d2.min(), "system_id"].min()
        assert row.system_id == best


def test_export_round_trip(spark, sf001):
    rows = {r.table_name: (r.row_count, r.restored) for r in solar.export_solar_tables(spark, sf001).collect()}
    assert set(rows) == {"systems", "prices", "readings"}
    assert all(restored for _, restored in rows.values())
    assert rows["readings"][0] == solar.load_power_readings(spark, sf001).count()
    from tests.oracle import assert_same

    assert_same(solar.export_solar_tables(spark, sf001), sf001, solar.EXPORT_SOLAR_TABLES_SQL)


def test_distinct_counts_match_reference_sql(spark, sf001):
    from tests.oracle import assert_same

    assert_same(tennis.approx_distinct_players_per_year(spark, sf001), sf001, tennis.APPROX_DISTINCT_PLAYERS_PER_YEAR_SQL)
    assert_same(chess.approx_distinct_opponents(spark, sf001), sf001, chess.APPROX_DISTINCT_OPPONENTS_SQL)


def test_hourly_power_is_the_mean_of_the_hour(spark, sf001):
    import datetime as dt
    from decimal import Decimal

    readings = spark.createDataFrame(
        [(1, dt.datetime(2020, 6, 1, 10, m), Decimal(p)) for m, p in ((0, "10.000"), (15, "20.000"), (45, "60.000"))]
        + [(1, dt.datetime(2020, 6, 1, 11, 0), Decimal("5.000"))],
        "system_id bigint, read_on timestamp_ntz, power decimal(10,3)",
    )
    got = {r.time.hour: r.power_w for r in irradiance.hourly_power(readings).collect()}
    assert got == {10: 30.0, 11: 5.0}
