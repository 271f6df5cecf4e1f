"""File readers on small files written here."""

import datetime as dt
import json
import os

import pytest

from quarry.plans import flowers, irradiance, tennis
from quarry.plans.flights import load_flights
from quarry.sinks import create_if_absent, create_table, export_tables, restore_tables
from quarry.sources import scan_csv, scan_csv_named, scan_json


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_yearly_match_files_keep_text_seeds_and_parse_dates(spark, tmp_dir):
    header = "tourney_id,tourney_name,tourney_date,winner_seed,loser_seed,winner_id\n"
    _write(os.path.join(tmp_dir, "m_2001.csv"), header + "2001-1,A,20010105,07,WC,1\n")
    _write(os.path.join(tmp_dir, "m_2002.csv"), header + "2002-1,B,20020210,,Q,2\n")
    table = os.path.join(tmp_dir, "matches")
    df = tennis.load_match_files(spark, os.path.join(tmp_dir, "m_{}.csv"), 2001, 2003, table)
    rows = {r.tourney_id: (r.tourney_date, r.winner_seed, r.loser_seed) for r in df.collect()}
    assert rows == {"2001-1": (dt.date(2001, 1, 5), "07", "WC"), "2002-1": (dt.date(2002, 2, 10), None, "Q")}
    assert dict(df.dtypes)["winner_id"] == "int"
    # a second load leaves the existing table untouched
    _write(os.path.join(tmp_dir, "m_2003.csv"), header + "2003-1,C,20030101,1,2,3\n")
    again = tennis.load_match_files(spark, os.path.join(tmp_dir, "m_{}.csv"), 2001, 2004, table)
    assert again.count() == 2


def test_csv_timestamps_are_read_zoneless(spark, tmp_dir):
    _write(os.path.join(tmp_dir, "p.csv"), "SiteId,Date-Time,ac_power\n10,2020-01-01 10:15:30,5.5\n")
    df = scan_csv(spark, os.path.join(tmp_dir, "p.csv"))
    assert dict(df.dtypes)["Date-Time"] == "timestamp_ntz"
    assert df.first()["Date-Time"] == dt.datetime(2020, 1, 1, 10, 15, 30)


def test_headerless_samples_table_is_created_once(spark, tmp_dir):
    _write(os.path.join(tmp_dir, "iris.csv"), "5.1,3.5,1.4,0.2,Iris-setosa\n6.0,2.2,4.0,1.0,iris-setosa \n")
    folder = os.path.join(tmp_dir, "t")
    samples = flowers.load_sample_file(spark, os.path.join(tmp_dir, "iris.csv"), folder)
    assert samples.columns == flowers.FLOWER_COLUMNS
    subset = flowers.store_subset(samples, folder)
    assert [r.species for r in subset.collect()] == ["Iris-setosa"]
    with pytest.raises(Exception):
        flowers.load_sample_file(spark, os.path.join(tmp_dir, "iris.csv"), folder)
    assert spark.read.parquet(os.path.join(folder, "samples")).count() == 2
    with pytest.raises(ValueError):
        scan_csv_named(spark, os.path.join(tmp_dir, "iris.csv"), ["a", "b"])


def test_forecast_document_from_json(spark, tmp_dir):
    # a made-up forecast document with one value missing at the end
    doc = {
        "latitude": 40.0, "longitude": -105.0, "generationtime_ms": 0.5, "utc_offset_seconds": 0,
        "timezone": "GMT", "timezone_abbreviation": "GMT", "elevation": 1600.0,
        "hourly_units": {"time": "iso8601", "shortwave_radiation_instant": "W/m2"},
        "hourly": {"time": ["2020-06-01T00:00", "2020-06-01T01:00", "2020-06-01T02:00"],
                   "shortwave_radiation_instant": [0.0, 12.5]},
    }
    _write(os.path.join(tmp_dir, "ghi.json"), json.dumps(doc, indent=2))
    rows = irradiance.hourly_rows(scan_json(spark, os.path.join(tmp_dir, "ghi.json"))).collect()
    assert [(r.position, r.time, r.ghi) for r in rows] == [
        (0, dt.datetime(2020, 6, 1, 0), 0.0), (1, dt.datetime(2020, 6, 1, 1), 12.5), (2, dt.datetime(2020, 6, 1, 2), None)
    ]


def test_pipe_delimited_fields_keep_commas(spark, tmp_dir):
    _write(
        os.path.join(tmp_dir, "flights.csv"),
        "FlightDate|UniqueCarrier|OriginCityName|DestCityName\n"
        "1988-01-01|AA|New York, NY|Los Angeles, CA\n1988-01-02|AA|\"Quoted\", TX|Dallas, TX\n",
    )
    rows = load_flights(spark, os.path.join(tmp_dir, "flights.csv")).collect()
    assert [(r.FlightDate, r.OriginCityName, r.DestCityName) for r in rows] == [
        (dt.date(1988, 1, 1), "New York, NY", "Los Angeles, CA"),
        (dt.date(1988, 1, 2), '"Quoted", TX', "Dallas, TX"),
    ]


def test_create_modes_and_export_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id bigint, name string")
    path = os.path.join(tmp_dir, "t")
    assert create_if_absent(df, path) is True
    assert create_if_absent(df.limit(1), path) is False
    with pytest.raises(Exception):
        create_table(df, path)
    assert spark.read.parquet(path).count() == 3
    export_tables([("t", df)], os.path.join(tmp_dir, "export"))
    back = restore_tables(spark, os.path.join(tmp_dir, "export"), {"t": df.schema})["t"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    files = os.listdir(os.path.join(tmp_dir, "export", "t"))
    assert any(f.endswith(".zstd.parquet") for f in files)


def test_http_fetcher_retries_server_errors(monkeypatch):
    from quarry.sources import fetch

    answers = iter([(502, "<html>bad gateway</html>"), (0, None), (200, '{"games": []}')])
    fetcher = fetch.HttpFetcher(retries=3, backoff_seconds=0)
    monkeypatch.setattr(fetcher, "_once", lambda url: next(answers))
    assert fetcher("https://example.test/a") == (200, '{"games": []}')
    gone = fetch.HttpFetcher(retries=3, backoff_seconds=0)
    monkeypatch.setattr(gone, "_once", lambda url: (404, None))
    assert gone("https://example.test/b") == (404, None)


def test_parallel_fetch_from_landed_documents(spark, tmp_dir):
    from quarry.sources.fetch import FolderFetcher, fetch_documents, url_key

    os.makedirs(os.path.join(tmp_dir, f"key={url_key('https://example.test/1')}"))
    _write(os.path.join(tmp_dir, f"key={url_key('https://example.test/1')}", "part-0.txt"), '{"a": 1}\n')
    manifest = spark.createDataFrame([("https://example.test/1",), ("https://example.test/2",), ("https://example.test/1",)], "url string")
    rows = {r.url: (r.http_status, r.body) for r in fetch_documents(manifest, "url", FolderFetcher(tmp_dir), 2).collect()}
    assert rows == {"https://example.test/1": (200, '{"a": 1}'), "https://example.test/2": (404, None)}


def test_failed_reload_keeps_the_old_rows(spark, tmp_dir):
    from quarry.plans.weather import bulk_reload

    rows = lambda *values: spark.createDataFrame([("x", v) for v in values], "id string, measurement double")
    path = f"{tmp_dir}/weather"
    assert bulk_reload(rows(1.5, 2.5), path).count() == 2
    with pytest.raises(Exception):
        bulk_reload(rows(3.5, 12345.6), path).count()
    assert spark.read.parquet(path).count() == 2
    assert [float(r.measurement) for r in bulk_reload(rows(4.5), path).collect()] == [4.5]


def test_create_over_the_folder_of_a_failed_write(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/t/_temporary")
    assert create_if_absent(spark.range(3), f"{tmp_dir}/t") is True
    assert spark.read.parquet(f"{tmp_dir}/t").count() == 3
