"""More operator cases on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.operators.columns import exclude_columns, project, replace_columns, select_by_pattern
from quarry.operators.nested import flatten_records, zip_arrays_to_rows
from quarry.plans import meters
from quarry.sources import read_table, scan_json


def test_flatten_records_splits_objects_and_arrays(spark):
    df = spark.createDataFrame(
        [(1, {"a": 1, "b": "x"}, [{"g": 1}, {"g": 2}]), (2, {"a": 3, "b": None}, [])],
        "key int, profile struct<a:int,b:string>, games array<struct<g:int>>",
    )
    tables = flatten_records(df, "key")
    assert tables["main"].columns == ["key", "profile__a", "profile__b"]
    assert sorted(map(tuple, tables["games"].collect())) == [(1, 0, 1), (1, 1, 2)]


def test_flatten_records_reaches_every_depth(spark, tmp_dir):
    text = '{"id": 1, "a": {"b": {"c": 5}, "list": [{"x": {"y": 1}, "inner": [7, null]}, null]}, "grid": [[1, 2], []]}'
    spark.createDataFrame([(text,)], "value string").write.mode("append").text(tmp_dir)
    docs = scan_json(spark, tmp_dir)
    tables = {name: [tuple(r) for r in table.collect()] for name, table in flatten_records(docs, "id").items()}
    assert tables == {
        "main": [(1, 5)],
        "a__list": [(1, 0, 1), (1, 1, None)],
        "a__list__inner": [(1, 0, 0, 7), (1, 0, 1, None)],
        "grid": [(1, 0), (1, 1)],
        "grid__value": [(1, 0, 0, 1), (1, 0, 1, 2)],
    }


def test_zip_arrays_pads_the_shorter_array(spark):
    df = spark.createDataFrame([(1, ["t0", "t1", "t2"], [1.0, None])], "k int, t array<string>, v array<double>")
    rows = zip_arrays_to_rows(df, {"t": F.col("t"), "v": F.col("v")}, ["k"]).collect()
    assert [(r.position, r.t, r.v) for r in rows] == [(0, "t0", 1.0), (1, "t1", None), (2, "t2", None)]


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "2020-01-02", 3)], "`Date-Time` int, d string, w_x int")
    assert project(df, read_on="Date-Time").columns == ["read_on"]
    assert replace_columns(df, d=F.to_date("d")).dtypes[1] == ("d", "date")
    assert select_by_pattern(df, ["w_"]).columns == ["Date-Time", "d"]
    with pytest.raises(ValueError):
        replace_columns(df, nope=F.lit(1))
    with pytest.raises(ValueError):
        exclude_columns(df, "nope")


def test_bad_readings_batch_is_refused_and_target_untouched(spark, tmp_dir):
    import datetime as dt
    from decimal import Decimal

    from quarry.plans import solar

    schema = "system_id bigint, read_on timestamp_ntz, power decimal(10,3)"
    t = dt.datetime(2020, 1, 1, 10, 0)
    path = f"{tmp_dir}/readings"
    solar.write_checked_readings(spark.createDataFrame([(1, t, Decimal("1.000"))], schema), path)
    bad = spark.createDataFrame([(1, t, Decimal("-1.000")), (1, t, Decimal("2.000")), (None, t, None)], schema)
    with pytest.raises(ValueError, match="check_power_non_negative"):
        solar.write_checked_readings(bad, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, t, Decimal("1.000"))]

