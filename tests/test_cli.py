import os

from quarry.__main__ import main


def test_job_result_is_written(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "balance")
    assert main(["meter_daily_balance", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_second_run_continues_from_kept_tables(spark, sf001, tmp_dir):
    tables = os.path.join(tmp_dir, "chess")
    for run in ("first", "second"):
        assert main(["ingest_chess_games", sf001, os.path.join(tmp_dir, run), "--tables", tables]) == 0
    assert spark.read.parquet(os.path.join(tmp_dir, "first")).count() > 0
    assert spark.read.parquet(os.path.join(tmp_dir, "second")).count() == 0
