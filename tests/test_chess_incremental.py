"""Incremental archive loading on made-up players, archives and responses."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.plans import chess

ARCHIVES = "username string, listed_at timestamp_ntz, archives array<string>"
RESPONSES = "url string, endpoint string, username string, fetched_at timestamp_ntz, http_status int, body string"
BASE = "https://api.example.test/pub/player/amy/games/"


def _games(n, month):
    return json.dumps(
        {"games": [{"url": f"https://example.test/game/{month}/{i}", "end_time": 1_600_000_000 + i,
                    "white": {"username": "Amy", "rating": 1500 + i, "result": "win"},
                    "black": {"username": "bob", "rating": 1400, "result": "resigned"}} for i in range(n)]}
    )


@pytest.fixture()
def inputs(spark):
    t = dt.datetime(2024, 1, 1)
    archives = spark.createDataFrame(
        [("AMY", t, [BASE + "2022/01"]), ("amy", t + dt.timedelta(days=40), [BASE + "2022/01", BASE + "2022/02", BASE + "2022/03"])],
        ARCHIVES,
    )
    responses = spark.createDataFrame(
        [
            (BASE + "2022/01", "games", "amy", t, 200, _games(2, "01")),
            (BASE + "2022/02", "games", "amy", t, 502, "<html>bad gateway</html>"),
            (BASE + "2022/02", "games", "amy", t + dt.timedelta(hours=1), 200, _games(3, "02")),
            # a made-up truncated body, as a broken download would leave it
            (BASE + "2022/03", "games", "amy", t, 200, '{"games": [{"url": "trunc'),
        ],
        RESPONSES,
    )
    return archives, responses


def test_bounds_then_wider_run_adds_only_new_months(spark, inputs, tmp_dir):
    archives, responses = inputs
    store = chess.GamesStore(spark, tmp_dir)
    first = chess.ingest_games(archives, responses, store, "2022/01", "2022/01")
    assert first.count() == 2
    second = chess.ingest_games(archives, responses, store, "2022/01", "2022/03")
    assert {r.archive_url for r in second.collect()} == {BASE + "2022/02"}
    assert second.count() == 3
    ledger = {r.archive_url: (r.status, r.games) for r in store.ledger_rows().collect()}
    assert ledger == {BASE + "2022/01": (200, 2), BASE + "2022/02": (200, 3)}
    quarantined = spark.read.parquet(store.quarantine).collect()
    assert [(r.archive_url, r.reason) for r in quarantined] == [(BASE + "2022/03", "invalid json")]
    third = chess.ingest_games(archives, responses, store, "2022/01", "2022/03")
    assert third.count() == 0
    assert store.games_rows().count() == 5


def test_rerun_after_failed_ledger_write_adds_no_duplicates(spark, inputs, tmp_dir, monkeypatch):
    archives, responses = inputs
    store = chess.GamesStore(spark, tmp_dir)

    def fail(*args, **kwargs):
        raise RuntimeError("simulated failure after the games were written")

    with monkeypatch.context() as m:
        m.setattr(chess, "append_rows", fail)
        with pytest.raises(RuntimeError):
            chess.ingest_games(archives, responses, store)
    assert store.games_rows().count() == 0
    chess.ingest_games(archives, responses, store)
    assert store.games_rows().count() == 5


def test_failed_run_then_narrower_then_full_run(spark, inputs, tmp_dir, monkeypatch):
    archives, responses = inputs
    missing = responses.where(~F.col("url").endswith("2022/01")).unionByName(
        spark.createDataFrame([(BASE + "2022/01", "games", "amy", dt.datetime(2024, 2, 1), 404, None)], RESPONSES)
    )
    store = chess.GamesStore(spark, tmp_dir)

    def fail(*args, **kwargs):
        raise RuntimeError("simulated failure after the games were written")

    with monkeypatch.context() as m:
        m.setattr(chess, "append_rows", fail)
        with pytest.raises(RuntimeError):
            chess.ingest_games(archives, missing, store)
    assert chess.ingest_games(archives, missing, store, "2022/01", "2022/01").count() == 0
    assert chess.ingest_games(archives, missing, store).count() == 3
    assert store.games_rows().count() == 3


def test_first_run_without_games(spark, inputs, tmp_dir):
    archives, responses = inputs
    store = chess.GamesStore(spark, tmp_dir)
    assert chess.ingest_games(archives, responses, store, "2030/01", "2030/01").count() == 0
    assert store.games_rows().count() == 0
    assert chess.ingest_games(archives, responses, store).count() == 5


def test_loads_continue_in_a_kept_folder(spark, sf001, tmp_dir):
    first = {(r.archive_url, r.status, r.games) for r in chess.continue_games_load(spark, sf001, tmp_dir).collect()}
    assert first == {(r.archive_url, r.status, r.games) for r in chess.chess_archive_ledger(spark, sf001).collect()}
    again = chess.continue_games_load(spark, sf001, tmp_dir).collect()
    assert {(r.archive_url, r.status, r.games) for r in again} == first and {r.run for r in again} == {None}


def test_bad_bounds_fail_before_any_work(spark, inputs, tmp_dir):
    archives, responses = inputs
    with pytest.raises(ValueError):
        chess.ingest_games(archives, responses, chess.GamesStore(spark, tmp_dir), "2022/13")


def test_monthly_results_count_each_game_once(spark, inputs, tmp_dir):
    archives, responses = inputs
    games = chess.ingest_games(archives, responses, chess.GamesStore(spark, tmp_dir))
    rows = {(r.username, r.wins, r.losses, r.games) for r in chess.monthly_results(games.union(games)).collect()}
    assert rows == {("amy", 5, 0, 5), ("bob", 0, 5, 5)}


def test_second_activity_run_adds_no_games_and_repeats_status(spark, sf001, tmp_dir):
    from quarry.sources import read_table

    archives = read_table(spark, sf001, "chess_archives")
    responses = read_table(spark, sf001, "chess_responses")
    first = {r.resource: r.row_count for r in chess.ingest_activity(archives, responses, tmp_dir).collect()}
    second = {r.resource: r.row_count for r in chess.ingest_activity(archives, responses, tmp_dir).collect()}
    assert first["games"] > 0 and second["games"] == 0
    assert second["profiles"] == first["profiles"]
    assert second["status"] == first["status"]
    assert spark.read.parquet(f"{tmp_dir}/status").count() == 2 * first["status"]


def test_activity_load_checks_bounds_before_writing_anything(spark, inputs, tmp_dir):
    import os

    archives, responses = inputs
    with pytest.raises(ValueError):
        chess.ingest_activity(archives, responses, tmp_dir, start="2022/1")
    assert os.listdir(tmp_dir) == []


def test_latest_responses_are_dealt_out_by_url_once(spark, inputs):
    archives, responses = inputs
    wanted = chess.listed_archives(archives).select(F.col("archive_url").alias("url")).hint("merge")
    joined = wanted.join(chess.latest_responses(responses, "games"), "url", "left")
    # One exchange for the listed archives and one for the responses.
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    latest = {r.url: (r.fetched_at, r.http_status) for r in joined.collect()}
    t = dt.datetime(2024, 1, 1)
    assert latest == {BASE + "2022/01": (t, 200), BASE + "2022/02": (t + dt.timedelta(hours=1), 200), BASE + "2022/03": (t, 200)}


def test_a_response_without_a_fetch_time_is_no_response(spark, inputs, tmp_dir):
    archives, responses = inputs
    untimed = responses.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    store = chess.GamesStore(spark, tmp_dir)
    assert chess.ingest_games(archives, untimed, store).count() == 0
    assert {r.reason for r in spark.read.parquet(store.quarantine).collect()} == {"no response"}
