"""Tables that take a key once, and summaries that answer without the rows."""

import random

from pyspark.sql import functions as F

import pytest

from quarry.plans import tennis
from quarry.sinks import once
from quarry.sinks.once import OnceTable


def test_keys_are_stored_once(spark, tmp_dir, monkeypatch):
    rng = random.Random(0)
    store, held = OnceTable(spark, f"{tmp_dir}/t", "key"), {}
    for load in range(4):
        rows = [(rng.choice([None, *[f"k{rng.randint(0, 300 * (load + 1))}" for _ in range(20)]]), 2 * load + rng.randint(0, 1)) for _ in range(200)]
        table = spark.createDataFrame(rows, "key string, day int").repartition(3)
        if load == 2:
            with monkeypatch.context() as patch:
                patch.setattr(once, "append_rows", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    store.add(table, "day")
        store.add(table, "day")
        for key, day in rows:
            if key is not None and held.get(key, (load, day)) >= (load, day):
                held[key] = load, day
    assert sorted(map(tuple, store.rows().collect())) == sorted((key, day) for key, (_, day) in held.items())
    total = store.ledger().agg(F.sum("received"), F.sum("stored"), F.sum("repeated"), F.sum("invalid")).first()
    assert total[0] == 800 and total[1] == len(held) and total[2] == store.rows(once.REPEATED).count()
    assert total[3] == store.rows(once.INVALID).where("key is null").count() == 800 - total[1] - total[2]
    store.add(store.rows(), "day")
    assert store.rows().count() == len(held)


def test_filters_know_every_key_and_few_others(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    size = F.lit(11)
    words = keys.where("key < '5'").groupBy(once.word_of(F.col("key"), size).alias("word")).agg(F.bit_or(once.bits_of(F.col("key"))).alias("bits"))
    own = once.bits_of(F.col("key"))
    found = keys.withColumn("word", once.word_of(F.col("key"), size)).join(words, "word").where(F.col("bits").bitwiseAND(own) == own)
    known = keys.where("key < '5'").count()
    assert found.where("key < '5'").count() == known
    assert found.count() - known < 0.08 * (20_000 - known)


def test_players_of_every_period(spark, sf001, tmp_dir):
    games = tennis.load_matches(spark, sf001)
    by_season = {}
    for m in games.collect():
        players, matches = by_season.setdefault(m.tourney_date.year, (set(), []))
        players |= {m.winner_id, m.loser_id}
        matches.append(1)
    early = tennis.summarize_seasons(games.where("tourney_date < '2000-01-01'"), f"{tmp_dir}/s")
    stored = {r.season: bytes(r.players) for r in early.collect()}
    summaries = tennis.summarize_seasons(games, f"{tmp_dir}/s")
    assert summaries.count() == len(by_season) and stored.items() <= {r.season: bytes(r.players) for r in summaries.collect()}.items()
    rows = tennis.players_by_period(summaries).collect()
    assert len(rows) == len(by_season) * (len(by_season) + 1) // 2
    for r in rows:
        period = [v for season, v in by_season.items() if r.first_season <= season <= r.last_season]
        exact = len(set().union(*[players for players, _ in period]))
        assert abs(r.players - exact) <= 0.05 * exact and r.matches == sum(len(m) for _, m in period)
