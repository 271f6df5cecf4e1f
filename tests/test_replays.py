"""Battery replays and opening lines against plain loops."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quarry.plans import chess, meters


def battery(rows, capacity):
    """Row by row: charge what fits, discharge what is there."""
    level, out = defaultdict(int), defaultdict(lambda: [0] * 5)
    for meter, ts, consumption, production in sorted(r for r in rows if None not in r[2:]):
        surplus, month = production - consumption, out[meter, ts.date().replace(day=1)]
        change = min(surplus, capacity * 12 - level[meter]) if surplus > 0 else max(surplus, -level[meter])
        level[meter] += change
        month[0] += max(0, -surplus)
        month[1] += max(0, surplus)
        month[2] += max(0, change - surplus)
        month[3] += max(0, surplus - change)
        month[4] = level[meter]
    wh = lambda v: (Decimal(v) / 12).quantize(Decimal("0.001"), ROUND_HALF_UP)
    return {(*key, *map(wh, values)) for key, values in out.items()}


@pytest.mark.parametrize("capacity", [0, 3, 1000])
def test_battery(spark, capacity):
    rng = random.Random(capacity)
    start, power = dt.datetime(2020, 1, 30), lambda: rng.choice([None, 0, 7, rng.randint(0, 5000)])
    rows = [(m, start + dt.timedelta(minutes=5 * i * m * 40), power(), power()) for m in (1, 2, 3) for i in range(300) if rng.random() < 0.8]
    rng.shuffle(rows)
    aligned = spark.createDataFrame(rows, "meter_id bigint, ts timestamp_ntz, consumption int, production int")
    found = meters.battery_savings_by_month(aligned, capacity).collect()
    want = battery(rows, capacity)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_stored_meters(spark, sf001):
    aligned = meters.meter_alignment(spark, sf001).select("meter_id", "ts", "consumption", "production")
    found = meters.battery_savings(spark, sf001).collect()
    assert {tuple(r) for r in found} == battery([tuple(r) for r in aligned.collect()], 1000)


def lines(games):
    """Every shared line, counted prefix by prefix."""
    out = defaultdict(lambda: [0, 0, 0])
    for moves, white, black in games:
        for n in range(1, len(moves) + 1):
            line = out[" ".join(moves[:n]), n]
            line[0] += 1
            line[1] += white == "win"
            line[2] += black == "win"
    return {(*key, *counts) for key, counts in out.items() if counts[0] > 1}


def test_opening_tree(spark, sf001):
    games = chess.ingest_chess_games(spark, sf001).select("game_url", "pgn", "rules", "white_result", "black_result").checkpoint()
    moves = defaultdict(list)
    for r in chess.game_moves(games).orderBy("ply").collect():
        moves[r["game_url"]].append(r["move"])
    kept = {r["game_url"]: r for r in games.orderBy("pgn", ascending=False).collect() if r["pgn"] is not None}
    standard = [(moves[url], r["white_result"], r["black_result"]) for url, r in kept.items() if r["rules"] == "chess"]
    found = chess.opening_tree(games).collect()
    want = lines(standard)
    assert len(found) == len(want) > 10 and set(map(tuple, found)) == want


def test_opening_tree_of_odd_games(spark):
    # Made-up games: repeated rows, other rules, no moves, nulls.
    rows = [
        ("a", "1. e4 e5 2. Nf3 1-0", "chess", "win", "resigned"), ("a", "1. e4 e5 2. Nf3 1-0", "chess", "win", "resigned"),
        ("b", "1. e4 e5 2. Nf3+ 0-1", "chess", None, "win"), ("c", "1. e4 e5", "chess960", "win", "resigned"),
        ("d", "*", "chess", "win", "resigned"), ("e", None, "chess", "win", "resigned"), (None, "1. e4", "chess", "win", "resigned"),
        ("f", "1. E4 e5", "chess", "win", "resigned"), ("g", "1. e4", None, "win", "resigned"),
    ]
    games = spark.createDataFrame(rows, "game_url string, pgn string, rules string, white_result string, black_result string")
    assert sorted(map(tuple, chess.opening_tree(games).collect())) == [("e4", 1, 2, 1, 1), ("e4 e5", 2, 2, 1, 1)]


def test_opening_tree_of_games_that_part_anywhere(spark):
    # Made-up games of two different moves: repeated, begun by others, or parting at any length.
    rng = random.Random(5)
    played = [[rng.choice(["e4", "d4"]) for _ in range(rng.randint(0, 12))] for _ in range(60)]
    played += [played[0] + ["a3"] * 20] * 2 + [["h4"] * 9 + ["a3"] * n for n in (0, 7, 8)]
    rows = [(str(i), " ".join([*moves, "1-0"]), "chess", "win", "resigned") for i, moves in enumerate(played)]
    games = spark.createDataFrame(rows, "game_url string, pgn string, rules string, white_result string, black_result string")
    found = chess.opening_tree(games).collect()
    want = lines([(moves, "win", "resigned") for moves in played])
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_moves_after_a_game_has_parted_are_not_counted(spark):
    # Made-up games: two go together for five moves, one for none, two to the end.
    rows = [("a", list("abcde") + ["x"] * 200), ("b", list("abcde") + ["y"] * 200), ("c", ["z"] * 200), ("d", list("stuv")), ("e", list("stuv")), ("f", [])]
    played = spark.createDataFrame(rows, "game_url string, moves array<string>")
    assert sorted(map(tuple, chess.parting_moves(played).collect())) == [("a", 8), ("b", 8), ("c", 1)]
