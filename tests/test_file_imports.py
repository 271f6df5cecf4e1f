"""Jobs that start from files or single documents, on small rows written here."""

import datetime as dt
import os
import pickle
from decimal import Decimal

import pytest

from quarry.plans import chess, flowers, meters, tennis
from quarry.sources.fetch import FolderFetcher, land_documents, url_key


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_season_finals_keep_text_as_written(spark, tmp_dir):
    header = "tourney_id,tourney_name,surface,tourney_date,winner_seed,winner_name,loser_seed,loser_name,score,round\n"
    final = '2001-7," The ""Big"", one\r\n",,20010305,07,Ána B,WC,C D,6-4,F\n'
    write(f"{tmp_dir}/files/a.csv", header + final + final + "2001-7,x,Clay,20010305,1,A,2,B,6-0,SF\n")
    write(f"{tmp_dir}/files/b.csv", header + "2002-7,2002,Clay,20020101,1,E,,F,RET,F\n")
    rows = {tuple(r) for r in tennis.season_finals(spark, f"{tmp_dir}/files").collect()}
    assert rows == {
        (2001, "2001-7", dt.date(2001, 3, 5), ' The "Big", one\r\n', None, "Ána B", "07", "C D", "WC", "6-4"),
        (2002, "2002-7", dt.date(2002, 1, 1), "2002", "Clay", "E", "1", "F", None, "RET"),
    }
    assert tennis.season_finals(spark, f"{tmp_dir}/files").count() == 2


def test_load_profile_from_channel_files(spark, tmp_dir):
    rows = {
        "consumption": "1,2020-01-01T05:00:00,1\n1,2020-01-01T05:00:00,1\n1,2020-01-02T05:05:00,2\n1,2020-01-02T05:10:00,\n",
        "production": "1,2020-01-01T05:00:00,-1\n1,2020-01-02T05:05:00,0\n1,2020-01-02T05:10:00,0\n1,2020-01-02T05:15:00,0\n",
        "import": "2,2020-01-01T23:55:00,7\n", "export": "",
    }
    for channel, text in rows.items():
        write(f"{tmp_dir}/{channel}/part.csv", "meter_id,ts,reading\n" + text)
    aligned = meters.align_channels(meters.read_channel_files(spark, tmp_dir))
    assert {tuple(r) for r in meters.load_profile(aligned).collect()} == {
        (1, 5, 4, Decimal("1.5"), Decimal("-0.3"), None, None), (2, 23, 1, None, None, Decimal("7.0"), None)
    }


def test_species_are_predicted_from_what_is_measured(spark, tmp_dir):
    write(f"{tmp_dir}/f.csv", "5.0,3.4,1.4,0.2,Iris-setosa\n5.1,3.5,1.5,0.3,Iris-setosa\n6.5,3.0,5.5,2.0,Iris-virginica\n"
          "6.4,2.9,5.6,2.1,iris-virginica \n,,1.4,,\n,,,,\n")
    rows = [(r.species, r.predicted) for r in flowers.fill_species_file(spark, f"{tmp_dir}/f.csv").collect()]
    assert rows == [
        ("Iris-setosa", "Iris-setosa"), ("Iris-setosa", "Iris-setosa"), ("Iris-virginica", "Iris-virginica"),
        ("iris-virginica ", "Iris-virginica"), (None, "Iris-setosa"), (None, "Iris-setosa"),
    ]


def test_moves_without_notes_numbers_and_results(spark):
    pgn = '[Event "a ] b"]\n[Result "1-0"]\n\n1. e4 {best (by test) 1-0} e5 2.Nf3 $1 (2. f4 exf4 (2... d5) 3. Nf3) 2...Nc6\n3. O-O+ 1-0'
    games = spark.createDataFrame([("g", pgn), ("g", "~"), ("g", None), (None, pgn), ("h", None), ("i", "[A]\n\n*")], "game_url string, pgn string")
    rows = sorted(tuple(r) for r in chess.game_moves(games).collect())
    assert rows == [("g", i, m) for i, m in enumerate(["e4", "e5", "Nf3", "Nc6", "O-O+"], 1)]


def test_landed_documents_keep_their_status(tmp_dir):
    write(f"{tmp_dir}/key={url_key('u')}/status=502/part.txt", "<html>\nbad\n</html>\n")
    write(f"{tmp_dir}/key={url_key('v')}/status=404/part.txt", "\n")
    for root in (tmp_dir, f"file:{tmp_dir}", f"file://{tmp_dir}"):
        assert [FolderFetcher(root)(url) for url in "uvw"] == [(502, "<html>\nbad\n</html>"), (404, None), (404, None)]


def test_many_landed_documents_share_files(spark, tmp_dir):
    """Bodies and addresses are made up for the test; one address is too long for file statistics."""
    long = "made-up://" + "x" * 5000
    documents = {f"made-up://{i:04}é": (200 + i % 3, f"{i}\n" * (i % 50 * 400)) for i in range(0, 1000, 2)}
    documents |= {long: (200, "long\n"), "made-up://none": (502, None)}
    rows = spark.createDataFrame([(u, *d) for u, d in documents.items()] + [(None, 200, "no address")], "url string, http_status int, body string")
    land_documents(rows, f"{tmp_dir}/landed")
    files = [f for f in os.listdir(f"{tmp_dir}/landed") if f.endswith(".parquet")]
    assert len(files) < 20
    fetcher = FolderFetcher(f"{tmp_dir}/landed")
    for url in [*documents, *reversed(documents)]:
        status, body = documents[url]
        assert fetcher(url) == (status, body or None)
    assert [fetcher(u) for u in ("a", "made-up://0001é", "z")] == [(404, None)] * 3
    assert pickle.loads(pickle.dumps(fetcher))(long) == (200, "long\n")
