"""Chess player activity: incremental loading of monthly game archives, profile and
status snapshots, and reports over the loaded games.

Fetched documents land as raw responses ``(url, endpoint, username, fetched_at,
http_status, body)``; :mod:`quarry.sources.fetch` produces them over HTTP, and any
other landing process may too. Loading works from the landed responses:

* an archive is the latest listing's URL per player (user names are lower-cased);
* its fetch is its latest ``games`` response; 200 with a JSON object loads its games,
  404 loads nothing, anything else is quarantined for a later retry;
* loaded archives (200 and 404) go into a ledger after their games are written, and
  later runs skip them.

Games are written to a table partitioned by load batch, and a batch is only
committed by its ledger rows. Every attempt has a batch id of its own, so what a failed
run left behind stays unseen and is loaded again by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import validate_month
from quarry.operators.joins import join_asof
from quarry.operators.nested import explode_records, is_json_object
from quarry.sinks import append_rows, read_back, replace_table, table_exists
from quarry.sinks.once import OnceTable
from quarry.sources import read_table
from quarry.workspace import run_concurrently, run_folder

SIDE = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("result", T.StringType()),
        T.StructField("@id", T.StringType()),
    ]
)
GAME = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("pgn", T.StringType()),
        T.StructField("time_control", T.StringType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("rated", T.BooleanType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("fen", T.StringType()),
        T.StructField("time_class", T.StringType()),
        T.StructField("rules", T.StringType()),
        T.StructField("white", SIDE),
        T.StructField("black", SIDE),
        T.StructField(
            "accuracies",
            T.StructType([T.StructField("white", T.DoubleType()), T.StructField("black", T.DoubleType())]),
        ),
        T.StructField("eco", T.StringType()),
    ]
)
PROFILE = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("joined", T.LongType()),
        T.StructField("last_online", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_streamer", T.BooleanType()),
        T.StructField("verified", T.BooleanType()),
    ]
)
STATUS = T.StructType(
    [T.StructField("onlineStatus", T.StringType()), T.StructField("lastLoginDate", T.LongType())]
)
GAME_COLUMNS = [
    "archive_url", "owner", "game_url", "uuid", "end_time", "time_class", "time_control", "rules",
    "rated", "white_username", "white_rating", "white_result", "black_username", "black_rating",
    "black_result", "accuracy_white", "accuracy_black", "eco", "pgn",
]
GAMES_SCHEMA = (
    "archive_url string, owner string, game_url string, uuid string, end_time bigint, time_class string,"
    " time_control string, rules string, rated boolean, white_username string, white_rating bigint,"
    " white_result string, black_username string, black_rating bigint, black_result string,"
    " accuracy_white double, accuracy_black double, eco string, pgn string, load_batch bigint"
)
LEDGER_SCHEMA = "archive_url string, owner string, status int, games bigint, load_batch bigint"
# Results that count as a draw.
DRAW_RESULTS = ("agreed", "repetition", "stalemate", "insufficient", "50move", "timevsinsufficient")


def month_of(url: Column) -> Column:
    """The ``YYYY/MM`` month an archive URL ends with."""
    return F.substring(url, -7, 7)


def within_months(url: Column, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (month_of(url) >= F.lit(start))
    if end is not None:
        cond = cond & (month_of(url) <= F.lit(end))
    return cond


# ---------------------------------------------------------------- manifests


def listed_archives(archives: DataFrame) -> DataFrame:
    """Every distinct archive URL in any listing, with the lower-cased user name."""
    return (
        archives.select(F.lower("username").alias("username"), F.explode("archives").alias("archive_url"))
        .groupBy("archive_url")
        .agg(F.min("username").alias("username"))
    )


def archives_in_range(archives: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Listed archives whose month lies within the optional inclusive bounds."""
    validate_month(start)
    validate_month(end)
    return listed_archives(archives.select("username", "archives")).where(
        within_months(F.col("archive_url"), start, end)
    ).select("archive_url", "username", month_of(F.col("archive_url")).alias("month"))


def latest_manifest(archives: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Archives of each player's latest listing, once per URL, within the month bounds."""
    latest = archives.groupBy(F.lower("username").alias("owner")).agg(
        F.max_by("archives", "listed_at").alias("archives")
    )
    urls = latest.select("owner", F.explode("archives").alias("archive_url"))
    return (
        urls.where(within_months(F.col("archive_url"), start, end))
        .groupBy("archive_url")
        .agg(F.min("owner").alias("owner"))
    )


def latest_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """The latest response (by ``fetched_at``) per URL for one endpoint."""
    cols = ["username", "fetched_at", "http_status", "body"]
    # With the grouped URL itself, joins by URL find the rows dealt out as they need them.
    return (
        responses.where(F.col("endpoint") == endpoint)
        .groupBy("url")
        .agg(F.max_by(F.struct(*cols), "fetched_at").alias("_r"))
        .select("url", "_r.*")
    )


def fetch_manifest(archives: DataFrame, profile_url: str, status_url: str, archive_list_url: str) -> DataFrame:
    """Every document a load needs: per player a profile, a status and an archive list
    (URL templates take the lower-cased user name as ``{}``), and each listed archive."""
    players = archives.select(F.lower("username").alias("username")).distinct()
    per_player = players.select(
        "username",
        F.explode(
            F.array(
                F.struct(F.lit("profile").alias("endpoint"), F.format_string(profile_url, "username").alias("url")),
                F.struct(F.lit("status").alias("endpoint"), F.format_string(status_url, "username").alias("url")),
                F.struct(F.lit("archives").alias("endpoint"), F.format_string(archive_list_url, "username").alias("url")),
            )
        ).alias("d"),
    ).select("d.url", "d.endpoint", "username")
    listed = listed_archives(archives).select(
        F.col("archive_url").alias("url"), F.lit("games").alias("endpoint"), "username"
    )
    return per_player.unionByName(listed)


def fetch_responses(manifest: DataFrame, fetcher, path: str, partitions: int | None = None) -> DataFrame:
    """Fetch what the table at ``path`` lacks of the manifest, in parallel; return the manifest's rows.

    A fetch that was cut off is continued by the same call.
    """
    from quarry.sources.fetch import fetch_into

    return manifest.join(fetch_into(manifest, "url", fetcher, path, partitions), "url").select(
        "url", "endpoint", "username", "fetched_at", "http_status", "body"
    )


def unseen_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archives never fetched (no games response with that URL, any status)."""
    listed = listed_archives(read_table(spark, data_dir, "chess_archives"))
    fetched = read_table(spark, data_dir, "chess_responses").where(F.col("endpoint") == "games")
    return listed.join(fetched.select(F.col("url").alias("archive_url")), "archive_url", "left_anti")


# Month bounds of the registered range query.
RANGE_TEST_BOUNDS = ("2022/11", "2022/11")


def archives_in_month_range(
    spark: SparkSession, data_dir: str, start: str | None = RANGE_TEST_BOUNDS[0], end: str | None = RANGE_TEST_BOUNDS[1]
) -> DataFrame:
    return archives_in_range(read_table(spark, data_dir, "chess_archives"), start, end)


# ---------------------------------------------------------------- games


def game_rows(fetches: DataFrame, keep: list[str]) -> DataFrame:
    """One row per game element of successful fetches (``body`` holds the document)."""
    items = explode_records(fetches, "body", "games", GAME, keep)
    g = F.col("_item")
    return items.select(
        *keep,
        "position",
        g.url.alias("game_url"),
        g.uuid.alias("uuid"),
        g.end_time.alias("end_time"),
        g.time_class.alias("time_class"),
        g.time_control.alias("time_control"),
        g.rules.alias("rules"),
        g.rated.alias("rated"),
        g.white.username.alias("white_username"),
        g.white.rating.alias("white_rating"),
        g.white.result.alias("white_result"),
        g.black.username.alias("black_username"),
        g.black.rating.alias("black_rating"),
        g.black.result.alias("black_result"),
        g.accuracies.white.alias("accuracy_white"),
        g.accuracies.black.alias("accuracy_black"),
        g.eco.alias("eco"),
        g.pgn.alias("pgn"),
    )


def successful(responses: DataFrame) -> Column:
    return (F.col("http_status") == 200) & is_json_object("body")


def explode_games(responses: DataFrame) -> DataFrame:
    """Every successful games response, refetches included, as one row per game."""
    ok = responses.where((F.col("endpoint") == "games") & successful(responses)).select(
        F.col("url").alias("archive_url"), "fetched_at", "body"
    )
    return game_rows(ok, ["archive_url", "fetched_at"]).select(
        "archive_url", "fetched_at", "position", "game_url", "end_time", "white_username", "black_username"
    )


def explode_archive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_games(read_table(spark, data_dir, "chess_responses"))


def load_games_once(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Deliver all fetched games month by month into a table that holds every game once; one row per month.

    Each year of deliveries is one load. The table is kept in ``folder``, so calling this again stores
    nothing new.
    """
    games = explode_archive_games(spark, data_dir).withColumn("month", F.trunc("fetched_at", "month"))
    store = OnceTable(spark, folder or run_folder(spark, "games-once"), "game_url")
    year = F.year("month")
    before = store.loads()
    for (number,) in sorted(games.select(year).distinct().collect()):
        store.add(games.where(year == number), "month")
    new = store.ledger().where(~F.col("load").isin(before))
    return new.select(F.col("delivery").alias("month"), "received", "stored", "repeated", "invalid")


def new_batch() -> int:
    """An id for one attempt to load."""
    return uuid.uuid4().int >> 65


class GamesStore:
    """Folders of one incremental games load: games, ledger and quarantine tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.games = f"{self.folder}/games"
        self.ledger = f"{self.folder}/ledger"
        self.quarantine = f"{self.folder}/quarantine"

    def ledger_rows(self) -> DataFrame:
        if table_exists(self.spark, self.ledger):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def written_games(self) -> DataFrame:
        """Games of all attempts, committed or not."""
        return self.spark.read.schema(GAMES_SCHEMA).parquet(self.games)

    def games_rows(self) -> DataFrame:
        if not table_exists(self.spark, self.ledger):
            return self.spark.createDataFrame([], GAMES_SCHEMA)
        committed = self.ledger_rows().select("load_batch").distinct()
        return self.written_games().join(committed, "load_batch", "left_semi")


def ingest_games(
    archives: DataFrame,
    responses: DataFrame,
    store: GamesStore,
    start: str | None = None,
    end: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Load games of archives not yet in the ledger; returns the games added by this run.

    ``batch`` identifies this attempt in the stored tables and must never be used again.
    """
    validate_month(start)
    validate_month(end)
    spark = store.spark
    batch = new_batch() if batch is None else batch
    manifest = latest_manifest(archives, start, end)
    todo = manifest.join(store.ledger_rows().select("archive_url"), "archive_url", "left_anti")
    # Bodies of archives loaded before are dropped before anything is shuffled by URL.
    wanted = responses.join(todo.select(F.col("archive_url").alias("url")), "url", "left_semi")
    fetches = latest_responses(wanted, "games").select(
        F.col("url").alias("archive_url"), "http_status", "body"
    )
    fetched = todo.join(fetches, "archive_url", "left").withColumn("_ok", F.coalesce(successful(fetches), F.lit(False)))
    fetched = fetched.withColumn("load_batch", F.lit(batch).cast("bigint")).checkpoint(eager=True)

    ok = fetched.where(F.col("_ok"))
    games = game_rows(ok, ["archive_url", "owner", "load_batch"]).select(*GAME_COLUMNS, "load_batch")
    games.write.mode("append").partitionBy("load_batch").parquet(store.games)
    # Bodies are parsed once, by the write; this batch is read back from its partition.
    written = store.written_games().where(F.col("load_batch") == batch)

    failed = fetched.where(~F.col("_ok") & ~F.coalesce(F.col("http_status") == 404, F.lit(False)))
    failed.select(
        "archive_url",
        "owner",
        "http_status",
        F.when(F.col("http_status").isNull(), "no response")
        .when(F.col("http_status") != 200, "http status")
        .otherwise("invalid json")
        .alias("reason"),
        "load_batch",
    ).write.mode("append").partitionBy("load_batch").parquet(store.quarantine)

    counts = written.groupBy("archive_url").agg(F.count(F.lit(1)).alias("games"))
    loaded = (
        fetched.where(F.col("_ok") | (F.col("http_status") == 404))
        .join(counts, "archive_url", "left")
        .select(
            "archive_url",
            "owner",
            F.col("http_status").cast("int").alias("status"),
            F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
            "load_batch",
        )
    )
    append_rows(loaded, store.ledger)
    return written.select(*GAME_COLUMNS)


def ingest_chess_games(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One incremental run without month bounds: the games added.

    The run continues from the tables in ``folder``; without one it starts from nothing.
    """
    store = GamesStore(spark, folder or run_folder(spark, "chess-games"))
    return ingest_games(
        read_table(spark, data_dir, "chess_archives"), read_table(spark, data_dir, "chess_responses"), store
    )


def chess_archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    store = GamesStore(spark, run_folder(spark, "chess-games"))
    ingest_games(read_table(spark, data_dir, "chess_archives"), read_table(spark, data_dir, "chess_responses"), store)
    return store.ledger_rows().drop("load_batch")


# Month bounds of successive loads into one store: a month, one more, then everything.
CONTINUED_BOUNDS = (("2022/11", "2022/11"), ("2022/11", "2022/12"), (None, None))


def continue_games_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load in three runs, each going on where those before stopped; one row per archive.

    ``run`` is the run that recorded the archive (null if an earlier call did), ``games``
    its games in the stored table. The tables are kept in ``folder``; without one they go
    to a fresh run folder.
    """
    store = GamesStore(spark, folder or run_folder(spark, "chess-games"))
    archives, responses = read_table(spark, data_dir, "chess_archives"), read_table(spark, data_dir, "chess_responses")
    run = F.lit(None).cast("int")
    for number, (start, end) in enumerate(CONTINUED_BOUNDS, 1):
        batch = new_batch()
        ingest_games(archives, responses, store, start, end, batch)
        run = F.when(F.col("load_batch") == batch, number).otherwise(run)
    counts = store.games_rows().groupBy("archive_url").agg(F.count("*").alias("stored"))
    return store.ledger_rows().join(counts, "archive_url", "left").select(
        "archive_url", run.alias("run"), "status", F.coalesce("stored", F.lit(0)).cast("bigint").alias("games")
    )


def moves_in(pgn: Column) -> Column:
    """The half-moves of a game's text as written, in order.

    Tag lines, comments in braces, variations in parentheses, ``$`` notes, move numbers and
    results are left out.
    """
    body = F.regexp_replace(pgn, r"^(\s*\[[^\n]*(\n|$))+", "")
    plain = F.regexp_replace(F.regexp_replace(body, r"\{[^}]*\}", " "), r"([()])", " $1 ")
    words = F.filter(F.split(plain, r"\s+"), lambda w: w != "")

    def outside(done: Column, word: Column) -> Column:
        depth = done["depth"] + F.when(word == "(", 1).when((word == ")") & (done["depth"] > 0), -1).otherwise(0)
        main = (depth == 0) & (word != ")")
        return F.struct(depth.alias("depth"), F.when(main, F.array_append(done["words"], word)).otherwise(done["words"]).alias("words"))

    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("words"))
    main_line = F.when(F.contains(plain, F.lit("(")), F.aggregate(words, start, outside, lambda done: done["words"])).otherwise(words)
    return F.filter(
        F.transform(main_line, lambda w: F.regexp_replace(w, r"^[0-9]+\.+", "")),
        lambda w: (w != "") & ~w.startswith("$") & ~w.isin("1-0", "0-1", "1/2-1/2", "*"),
    )


def game_moves(games: DataFrame) -> DataFrame:
    """One row per half-move of every game: ``game_url``, ``ply`` from 1 and ``move`` (see ``moves_in``).

    Of a game stored with several texts the smallest counts.
    """
    texts = games.where(F.col("game_url").isNotNull()).groupBy("game_url").agg(F.min("pgn").alias("pgn"))
    return texts.select("game_url", F.posexplode(moves_in(F.col("pgn"))).alias("place", "move")).select(
        "game_url", (F.col("place") + 1).alias("ply"), "move"
    )


def chess_game_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-moves of all games of a load, the base of opening and move statistics."""
    return game_moves(ingest_chess_games(spark, data_dir))


def parting_moves(played: DataFrame) -> DataFrame:
    """Where games part from all others: the first of 1, 2, 4, 8 … ``moves`` with which only that ``game_url`` begins.

    Games without such a number are left out. Each game gives a few short rows, however long it is.
    """
    doubled = F.filter(F.transform("moves", lambda _, i: i + 1), lambda n: n.bitwiseAND(n - 1) == 0)
    # Lines with the same hash count as shared, so the answer can only come too late, never too early.
    tried = F.transform(doubled, lambda n: F.struct(n.alias("ply"), F.xxhash64(F.slice("moves", 1, n)).alias("mark")))
    begun = played.select("game_url", F.inline(tried)).groupBy("mark").agg(
        F.count("*").alias("games"), F.min("ply").alias("ply"), F.min("game_url").alias("game_url")
    )
    return begun.where("games = 1").groupBy("game_url").agg(F.min("ply").alias("parted"))


def opening_tree(games: DataFrame) -> DataFrame:
    """Every line of first moves that at least two games share, with those games' results.

    Only games by the standard rules count, each once, and only up to where they have parted
    from all others. Lines are counted by two hashes of their moves, 16 bytes however long
    they are; only shared ones are then written out, from one of their games.
    """
    texts = games.where("game_url IS NOT NULL AND pgn IS NOT NULL").groupBy("game_url").agg(
        F.min(F.struct("pgn", "rules", "white_result", "black_result")).alias("game")
    )
    played = texts.where("game.rules = 'chess'").select(
        "game_url", moves_in(F.col("game.pgn")).alias("moves"),
        *[F.coalesce(F.col(f"game.{side}_result") == "win", F.lit(False)).alias(f"{side}_won") for side in ("white", "black")],
    )
    first = lambda n: F.slice("moves", 1, n)
    plies = F.transform("moves", lambda _, i: i + 1)
    marks = F.transform(
        F.filter(plies, lambda n: F.col("parted").isNull() | (n < F.col("parted"))),
        lambda n: F.struct(n.alias("ply"), F.xxhash64(first(n)).alias("mark"), F.xxhash64(F.lit("second"), first(n)).alias("other")),
    )
    together = played.join(parting_moves(played), "game_url", "left")
    lines = together.select("game_url", "white_won", "black_won", F.inline(marks)).groupBy("ply", "mark", "other").agg(
        F.count("*").alias("games"), F.count_if("white_won").alias("white_wins"), F.count_if("black_won").alias("black_wins"),
        F.min("game_url").alias("game_url"),
    )
    return lines.where("games > 1").join(played.select("game_url", "moves"), "game_url").select(
        F.array_join(first(F.col("ply")), " ").alias("line"), "ply", "games", "white_wins", "black_wins"
    )


def chess_opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return opening_tree(ingest_chess_games(spark, data_dir))


# ---------------------------------------------------------------- profiles and status


def profile_responses(responses: DataFrame) -> DataFrame:
    """Successful profile responses, user names in lower case."""
    return responses.where(
        (F.col("endpoint") == "profile") & (F.col("http_status") == 200) & is_json_object("body")
    ).withColumn("username", F.lower("username"))


def latest_profiles(responses: DataFrame) -> DataFrame:
    """Latest successful profile response per lower-cased user name, as columns."""
    ok = profile_responses(responses)
    latest = ok.groupBy("username").agg(
        F.max_by(F.struct("body", "fetched_at"), "fetched_at").alias("_r")
    )
    p = F.from_json(F.col("_r.body"), PROFILE)
    return latest.select(
        "username", *[p.getField(f.name).alias(f.name) for f in PROFILE.fields], F.col("_r.fetched_at").alias("fetched_at")
    )


def replace_profiles(responses: DataFrame, path: str) -> DataFrame:
    replace_table(latest_profiles(responses), path)
    return read_back(responses.sparkSession, path)


def replace_chess_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'chess-profiles')}/profiles"
    return replace_profiles(read_table(spark, data_dir, "chess_responses"), path)


def status_snapshots(responses: DataFrame) -> DataFrame:
    """Online status per successful status response, stamped with its fetch time."""
    ok = responses.where(
        (F.col("endpoint") == "status") & (F.col("http_status") == 200) & is_json_object("body")
    )
    s = F.from_json("body", STATUS)
    return ok.select(
        F.lower("username").alias("username"),
        s.onlineStatus.alias("online_status"),
        s.lastLoginDate.alias("last_login_date"),
        F.col("fetched_at").alias("check_time"),
    )


def append_status(responses: DataFrame, path: str) -> DataFrame:
    append_rows(status_snapshots(responses), path)
    return read_back(responses.sparkSession, path)


def append_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'chess-status')}/status"
    return append_status(read_table(spark, data_dir, "chess_responses"), path)


def ingest_activity(
    archives: DataFrame, responses: DataFrame, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Replace profiles, load new game archives and append status snapshots for the
    players listed in ``archives``; returns rows written per resource."""
    validate_month(start)
    validate_month(end)
    spark = archives.sparkSession
    players = archives.select(F.lower("username").alias("username")).distinct()
    mine = responses.join(players, F.lower(responses["username"]) == players["username"], "left_semi")
    before = spark.read.parquet(f"{folder}/status").count() if table_exists(spark, f"{folder}/status") else 0
    # The three resources are independent, so their (mostly small) jobs run side by side.
    profiles, games, status = run_concurrently(
        lambda: replace_profiles(mine, f"{folder}/profiles"),
        lambda: ingest_games(archives, mine, GamesStore(spark, f"{folder}/games"), start, end),
        lambda: append_status(mine, f"{folder}/status"),
    )
    rows = [
        ("profiles", profiles.count()),
        ("games", games.count()),
        ("status", status.count() - before),
    ]
    return spark.createDataFrame(rows, "resource string, row_count bigint")


def ingest_player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_activity(
        read_table(spark, data_dir, "chess_archives"),
        read_table(spark, data_dir, "chess_responses"),
        run_folder(spark, "chess-activity"),
    )


def activity_at_checks(status: DataFrame, games: DataFrame, responses: DataFrame) -> DataFrame:
    """Every status snapshot with the player's last game and number of followers at that moment.

    ``idle_days`` counts whole days since the end of that game. Games and profiles after a check
    never matter to it, so players who still log in but no longer play stand out in the history
    as well.
    """
    end = F.timestamp_add("SECOND", F.col("end_time"), F.lit("1970-01-01").cast("timestamp_ntz"))
    side = lambda color: F.struct(F.lower(f"{color}_username").alias("username"), F.col(f"{color}_rating").alias("last_rating"))
    played = games.select("game_url", "end_time", end.alias("ended"), F.inline(F.array(side("white"), side("black"))))
    # Of games that end together the largest address counts, then the highest rating.
    last = played.select("username", "ended", "game_url", "last_rating", F.col("end_time").alias("last_game_end"))
    profile = profile_responses(responses).select(
        "username", "fetched_at", F.from_json("body", PROFILE).getField("followers").alias("followers")
    )
    checked = join_asof(status, "check_time", last, "ended", ["game_url", "last_rating", "last_game_end"], "left", ["username"])
    checked = join_asof(checked, "check_time", profile, "fetched_at", ["followers"], "left", ["username"])
    idle = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("check_time")) - F.col("last_game_end")
    return checked.select(
        "username", "check_time", "online_status", "last_game_end", "last_rating",
        F.floor(idle / 86400).cast("int").alias("idle_days"), "followers",
    )


def player_activity_at_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load games and status snapshots, then look up each player's activity at every check."""
    return activity_at_checks(
        append_status_snapshots(spark, data_dir), ingest_chess_games(spark, data_dir), read_table(spark, data_dir, "chess_responses")
    )


# ---------------------------------------------------------------- reports over loaded games


def unique_games(games: DataFrame) -> DataFrame:
    """One row per game URL (a game shared by two tracked players sits in both archives)."""
    return games.where(F.col("game_url").isNotNull()).dropDuplicates(["game_url"])


def sides(games: DataFrame) -> DataFrame:
    """Two rows per game: each side's lower-cased name, result, rating and opponent."""
    w = F.struct(
        F.lower("white_username").alias("username"),
        F.col("white_result").alias("result"),
        F.col("white_rating").alias("rating"),
        F.lower("black_username").alias("opponent"),
    )
    b = F.struct(
        F.lower("black_username").alias("username"),
        F.col("black_result").alias("result"),
        F.col("black_rating").alias("rating"),
        F.lower("white_username").alias("opponent"),
    )
    return games.select("game_url", "end_time", F.explode(F.array(w, b)).alias("s")).select(
        "game_url", "end_time", "s.*"
    )


def utc_day(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def monthly_results(games: DataFrame) -> DataFrame:
    s = sides(unique_games(games))
    return s.groupBy("username", F.date_format(utc_day(F.col("end_time")), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result").isin(*DRAW_RESULTS)).alias("draws"),
        F.count_if(F.col("result").isNull() | ~F.col("result").isin("win", *DRAW_RESULTS)).alias("losses"),
    )


def rating_history(games: DataFrame) -> DataFrame:
    s = sides(unique_games(games))
    return s.groupBy("username", utc_day(F.col("end_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("games"),
        F.max_by("rating", F.struct("end_time", "game_url")).alias("last_rating"),
    )


def distinct_opponents(games: DataFrame) -> DataFrame:
    """Games and distinct opponents per player.

    The count is exact: sketches (HyperLogLog++) can miss a 5% bound on small groups
    through register collisions. Spark's distinct aggregation combines (player,
    opponent) pairs before the per-player count, so a busy player is spread over tasks.
    """
    s = sides(unique_games(games))
    return s.groupBy("username").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_distinct("opponent").alias("opponents"),
    )


def chess_monthly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_results(ingest_chess_games(spark, data_dir))


def chess_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_history(ingest_chess_games(spark, data_dir))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_opponents(ingest_chess_games(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# The same results as plain SQL over the raw tables (DuckDB dialect), for the tests.

_SIDE_JSON = '{"username": "VARCHAR", "rating": "BIGINT", "result": "VARCHAR"}'
_GAMES_JSON = (
    '{"games": [{"url": "VARCHAR", "pgn": "VARCHAR", "time_control": "VARCHAR", "end_time": "BIGINT", '
    '"rated": "BOOLEAN", "uuid": "VARCHAR", "time_class": "VARCHAR", "rules": "VARCHAR", '
    f'"white": {_SIDE_JSON}, "black": {_SIDE_JSON}, '
    '"accuracies": {"white": "DOUBLE", "black": "DOUBLE"}, "eco": "VARCHAR"}]}'
)
_VALID = "json_valid(body) AND json_type(body) = 'OBJECT'"

_INGEST_CTE = f"""
listing AS (SELECT lower(username) AS owner, arg_max(archives, listed_at) AS archives FROM chess_archives GROUP BY 1),
manifest AS (
    SELECT archive_url, min(owner) AS owner
    FROM (SELECT owner, unnest(archives) AS archive_url FROM listing) GROUP BY archive_url
),
latest AS (
    SELECT url AS archive_url, arg_max(struct_pack(status := http_status, body := body), fetched_at) AS f
    FROM chess_responses WHERE endpoint = 'games' GROUP BY url
),
fetched AS (
    SELECT m.archive_url, m.owner, l.f.status AS status, l.f.body AS body
    FROM manifest m LEFT JOIN latest l USING (archive_url)
),
ok AS (SELECT * FROM fetched WHERE status = 200 AND {_VALID}),
items AS (SELECT archive_url, owner, unnest(from_json(body, '{_GAMES_JSON}').games) AS g FROM ok),
games AS (
    SELECT archive_url, owner, g.url AS game_url, g.uuid AS uuid, g.end_time AS end_time,
           g.time_class AS time_class, g.time_control AS time_control, g.rules AS rules, g.rated AS rated,
           g.white.username AS white_username, g.white.rating AS white_rating, g.white.result AS white_result,
           g.black.username AS black_username, g.black.rating AS black_rating, g.black.result AS black_result,
           g.accuracies.white AS accuracy_white, g.accuracies.black AS accuracy_black, g.eco AS eco, g.pgn AS pgn
    FROM items
),
unique_games AS (
    SELECT * FROM games WHERE game_url IS NOT NULL QUALIFY row_number() OVER (PARTITION BY game_url) = 1
),
sides AS (
    SELECT game_url, end_time, lower(white_username) AS username, white_result AS result,
           white_rating AS rating, lower(black_username) AS opponent FROM unique_games
    UNION ALL
    SELECT game_url, end_time, lower(black_username), black_result, black_rating, lower(white_username)
    FROM unique_games
)"""

INGEST_CHESS_GAMES_SQL = f"WITH {_INGEST_CTE} SELECT * FROM games"

CHESS_ARCHIVE_LEDGER_SQL = f"""
WITH {_INGEST_CTE}
SELECT archive_url, owner, CAST(status AS INTEGER) AS status,
       CAST(CASE WHEN status = 404 THEN 0 ELSE coalesce(len(from_json(body, '{_GAMES_JSON}').games), 0) END AS BIGINT) AS games
FROM fetched WHERE (status = 200 AND {_VALID}) OR status = 404
"""

CHESS_MONTHLY_RESULTS_SQL = f"""
WITH {_INGEST_CTE}
SELECT username, strftime(DATE '1970-01-01' + CAST(floor(end_time / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS games,
       count(*) FILTER (WHERE result = 'win') AS wins,
       count(*) FILTER (WHERE result IN {DRAW_RESULTS}) AS draws,
       count(*) FILTER (WHERE result IS NULL OR result NOT IN ('win', {", ".join(repr(r) for r in DRAW_RESULTS)})) AS losses
FROM sides GROUP BY ALL
"""

CHESS_RATING_HISTORY_SQL = f"""
WITH {_INGEST_CTE}
SELECT username, DATE '1970-01-01' + CAST(floor(end_time / 86400) AS INTEGER) AS day,
       count(*) AS games,
       arg_max(struct_pack(r := rating), struct_pack(e := end_time, u := game_url)).r AS last_rating
FROM sides GROUP BY ALL
"""

EXPLODE_ARCHIVE_GAMES_SQL = f"""
WITH ok AS (
    SELECT url AS archive_url, fetched_at, from_json(body, '{_GAMES_JSON}').games AS games
    FROM chess_responses WHERE endpoint = 'games' AND http_status = 200 AND {_VALID}
),
pos AS (SELECT archive_url, fetched_at, games, unnest(generate_series(1, len(games))) AS i FROM ok)
SELECT archive_url, fetched_at, CAST(i - 1 AS INTEGER) AS position, games[i].url AS game_url,
       games[i].end_time AS end_time, games[i].white.username AS white_username,
       games[i].black.username AS black_username
FROM pos
"""

LOAD_GAMES_ONCE_SQL = f"""
WITH games AS ({EXPLODE_ARCHIVE_GAMES_SQL}),
first_months AS (SELECT game_url, min(date_trunc('month', fetched_at)) AS month FROM games WHERE game_url IS NOT NULL GROUP BY 1),
stored AS (SELECT month, count(*) AS stored FROM first_months GROUP BY 1),
received AS (
    SELECT date_trunc('month', fetched_at) AS month, count(*) AS received, count(*) FILTER (WHERE game_url IS NULL) AS invalid
    FROM games GROUP BY 1
)
SELECT CAST(month AS DATE) AS month, received, coalesce(stored, 0) AS stored,
       received - coalesce(stored, 0) - invalid AS repeated, invalid
FROM received LEFT JOIN stored USING (month)
"""

ARCHIVES_IN_MONTH_RANGE_SQL = """
SELECT archive_url, min(lower(username)) AS username, right(archive_url, 7) AS month
FROM (SELECT username, unnest(archives) AS archive_url FROM chess_archives)
WHERE right(archive_url, 7) >= '2022/11' AND right(archive_url, 7) <= '2022/11'
GROUP BY archive_url
"""

UNSEEN_ARCHIVES_SQL = """
SELECT archive_url, min(lower(username)) AS username
FROM (SELECT username, unnest(archives) AS archive_url FROM chess_archives)
WHERE archive_url NOT IN (SELECT url FROM chess_responses WHERE endpoint = 'games')
GROUP BY archive_url
"""

_PROFILE_JSON = (
    '{"player_id": "BIGINT", "title": "VARCHAR", "name": "VARCHAR", "location": "VARCHAR", '
    '"country": "VARCHAR", "followers": "BIGINT", "joined": "BIGINT", "last_online": "BIGINT", '
    '"status": "VARCHAR", "is_streamer": "BOOLEAN", "verified": "BOOLEAN"}'
)

_PROFILES_CTE = f"""
profiles AS (
    SELECT username, p.player_id, p.title, p.name, p.location, p.country, p.followers, p.joined,
           p.last_online, p.status, p.is_streamer, p.verified, fetched_at
    FROM (
        SELECT lower(username) AS username,
               from_json(arg_max(body, fetched_at), '{_PROFILE_JSON}') AS p, max(fetched_at) AS fetched_at
        FROM chess_responses
        WHERE endpoint = 'profile' AND http_status = 200 AND {_VALID}
        GROUP BY lower(username)
    )
)"""

_STATUS_CTE = f"""
status AS (
    SELECT lower(username) AS username, s.onlineStatus AS online_status, s.lastLoginDate AS last_login_date,
           fetched_at AS check_time
    FROM (SELECT *, from_json(body, '{{"onlineStatus": "VARCHAR", "lastLoginDate": "BIGINT"}}') AS s
          FROM chess_responses WHERE endpoint = 'status' AND http_status = 200 AND {_VALID})
)"""

REPLACE_CHESS_PROFILES_SQL = f"WITH {_PROFILES_CTE} SELECT * FROM profiles"
APPEND_STATUS_SNAPSHOTS_SQL = f"WITH {_STATUS_CTE} SELECT * FROM status"

PLAYER_ACTIVITY_AT_CHECKS_SQL = f"""
WITH {_INGEST_CTE}, {_STATUS_CTE},
checks AS (SELECT *, row_number() OVER () AS n FROM status),
played AS (
    SELECT lower(white_username) AS username, white_rating AS rating, end_time, game_url FROM games
    UNION ALL SELECT lower(black_username), black_rating, end_time, game_url FROM games
),
last_games AS (
    SELECT n, end_time, rating FROM checks c JOIN played p ON c.username = p.username AND end_time <= epoch(check_time)
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY end_time DESC, game_url DESC NULLS LAST, rating DESC NULLS LAST) = 1
),
last_profiles AS (
    SELECT n, from_json(body, '{{"followers": "BIGINT"}}').followers AS followers
    FROM checks c JOIN chess_responses r ON c.username = lower(r.username) AND fetched_at <= check_time
    WHERE endpoint = 'profile' AND http_status = 200 AND {_VALID}
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY fetched_at DESC, followers DESC NULLS LAST) = 1
)
SELECT username, check_time, online_status, end_time AS last_game_end, rating AS last_rating,
       CAST(floor((epoch(check_time) - end_time) / 86400) AS INTEGER) AS idle_days, followers
FROM checks LEFT JOIN last_games USING (n) LEFT JOIN last_profiles USING (n)
"""

INGEST_PLAYER_ACTIVITY_SQL = f"""
WITH {_INGEST_CTE}, {_PROFILES_CTE}, {_STATUS_CTE},
players AS (SELECT DISTINCT lower(username) AS username FROM chess_archives)
SELECT 'profiles' AS resource, count(*) AS row_count FROM profiles WHERE username IN (SELECT username FROM players)
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'status', count(*) FROM status WHERE username IN (SELECT username FROM players)
"""

APPROX_DISTINCT_OPPONENTS_SQL = f"""
WITH {_INGEST_CTE}
SELECT username, count(*) AS games, count(DISTINCT opponent) AS opponents FROM sides GROUP BY username
"""
