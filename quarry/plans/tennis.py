"""Tennis matches and players: typed loading, the tested matches model, lookups,
head-to-head breakdowns and per-player aggregates.

Matches arrive as yearly files (or one table standing for them) with text seeds and
``YYYYMMDD`` dates. Level and round codes are labelled from two small lookups;
matches whose codes are not in the lookups are dropped from labelled views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import contains_pattern, derive_full_name, normalize_compact_dates, repair_partial_dates
from quarry.operators.columns import filter_pair, replace_columns, select_by_pattern
from quarry.operators.aggregates import month_day, pivot_counts, seasonal_order, union_distinct, year_spine
from quarry.operators.graphs import link_ranks
from quarry.operators.ids import assign_dense_ids
from quarry.operators.name_index import NameIndex
from quarry.operators.quality import (
    AcceptedValues,
    ColumnType,
    MinBetween,
    NotNull,
    quality_report,
)
from quarry.sinks import append_rows, create_if_absent, read_back, replace_table, table_exists, write_parquet
from quarry.sources import lookup_table, read_table, scan_csv_range, scan_csv_typed
from quarry.workspace import run_folder

# Round codes and their order, earliest round first.
ROUNDS = [
    ("R128", 0), ("R64", 1), ("R32", 2), ("R16", 3), ("ER", 4),
    ("RR", 5), ("QF", 6), ("SF", 7), ("BR", 8), ("F", 9),
]
# Tournament level codes, labels and ranks, highest level first.
LEVELS = [
    ("G", "Grand Slam", 5),
    ("F", "Tour Finals", 4),
    ("M", "Masters 1000s", 3),
    ("A", "Other Tour Level", 2),
    ("C", "Challengers", 1),
    ("S", "ITFs", 0),
]
# Surfaces accepted by the published model's data test.
SURFACES = ("Grass", "Hard", "Clay", "Carpet")
# Years of the published model: start inclusive, stop exclusive.
MODEL_YEARS = (1968, 2023)
# Range the published model's earliest tournament date must fall in.
MODEL_MIN_DATE_RANGE = (dt.date(1967, 12, 1), dt.date(2023, 12, 31))
# Columns forced to text when reading the yearly files: seeds keep leading zeros and
# codes, dates are parsed strictly afterwards, and ids such as 2001-339 would otherwise
# be inferred as timestamps.
TEXT_COLUMNS = {
    "tourney_id": T.StringType(),
    "winner_seed": T.StringType(),
    "loser_seed": T.StringType(),
    "tourney_date": T.StringType(),
}
# Per-player statistics are named w_* and l_*; the patterns are unanchored on purpose.
STATISTICS_PATTERNS = ("w_.*", "l_.*")


def rounds_table(spark: SparkSession) -> DataFrame:
    return lookup_table(spark, ROUNDS, "round string, round_order bigint")


def levels_table(spark: SparkSession) -> DataFrame:
    return lookup_table(spark, LEVELS, "tourney_level string, level string, level_rank bigint")


# ---------------------------------------------------------------- loading


def typed_matches(raw: DataFrame) -> DataFrame:
    """Matches with ``tourney_date`` parsed from ``YYYYMMDD`` in place (failing on bad text)."""
    return replace_columns(raw, tourney_date=normalize_compact_dates("tourney_date"))


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_matches(read_table(spark, data_dir, "tennis_matches"))


def load_match_files(spark: SparkSession, template: str, start: int, stop: int, path: str) -> DataFrame:
    """Read yearly CSV files ``range(start, stop)`` with seeds and dates as text, parse the
    dates and create the matches table only if it does not exist."""
    probe = spark.read.option("header", True).csv(template.format(start)).columns
    raw = scan_csv_range(spark, template, start, stop, {c: t for c, t in TEXT_COLUMNS.items() if c in probe})
    create_if_absent(typed_matches(raw), path)
    return read_back(spark, path)


# Text columns of the list of finals, read as text whatever their values look like.
FINALS_TEXT = ("tourney_name", "surface", "winner_name", "loser_name", "score", "round")


def season_finals(spark: SparkSession, files: str) -> DataFrame:
    """Every distinct final in the season files below ``files``, with its winner.

    The files have a header and quoted text, which may hold line breaks; their column types
    follow from the values, but text stays as written.
    """
    types = TEXT_COLUMNS | {c: T.StringType() for c in FINALS_TEXT}
    raw = scan_csv_typed(spark, files, types, multiLine=True, lineSep="\n", escape='"')
    finals = typed_matches(raw.where(F.col("round") == "F"))
    return finals.select(
        F.year("tourney_date").alias("season"), "tourney_id", "tourney_date", "tourney_name", "surface",
        "winner_name", "winner_seed", "loser_name", "loser_seed", "score",
    ).distinct()


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed matches table, created if absent (an existing table stays untouched)."""
    path = f"{run_folder(spark, 'tennis')}/matches"
    create_if_absent(matches(spark, data_dir), path)
    return read_back(spark, path)


def prepare_players(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Players with repaired birth dates and full names, and rows whose dob fails to parse."""
    parsed = raw.withColumn("_dob", repair_partial_dates("dob", strict=False))
    bad = parsed.where(F.col("dob").isNotNull() & F.col("_dob").isNull()).drop("_dob").withColumn(
        "reason", F.lit("unparseable dob")
    )
    good = (
        parsed.where(F.col("dob").isNull() | F.col("_dob").isNotNull())
        .withColumn("dob", F.col("_dob"))
        .drop("_dob")
        .withColumn("name_full", derive_full_name("name_first", "name_last"))
    )
    return good, bad


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the players table; quarantine rows whose dob cannot be parsed."""
    run = run_folder(spark, "tennis-players")
    good, bad = prepare_players(read_table(spark, data_dir, "tennis_players"))
    replace_table(bad, f"{run}/players_quarantine")
    replace_table(good, f"{run}/players")
    return read_back(spark, f"{run}/players")


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_players(read_table(spark, data_dir, "tennis_players"))[0]


# ---------------------------------------------------------------- published model


def model_rows(raw: DataFrame) -> DataFrame:
    """The matches model: model years only, statistics columns dropped, rows with a surface."""
    typed = typed_matches(raw)
    lo, hi = MODEL_YEARS
    year = F.year("tourney_date")
    in_model = typed.where((year >= lo) & (year < hi) & F.col("surface").isNotNull())
    return select_by_pattern(in_model, STATISTICS_PATTERNS)


def model_checks() -> list:
    lo, hi = MODEL_MIN_DATE_RANGE
    return [
        NotNull("tourney_id"),
        NotNull("winner_id"),
        NotNull("loser_id"),
        NotNull("surface"),
        AcceptedValues("surface", SURFACES),
        ColumnType("tourney_date", T.DateType()),
        MinBetween("tourney_date", lo, hi),
    ]


def publish_model(spark: SparkSession, raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the model as Parquet, then run its seven data tests on what was written."""
    write_parquet(model_rows(raw), path)
    published = read_back(spark, path)
    return published, quality_report(published, model_checks())


def publish_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "tennis-model")
    published, report = publish_model(spark, read_table(spark, data_dir, "tennis_matches"), f"{run}/matches")
    write_parquet(report, f"{run}/matches_tests")
    return published


def matches_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "tennis-model")
    _, report = publish_model(spark, read_table(spark, data_dir, "tennis_matches"), f"{run}/matches")
    return report


# ---------------------------------------------------------------- lookups and search

LOOKUP_COLUMNS = [
    "tourney_id", "match_num", "tourney_name", "tourney_date", "surface", "tourney_level",
    "level", "level_rank", "round", "round_order", "winner_id", "winner_name", "loser_id",
    "loser_name", "score",
]


def with_lookups(typed: DataFrame) -> DataFrame:
    """Label matches with level and round; unknown codes drop out. Both lookups are
    literal tables of a handful of rows, broadcast to every task."""
    spark = typed.sparkSession
    return (
        typed.join(F.broadcast(levels_table(spark)), "tourney_level")
        .join(F.broadcast(rounds_table(spark)), "round")
        .select(*LOOKUP_COLUMNS)
    )


def matches_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lookups(matches(spark, data_dir))


def all_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "tennis_matches")
    return union_distinct(raw, ["winner_name", "loser_name"], "player")


# Search term used by the registered search queries.
SEARCH_TERM = "an"


def search_names(names: DataFrame, term: str) -> DataFrame:
    """Names containing ``term`` ignoring case, with the term bound as a SQL parameter
    (``%`` and ``_`` stay wildcards, backslash is an ordinary character)."""
    return names.sparkSession.sql(
        "SELECT player FROM {names} WHERE lower(player) LIKE '%' || lower(:term) || '%'",
        args={"term": term.replace("\\", "\\\\")},
        names=names,
    )


def search_players(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    return search_names(all_player_names(spark, data_dir), term)


def search_registered_players(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    return players(spark, data_dir).where(contains_pattern("name_full", term)).select(
        "player_id", "name_full"
    )


def surnames_in_match_names(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """For every surname in the register, the names in match files that contain it, to link the two.

    The names are looked up in an index kept in ``folder``, to which each run adds new ones.
    """
    index = NameIndex(spark, folder or run_folder(spark, "name-index"))
    index.add(all_player_names(spark, data_dir))
    surnames = read_table(spark, data_dir, "tennis_players").where("name_last != ''").select(F.col("name_last").alias("term"))
    return index.search_all(surnames).withColumnRenamed("term", "surname")


def most_common_full_name(register: DataFrame) -> str | None:
    """The full name held by most register entries (ties: smallest name)."""
    row = (
        register.where(F.col("name_full").isNotNull())
        .groupBy("name_full")
        .count()
        .orderBy(F.desc("count"), "name_full")
        .first()
    )
    return row["name_full"] if row else None


def profile_by_name(register: DataFrame, name: str) -> DataFrame:
    return register.where(F.col("name_full") == F.lit(name))


def player_profile_by_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    register = players(spark, data_dir)
    return profile_by_name(register, name or most_common_full_name(register) or "")


# ---------------------------------------------------------------- per-player aggregates


def _roles(df: DataFrame, *extra: str) -> DataFrame:
    """One row per player appearance: (player_id, won, extra columns)."""
    return df.select(
        F.explode(
            F.array(
                F.struct(F.col("winner_id").alias("player_id"), F.lit(1).alias("won")),
                F.struct(F.col("loser_id").alias("player_id"), F.lit(0).alias("won")),
            )
        ).alias("r"),
        *extra,
    ).select("r.*", *extra)


def prestige(games: DataFrame) -> DataFrame:
    """Rate players by whom they beat: each loss hands on part of the loser's own prestige.

    See ``link_ranks``; players who never lost share theirs with everybody.
    """
    players = games.select(F.explode(F.array("winner_id", "loser_id")).alias("id")).distinct()
    losses = games.where("winner_id != loser_id").select(
        F.col("loser_id").alias("source"), F.col("winner_id").alias("target"), F.lit(1).alias("weight")
    )
    return link_ranks(players, losses).select(F.col("id").alias("player_id"), F.col("rank").alias("prestige"))


def player_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    return prestige(load_matches(spark, data_dir))


PERIODS_SCHEMA = "season int, players binary, matches bigint"


def summarize_seasons(games: DataFrame, path: str) -> DataFrame:
    """Add a summary of every season that the table at ``path`` lacks; return all of them.

    ``players`` is a sketch of the different players, of at most 16 kB, which can be merged with
    those of other seasons. Few players are told apart exactly; many are off by about 1%.
    """
    spark = games.sparkSession
    seasons = games.withColumn("season", F.year("tourney_date"))
    if table_exists(spark, path):
        seasons = seasons.join(F.broadcast(spark.read.schema(PERIODS_SCHEMA).parquet(path).select("season")), "season", "left_anti")
    both = seasons.select("season", F.posexplode(F.array("winner_id", "loser_id")).alias("role", "player_id"))
    summaries = both.groupBy("season").agg(
        F.hll_sketch_agg("player_id", 14).alias("players"), F.count_if(F.col("role") == 0).alias("matches")
    )
    append_rows(summaries.coalesce(1), path)
    return read_back(spark, path, T.StructType.fromDDL(PERIODS_SCHEMA))


def players_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated players and exact matches of every period, from the seasons' summaries alone."""
    first = summaries.select(F.col("season").alias("first_season"))
    # One row per pair of seasons: at most a few thousand.
    periods = first.join(F.broadcast(summaries), F.col("season") >= F.col("first_season"))
    so_far = Window.partitionBy("first_season").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select(
        "first_season", F.col("season").alias("last_season"),
        F.hll_sketch_estimate(F.hll_union_agg("players").over(so_far)).alias("players"), F.sum("matches").over(so_far).alias("matches"),
    )


def players_in_any_period(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How many players were active between any two seasons; summaries are kept in ``folder``."""
    path = f"{folder or run_folder(spark, 'seasons')}/season_summaries"
    return players_by_period(summarize_seasons(load_matches(spark, data_dir), path))


def player_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = _roles(matches(spark, data_dir)).where(F.col("player_id").isNotNull())
    return roles.groupBy("player_id").agg(
        F.sum("won").cast("bigint").alias("wins"),
        F.sum(1 - F.col("won")).cast("bigint").alias("losses"),
        F.count(F.lit(1)).alias("matches"),
    )


def wins_by_surface_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins per player and surface in one aggregation; ``other`` holds NULL and unknown surfaces."""
    wins = matches(spark, data_dir).where(F.col("winner_id").isNotNull())
    pivot = pivot_counts(
        wins.withColumnRenamed("winner_id", "player_id"),
        ["player_id"],
        "surface",
        ["Hard", "Clay", "Grass", "Carpet"],
        ["hard", "clay", "grass", "carpet"],
        total="_wins",
    )
    known = F.col("hard") + F.col("clay") + F.col("grass") + F.col("carpet")
    return pivot.select(
        "player_id", "hard", "clay", "grass", "carpet", (F.col("_wins") - known).alias("other")
    )


def distinct_tournaments_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tournament names per player. Spark's distinct aggregation first combines
    (player, name) pairs across the cluster, so a player with many matches is spread
    over many tasks before the per-player count."""
    roles = _roles(matches(spark, data_dir), "tourney_name").where(F.col("player_id").isNotNull())
    return roles.groupBy("player_id").agg(F.count_distinct("tourney_name").alias("tournaments"))


def career_year_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = _roles(matches(spark, data_dir), "tourney_date").where(F.col("player_id").isNotNull())
    return year_spine(roles, ["player_id"], "tourney_date")


def tournament_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = matches(spark, data_dir)
    order = seasonal_order(
        typed, "tourney_name", "tourney_date", F.count_distinct("tourney_id").alias("editions")
    )
    return order.select("tourney_name", "first_month_day", "position", "editions")


def approx_distinct_players_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per season and the number of matches (one winner appearance per
    match). The distinct count is exact, which always meets the 5% bound that sketches
    can miss on small seasons; pairs are combined before the per-season count."""
    typed = matches(spark, data_dir).withColumn("year", F.year("tourney_date").cast("int"))
    return _roles(typed, "year").groupBy("year").agg(
        F.count_distinct("player_id").alias("players"),
        F.sum("won").cast("bigint").alias("matches"),
    )


# ---------------------------------------------------------------- head to head

H2H_COLUMNS = [
    "tourney_date", "tourney_name", "surface", "round", "round_order", "level", "level_rank",
    "winner_name", "score",
]


def pair_key(a: str, b: str):
    return F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))


def top_rivalry(labelled: DataFrame) -> tuple[str, str]:
    """The two names who met most often (ties: smallest pair), for default reports."""
    lo, hi = pair_key("winner_name", "loser_name")
    row = (
        labelled.where(F.col("winner_name") != F.col("loser_name"))
        .groupBy(lo.alias("a"), hi.alias("b"))
        .count()
        .orderBy(F.desc("count"), "a", "b")
        .first()
    )
    return (row["a"], row["b"]) if row else ("", "")


def h2h_rows(labelled: DataFrame, a: str, b: str) -> DataFrame:
    """Labelled matches between ``a`` and ``b`` in either role, names compared exactly."""
    return filter_pair(labelled, ("winner_name", "loser_name"), a, b)


def head_to_head(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None):
    """The pair's labelled matches, cached because every breakdown re-reads them."""
    labelled = matches_with_lookups(spark, data_dir)
    if a is None or b is None:
        a, b = top_rivalry(labelled)
    return h2h_rows(labelled, a, b).cache(), a, b


def h2h_matches(rows: DataFrame) -> DataFrame:
    return rows.select(*H2H_COLUMNS).orderBy(F.desc_nulls_last("tourney_date"))


def h2h_wins(rows: DataFrame, a: str, b: str) -> DataFrame:
    totals = rows.agg(
        F.count_if(F.col("winner_name") == a).alias("wa"),
        F.count_if(F.col("winner_name") == b).alias("wb"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(a).alias("player"), F.col("wa").alias("wins")),
                F.struct(F.lit(b).alias("player"), F.col("wb").alias("wins")),
            )
        )
    )


def h2h_pivot(rows: DataFrame, a: str, b: str, keys: list[str], rank: str | None = None) -> DataFrame:
    pivot = pivot_counts(rows, keys + ([rank] if rank else []), "winner_name", [a, b], ["wins_a", "wins_b"])
    if rank:
        pivot = pivot.orderBy(F.desc(rank)).drop(rank)
    return pivot


def head_to_head_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = head_to_head(spark, data_dir)
    return h2h_matches(rows)


def head_to_head_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair's matches numbered by calendar day, whatever the year."""
    rows, _, _ = head_to_head(spark, data_dir)
    dated = rows.withColumn("month_day", month_day("tourney_date"))
    order = ["month_day", "tourney_date", "tourney_name", "round_order", "winner_name", "score"]
    numbered = assign_dense_ids(dated, order, start=1, id_col="position")
    return numbered.select(
        F.col("position").cast("int"), "month_day", "tourney_date", "tourney_name", "round", "round_order", "winner_name", "score"
    ).orderBy("position")


def head_to_head_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, a, b = head_to_head(spark, data_dir)
    return h2h_wins(rows, a, b)


def head_to_head_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, a, b = head_to_head(spark, data_dir)
    return h2h_pivot(rows, a, b, ["tourney_name"])


def head_to_head_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, a, b = head_to_head(spark, data_dir)
    return h2h_pivot(rows, a, b, ["surface"])


def head_to_head_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, a, b = head_to_head(spark, data_dir)
    return h2h_pivot(rows, a, b, ["level"], rank="level_rank")


def head_to_head_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, a, b = head_to_head(spark, data_dir)
    return h2h_pivot(rows, a, b, ["round"], rank="round_order")


def head_to_head_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins of each of the two players per year of their meetings (the timeline series)."""
    rows, a, b = head_to_head(spark, data_dir)
    return h2h_pivot(rows.withColumn("year", F.year("tourney_date")), a, b, ["year"])


def head_to_head_tournament_order(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = head_to_head(spark, data_dir)
    return seasonal_order(rows, "tourney_name", "tourney_date").select(
        "tourney_name", "first_month_day", "position"
    )


def head_to_head_year_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = head_to_head(spark, data_dir)
    return year_spine(rows, [], "tourney_date")


def head_to_head_tournament_count(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = head_to_head(spark, data_dir)
    return rows.agg(F.count_distinct("tourney_name").alias("tournaments"))


def all_pairs_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head totals of every pair who met, in one aggregation keyed by the
    unordered pair (partial counts are combined before the shuffle)."""
    labelled = matches_with_lookups(spark, data_dir).where(
        F.col("winner_name") != F.col("loser_name")
    )
    lo, hi = pair_key("winner_name", "loser_name")
    return labelled.groupBy(lo.alias("player_a"), hi.alias("player_b")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner_name") == lo).alias("wins_a"),
        F.count_if(F.col("winner_name") == hi).alias("wins_b"),
    )


# ---------------------------------------------------------------- reference SQL
# The same results as plain SQL over the raw tables (DuckDB dialect), for the tests.

_MATCHES_CTE = """
m AS (SELECT * REPLACE (CAST(strptime(tourney_date, '%Y%m%d') AS DATE) AS tourney_date) FROM tennis_matches),
levels(tourney_level, level, level_rank) AS (VALUES
    ('G', 'Grand Slam', 5), ('F', 'Tour Finals', 4), ('M', 'Masters 1000s', 3),
    ('A', 'Other Tour Level', 2), ('C', 'Challengers', 1), ('S', 'ITFs', 0)),
rounds(round, round_order) AS (VALUES
    ('R128', 0), ('R64', 1), ('R32', 2), ('R16', 3), ('ER', 4),
    ('RR', 5), ('QF', 6), ('SF', 7), ('BR', 8), ('F', 9)),
mwl AS (
    SELECT tourney_id, match_num, tourney_name, tourney_date, surface, tourney_level, level,
           CAST(level_rank AS BIGINT) AS level_rank, round, CAST(round_order AS BIGINT) AS round_order,
           winner_id, winner_name, loser_id, loser_name, score
    FROM m JOIN levels USING (tourney_level) JOIN rounds USING (round)
),
pair AS (
    SELECT least(winner_name, loser_name) AS a, greatest(winner_name, loser_name) AS b
    FROM mwl WHERE winner_name <> loser_name
    GROUP BY ALL ORDER BY count(*) DESC, a, b LIMIT 1
),
h2h AS (
    SELECT mwl.*, a, b FROM mwl, pair
    WHERE (winner_name = a AND loser_name = b) OR (winner_name = b AND loser_name = a)
),
roles AS (
    SELECT winner_id AS player_id, 1 AS won, tourney_name, tourney_date FROM m
    UNION ALL SELECT loser_id, 0, tourney_name, tourney_date FROM m
)"""

_PLAYERS_CTE = """
players AS (
    SELECT player_id, name_first, name_last, hand,
           CAST(strptime(CASE WHEN substr(dob, 5, 4) = '0000' THEN substr(dob, 1, 4) || '0101' ELSE dob END,
                         '%Y%m%d') AS DATE) AS dob,
           ioc, height, wikidata_id, name_first || ' ' || name_last AS name_full
    FROM tennis_players
    WHERE dob IS NULL
       OR try_strptime(CASE WHEN substr(dob, 5, 4) = '0000' THEN substr(dob, 1, 4) || '0101' ELSE dob END,
                       '%Y%m%d') IS NOT NULL
)"""


def _sql(body: str) -> str:
    return f"WITH {_MATCHES_CTE} {body}"


LOAD_MATCHES_SQL = _sql("SELECT * FROM m")
MATCHES_WITH_LOOKUPS_SQL = _sql("SELECT * FROM mwl")
ALL_PLAYER_NAMES_SQL = _sql("""
SELECT winner_name AS player FROM tennis_matches WHERE winner_name IS NOT NULL
UNION SELECT loser_name FROM tennis_matches WHERE loser_name IS NOT NULL
""")
SEARCH_PLAYERS_SQL = _sql("""
SELECT player FROM (
    SELECT winner_name AS player FROM tennis_matches UNION SELECT loser_name FROM tennis_matches)
WHERE lower(player) LIKE '%' || lower('an') || '%'
""")
SEARCH_REGISTERED_PLAYERS_SQL = f"""
WITH {_PLAYERS_CTE}
SELECT player_id, name_full FROM players WHERE lower(name_full) LIKE '%' || lower('an') || '%'
"""
LOAD_PLAYERS_SQL = f"WITH {_PLAYERS_CTE} SELECT * FROM players"
PLAYER_PROFILE_BY_NAME_SQL = f"""
WITH {_PLAYERS_CTE},
top AS (SELECT name_full FROM players WHERE name_full IS NOT NULL
        GROUP BY name_full ORDER BY count(*) DESC, name_full LIMIT 1)
SELECT players.* FROM players JOIN top USING (name_full)
"""
PLAYER_WIN_COUNTS_SQL = _sql("""
SELECT player_id, CAST(sum(won) AS BIGINT) AS wins, CAST(sum(1 - won) AS BIGINT) AS losses,
       count(*) AS matches
FROM roles WHERE player_id IS NOT NULL GROUP BY player_id
""")
WINS_BY_SURFACE_PIVOT_SQL = _sql("""
SELECT winner_id AS player_id,
       count(*) FILTER (WHERE surface = 'Hard') AS hard,
       count(*) FILTER (WHERE surface = 'Clay') AS clay,
       count(*) FILTER (WHERE surface = 'Grass') AS grass,
       count(*) FILTER (WHERE surface = 'Carpet') AS carpet,
       count(*) FILTER (WHERE surface IS NULL OR surface NOT IN ('Hard', 'Clay', 'Grass', 'Carpet')) AS other
FROM m WHERE winner_id IS NOT NULL GROUP BY winner_id
""")
DISTINCT_TOURNAMENTS_PER_PLAYER_SQL = _sql("""
SELECT player_id, count(DISTINCT tourney_name) AS tournaments
FROM roles WHERE player_id IS NOT NULL GROUP BY player_id
""")
CAREER_YEAR_SPINE_SQL = _sql("""
SELECT player_id, CAST(y AS INTEGER) AS year FROM (
    SELECT player_id, min(year(tourney_date)) AS lo, max(year(tourney_date)) AS hi
    FROM roles WHERE player_id IS NOT NULL GROUP BY player_id
), range(lo, hi + 2) t(y)
""")
TOURNAMENT_CALENDAR_SQL = _sql("""
SELECT tourney_name, first_month_day,
       CAST(row_number() OVER (ORDER BY first_month_day, tourney_name) AS INTEGER) AS position,
       editions
FROM (SELECT tourney_name, min(strftime(tourney_date, '%m-%d')) AS first_month_day,
             count(DISTINCT tourney_id) AS editions
      FROM m GROUP BY tourney_name)
""")
PUBLISH_MATCHES_SQL = _sql("""
SELECT * EXCLUDE (w_ace, w_df, w_svpt, w_1stIn, w_1stWon, w_2ndWon, w_SvGms, w_bpSaved, w_bpFaced,
                  l_ace, l_df, l_svpt, l_1stIn, l_1stWon, l_2ndWon, l_SvGms, l_bpSaved, l_bpFaced, draw_size)
FROM m WHERE year(tourney_date) >= 1968 AND year(tourney_date) < 2023 AND surface IS NOT NULL
""")
MATCHES_QUALITY_REPORT_SQL = _sql("""
, model AS (SELECT * FROM m WHERE year(tourney_date) >= 1968 AND year(tourney_date) < 2023 AND surface IS NOT NULL),
checks AS (
    SELECT 'not_null' AS test, 'tourney_id' AS target, count(*) FILTER (WHERE tourney_id IS NULL) AS failures FROM model
    UNION ALL SELECT 'not_null', 'winner_id', count(*) FILTER (WHERE winner_id IS NULL) FROM model
    UNION ALL SELECT 'not_null', 'loser_id', count(*) FILTER (WHERE loser_id IS NULL) FROM model
    UNION ALL SELECT 'not_null', 'surface', count(*) FILTER (WHERE surface IS NULL) FROM model
    UNION ALL SELECT 'accepted_values', 'surface',
        count(*) FILTER (WHERE surface NOT IN ('Grass', 'Hard', 'Clay', 'Carpet')) FROM model
    UNION ALL SELECT 'column_type', 'tourney_date', 0
    UNION ALL SELECT 'min_between', 'tourney_date',
        CASE WHEN min(tourney_date) BETWEEN DATE '1967-12-01' AND DATE '2023-12-31' THEN 0 ELSE 1 END FROM model
)
SELECT test, target, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
""")
HEAD_TO_HEAD_MATCHES_SQL = _sql("""
SELECT tourney_date, tourney_name, surface, round, round_order, level, level_rank, winner_name, score FROM h2h
""")
HEAD_TO_HEAD_TIMELINE_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY month_day, tourney_date, tourney_name, round_order, winner_name, score) AS INTEGER) AS position,
       month_day, tourney_date, tourney_name, round, round_order, winner_name, score
FROM (SELECT *, strftime(tourney_date, '%m-%d') AS month_day FROM h2h)
""")
HEAD_TO_HEAD_WINS_SQL = _sql("""
SELECT (SELECT a FROM pair) AS player, count(*) FILTER (WHERE winner_name = (SELECT a FROM pair)) AS wins FROM h2h
UNION ALL
SELECT (SELECT b FROM pair), count(*) FILTER (WHERE winner_name = (SELECT b FROM pair)) FROM h2h
""")


def _h2h_pivot_sql(key: str) -> str:
    return _sql(f"""
SELECT {key}, count(*) FILTER (WHERE winner_name = a) AS wins_a, count(*) FILTER (WHERE winner_name = b) AS wins_b
FROM h2h GROUP BY {key}
""")


HEAD_TO_HEAD_BY_TOURNAMENT_SQL = _h2h_pivot_sql("tourney_name")
HEAD_TO_HEAD_BY_YEAR_SQL = _sql("""
SELECT CAST(year(tourney_date) AS INTEGER) AS year, count(*) FILTER (WHERE winner_name = a) AS wins_a,
       count(*) FILTER (WHERE winner_name = b) AS wins_b
FROM h2h GROUP BY 1
""")
HEAD_TO_HEAD_BY_SURFACE_SQL = _h2h_pivot_sql("surface")
HEAD_TO_HEAD_BY_LEVEL_SQL = _h2h_pivot_sql("level")
HEAD_TO_HEAD_BY_ROUND_SQL = _h2h_pivot_sql("round")
HEAD_TO_HEAD_TOURNAMENT_ORDER_SQL = _sql("""
SELECT tourney_name, first_month_day,
       CAST(row_number() OVER (ORDER BY first_month_day, tourney_name) AS INTEGER) AS position
FROM (SELECT tourney_name, min(strftime(tourney_date, '%m-%d')) AS first_month_day FROM h2h GROUP BY tourney_name)
""")
HEAD_TO_HEAD_YEAR_SPINE_SQL = _sql("""
SELECT CAST(y AS INTEGER) AS year
FROM (SELECT min(year(tourney_date)) AS lo, max(year(tourney_date)) AS hi FROM h2h) s, range(s.lo, s.hi + 2) t(y)
WHERE s.lo IS NOT NULL
""")
HEAD_TO_HEAD_TOURNAMENT_COUNT_SQL = _sql("SELECT count(DISTINCT tourney_name) AS tournaments FROM h2h")
ALL_PAIRS_HEAD_TO_HEAD_SQL = _sql("""
SELECT least(winner_name, loser_name) AS player_a, greatest(winner_name, loser_name) AS player_b,
       count(*) AS matches,
       count(*) FILTER (WHERE winner_name = least(winner_name, loser_name)) AS wins_a,
       count(*) FILTER (WHERE winner_name = greatest(winner_name, loser_name)) AS wins_b
FROM mwl WHERE winner_name <> loser_name GROUP BY ALL
""")
APPROX_DISTINCT_PLAYERS_PER_YEAR_SQL = _sql("""
SELECT CAST(year(tourney_date) AS INTEGER) AS year, count(DISTINCT player_id) AS players,
       CAST(sum(won) AS BIGINT) AS matches
FROM roles GROUP BY 1
""")

SURNAMES_IN_MATCH_NAMES_SQL = """
WITH names AS (SELECT winner_name AS player FROM tennis_matches UNION SELECT loser_name FROM tennis_matches)
SELECT DISTINCT name_last AS surname, player
FROM tennis_players JOIN names ON lower(player) LIKE '%' || lower(name_last) || '%'
WHERE name_last <> ''
"""
