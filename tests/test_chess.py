import pytest

from quarry.plans import chess
from tests.oracle import assert_same

CASES = [
    (chess.explode_archive_games, chess.EXPLODE_ARCHIVE_GAMES_SQL),
    (chess.archives_in_month_range, chess.ARCHIVES_IN_MONTH_RANGE_SQL),
    (chess.unseen_archives, chess.UNSEEN_ARCHIVES_SQL),
    (chess.replace_chess_profiles, chess.REPLACE_CHESS_PROFILES_SQL),
    (chess.append_status_snapshots, chess.APPEND_STATUS_SNAPSHOTS_SQL),
    (chess.ingest_chess_games, chess.INGEST_CHESS_GAMES_SQL),
    (chess.chess_archive_ledger, chess.CHESS_ARCHIVE_LEDGER_SQL),
    (chess.chess_monthly_results, chess.CHESS_MONTHLY_RESULTS_SQL),
    (chess.player_activity_at_checks, chess.PLAYER_ACTIVITY_AT_CHECKS_SQL),
    (chess.load_games_once, chess.LOAD_GAMES_ONCE_SQL),
    (chess.chess_rating_history, chess.CHESS_RATING_HISTORY_SQL),
    (chess.ingest_player_activity, chess.INGEST_PLAYER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
