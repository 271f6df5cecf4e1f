import pytest

from quarry.plans import tennis
from tests.oracle import assert_same

CASES = [
    (tennis.load_matches, tennis.LOAD_MATCHES_SQL),
    (tennis.matches_with_lookups, tennis.MATCHES_WITH_LOOKUPS_SQL),
    (tennis.all_player_names, tennis.ALL_PLAYER_NAMES_SQL),
    (tennis.search_players, tennis.SEARCH_PLAYERS_SQL),
    (tennis.search_registered_players, tennis.SEARCH_REGISTERED_PLAYERS_SQL),
    (tennis.load_players, tennis.LOAD_PLAYERS_SQL),
    (tennis.player_profile_by_name, tennis.PLAYER_PROFILE_BY_NAME_SQL),
    (tennis.player_win_counts, tennis.PLAYER_WIN_COUNTS_SQL),
    (tennis.wins_by_surface_pivot, tennis.WINS_BY_SURFACE_PIVOT_SQL),
    (tennis.distinct_tournaments_per_player, tennis.DISTINCT_TOURNAMENTS_PER_PLAYER_SQL),
    (tennis.career_year_spine, tennis.CAREER_YEAR_SPINE_SQL),
    (tennis.tournament_calendar, tennis.TOURNAMENT_CALENDAR_SQL),
    (tennis.publish_matches, tennis.PUBLISH_MATCHES_SQL),
    (tennis.matches_quality_report, tennis.MATCHES_QUALITY_REPORT_SQL),
    (tennis.head_to_head_matches, tennis.HEAD_TO_HEAD_MATCHES_SQL),
    (tennis.head_to_head_wins, tennis.HEAD_TO_HEAD_WINS_SQL),
    (tennis.head_to_head_by_tournament, tennis.HEAD_TO_HEAD_BY_TOURNAMENT_SQL),
    (tennis.head_to_head_by_surface, tennis.HEAD_TO_HEAD_BY_SURFACE_SQL),
    (tennis.head_to_head_by_level, tennis.HEAD_TO_HEAD_BY_LEVEL_SQL),
    (tennis.head_to_head_by_round, tennis.HEAD_TO_HEAD_BY_ROUND_SQL),
    (tennis.head_to_head_by_year, tennis.HEAD_TO_HEAD_BY_YEAR_SQL),
    (tennis.head_to_head_tournament_order, tennis.HEAD_TO_HEAD_TOURNAMENT_ORDER_SQL),
    (tennis.head_to_head_year_spine, tennis.HEAD_TO_HEAD_YEAR_SPINE_SQL),
    (tennis.head_to_head_tournament_count, tennis.HEAD_TO_HEAD_TOURNAMENT_COUNT_SQL),
    (tennis.all_pairs_head_to_head, tennis.ALL_PAIRS_HEAD_TO_HEAD_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
