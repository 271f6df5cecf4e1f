"""Results do not depend on the session time zone: timestamps are zoneless throughout."""

import pytest

from quarry.plans import chess, meters, solar
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [
        (solar.solar_daily_report, solar.DAILY_ENERGY_SQL),
        (chess.chess_rating_history, chess.CHESS_RATING_HISTORY_SQL),
        (meters.meter_daily_balance, meters.METER_DAILY_BALANCE_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_same_result_in_another_session_zone(spark, sf001, query, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(query(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
