import pytest

from quarry.plans import solar
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [
        (solar.load_solar_systems, solar.SYSTEMS_SQL),
        (solar.load_power_readings, solar.READINGS_SQL),
        (solar.solar_daily_report, solar.DAILY_ENERGY_SQL),
        (solar.load_grid_readings, solar.GRID_READINGS_SQL),
        (solar.orphan_readings, solar.ORPHAN_READINGS_SQL),
        (solar.duplicate_reading_keys, solar.DUPLICATE_READING_KEYS_SQL),
        (solar.assign_reading_ids, solar.READING_IDS_SQL),
        (solar.readings_quality_report, solar.READINGS_QUALITY_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def test_gap_report_matches_reference_sql(spark, sf001):
    assert_same(solar.readings_gap_report(spark, sf001), sf001, solar.READINGS_GAP_REPORT_SQL)
