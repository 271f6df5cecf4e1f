import pytest

from quarry.plans import flowers, irradiance, meters, weather
from tests.oracle import assert_same

CASES = [
    (weather.clean_station_text, weather.CLEAN_STATION_TEXT_SQL),
    (weather.bulk_load_measurements, weather.BULK_LOAD_MEASUREMENTS_SQL),
    (weather.station_summary, weather.STATION_SUMMARY_SQL),
    (meters.meter_alignment, meters.METER_ALIGNMENT_SQL),
    (meters.meter_daily_balance, meters.METER_DAILY_BALANCE_SQL),
    (irradiance.irradiance_hourly, irradiance.IRRADIANCE_HOURLY_SQL),
    (flowers.load_flower_samples, flowers.LOAD_FLOWER_SAMPLES_SQL),
    (flowers.flower_setosa_subset, flowers.FLOWER_SETOSA_SUBSET_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
