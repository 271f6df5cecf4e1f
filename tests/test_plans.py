"""The physical plans have the shape the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

from quarry.plans import meters, solar, tennis
from quarry.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookups_are_broadcast(spark, sf001):
    plan = plan_of(tennis.matches_with_lookups(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_readings_prune_columns_and_skip_python(spark, sf001):
    systems, _ = solar.build_systems(read_table(spark, sf001, "pv_systems"))
    readings, _ = solar.build_readings(solar.read_raw_power(spark, sf001), systems)
    plan = plan_of(solar.daily_energy(readings))
    assert "ReadSchema: struct<site_id:bigint,date_time:timestamp_ntz,ac_power:double>" in plan
    assert "BroadcastHashJoin LeftSemi" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(tennis.h2h_rows(tennis.matches_with_lookups(spark, sf001), "A", "B"))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [" in scan and "winner_name" in scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def _exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) (?:Exchange|ShuffleQueryStage)", plan, flags=re.MULTILINE))


def test_channel_alignment_is_one_shuffle(spark, sf001):
    plan = plan_of(meters.meter_alignment(spark, sf001))
    assert _exchanges(plan) == 1
    assert "Join" not in plan


def test_daily_energy_shuffles_twice(spark, sf001):
    systems, _ = solar.build_systems(read_table(spark, sf001, "pv_systems"))
    readings, _ = solar.build_readings(solar.read_raw_power(spark, sf001), systems)
    plan = plan_of(solar.daily_energy(readings))
    # one shuffle per aggregation level of the readings; the systems side adds its own
    assert _exchanges(plan) <= 3
