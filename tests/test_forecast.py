"""Day-ahead forecasts against plain Python, and against the mean of earlier readings."""

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from quarry.plans.forecast import day_ahead, solar_day_ahead_forecast

SCHEMA = "system_id bigint, read_on timestamp_ntz, power decimal(10,3)"


def expected(rows):
    at = defaultdict(list)
    for system, ts, power in rows:
        at[ts.time()].append((system, ts.date(), float(power)))
    for system, ts, _ in rows:
        earlier = [r for r in at[ts.time()] if r[1] < ts.date()]
        own = [r for r in earlier if r[0] == system]
        recent = [p for _, day, p in own if (ts.date() - day).days <= 30]
        yield (system, ts), median(recent) if len(recent) >= 10 else mean(p for *_, p in own) if own else mean(p for *_, p in earlier) if earlier else 0


def readings(seed):
    from decimal import Decimal

    rng, start = random.Random(seed), dt.datetime(2020, 2, 1)
    times = [start + dt.timedelta(days=d, hours=h) for d in range(90) for h in (0, 12)]
    return [(s, t, Decimal(rng.randint(0, 10**7)) / 1000) for s in (1, 2, 3) for t in times if rng.random() < (0.6 if t < times[60] else 0.04)]


def test_against_plain_python(spark):
    rows = readings(0)
    found = {(r["system_id"], r["read_on"]): r["predicted"] for r in day_ahead(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == pytest.approx(dict(expected(rows)))


def test_later_readings_change_no_forecast(spark):
    rows, cut = readings(1), dt.datetime(2020, 3, 1)
    forecast = lambda kept: {tuple(r)[:2]: r["predicted"] for r in day_ahead(spark.createDataFrame(kept, SCHEMA)).collect() if r["read_on"] < cut}
    assert forecast(rows) == forecast([r for r in rows if r[1] < cut])


def test_error_is_near_or_below_that_of_the_mean_of_earlier_readings(spark, sf001):
    earlier, ours, plain = defaultdict(list), 0.0, 0.0
    for r in solar_day_ahead_forecast(spark, sf001).orderBy("read_on").collect():
        assert r["predicted"] >= 0
        past = earlier[r["system_id"], r["read_on"].time()]
        if past:
            ours += abs(r["predicted"] - float(r["power"]))
            plain += abs(mean(past) - float(r["power"]))
        past.append(float(r["power"]))
    # The mean is a little better where readings are few and noisy; up to 5% is accepted.
    assert 0 < ours <= 1.05 * plain, ours / plain
