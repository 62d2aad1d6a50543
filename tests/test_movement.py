"""Moves, sessions, allowances and forecasts on made-up lines, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from skein.operators.forecast import load_forecast
from skein.operators.lines import task_count
from skein.plans import traffic

EVENTS = "phone string, access_point string, report_ms bigint, up_flow bigint, down_flow bigint, line string"
START = 1_772_409_600_000


def test_tasks_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr("skein.operators.lines.TASK_BYTES", 10)
    text = spark.createDataFrame([("é" * 500,), (None,)], "line string")
    assert task_count(text) == 100
    assert task_count(text.limit(0)) == spark.sparkContext.defaultParallelism


# ----------------------------------------------------------------------------- forecast


def hourly(spark, days, value):
    rows = [(dt.datetime(2026, 3, 1 + d, h, tzinfo=dt.timezone.utc), value(d, h)) for d in range(days) for h in range(24)]
    return spark.createDataFrame(rows, "hour timestamp, lines bigint")


def errors(forecast, actual, yesterday):
    """Mean errors of a forecast and of yesterday's figures, on a logarithmic scale."""
    off = lambda guess: sum(abs(math.log1p(guess.get(h, 0)) - math.log1p(actual.get(h, 0))) for h in range(24)) / 24
    return off(forecast), off(yesterday)


def test_forecast_beats_yesterday_on_noisy_days(spark):
    rng = random.Random(4)
    usual = lambda h: 1000 * (1.2 + math.sin(h / 24 * 2 * math.pi))
    values = {(d, h): int(usual(h) * math.exp(rng.gauss(0, 0.5))) for d in range(9) for h in range(24)}
    got = load_forecast(hourly(spark, 8, lambda d, h: values[d, h]), ["lines"]).collect()
    assert sorted(r["hour"].astimezone(dt.timezone.utc) for r in got) == [
        dt.datetime(2026, 3, 9, h, tzinfo=dt.timezone.utc) for h in range(24)
    ]
    mine, yesterdays = errors(
        {r["hour"].astimezone(dt.timezone.utc).hour: r["lines"] for r in got},
        {h: values[8, h] for h in range(24)},
        {h: values[7, h] for h in range(24)},
    )
    assert mine < 0.9 * yesterdays
    assert all(r["lines_low"] <= r["lines"] <= r["lines_high"] for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_yesterday_on_a_held_out_day(spark, data_dir, folder):
    load = traffic.hourly_load(spark, str(data_dir / folder)).select("hour", "lines").cache()
    by_day = defaultdict(dict)
    for r in load.collect():
        at = r["hour"].astimezone(dt.timezone.utc)
        by_day[at.date()][at.hour] = r["lines"]
    mine = yesterdays = 0
    for day in sorted(by_day)[3:]:
        before = load.filter(load["hour"] < dt.datetime.combine(day, dt.time(), dt.timezone.utc))
        got = {r["hour"].astimezone(dt.timezone.utc).hour: r["lines"] for r in load_forecast(before, ["lines"]).collect()}
        a, b = errors(got, by_day[day], by_day[day - dt.timedelta(days=1)])
        mine, yesterdays = mine + a, yesterdays + b
    assert mine < yesterdays


def test_forecast_from_little_history(spark):
    assert load_forecast(hourly(spark, 0, None), ["lines"]).count() == 0
    one_day = load_forecast(hourly(spark, 1, lambda d, h: 10), ["lines"]).collect()
    assert len(one_day) == 24 and all(r["lines"] == pytest.approx(10) for r in one_day)
