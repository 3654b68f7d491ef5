"""The intake forecast against counts made row by row, and on made-up intakes with a known trend."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest

from casework.config import Config
from casework.operators.forecast import intake_forecast
from casework.plans import jobs

NOW, TESTED = dt.date(2025, 3, 12), dt.date(2025, 2, 12)
PROCESSES = [(1, "Growing"), (2, "Falling")]


def frames(spark, starts):
    return (spark.createDataFrame(starts, "process_id int, started_at timestamp_ntz"),
            spark.createDataFrame(PROCESSES, "process_id int, process string"))


def test_errors_match_a_count_by_hand(spark, mid_dir):
    cases = jobs._inputs(spark, mid_dir).cases.select("process_id", "started_at").collect()
    counts = Counter((c.process_id, c.started_at.date()) for c in cases if dt.date(1900, 1, 1) != c.started_at.date() < NOW)
    first = min(day for _, day in counts)
    rows = jobs.intake_forecast(spark, mid_dir).collect()
    assert {(r.process_id, r.day) for r in rows} == {(p, NOW + dt.timedelta(i)) for p, _ in counts for i in range(14)}
    assert len(rows) == 14 * len({p for p, _ in counts}) and all(r.expected >= 0 for r in rows)
    # The test's forecast is the one that a run on its first day would have given.
    early = replace(Config(), clock_local=f"{TESTED} 12:00:00")
    inputs = jobs._inputs(spark, mid_dir)
    before = {(r.process_id, r.day): r.expected for r in intake_forecast(inputs.cases, inputs.processes, early, 28).collect()}
    errors = {r.process_id: (r.test_error, r.naive_error) for r in rows}
    for process, (test_error, naive_error) in errors.items():
        mean = sum(n for (p, day), n in counts.items() if p == process and day < TESTED) / (TESTED - first).days
        days = [TESTED + dt.timedelta(i) for i in range(28)]
        assert naive_error == pytest.approx(sum((mean - counts[process, d]) ** 2 for d in days) / 28)
        assert test_error == pytest.approx(sum((before.get((process, d), 0) - counts[process, d]) ** 2 for d in days) / 28)
    assert sum(t for t, _ in errors.values()) <= 0.95 * sum(n for _, n in errors.values())


def test_opposite_trends_and_weekdays(spark):
    starts = []
    for i in range(200):
        day = dt.datetime(2025, 3, 12, 8) - dt.timedelta(200 - i)
        busy = 2 if day.weekday() < 5 else 0  # made-up intake that rests at weekends
        starts += [(1, day)] * (busy * i // 4) + [(2, day)] * (busy * (220 - i) // 4)
    starts += [(1, dt.datetime(1900, 1, 1))] * 50 + [(1, dt.datetime(2025, 3, 12, 9))] * 500  # not counted
    got = {(r.process_id, r.day): r for r in intake_forecast(*frames(spark, starts), Config()).collect()}
    assert got[1, NOW].expected == pytest.approx(100, rel=0.15) and got[2, NOW].expected < 25
    assert got[1, dt.date(2025, 3, 15)].expected < 10 and got[1, NOW].process == "Growing"
    assert got[1, NOW].test_error < 0.2 * got[1, NOW].naive_error


def test_short_and_empty_histories(spark):
    assert intake_forecast(*frames(spark, []), Config()).count() == 0
    rows = intake_forecast(*frames(spark, [(3, dt.datetime(2025, 3, 11))]), Config()).collect()
    assert len(rows) == 14 and {r.process for r in rows} == {None}
    assert all(0 <= r.expected < 2 and r.naive_error == pytest.approx(1 / 28) for r in rows)
