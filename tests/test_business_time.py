"""Business-time arithmetic checked against a plain Python model that walks
the calendar day by day, on fixed boundary cases and on random times."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from switchboard.operators.business_time import (with_business_minutes, with_close_time, with_due_calendar,
                                                 with_due_working, with_open_time, working_calendar)

T = dt.datetime
# Holiday dates made up for the test calendar.
HOLIDAYS = {dt.date(2026, 1, 1), dt.date(2026, 4, 3), dt.date(2026, 5, 1), dt.date(2026, 9, 18), dt.date(2026, 12, 25)}


def working(d: dt.date) -> bool:
    return d.weekday() < 5 and d not in HOLIDAYS


def next_working(d: dt.date) -> dt.date:
    d += dt.timedelta(days=1)
    while not working(d):
        d += dt.timedelta(days=1)
    return d


def at(d: dt.date, h: int, m: int = 0) -> T:
    return T(d.year, d.month, d.day, h, m)


def open_model(x: T) -> T:
    if x.hour >= 18:
        y = at(x.date() + dt.timedelta(days=1), 9)
    elif (x.hour, x.minute) < (8, 30):
        y = at(x.date(), 9)
    else:
        y = x
    return y if working(y.date()) else at(next_working(y.date()), 9)


def close_model(x: T) -> T:
    if x.hour >= 18:
        y = at(x.date(), 18)
    elif (x.hour, x.minute) < (8, 30):
        back = 3 if x.weekday() == 0 else 1
        y = at(x.date() - dt.timedelta(days=back), 18)
    else:
        y = x
    return y if working(y.date()) else at(next_working(y.date()), 18)


def due_working_model(opened: T, hours: float) -> T:
    s = open_model(opened)
    m = int(hours * 60)
    left = 18 * 60 - (s.hour * 60 + s.minute)
    if m > left:
        m -= left
        s = at(next_working(s.date()), 9)
    k, r = divmod(m, 540)
    day = s.date()
    for _ in range(k):
        day = next_working(day)
    if k and (day - s.date()).days != k:
        s = at(day, 9)
    elif k:
        s = s + dt.timedelta(days=k)
    return s + dt.timedelta(minutes=r)


def due_calendar_model(opened: T, hours: float) -> T:
    return open_model(open_model(opened) + dt.timedelta(hours=int(hours)))


def minutes_model(s: T, end: T) -> int:
    f = close_model(end)
    d = int((f.replace(second=0, microsecond=0) - s.replace(second=0, microsecond=0)).total_seconds() // 60)
    if d < 0:
        t = u = 0
    else:
        n = d // 1440
        span = [s.date() + dt.timedelta(days=i) for i in range(n + 1)]
        t = sum(1 for x in span if working(x))
        u = n + 1 - t
    if s.time() > f.time():
        out = d - 870 * t - 1440 * u if working(s.date()) else d + 870
    else:
        out = d - 870 * t - 1440 * u + 870
    return max(out, 0)


@pytest.fixture(scope="module")
def calendar(spark):
    holidays = spark.createDataFrame([(d, "feriado") for d in sorted(HOLIDAYS)] + [(dt.date(2026, 1, 1), "repeat")],
                                     "holiday_date date, holiday_name string")
    return working_calendar(holidays, "2025-01-01", 900).cache()


def _run(spark, calendar, rows):
    df = spark.createDataFrame(rows, "id int, opened timestamp_ntz, ended timestamp_ntz, hours decimal(10,2)")
    df = with_open_time(df, "opened", "o", calendar)
    df = with_close_time(df, "ended", "c", calendar)
    df = with_due_working(df, "opened", "hours", "dw", calendar)
    df = with_due_calendar(df, "o", "hours", "dc", calendar)
    df = with_business_minutes(df, "o", "ended", "mins", calendar)
    return {r["id"]: r for r in df.select("id", "o", "c", "dw", "dc", "mins").collect()}


def _check(rows, got):
    for i, opened, ended, hours in rows:
        r = got[i]
        assert r["o"] == open_model(opened), (opened, r["o"])
        assert r["c"] == close_model(ended), (ended, r["c"])
        assert r["dw"] == due_working_model(opened, float(hours)), (opened, hours, r["dw"])
        assert r["dc"] == due_calendar_model(opened, float(hours)), (opened, hours, r["dc"])
        assert r["mins"] == minutes_model(open_model(opened), ended), (opened, ended, r["mins"])


def test_boundaries(spark, calendar):
    from decimal import Decimal
    fri = dt.date(2026, 3, 13)
    sat = dt.date(2026, 3, 14)
    holiday_eve = dt.date(2026, 4, 2)
    starts = [at(fri, 8, 29), at(fri, 8, 30), at(fri, 17, 59), at(fri, 18, 0), at(sat, 11, 0),
              at(holiday_eve, 18, 0), at(dt.date(2026, 3, 16), 8, 29), at(dt.date(2026, 3, 16), 12, 30)]
    rows = []
    for i, s in enumerate(starts):
        for j, h in enumerate(["13.50", "9.00", "27.00", "0.50", "1.00"]):
            end = s + dt.timedelta(hours=float(h) * 3)
            rows.append((i * 10 + j, s, end, Decimal(h)))
    rows.append((999, at(fri, 15, 0), at(fri, 10, 0), Decimal("2.00")))
    _check(rows, _run(spark, calendar, rows))


def test_random_times(spark, calendar):
    from decimal import Decimal
    rnd = random.Random(7)
    rows = []
    base = T(2025, 6, 1)
    for i in range(400):
        s = base + dt.timedelta(minutes=rnd.randrange(0, 500 * 1440), seconds=rnd.randrange(60))
        e = s + dt.timedelta(minutes=rnd.randrange(-600, 30 * 1440))
        h = Decimal(rnd.choice(["1.00", "4.50", "9.00", "13.50", "18.00", "27.00", "45.00", "90.00", "24.00"]))
        rows.append((i, s, e, h))
    _check(rows, _run(spark, calendar, rows))


def test_calendar_index_counts_working_days(calendar):
    rows = {r["day"]: r for r in calendar.filter(F.col("day").between("2026-01-01", "2026-01-06")).collect()}
    assert not rows[dt.date(2026, 1, 1)]["working"]
    assert rows[dt.date(2026, 1, 2)]["idx"] == rows[dt.date(2026, 1, 1)]["idx"] + 1
    assert rows[dt.date(2026, 1, 4)]["idx"] == rows[dt.date(2026, 1, 2)]["idx"]
