"""Business-time arithmetic over a working-day calendar.

Office hours run 09:00-18:00 on working days (Monday to Friday, not a
holiday); starts between 08:30 and 09:00 count from the moment they happen.
A working day is worth 540 minutes when a due date is computed and the night
between two working days is 870 minutes when elapsed time is measured; both
figures are part of the definitions of the metrics.

Every operation is closed-form arithmetic over two small lookup tables
derived from the calendar: per day (working flag, running count of working
days ``idx``, next working day) and per working-day number (its date). Each
lookup is a broadcast hash join of a table whose size depends only on the
calendar range, so facts are never shuffled for it and only scalar values are
added to their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.time import minutes_between

DAY_MINUTES = 540
NIGHT_MINUTES = 870
OPEN_HOUR = 9
CLOSE_HOUR = 18
EARLY = (8, 30)


def working_calendar(holidays: DataFrame, start: str = "2020-01-01", days: int = 5844) -> DataFrame:
    """One row per day from ``start`` for ``days`` days: working flag, the
    running count of working days through that day (``idx``) and the next
    working day after it. Repeated holidays count once.

    The two windows run over the whole calendar, whose size depends on
    ``days`` alone and never on the facts.
    """
    first = F.lit(start).cast("date")
    span = holidays.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day"))
    off = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("__off")).distinct()
    marked = span.join(off, "day", "left").select("day", (F.col("__off").isNull() & (F.weekday("day") < 5)).alias("working"))
    by_day = Window.orderBy("day")
    later = F.min(F.when(F.col("working"), F.col("day"))).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    return marked.select("day", "working", F.sum(F.col("working").cast("int")).over(by_day).cast("int").alias("idx"),
                         later.alias("next_work"))


def pinned(calendar: DataFrame) -> DataFrame:
    """The calendar as a local table, for jobs that look it up many times."""
    return calendar.sparkSession.createDataFrame(calendar.collect(), calendar.schema)


def _work_days(calendar: DataFrame) -> DataFrame:
    """Working-day number -> date."""
    return calendar.filter("working").select(F.col("idx").alias("__w_idx"), F.col("day").alias("__w_day"))


def _days(calendar: DataFrame) -> DataFrame:
    """Day -> working flag, idx and the next working day after it."""
    return calendar.select("day", "working", "idx", "next_work")


def _fresh(df: DataFrame, base: str) -> str:
    name, i = f"__{base}", 0
    while name in df.columns:
        i += 1
        name = f"__{base}{i}"
    return name


def _attach_day(df: DataFrame, day: Column, calendar: DataFrame, prefix: str) -> tuple[DataFrame, dict[str, str]]:
    """Join the day lookup on ``day``; returns the frame and the names of the
    added working / idx / next_work columns (NULL outside the calendar)."""
    key = _fresh(df, f"{prefix}_day")
    names = {c: _fresh(df, f"{prefix}_{c}") for c in ("working", "idx", "next_work")}
    lookup = _days(calendar).select(F.col("day").alias(key), *[F.col(c).alias(n) for c, n in names.items()])
    return df.withColumn(key, day).join(F.broadcast(lookup), key, "left").drop(key), names


def _attach_work_day(df: DataFrame, number: Column, calendar: DataFrame, prefix: str) -> tuple[DataFrame, str]:
    """Join the date of working day ``number``; returns the frame and the column name."""
    key = _fresh(df, f"{prefix}_n")
    out = _fresh(df, f"{prefix}_date")
    lookup = _work_days(calendar).select(F.col("__w_idx").alias(key), F.col("__w_day").alias(out))
    return df.withColumn(key, number).join(F.broadcast(lookup), key, "left").drop(key), out


def at_clock(day: Column, hour: int, minute: int = 0) -> Column:
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(minute), F.lit(0))


def _before_early(ts: Column) -> Column:
    return (F.hour(ts) < EARLY[0]) | ((F.hour(ts) == EARLY[0]) & (F.minute(ts) < EARLY[1]))


def with_open_time(df: DataFrame, src: str, out: str, calendar: DataFrame) -> DataFrame:
    """Add ``out``: the start of the business clock for the moment in ``src``.

    From 18:00 it moves to 09:00 the next day; before 08:30 to 09:00 that day;
    otherwise it is kept (08:30-08:59 included). If the day reached is not a
    working day, 09:00 of the next working day.
    """
    ts = F.col(src)
    day = F.to_date(ts)
    first = _fresh(df, "open_first")
    df = df.withColumn(first, F.when(F.hour(ts) >= CLOSE_HOUR, at_clock(F.date_add(day, 1), OPEN_HOUR))
                       .when(_before_early(ts), at_clock(day, OPEN_HOUR))
                       .otherwise(ts))
    df, c = _attach_day(df, F.to_date(F.col(first)), calendar, "open")
    return df.withColumn(out, F.when(F.col(c["working"]), F.col(first))
                         .otherwise(at_clock(F.col(c["next_work"]), OPEN_HOUR))).drop(first, *c.values())


def with_close_time(df: DataFrame, src: str, out: str, calendar: DataFrame) -> DataFrame:
    """Add ``out``: the end of the business clock for the moment in ``src``.

    From 18:00 it moves to 18:00 that day; before 08:30 to 18:00 of the previous
    day (the Friday for a Monday). If the day reached is not a working day,
    18:00 of the next working day.
    """
    ts = F.col(src)
    day = F.to_date(ts)
    prev = F.when(F.dayofweek(day) == 2, F.date_sub(day, 3)).otherwise(F.date_sub(day, 1))
    first = _fresh(df, "close_first")
    df = df.withColumn(first, F.when(F.hour(ts) >= CLOSE_HOUR, at_clock(day, CLOSE_HOUR))
                       .when(_before_early(ts), at_clock(prev, CLOSE_HOUR))
                       .otherwise(ts))
    df, c = _attach_day(df, F.to_date(F.col(first)), calendar, "close")
    return df.withColumn(out, F.when(F.col(c["working"]), F.col(first))
                         .otherwise(at_clock(F.col(c["next_work"]), CLOSE_HOUR))).drop(first, *c.values())


def with_due_working(df: DataFrame, opened: str, hours: str, out: str, calendar: DataFrame,
                     start: str | None = None) -> DataFrame:
    """Add ``out``: the due time adding ``hours`` of working time on nine-hour days.

    s = open(opened) (or the given ``start`` column when it already holds it);
    m = whole minutes of the SLA. When m exceeds what is left of s's day, that
    part is used and counting restarts at 09:00 of the next working day. Then s
    moves forward m div 540 working days (to 09:00 when a non-working day is
    crossed) and m mod 540 minutes are added.
    """
    s = start or _fresh(df, "due_s")
    if start is None:
        df = with_open_time(df, opened, s, calendar)
    sc = F.col(s)
    left = F.lit(CLOSE_HOUR * 60) - (F.hour(sc) * 60 + F.minute(sc))
    m0 = (F.col(hours) * 60).cast("int")
    spill, m1 = _fresh(df, "due_spill"), _fresh(df, "due_m1")
    df = df.withColumn(spill, m0 > left)
    df = df.withColumn(m1, F.when(F.col(spill), m0 - left).otherwise(m0))
    df, sday = _attach_day(df, F.to_date(sc), calendar, "due")
    ix0, kk, rr = _fresh(df, "due_ix0"), _fresh(df, "due_k"), _fresh(df, "due_r")
    df = df.withColumn(ix0, F.col(sday["idx"]) + F.when(F.col(spill), 1).otherwise(0)) \
        .withColumn(kk, F.floor(F.col(m1) / DAY_MINUTES).cast("int")) \
        .withColumn(rr, (F.col(m1) % DAY_MINUTES).cast("int"))
    df, d0 = _attach_work_day(df, F.col(ix0), calendar, "due_d0")
    df, dk = _attach_work_day(df, F.col(ix0) + F.col(kk), calendar, "due_dk")
    b0 = F.when(F.col(spill), at_clock(F.col(d0), OPEN_HOUR)).otherwise(sc)
    moved = (F.when(F.col(kk) == 0, b0)
              .when(F.datediff(F.col(dk), F.col(d0)) == F.col(kk), b0 + F.make_dt_interval(F.col(kk)))
              .otherwise(at_clock(F.col(dk), OPEN_HOUR)))
    drop = [spill, m1, ix0, d0, dk, kk, rr, *sday.values()] + ([] if start else [s])
    return df.withColumn(out, moved + F.make_dt_interval(F.lit(0), F.lit(0), F.col(rr))).drop(*drop)


def with_due_calendar(df: DataFrame, start: str, hours: str, out: str, calendar: DataFrame) -> DataFrame:
    """Add ``out``: the business start plus whole calendar hours (fractions dropped), moved into business time."""
    shifted = _fresh(df, "due_shifted")
    df = df.withColumn(shifted, F.col(start) + F.make_dt_interval(F.lit(0), F.col(hours).cast("int")))
    return with_open_time(df, shifted, out, calendar).drop(shifted)


def _time_of_day(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm:ss.SSSSSS")


def with_business_minutes(df: DataFrame, start: str, end: str, out: str, calendar: DataFrame) -> DataFrame:
    """Add ``out``: working minutes from ``start`` to ``close(end)``, floored at 0.

    d is the minute difference, n = d div 1440 whole days; t counts working days
    in date(start) .. date(start) + n and u the other days of that span. Each
    working day's night (870 minutes) and each other day (1440) is taken out,
    with one night added back unless the clock time of ``start`` is later than
    that of the end.
    """
    f = _fresh(df, "bm_close")
    df = with_close_time(df, end, f, calendar)
    d = _fresh(df, "bm_d")
    df = df.withColumn(d, minutes_between(F.col(start), F.col(f)))
    s0 = F.to_date(F.col(start))
    n = F.floor(F.col(d) / 1440).cast("int")
    df, first = _attach_day(df, s0, calendar, "bm_s0")
    df, last = _attach_day(df, F.date_add(s0, F.when(F.col(d) >= 0, n).otherwise(0)), calendar, "bm_sn")
    lab0 = F.when(F.col(first["working"]), 1).otherwise(0)
    t = F.when(F.col(d) < 0, 0).otherwise(F.col(last["idx"]) - (F.col(first["idx"]) - lab0))
    u = F.when(F.col(d) < 0, 0).otherwise(n + 1 - t)
    later = _time_of_day(F.col(start)) > _time_of_day(F.col(f))
    dc = F.col(d)
    mins = (F.when(later & (lab0 == 1), dc - NIGHT_MINUTES * t - 1440 * u)
             .when(later, dc + NIGHT_MINUTES)
             .otherwise(dc - NIGHT_MINUTES * t - 1440 * u + NIGHT_MINUTES))
    return df.withColumn(out, F.greatest(mins, F.lit(0)).cast("bigint")) \
        .drop(f, d, *first.values(), *last.values())


def with_working_days_between(df: DataFrame, start_day: Column, end_day: Column, out: str,
                              calendar: DataFrame) -> DataFrame:
    """Add ``out``: working days from ``start_day`` to ``end_day``, both ends inclusive."""
    df, a = _attach_day(df, start_day, calendar, "wd_a")
    df, b = _attach_day(df, end_day, calendar, "wd_b")
    count = F.col(b["idx"]) - (F.col(a["idx"]) - F.when(F.col(a["working"]), 1).otherwise(0))
    return df.withColumn(out, count).drop(*a.values(), *b.values())
