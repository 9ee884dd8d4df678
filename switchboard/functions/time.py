"""Time expressions over wall-clock ``timestamp_ntz`` columns.

All arithmetic stays on unzoned timestamps so results do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_moment(value: dt.datetime | str) -> Column:
    """A wall-clock time as a constant, from a datetime or ISO text.

    It goes through text: a datetime literal would be shifted by the time zone
    of the machine that runs the driver.
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds between two timestamps after truncating both to the second.

    This counts second boundaries crossed: 10:00:00.9 to 10:30:00.1 is 1800.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed between two timestamps."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MINUTE", epoch, _c(end)) - F.timestamp_diff("MINUTE", epoch, _c(start))


def yyyymm(col: Column | str) -> Column:
    """Period yyyyMM as an integer."""
    c = _c(col)
    return F.year(c) * 100 + F.month(c)


def is_valid_period_text(col: Column | str) -> Column:
    """True when the text is six digits yyyyMM with month 01-12 (NULL is false)."""
    return F.coalesce(_c(col).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), F.lit(False))


def next_period(period: Column | str) -> Column:
    """Following yyyyMM of an integer period; December rolls into January."""
    p = _c(period)
    return F.when(p % 100 == 12, (F.floor(p / 100) + 1) * 100 + 1).otherwise(p + 1).cast("int")


def previous_period(period: Column | str) -> Column:
    """Preceding yyyyMM of an integer period; January rolls back to December."""
    p = _c(period)
    return F.when(p % 100 == 1, (F.floor(p / 100) - 1) * 100 + 12).otherwise(p - 1).cast("int")


def hour_band(col: Column | str) -> Column:
    """Two-digit hour of a timestamp."""
    return F.lpad(F.hour(_c(col)).cast("string"), 2, "0")


def half_hour(col: Column | str) -> Column:
    """'HH:00' for minutes 0-30 and 'HH:30' for 31-59: minute 30 closes the first half."""
    c = _c(col)
    return F.concat(hour_band(c), F.when(F.minute(c) <= 30, F.lit(":00")).otherwise(F.lit(":30")))


def hour_label(col: Column | str) -> Column:
    """'HH A HH+1' with two digits; hour 23 gives '23 A 24'."""
    h = F.hour(_c(col))
    return F.format_string("%02d A %02d", h, h + 1)


def hour_label_wrapped(col: Column | str) -> Column:
    """'HH A HH+1' with two digits where hour 23 wraps to '23 A 00'."""
    h = F.hour(_c(col))
    return F.format_string("%02d A %02d", h, (h + 1) % 24)


def clock_text(col: Column | str) -> Column:
    """Time of day as 'HH:mm:ss'."""
    return F.date_format(_c(col), "HH:mm:ss")


def at_time(day: Column, hh: int, mm: int = 0) -> Column:
    """Timestamp at a fixed clock time on a date."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hh), F.lit(mm), F.lit(0))


def parse_mixed_date(col: Column | str) -> Column:
    """Date from text in one of the formats found in CRM exports, NULL if unreadable.

    Accepted: 'yyyy-MM-dd HH:mm:ss' (ISO is never read day-first), 'dd/MM/yyyy',
    'dd-MM-yyyy h:mm' with a Spanish 'a. m.' / 'p. m.' marker, 'dd-MON-yy' with
    an English month abbreviation, and a spreadsheet day serial counted from
    1899-12-30.
    """
    s = F.trim(_c(col))
    ampm = F.regexp_replace(F.regexp_replace(s, r"\s*a\.\s*m\.$", " AM"), r"\s*p\.\s*m\.$", " PM")
    return F.coalesce(
        F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))),
        F.to_date(F.try_to_timestamp(s, F.lit("dd/MM/yyyy"))),
        F.when(s.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}:[0-9]{2} [ap]\. m\.$"),
               F.to_date(F.try_to_timestamp(ampm, F.lit("dd-MM-yyyy h:mm a")))),
        F.when(s.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$"),
               F.to_date(F.try_to_timestamp(F.initcap(s), F.lit("dd-MMM-yy")))),
        F.when(s.rlike(r"^[0-9]{1,5}$"), F.date_add(F.lit("1899-12-30").cast("date"), s.cast("int"))),
    )
