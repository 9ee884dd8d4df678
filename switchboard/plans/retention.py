"""Retention-case jobs: note logs split into notes, and per-case handling
figures (first handling user, working time to close, 2- and 15-day flags).

A case's note log is one text field holding its notes separated by '*'. A note
reads '2026-01-05 13:20:00 by ag12: text'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.business_time import (with_business_minutes, with_open_time,
                                                 with_working_days_between)
from switchboard.operators.dedup import earliest_per_key
from switchboard.plans.cases import current_cases

NOTE_TIME = r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) by "
NOTE_USER = r" by ([^: ]+):"
RETENTION_REASONS = ("Baja",)


def explode_note_log(df: DataFrame, keys: list[str], log_col: str, user_pattern: str = NOTE_USER) -> DataFrame:
    """One row per non-empty note of each log, with its position, time and user.

    Notes without a time or user give NULL there.
    """
    notes = df.select(*keys, F.posexplode(F.split(F.col(log_col), r"\*")).alias("note_no", "note")) \
        .withColumn("note", F.trim("note")).filter(F.col("note") != "")
    stamp = F.regexp_extract("note", NOTE_TIME, 1)
    ts = stamp.try_cast("timestamp_ntz")
    user = F.nullif(F.regexp_extract("note", user_pattern, 1), F.lit(""))
    return notes.select(*keys, "note_no", "note", ts.alias("note_ts"), user.alias("user"))


def retention_handling_rows(cases: DataFrame, notes: DataFrame, calendar: DataFrame,
                            reasons=RETENTION_REASONS) -> DataFrame:
    """Per retention case: its earliest extract row, the first user who
    handled it (earliest note), working days and working minutes to close,
    and whether it closed within 2 and 15 working days."""
    first_rows = earliest_per_key(cases.filter(F.col("contact_reason").isin(*reasons)), ["case_number"],
                                  ["extracted_at"]).select("case_number", F.col("extracted_at").alias("first_extract"))
    cur = current_cases(cases, "contact_reason", "opened_at", "closed_at").filter(F.col("contact_reason").isin(*reasons)) \
        .select("case_number", "status", "opened_at", "closed_at").join(first_rows, "case_number")
    first_user = notes.filter(F.col("user").isNotNull()).groupBy("case_number").agg(
        F.min(F.struct(F.col("note_ts").isNull().alias("__no_ts"), "note_ts", "note_no", "user")).alias("__f")) \
        .select("case_number", F.col("__f.user").alias("first_user"))
    rows = cur.join(first_user, "case_number", "left")
    rows = with_open_time(rows, "opened_at", "__start", calendar)
    rows = with_business_minutes(rows, "__start", "closed_at", "__mins", calendar)
    rows = with_working_days_between(rows, F.to_date("opened_at"), F.to_date("closed_at"), "__wd", calendar)
    days = F.when(F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at")),
                  F.col("__wd") - 1).cast("int")
    rows = rows.withColumn("working_days", days)
    return rows.select("case_number", "status", "first_extract", "opened_at", "closed_at", "first_user",
                       "working_days", F.when(F.col("closed_at").isNotNull(), F.col("__mins")).alias("working_minutes"),
                       F.when(F.col("working_days") <= 2, 1).otherwise(0).alias("met_2"),
                       F.when(F.col("working_days") <= 15, 1).otherwise(0).alias("met_15"))
