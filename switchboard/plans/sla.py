"""Business-hours SLA jobs: working calendar, rule lookup, due dates, elapsed
and overdue working minutes, and the SLA mart.

Cases are the current versions of the CRM extract. The rule table and the
calendar are bounded (a fixed rule list, and the days that the cases span), so both
are broadcast; cases are never shuffled for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.time import fixed_moment
from switchboard.operators.business_time import (with_business_minutes, with_due_calendar, with_due_working,
                                                 with_open_time, with_working_days_between, pinned, working_calendar)
from switchboard.operators.loads import publish, require_unique
from switchboard.plans.cases import CURRENT_CASES_CTE, current_cases
from switchboard.sources.tables import read_table

CALENDAR_START = "2020-01-01"
CALENDAR_DAYS = 5844

# What the SLA rules look at.
RULE_COLUMNS = ("business_line", "contact_reason", "typology", "subtypology")

# Lookup tiers of the SLA rules: name, key columns, and which rule rows belong to the tier.
RULE_TIERS = (
    ("FOUR", RULE_COLUMNS),
    ("THREE", ("business_line", "contact_reason", "typology")),
    ("ONE", ("contact_reason",)),
)


def tier_rows(rules: DataFrame, tier: str) -> DataFrame:
    """Rule rows that belong to a lookup tier."""
    c = F.col
    if tier == "FOUR":
        cond = c("business_line").isNotNull() & c("contact_reason").isNotNull() \
            & c("typology").isNotNull() & c("subtypology").isNotNull()
    elif tier == "THREE":
        cond = c("typology").isNotNull() & c("subtypology").isNull()
    else:
        cond = c("business_line").isNull() & c("typology").isNull() & c("subtypology").isNull()
    return rules.filter(cond)


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Tier keys that carry more than one rule, with how many are in force."""
    parts = []
    for tier, keys in RULE_TIERS:
        key = F.concat_ws("|", *[F.col(k) for k in keys])
        parts.append(tier_rows(rules, tier).groupBy(F.lit(tier).alias("tier"), key.alias("rule_key")).agg(
            F.count(F.lit(1)).alias("n_rules"), F.count_if(F.col("rule_status") == "VIGENTE").alias("n_in_force")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_rules") >= 2)


def sla_rule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """SLA rule keys with more than one rule, per tier."""
    return rule_conflicts(read_table(spark, root, "sla_rules"))


SLA_RULE_CONFLICTS_SQL = """
SELECT 'FOUR' AS tier, concat_ws('|', business_line, contact_reason, typology, subtypology) AS rule_key,
       count(*) AS n_rules, count_if(rule_status = 'VIGENTE') AS n_in_force
FROM sla_rules WHERE business_line IS NOT NULL AND contact_reason IS NOT NULL AND typology IS NOT NULL
     AND subtypology IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'THREE', concat_ws('|', business_line, contact_reason, typology), count(*), count_if(rule_status = 'VIGENTE')
FROM sla_rules WHERE typology IS NOT NULL AND subtypology IS NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'ONE', contact_reason, count(*), count_if(rule_status = 'VIGENTE')
FROM sla_rules WHERE business_line IS NULL AND typology IS NULL AND subtypology IS NULL
GROUP BY ALL HAVING count(*) >= 2
"""


def sla_hours(value: Column, unit: Column, mode: Column) -> Column:
    """SLA in hours: days are 24 hours in calendar mode and 9 in working mode."""
    return (F.when(unit == "HORAS", value)
             .when(mode == "HABIL", value * 9)
             .otherwise(value * 24)).cast("decimal(10,2)")


def best_rule_per_key(rules: DataFrame, tier: str, keys) -> DataFrame:
    """One rule per tier key: in force first, then the smallest value."""
    rows = tier_rows(rules, tier)
    best = rows.groupBy(*keys).agg(F.min(F.struct(
        (F.col("rule_status") != "VIGENTE").alias("not_in_force"),
        F.col("sla_value"), F.col("sla_unit"), F.col("sla_mode"))).alias("__r"))
    return best.select(*[F.col(k).alias(f"__{tier}_{k}") for k in keys],
                       F.col("__r.sla_value").alias(f"__{tier}_value"),
                       F.col("__r.sla_unit").alias(f"__{tier}_unit"),
                       F.col("__r.sla_mode").alias(f"__{tier}_mode"))


def attach_sla(cases: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``sla_hours`` and ``sla_mode`` to cases from the most specific rule.

    Tiers are tried in order FOUR, THREE, ONE by exact key text (NULL never
    matches); without a rule the SLA is one calendar day. Each tier holds one
    rule per key, so the lookup never multiplies cases.
    """
    out = cases
    for tier, keys in RULE_TIERS:
        best = best_rule_per_key(rules, tier, keys)
        cond = None
        for k in keys:
            c = out[k] == best[f"__{tier}_{k}"]
            cond = c if cond is None else cond & c
        out = out.join(F.broadcast(best), cond, "left").drop(*[f"__{tier}_{k}" for k in keys])

    def pick(part: str) -> Column:
        return F.coalesce(*[F.col(f"__{t}_{part}") for t, _ in RULE_TIERS])

    value = F.coalesce(pick("value"), F.lit(1).cast("decimal(10,2)"))
    unit = F.when(pick("value").isNull(), F.lit("DIAS")).otherwise(pick("unit"))
    mode = F.when(pick("value").isNull(), F.lit("CALENDARIO")).otherwise(pick("mode"))
    extra = [f"__{t}_{p}" for t, _ in RULE_TIERS for p in ("value", "unit", "mode")]
    return out.withColumn("sla_hours", sla_hours(value, unit, mode)).withColumn("sla_mode", mode).drop(*extra)


def case_calendar(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Working calendar that covers every case: from its first to its last
    date (``as_of`` included), plus the longest SLA. The margins cover moves to
    the day before and long runs of holidays."""
    times = [F.col(c) for c in ("opened_at", "resolved_at", "closed_at", "extracted_at")]
    times += [fixed_moment(as_of)] if as_of else []
    first, last = read_table(spark, root, "crm_cases").agg(
        F.min(F.to_date(F.least(*times))), F.max(F.to_date(F.greatest(*times)))).first()
    if first is None:
        return working_calendar(read_table(spark, root, "holidays"), CALENDAR_START, 1)
    # A working day is nine hours; two calendar days for each leave room for weekends.
    days = F.when(F.col("sla_unit") == "HORAS", F.col("sla_value") / 9).otherwise(F.col("sla_value"))
    longest = read_table(spark, root, "sla_rules").agg(F.max(F.ceil(days))).first()[0] or 1
    start = first - dt.timedelta(days=14)
    return pinned(working_calendar(read_table(spark, root, "holidays"), start.isoformat(),
                                   (last - start).days + 2 * int(longest) + 60))


def working_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """Working-day calendar with its running index."""
    return working_calendar(read_table(spark, root, "holidays"), CALENDAR_START, CALENDAR_DAYS).select("day", "working", "idx")


WORKING_CALENDAR_SQL = """
WITH d AS (SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS day FROM range(5844) t(i)),
h AS (SELECT DISTINCT holiday_date FROM holidays),
c AS (SELECT day, isodow(day) <= 5 AND h.holiday_date IS NULL AS working FROM d LEFT JOIN h ON d.day = h.holiday_date)
SELECT day, working, CAST(sum(CAST(working AS INTEGER)) OVER (ORDER BY day) AS INTEGER) AS idx FROM c
"""


def with_due(df: DataFrame, start: str, hours: str, mode: str, out: str, calendar: DataFrame) -> DataFrame:
    """Add the due time from the business start: working-time arithmetic for HABIL rules, calendar hours otherwise."""
    df = with_due_working(df, start, hours, "__due_w", calendar, start)
    df = with_due_calendar(df, start, hours, "__due_c", calendar)
    return df.withColumn(out, F.when(F.col(mode) == "HABIL", F.col("__due_w")).otherwise(F.col("__due_c"))) \
        .drop("__due_w", "__due_c")


def due_dates(cases: DataFrame, rules: DataFrame, calendar: DataFrame) -> DataFrame:
    """Due time of every current case from its opening time and SLA."""
    cur = attach_sla(current_cases(cases, "opened_at", *RULE_COLUMNS), rules)
    timed = with_open_time(cur, "opened_at", "start_ts", calendar)
    timed = with_due(timed, "start_ts", "sla_hours", "sla_mode", "due_ts", calendar)
    return timed.select("case_number", "sla_hours", "sla_mode", "start_ts", "due_ts")


def sla_due_date(spark: SparkSession, root: str) -> DataFrame:
    """Due time of every case."""
    return due_dates(read_table(spark, root, "crm_cases"), read_table(spark, root, "sla_rules"),
                     case_calendar(spark, root))


def elapsed_minutes(cases: DataFrame, calendar: DataFrame, as_of: Column) -> DataFrame:
    """Working minutes between each case's business start and its end
    (resolved, else closed, else ``as_of``)."""
    timed = current_cases(cases, "opened_at", "resolved_at", "closed_at").withColumn("end_ts", F.coalesce("resolved_at", "closed_at", as_of))
    timed = with_open_time(timed, "opened_at", "start_ts", calendar)
    timed = with_business_minutes(timed, "start_ts", "end_ts", "minutes", calendar)
    return timed.select("case_number", "start_ts", "end_ts", "minutes")


def _as_of(spark: SparkSession, root: str, as_of: str | None) -> Column:
    if as_of is None:
        as_of = read_table(spark, root, "crm_cases").agg(F.max("extracted_at")).first()[0]
    return fixed_moment(as_of)


def business_minutes_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Elapsed working minutes of every case; ``as_of`` defaults to the newest extraction."""
    return elapsed_minutes(read_table(spark, root, "crm_cases"), case_calendar(spark, root, as_of),
                           _as_of(spark, root, as_of))


def sla_mart(cases: DataFrame, rules: DataFrame, calendar: DataFrame, as_of: Column) -> DataFrame:
    """SLA mart: rule, due time, elapsed and overdue working minutes, status."""
    cur = attach_sla(current_cases(cases, "opened_at", "resolved_at", "closed_at", *RULE_COLUMNS), rules)
    timed = cur.withColumn("__end", F.coalesce("resolved_at", "closed_at", as_of)) \
        .withColumn("__done", F.col("resolved_at").isNotNull() | F.col("closed_at").isNotNull())
    timed = with_open_time(timed, "opened_at", "__start", calendar)
    timed = with_due(timed, "__start", "sla_hours", "sla_mode", "due_ts", calendar)
    timed = with_business_minutes(timed, "__start", "__end", "elapsed_min", calendar)
    timed = with_business_minutes(timed, "due_ts", "__end", "overdue_min", calendar)
    status = (F.when(F.col("due_ts").isNull(), F.lit(None).cast("string"))
               .when(F.col("__end") > F.col("due_ts"), F.lit("No cumple"))
               .when(F.col("__done"), F.lit("Cumple"))
               .otherwise(F.lit("En plazo")))
    hours = (F.floor((F.col("elapsed_min") * 100 + 30) / 60).cast("decimal(20,0)") / 100).cast("decimal(10,2)")
    return timed.select("case_number", "sla_hours", "sla_mode", "due_ts", "elapsed_min", "overdue_min",
                        hours.alias("elapsed_h"), status.alias("status"))


def sla_compliance(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """SLA mart over every case; ``as_of`` defaults to the newest extraction."""
    return sla_mart(read_table(spark, root, "crm_cases"), read_table(spark, root, "sla_rules"),
                    case_calendar(spark, root), _as_of(spark, root, as_of))


def publish_sla_mart(mart: DataFrame, target_root: str) -> str:
    """Replace the SLA mart whole after checking one row per case."""
    require_unique(mart, ["case_number"], "case_number")
    return publish(mart, target_root)


def closure_days(cases: DataFrame, calendar: DataFrame) -> DataFrame:
    """Working days each case took to close (inclusive count less one) and
    flags for closure within 2 and 15 working days."""
    timed = with_working_days_between(current_cases(cases, "opened_at", "closed_at"), F.to_date("opened_at"), F.to_date("closed_at"),
                                      "__wd", calendar)
    days = F.when(F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at")),
                  F.col("__wd") - 1).cast("int")
    return timed.select("case_number", days.alias("days")).select(
        "case_number", "days",
        F.when(F.col("days") <= 2, 1).otherwise(0).alias("met_2"),
        F.when(F.col("days") <= 15, 1).otherwise(0).alias("met_15"))


def working_days_met(spark: SparkSession, root: str) -> DataFrame:
    """Working days to close for every case."""
    return closure_days(read_table(spark, root, "crm_cases"), case_calendar(spark, root))


WORKING_DAYS_MET_SQL = f"""
WITH {CURRENT_CASES_CTE},
d AS (SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS day FROM range(5844) t(i)),
h AS (SELECT DISTINCT holiday_date FROM holidays),
c0 AS (SELECT day, isodow(day) <= 5 AND h.holiday_date IS NULL AS working
       FROM d LEFT JOIN h ON d.day = h.holiday_date),
cal AS (SELECT day, working, sum(CAST(working AS INTEGER)) OVER (ORDER BY day) AS idx FROM c0),
x AS (SELECT k.case_number,
             CASE WHEN k.closed_at IS NOT NULL AND k.closed_at >= k.opened_at
                  THEN CAST(ce.idx - (co.idx - CAST(co.working AS INTEGER)) - 1 AS INTEGER) END AS days
      FROM current_cases k
      LEFT JOIN cal co ON co.day = CAST(k.opened_at AS DATE)
      LEFT JOIN cal ce ON ce.day = CAST(k.closed_at AS DATE))
SELECT case_number, days, CASE WHEN days <= 2 THEN 1 ELSE 0 END AS met_2,
       CASE WHEN days <= 15 THEN 1 ELSE 0 END AS met_15
FROM x
"""
