"""Figures that a shift manager looks at: how fast each service answers, and each agent's month on one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.time import half_hour, yyyymm
from switchboard.plans.calls import DISTINCT_CALLS_CTE, FIRST_CONTACT_RESOLUTION_SQL, distinct_calls, flag_first_contact
from switchboard.plans.surveys import AGENT_ROWS_CTE, agent_survey_rows
from switchboard.plans.workforce import AGENT_LOGIN_TIME_SQL, daily_time_budget
from switchboard.sources.tables import read_table

#: Seconds within which a contact should be answered.
ANSWER_WITHIN = 20


def service_levels(calls: DataFrame, threshold: int = ANSWER_WITHIN) -> DataFrame:
    """Inbound contacts per day, half-hour, media and service: how many were offered, answered, answered within
    ``threshold`` seconds and abandoned, and the mean wait of the answered ones.

    Services compare without outer spaces and case; contacts without one form a group of their own.
    """
    one = distinct_calls(calls.filter(F.col("direction") == "INBOUND"), ["media", "service", "start_ts", "queue_start_ts", "agent_start_ts"])
    wait = F.timestamp_diff("MICROSECOND", F.col("queue_start_ts"), F.col("agent_start_ts")) / 1e6
    answered = F.col("agent_start_ts").isNotNull()
    counted = one.withColumn("wait", wait).groupBy(
        F.to_date("start_ts").alias("day"), half_hour("start_ts").alias("half_hour"), "media", F.upper(F.trim("service")).alias("service")).agg(
        F.count("*").alias("offered"), F.count_if(answered).alias("answered"),
        F.count_if(answered & (F.col("wait") <= threshold)).alias("in_time"), F.count_if(~answered).alias("abandoned"),
        F.avg("wait").alias("mean_wait_s"))
    return counted.select(
        "day", "half_hour", "media", "service", "offered", "answered", "in_time", "abandoned",
        (100.0 * F.col("in_time") / F.col("offered")).alias("service_level_pct"),
        (100.0 * F.col("abandoned") / F.col("offered")).alias("abandoned_pct"), "mean_wait_s")


def queue_service_level(spark: SparkSession, root: str, threshold: int = ANSWER_WITHIN) -> DataFrame:
    """Service levels over the whole call feed."""
    return service_levels(read_table(spark, root, "call_records"), threshold)


QUEUE_SERVICE_LEVEL_SQL = f"""
WITH {DISTINCT_CALLS_CTE},
w AS (SELECT CAST(start_ts AS DATE) AS day,
             strftime(start_ts, '%H') || CASE WHEN minute(start_ts) <= 30 THEN ':00' ELSE ':30' END AS half_hour,
             media, upper(trim(service)) AS service, agent_start_ts IS NOT NULL AS answered,
             date_diff('microsecond', queue_start_ts, agent_start_ts) / 1e6 AS wait
      FROM distinct_calls WHERE direction = 'INBOUND')
SELECT day, half_hour, media, service, count(*) AS offered, count_if(answered) AS answered,
       count_if(answered AND wait <= {ANSWER_WITHIN}) AS in_time, count_if(NOT answered) AS abandoned,
       100.0 * count_if(answered AND wait <= {ANSWER_WITHIN}) / count(*) AS service_level_pct,
       100.0 * count_if(NOT answered) / count(*) AS abandoned_pct, avg(wait) AS mean_wait_s
FROM w GROUP BY ALL
"""


def agent_months(calls: DataFrame, intervals: DataFrame, responses: DataFrame, staff: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per month and login with contacts handled, repeat contacts, log-in hours and survey score.

    Each source is summed up per month and login first; the sums are then stacked and grouped, so a login
    that only one source knows has a row too.
    """
    def login(name: str):
        return F.lower(F.trim(name))

    contacts = flag_first_contact(calls).groupBy(yyyymm("contact_date").alias("period"), login("login_id").alias("login_id")).agg(
        F.count("*").alias("handled"), (100.0 * F.avg("fcr_7d")).alias("resolved_pct"))
    days = daily_time_budget(intervals.withColumn("login_id", login("login_id")), staff)
    hours = days.groupBy(yyyymm("work_date").alias("period"), "login_id").agg(
        F.sum("login_h").alias("login_h"), F.sum("productive_h").alias("productive_h"))
    surveys = agent_survey_rows(responses, calls, staff, holidays).groupBy(
        yyyymm("event_ts").alias("period"), login("login").alias("login_id")).agg(
        F.count("*").alias("surveys"), (100.0 * F.avg("nps_mark")).alias("nps"))
    stacked = contacts.unionByName(hours, allowMissingColumns=True).unionByName(surveys, allowMissingColumns=True)
    figures = ("handled", "resolved_pct", "login_h", "productive_h", "surveys", "nps")
    rows = stacked.filter(F.col("login_id") != "").groupBy("period", "login_id").agg(*(F.max(c).alias(c) for c in figures))
    supervisors = staff.groupBy("period", login("login_id").alias("login_id")).agg(F.min("supervisor_login").alias("supervisor_login"))
    handled = F.coalesce("handled", F.lit(0))
    return rows.join(supervisors, ["period", "login_id"], "left").select(
        "period", "login_id", "supervisor_login", handled.alias("handled"), "resolved_pct", "login_h", "productive_h",
        F.when(F.col("login_h") != 0, handled / F.col("login_h")).alias("handled_per_h"),
        F.coalesce("surveys", F.lit(0)).alias("surveys"), "nps")


def agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's month on one row."""
    return agent_months(*(read_table(spark, root, t) for t in ("call_records", "agent_intervals", "survey_responses", "staff_months", "holidays")))


AGENT_SCORECARD_SQL = f"""
WITH {AGENT_ROWS_CTE},
fcr AS ({FIRST_CONTACT_RESOLUTION_SQL}),
days AS ({AGENT_LOGIN_TIME_SQL.replace("AS interval_start) FROM agent_intervals", "AS interval_start, lower(trim(login_id)) AS login_id) FROM agent_intervals")}),
c AS (SELECT year(contact_date) * 100 + month(contact_date) AS period, lower(trim(login_id)) AS login_id,
             count(*) AS handled, 100.0 * avg(fcr_7d) AS resolved_pct FROM fcr GROUP BY 1, 2),
h AS (SELECT year(work_date) * 100 + month(work_date) AS period, login_id, sum(login_h) AS login_h, sum(productive_h) AS productive_h
      FROM days GROUP BY 1, 2),
v AS (SELECT year(event_ts) * 100 + month(event_ts) AS period, lower(trim(login)) AS login_id, count(*) AS surveys,
             100.0 * avg(nps_mark) AS nps FROM agent_rows GROUP BY 1, 2),
k AS (SELECT period, login_id FROM c UNION SELECT period, login_id FROM h UNION SELECT period, login_id FROM v),
sup AS (SELECT period, lower(trim(login_id)) AS login_id, min(supervisor_login) AS supervisor_login FROM staff_months GROUP BY 1, 2)
SELECT CAST(k.period AS INTEGER) AS period, k.login_id, sup.supervisor_login, coalesce(c.handled, 0) AS handled, c.resolved_pct,
       h.login_h, h.productive_h, CASE WHEN h.login_h <> 0 THEN coalesce(c.handled, 0) / h.login_h END AS handled_per_h,
       coalesce(v.surveys, 0) AS surveys, v.nps
FROM k LEFT JOIN c USING (period, login_id) LEFT JOIN h USING (period, login_id) LEFT JOIN v USING (period, login_id)
       LEFT JOIN sup USING (period, login_id)
WHERE k.login_id <> ''
"""
