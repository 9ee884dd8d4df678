"""Survey sampling: choose which closed cases get a satisfaction-survey
invitation, with the phone to call and, for the others, the first reason
that excludes them.

Lookups (customer phones, portfolio membership) are reduced to one row per
key before joining; the per-customer choice is an aggregation, not a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.phones import national_phone
from switchboard.functions.taxids import rut_body
from switchboard.functions.time import yyyymm
from switchboard.operators.joins import left_join_skipping_nulls
from switchboard.operators.loads import overwrite_periods
from switchboard.operators.stages import materialize
from switchboard.plans.cases import CANCELLED_STATUSES, RESOLVED_STATUSES, current_cases
from switchboard.plans.surveys import write_export

# Exclusion reasons in the order they are tested; the first that applies wins.
EXCLUSIONS = (
    "CANCELLED_CASE",
    "INTERNAL_CASE",
    "CHILD_CASE",
    "PARENT_CASE",
    "TEST_CASE",
    "EXTERNAL_OWNER",
    "NO_CUSTOMER_ID",
    "NOT_IN_PORTFOLIO",
    "INACTIVE_CUSTOMER",
    "NO_PHONE",
    "SHARED_PHONE",
    "RECENTLY_INVITED",
    "NOT_FIRST_CASE_OF_CUSTOMER",
)
#: Days for which an invitation blocks the next one to the same customer.
REST_DAYS = 30


def customer_phones(calls: DataFrame) -> DataFrame:
    """Latest national phone seen on each customer's calls, and how many
    customers share that phone."""
    rows = calls.select(rut_body("customer_tax_id").alias("rut"), national_phone("ani").alias("phone"), "start_ts") \
        .filter(F.col("rut").isNotNull() & F.col("phone").isNotNull())
    latest = rows.groupBy("rut").agg(F.max(F.struct("start_ts", "phone")).alias("__p")) \
        .select("rut", F.col("__p.phone").alias("phone"))
    sharing = rows.select("phone", "rut").distinct().groupBy("phone").agg(F.count(F.lit(1)).alias("n_customers"))
    return latest.join(sharing, "phone", "left")


def invitation_days(eligible: DataFrame, rest_days: int = REST_DAYS) -> DataFrame:
    """Per customer (``rut``) the days (``day``) with an invitation: the first day with an eligible case, then the first one
    after each rest.

    Whether a day counts depends on the choices before it, so a customer's days are gone through in order. They are
    distinct days, so even the largest customer has a short list.
    """
    days = eligible.select("rut", "day").distinct().groupBy("rut").agg(F.array_sort(F.collect_list("day")).alias("days"))

    def step(chosen, day):
        free = (F.size(chosen) == 0) | (F.datediff(day, F.element_at(chosen, -1)) > rest_days)
        return F.when(F.coalesce(free, F.lit(True)), F.concat(chosen, F.array(day))).otherwise(chosen)

    return days.select("rut", F.explode(F.aggregate("days", F.array().cast("array<date>"), step)).alias("day"))


def sample_invitations(cases: DataFrame, calls: DataFrame, portfolio: DataFrame, since: int | None = None) -> DataFrame:
    """Closed cases with their phone, the first exclusion reason (NULL when invited) and the invited flag.

    A customer is invited for the earliest closed of the otherwise eligible cases of a day, and then not again for
    ``REST_DAYS`` days. Membership is looked up in the portfolio of the month in which the case closed. ``since`` leaves
    out cases closed before that month.
    """
    cur = current_cases(cases, "parent_case_number", "case_type", "subject", "owner_name", "customer_tax_id", "resolved_at", "closed_at")
    parents = cur.select(F.col("parent_case_number").alias("case_number")).filter("case_number is not null").distinct().withColumn("is_parent", F.lit(True))
    closed = cur.filter(F.col("status").isin(*RESOLVED_STATUSES, *CANCELLED_STATUSES)).withColumns({
        "rut": rut_body("customer_tax_id"), "closed": F.coalesce("closed_at", "resolved_at")}).filter("closed is not null")
    closed = closed.withColumns({"day": F.to_date("closed"), "period": yyyymm("closed")})
    if since is not None:
        closed = closed.filter(F.col("period") >= since)
    members = portfolio.groupBy("period", rut_body("customer_tax_id").alias("rut")).agg(
        F.max(F.coalesce(F.col("status") == "ACTIVO", F.lit(False))).alias("active"))
    j = left_join_skipping_nulls(closed.join(parents, "case_number", "left"), members, ["period", "rut"])
    j = left_join_skipping_nulls(j, customer_phones(calls), ["rut"])
    checks = {
        "CANCELLED_CASE": F.col("status").isin(*CANCELLED_STATUSES),
        "INTERNAL_CASE": F.col("case_type") == "Caso Interno",
        "CHILD_CASE": F.col("parent_case_number").isNotNull(),
        "PARENT_CASE": F.col("is_parent"),
        "TEST_CASE": F.upper("subject").contains("PRUEBA"),
        "EXTERNAL_OWNER": F.col("owner_name").startswith("Proveedor externo"),
        "NO_CUSTOMER_ID": F.col("rut").isNull(),
        "NOT_IN_PORTFOLIO": F.col("active").isNull(),
        "INACTIVE_CUSTOMER": ~F.col("active"),
        "NO_PHONE": F.col("phone").isNull(),
        "SHARED_PHONE": F.col("n_customers") > 1,
    }
    reason = F.lit(None).cast("string")
    for name, holds in reversed(checks.items()):
        reason = F.when(F.coalesce(holds, F.lit(False)), F.lit(name)).otherwise(reason)
    j = materialize(j.select("case_number", "customer_tax_id", "rut", "day", "closed", "phone", reason.alias("exclusion")))
    eligible = j.filter("exclusion is null")
    firsts = eligible.groupBy("rut", "day").agg(F.min(F.struct("closed", "case_number")).alias("f")) \
        .join(invitation_days(eligible), ["rut", "day"]).select("rut", "day", F.col("f.case_number").alias("first_case"))
    out = left_join_skipping_nulls(j, firsts, ["rut", "day"])
    final = F.coalesce("exclusion", F.when(F.col("first_case").isNull(), "RECENTLY_INVITED")
                       .when(F.col("case_number") != F.col("first_case"), "NOT_FIRST_CASE_OF_CUSTOMER"))
    return out.select("case_number", "customer_tax_id", F.col("closed").alias("closed_at"), "phone", final.alias("exclusion"), final.isNull().alias("invited"))


def export_invitations(sample: DataFrame, folder: str, log_path: str, day: dt.date) -> str:
    """Write the invitations as ';'-separated CSV below ``folder``, and add one row per outcome to the log, a plain
    Parquet table in which the rows of ``day`` are replaced."""
    listed = sample.filter("invited").select("case_number", "customer_tax_id", F.date_format("closed_at", "yyyy-MM-dd HH:mm:ss").alias("closed_at"), "phone")
    path = write_export(listed, folder, day)
    log = sample.groupBy(F.coalesce("exclusion", F.lit("INVITED")).alias("outcome")).agg(F.count("*").alias("cases")).withColumn("day", F.lit(day))
    overwrite_periods(log, log_path, "day")
    return path
