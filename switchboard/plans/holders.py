"""Who looked after a case's customer when the case was opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.taxids import rut_body
from switchboard.operators.conform import lookup_with_fallback
from switchboard.plans.calls import RUT_SQL_EXPR
from switchboard.plans.cases import CURRENT_CASES_CTE, current_cases
from switchboard.plans.portfolio import PORTFOLIO_HISTORY_SQL, validity_history
from switchboard.sources.tables import read_table


def account_holders(cases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The agent and segment that the customer of each current case had on the day it was opened ('VALID'), or
    else the customer's latest ones ('LATEST'); 'NONE' for customers that were never in the portfolio."""
    events = current_cases(cases, "customer_tax_id", "opened_at").select(
        "case_number", rut_body("customer_tax_id").alias("customer"), F.to_date("opened_at").alias("day"))
    history = validity_history(snapshots).withColumn("customer", rut_body("customer_tax_id"))
    return lookup_with_fallback(events, history, "customer", "day", "valid_from", "valid_to", ["agent_login", "segment"], "match") \
        .select("case_number", "agent_login", "segment", "match")


def case_account_holder(spark: SparkSession, root: str) -> DataFrame:
    """Account holder of every case."""
    return account_holders(read_table(spark, root, "crm_cases"), read_table(spark, root, "portfolio_snapshots"))


CASE_ACCOUNT_HOLDER_SQL = f"""
WITH {CURRENT_CASES_CTE},
e AS (SELECT case_number, CAST(opened_at AS DATE) AS day, {RUT_SQL_EXPR} AS customer FROM current_cases),
h AS (SELECT {RUT_SQL_EXPR} AS customer, agent_login, segment, valid_from, valid_to FROM ({PORTFOLIO_HISTORY_SQL})),
j AS (SELECT e.case_number, h.agent_login, h.segment, h.customer IS NOT NULL AS found,
             coalesce(e.day BETWEEN h.valid_from AND coalesce(h.valid_to, e.day), false) AS valid, h.valid_from
      FROM e LEFT JOIN h ON e.customer = h.customer),
r AS (SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY valid DESC, valid_from DESC, agent_login, segment) AS rn FROM j)
SELECT case_number, agent_login, segment, CASE WHEN valid THEN 'VALID' WHEN found THEN 'LATEST' ELSE 'NONE' END AS match
FROM r WHERE rn = 1
"""
