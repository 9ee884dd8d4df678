"""From leads to sales: cleaned records, who sold and who supervised, and each seller's month against the target."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.taxids import rut_body
from switchboard.functions.time import yyyymm
from switchboard.operators.conform import band_of, lookup_override, lookup_roles, repair_swapped_columns
from switchboard.plans.workforce import fixed_staff_id

FINISHED = "TERMINADO"


def seller_ids(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """``seller_id`` with lost leading zeros restored, then replaced where the list of ``corrections`` (``seller_id``,
    ``right_id``) names another seller."""
    df = df.withColumn("seller_id", fixed_staff_id(F.trim("seller_id")))
    wrong = corrections.filter(F.col("right_id").isNotNull()).select(fixed_staff_id(F.trim("seller_id")).alias("__wrong"), F.col("right_id").alias("__right"))
    return lookup_override(df.withColumn("__wrong", F.col("seller_id")).withColumn("__right", F.lit(None).cast("string")), wrong, "__wrong", ["__right"]) \
        .withColumn("seller_id", F.coalesce("__right", "seller_id")).select(*df.columns)


def clean_leads(leads: DataFrame, corrections: DataFrame) -> DataFrame:
    """Leads (``lead_id``, ``created_at``, ``tax_id``, ``company``, ``seller_id``) with tax id and company name put back
    where they were typed into each other's column, the tax id reduced to its body, and the right seller."""
    fixed = repair_swapped_columns(leads, "tax_id", "company").withColumn("tax_id", rut_body("tax_id"))
    return seller_ids(fixed, corrections)


def evaluation_date(status: Column, entered: Column, enabled: Column) -> Column:
    """A finished sale counts on the day it was enabled, any other on the day it was entered."""
    return F.when((status == FINISHED) & enabled.isNotNull(), F.to_date(enabled)).otherwise(F.to_date(entered))


def clean_sales(sales: DataFrame, corrections: DataFrame, staff: DataFrame) -> DataFrame:
    """Sales with status, tax id and seller cleaned, the date they count on, and the ids of supervisor and specialist.

    Rows without an entry date are dropped. Both people are found by name in one
    staff list; an unknown name gives NULL.
    """
    rows = sales.filter(F.col("entered_at").isNotNull()).withColumn("status", F.upper(F.trim("status"))).withColumn("tax_id", rut_body("tax_id"))
    rows = rows.withColumn("evaluated_on", evaluation_date(F.col("status"), F.col("entered_at"), F.col("enabled_at")))
    return lookup_roles(seller_ids(rows, corrections), staff, "agent_name", "dni", {"supervisor": "supervisor_id", "specialist": "specialist_id"})


def reload_from(target: DataFrame | None, sales: DataFrame, cut: dt.date) -> DataFrame:
    """``target`` with its sales from ``cut`` on replaced by those of ``sales``; earlier ones stay as they were loaded."""
    fresh = sales.filter(F.col("evaluated_on") >= F.lit(cut))
    return fresh if target is None else target.filter(F.col("evaluated_on") < F.lit(cut)).unionByName(fresh)


def seller_months(leads: DataFrame, sales: DataFrame, targets: DataFrame, bands: DataFrame) -> DataFrame:
    """One row per month and seller: leads, sales, finished sales and their units, target, percentage reached, and the
    commission rate of the band (``from_pct`` up to ``to_pct``) that the percentage falls into.

    Sellers with leads alone or sales alone have a row too; without a target there is no percentage and no rate.
    """
    found = leads.groupBy(yyyymm("created_at").alias("period"), "seller_id").agg(F.count("*").alias("leads"))
    done = F.col("status") == FINISHED
    sold = sales.groupBy(yyyymm("evaluated_on").alias("period"), "seller_id").agg(
        F.count("*").alias("sales"), F.count_if(done).alias("finished"), F.sum(F.when(done, F.col("units")).otherwise(0)).alias("units"))
    figures = ("leads", "sales", "finished", "units")
    both = found.unionByName(sold, allowMissingColumns=True).groupBy("period", "seller_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in figures))
    wanted = targets.groupBy("period", "seller_id").agg(F.max("target").alias("target"))
    rows = both.join(wanted, ["period", "seller_id"], "left").withColumn("reached_pct", F.when(F.col("target") > 0, 100.0 * F.col("units") / F.col("target")))
    return band_of(rows, F.col("reached_pct"), bands, "from_pct", "to_pct", ["commission_rate"])
