"""Installed base and churn: how many lines customers have, how many they give up, and what retention saves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.taxids import rut_body
from switchboard.functions.text import null_if_placeholder
from switchboard.functions.time import next_period
from switchboard.operators.conform import Rule, conform_columns, first_match, period_filter, recode_values, union_sources
from switchboard.operators.dedup import earliest_per_key
from switchboard.operators.joins import left_join_skipping_nulls
from switchboard.operators.loads import overwrite_periods

# Product of a fixed line from its service and technology.
PRODUCT_RULES = (
    Rule("CO", "service_technology", "regex", r"^BAF\|(ADSL|LTE|SAT|VDSL)$"),
    Rule("FO", "service_technology", "regex", r"^BAF\|FIBER$"),
    Rule("TV", "service_technology", "regex", r"^(TV\|(DTH|IPTV)|MTV\|IPTV)$"),
    Rule("STB", "service_technology", "regex", r"^VOZ\|(FWT|PSTN|TDM|TOIP|SIN TEC)$"),
)
LINE_COLUMNS = {"period": "int", "segment": "string", "product": "string", "lines": "bigint", "customer": "string"}
GROUPS = ("period", "segment", "product", "kind", "service")


def installed_lines(fixed: DataFrame, mobile: DataFrame, accounts: DataFrame, segments: DataFrame, since: int,
                    rules=PRODUCT_RULES) -> DataFrame:
    """Lines per month, segment, product, kind (FIJO, MOVIL) and service from month ``since`` on, and the latest month
    once more as the month after it.

    Fixed rows carry their number of lines, mobile rows are one each. ``rules`` name the product of a fixed line by its
    service and technology, each possibly for some months only (first day of the month between its dates). ``segments``
    unifies spellings (``value``, ``canonical``). Customers in ``accounts`` (``tax_id``) are managed in person
    ('CARTERIZADOS'), all others not ('TRIADAS').
    """
    month = F.to_date(F.concat(F.col("period").cast("string"), F.lit("01")), "yyyyMMdd")
    own = (period_filter(fixed, "period", since, onward=True).withColumn("service_technology", F.concat_ws("|", "service_type", "technology"))
           .withColumn("month", month))
    own = own.withColumn("product", first_match(rules, date_col="month")).withColumn("customer", rut_body("tax_id"))
    other = period_filter(mobile, "period", since, onward=True).withColumn("lines", F.lit(1)).withColumn("customer", rut_body("tax_id"))
    both = union_sources({"FIJO": conform_columns(own, list(LINE_COLUMNS), LINE_COLUMNS),
                          "MOVIL": conform_columns(other, list(LINE_COLUMNS), LINE_COLUMNS)}, "kind")
    both = recode_values(both, "segment", segments, keep_unmatched=False)
    # Sum up per customer first: a large customer is then one row in the join.
    per_customer = both.groupBy("period", "segment", "product", "kind", "customer").agg(F.sum("lines").alias("lines"))
    managed = accounts.select(rut_body("tax_id").alias("customer")).filter("customer is not null").distinct().withColumn("managed", F.lit(True))
    counted = left_join_skipping_nulls(per_customer, managed, ["customer"]) \
        .withColumn("service", F.when(F.col("managed"), "CARTERIZADOS").otherwise("TRIADAS")).groupBy(*GROUPS).agg(F.sum("lines").alias("lines"))
    latest = counted.agg(F.max("period")).first()[0]
    rolled = counted.filter(F.col("period") == F.lit(latest)).withColumn("period", next_period("period"))
    return counted.unionByName(rolled)


RETENTION_KEY = ("period", "tax_id", "service_type", "product", "technology", "subreason")


def retention_facts(requests: DataFrame) -> DataFrame:
    """Requests to leave, one per month, customer, service, product, technology and sub-reason (the earliest updated),
    with placeholder texts as NULL."""
    texts = [f.name for f in requests.schema.fields if f.dataType.typeName() == "string"]
    rows = requests.withColumns({c: null_if_placeholder(F.col(c)) for c in texts})
    return earliest_per_key(rows, RETENTION_KEY, ["updated_at"])


def load_churn(feeds: dict[str, DataFrame], target_root: str) -> None:
    """Write each feed to its own table below ``target_root``; a feed replaces only the months that it delivers."""
    for name, feed in feeds.items():
        overwrite_periods(feed.withColumn("lines", F.col("lines").cast("bigint")), f"{target_root.rstrip('/')}/{name}", "period")


def churn_by_month(spark: SparkSession, target_root: str, names, retention: DataFrame) -> DataFrame:
    """Per month: lines lost in each loaded feed, requests to leave, lines at risk and saved, and the percentage saved."""
    lost = None
    for name in names:
        own = spark.read.schema("lines bigint, period int").parquet(f"{target_root.rstrip('/')}/{name}").groupBy("period").agg(F.sum("lines").alias(f"lost_{name}"))
        lost = own if lost is None else lost.unionByName(own, allowMissingColumns=True)
    kept = retention.groupBy("period").agg(F.count("*").alias("requests"), F.sum("lines_at_risk").alias("at_risk"),
                                           F.sum(F.col("lines_at_risk") - F.col("lines_lost")).alias("saved"))
    figures = [*(f"lost_{name}" for name in names), "requests", "at_risk", "saved"]
    rows = lost.unionByName(kept, allowMissingColumns=True).groupBy("period").agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in figures))
    return rows.withColumn("saved_pct", F.when(F.col("at_risk") > 0, 100.0 * F.col("saved") / F.col("at_risk")))


def employed_on(staff: DataFrame, day: Column) -> DataFrame:
    """Staff records of people hired by ``day`` and not gone before it."""
    return staff.filter((F.col("hire_date") <= day) & (F.col("leave_date").isNull() | (F.col("leave_date") >= day)))
