"""Marts on rows built here, with results worked out by hand. All names, ids and numbers are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from switchboard.operators.conform import Rule, band_of, lookup_with_fallback, validity_join
from switchboard.operators.intervals import overlap_counts
from switchboard.operators.loads import read_stored
from switchboard.plans.holders import account_holders
from switchboard.plans.lines import PRODUCT_RULES, churn_by_month, employed_on, installed_lines, load_churn, retention_facts
from switchboard.plans.mailboxes import load_mailboxes
from switchboard.plans.performance import service_levels
from switchboard.plans.sales import clean_leads, clean_sales, reload_from, seller_months

T, D = dt.datetime, dt.date
MESSAGE = "message_id string, mailbox string, sent_local timestamp_ntz, agent_name string"
STAFF = "period int, login_id string, place string, agent_name string, supervisor_name string, dni string"


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_mailboxes_keep_their_keys(spark, scratch_dir):
    staff = spark.createDataFrame([(202601, "b", "P1", "Ana ", "Sup A", "1"), (202602, "c", "p1", "Eva", "Sup C", "2"), (202602, "a", "P1", " Bea", "Sup B", "3")], STAFF)
    first = spark.createDataFrame([("1", " Buzon.P1@x.cl", T(2026, 1, 1), "Zoe"), ("2", "ventas@x.cl", T(2026, 1, 1), "Old"),
                                   ("4", "VENTAS@x.cl", T(2026, 1, 2), "New"), ("3", "ventas@x.cl ", T(2026, 1, 2), None)], MESSAGE)
    load_mailboxes(first, staff, scratch_dir)
    before = {r.mailbox: r for r in read_stored(spark, scratch_dir).collect()}
    assert tuple(before["buzon.p1@x.cl"])[2:] == ("P1", "Bea", "Sup B", "STAFF")       # latest month, smallest login
    assert tuple(before["ventas@x.cl"])[2:] == (None, None, None, "MENSAJE")           # latest message, smallest id
    second = spark.createDataFrame([("5", "ventas@x.cl", T(2026, 2, 1), "Last"), ("6", "a@x.cl", T(2026, 2, 1), "Ann")], MESSAGE)
    load_mailboxes(second, staff, scratch_dir)
    after = {r.mailbox: r for r in read_stored(spark, scratch_dir).collect()}
    assert after["buzon.p1@x.cl"] == before["buzon.p1@x.cl"]
    assert after["ventas@x.cl"].agent_name == "Last" and after["ventas@x.cl"].mailbox_key == before["ventas@x.cl"].mailbox_key
    assert sorted(r.mailbox_key for r in after.values()) == [1, 2, 3] and after["a@x.cl"].mailbox_key == 3


def test_service_levels_count_waits_at_the_threshold(spark):
    q = T(2026, 3, 2, 10, 30, 0)
    schema = ("interaction_id bigint, media string, direction string, service string, start_ts timestamp_ntz, queue_start_ts timestamp_ntz, "
              "agent_start_ts timestamp_ntz, loaded_at timestamp_ntz, source_file string")

    def call(i, service, wait, direction="INBOUND"):
        return i, "VOICE", direction, service, q, q, None if wait is None else q + dt.timedelta(seconds=wait), q, "f"

    calls = [call(1, " movil", 20), call(1, " movil", 20), call(2, "MOVIL ", 20.5), call(3, "Movil", None), call(4, None, None), call(5, "MOVIL", 1, "OUTBOUND")]
    got = {r.service: tuple(r)[4:] for r in service_levels(spark.createDataFrame(calls, schema)).collect()}
    assert got == {"MOVIL": (3, 2, 1, 1, 100 / 3, 100 / 3, 20.25), None: (1, 0, 0, 1, 0.0, 100.0, None)}


def test_versions_hold_on_both_bounds(spark):
    history = spark.createDataFrame([("c", D(2026, 1, 1), D(2026, 1, 31), "A"), ("c", D(2026, 2, 1), None, "C"), ("c", D(2026, 2, 1), None, "B")],
                                    "k string, f date, t date, v string")
    events = spark.createDataFrame([("c", D(2025, 12, 31)), ("c", D(2026, 1, 1)), ("c", D(2026, 1, 31)), ("c", D(2026, 2, 1)), ("c", D(2029, 1, 1)),
                                    ("x", D(2026, 1, 1)), (None, D(2026, 1, 1)), ("c", None)], "k string, d date")
    got = {(r.k, r.d): (r.v, r.m) for r in lookup_with_fallback(events, history, "k", "d", "f", "t", ["v"], "m").collect()}
    assert got == {("c", D(2025, 12, 31)): ("B", "LATEST"), ("c", D(2026, 1, 1)): ("A", "VALID"), ("c", D(2026, 1, 31)): ("A", "VALID"),
                   ("c", D(2026, 2, 1)): ("B", "VALID"), ("c", D(2029, 1, 1)): ("B", "VALID"), ("x", D(2026, 1, 1)): (None, "NONE"),
                   (None, D(2026, 1, 1)): (None, "NONE"), ("c", None): (None, "NONE")}
    assert validity_join(events, history, "k", "d", "f", "t", ["v"]).count() == 8
    assert lookup_with_fallback(events.limit(0), history, "k", "d", "f", "t", ["v"]).count() == 0


def test_overlaps_are_counted_like_pairs(spark):
    import random
    pick = random.Random(1)
    spans = [(k, *sorted(pick.sample(range(60), 2))) for k in range(80)]
    df = spark.createDataFrame([(k, T(2026, 1, 1, 0, a), T(2026, 1, 1, 0, b)) for k, a, b in spans], "k int, s timestamp_ntz, e timestamp_ntz")
    want = [(k, sum(k != j and a < d and c < b for j, c, d in spans)) for k, a, b in spans]
    assert rows(overlap_counts(df, ["k"], "s", "e", "n")) == want


def test_sales_are_cleaned_and_reloaded_from_a_date(spark):
    staff = spark.createDataFrame([(202601, "s", "P", "Sol Mar", "x", "7"), (202601, "e", "P", "Eli Paz", "x", "8")], STAFF)
    corrections = spark.createDataFrame([("11111111", "22222222"), ("33333333", None)], "seller_id string, right_id string")
    schema = ("sale_id int, entered_at timestamp_ntz, enabled_at timestamp_ntz, status string, tax_id string, seller_id string, supervisor string, "
              "specialist string, units int")
    sold = [(1, T(2026, 1, 30), T(2026, 2, 2, 9), " terminado", "12.345.678-9", " 11111111 ", "sol mar ", "Eli Paz", 3),
            (2, T(2026, 1, 30), T(2026, 2, 2, 9), "Pendiente", "1-9", "1234567", "Eli Paz", None, 5),
            (3, None, T(2026, 2, 2), "TERMINADO", "1-9", "33333333", None, None, 1), (4, T(2026, 1, 5), None, "Terminado", None, None, "?", None, 2)]
    clean = clean_sales(spark.createDataFrame(sold, schema), corrections, staff)
    got = rows(clean.filter("sale_id < 4"), "sale_id", "evaluated_on", "status", "tax_id", "seller_id", "supervisor_id", "specialist_id")
    assert got == [(1, D(2026, 2, 2), "TERMINADO", "12345678", "22222222", "7", "8"), (2, D(2026, 1, 30), "PENDIENTE", "1", "01234567", "8", None)]
    old = clean.withColumn("units", F.lit(-1))
    assert rows(reload_from(old, clean, D(2026, 1, 30)), "sale_id", "units") == [(1, 3), (2, 5), (4, -1)]

    leads = spark.createDataFrame([(1, T(2026, 2, 1), "Acme SA", "12345678-9", "22222222"), (2, T(2026, 2, 1), "12345678-9", "Acme SA", "9")],
                                  "lead_id int, created_at timestamp_ntz, tax_id string, company string, seller_id string")
    leads = clean_leads(leads, corrections)
    assert rows(leads, "lead_id", "tax_id", "company", "seller_id") == [(1, "12345678", "Acme SA", "22222222"), (2, "12345678", "Acme SA", "00000009")]
    targets = spark.createDataFrame([(202602, "22222222", 4)], "period int, seller_id string, target int")
    bands = spark.createDataFrame([(None, 75.0, "low"), (75.0, 100.0, "mid"), (100.0, None, "top")], "from_pct double, to_pct double, commission_rate string")
    months = {(r.period, r.seller_id): tuple(r)[2:] for r in seller_months(leads, clean, targets, bands).collect()}
    assert months[202602, "22222222"] == (1, 1, 1, 3, 4, 75.0, "mid")
    assert months[202602, "00000009"] == (1, 0, 0, 0, None, None, None) and months[202601, "01234567"] == (0, 1, 0, 0, None, None, None)


def test_bands_are_closed_below_and_open_above(spark):
    bands = spark.createDataFrame([(0.0, 10.0, 1), (10.0, 20.0, 2)], "low double, high double, rate int")
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.9,), (10.0,), (20.0,), (None,)], "v double")
    assert [r.rate for r in band_of(df, F.col("v"), bands, "low", "high", ["rate"]).collect()] == [None, 1, 1, 2, None, None]


def test_installed_lines_are_counted_and_rolled_forward(spark):
    schema = "period int, segment string, tax_id string, service_type string, technology string, lines int"
    fixed = [(202511, "Micro", "1-9", "BAF", "FIBER", 50), (202512, "micro ", "1-9", "BAF", "FIBER", 2), (202512, "Micro", "2-7", "BAF", "FIBER", 3),
             (202512, "Micro", "3-5", "BAF", "FIBER", 4), (202512, "Micro", "3-5", "VOZ", "PSTN", 1), (202512, "other", None, "X", "Y", 7)]
    mobile = [(202512, "Micro", "1-9", "BAM"), (202512, "Micro", "1-9", "BAM")]
    got = installed_lines(spark.createDataFrame(fixed, schema), spark.createDataFrame(mobile, "period int, segment string, tax_id string, product string"),
                          spark.createDataFrame([("1-9",), ("0000000003-5",)], "tax_id string"),
                          spark.createDataFrame([("Micro", "MICRO")], "value string, canonical string"), 202512)
    want = {("MICRO", "FO", "FIJO", "CARTERIZADOS", 6), ("MICRO", "FO", "FIJO", "TRIADAS", 3), ("MICRO", "STB", "FIJO", "CARTERIZADOS", 1),
            (None, None, "FIJO", "TRIADAS", 7), ("MICRO", "BAM", "MOVIL", "CARTERIZADOS", 2)}
    assert {tuple(r) for r in got.collect()} == {(p, *w) for p in (202512, 202601) for w in want}


def test_recoding_rules_hold_between_their_dates(spark):
    rules = (Rule("OLD", "service_technology", "prefix", "BAF", until="2025-12-01"), *PRODUCT_RULES)
    fixed = spark.createDataFrame([(p, "S", "1-9", "BAF", "FIBER", 1) for p in (202512, 202601)],
                                  "period int, segment string, tax_id string, service_type string, technology string, lines int")
    none = spark.createDataFrame([], "period int, segment string, tax_id string, product string")
    got = installed_lines(fixed, none, fixed.select("tax_id"), spark.createDataFrame([("S", "S")], "value string, canonical string"), 202501, rules)
    assert rows(got, "period", "product") == [(202512, "OLD"), (202601, "FO"), (202602, "FO")]


def test_churn_feeds_replace_only_their_months(spark, scratch_dir):
    schema = "tax_id string, lines int, period int"
    load_churn({"fixed": spark.createDataFrame([("a", 1, 202601), ("b", 2, 202602)], schema), "mobile": spark.createDataFrame([("a", 5, 202601)], schema)}, scratch_dir)
    january = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch_dir}/fixed/period=202601/*.parquet")}
    load_churn({"fixed": spark.createDataFrame([("c", 9, 202602), ("d", 1, 202603)], schema)}, scratch_dir)
    assert january and january == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch_dir}/fixed/period=202601/*.parquet")}
    request = "period int, tax_id string, service_type string, product string, technology string, subreason string, updated_at timestamp_ntz, lines_at_risk int, lines_lost int"
    same = (202602, "a", "s", "p", "t", "NULL")
    facts = retention_facts(spark.createDataFrame([(*same, T(2026, 2, 2), 4, 4), (*same, T(2026, 2, 1), 4, 1), (202602, "a", "s", "p", "t", "price", T(2026, 2, 3), 1, 0)], request))
    assert rows(facts, "lines_at_risk", "lines_lost") == [(1, 0), (4, 1)]
    months = {r.period: tuple(r)[1:] for r in churn_by_month(spark, scratch_dir, ["fixed", "mobile"], facts).collect()}
    assert months == {202601: (1, 5, 0, 0, 0, None), 202602: (9, 0, 2, 5, 4, 80.0), 202603: (1, 0, 0, 0, 0, None)}


def test_staff_is_employed_from_hiring_through_leaving(spark):
    staff = spark.createDataFrame([("a", D(2026, 1, 1), None), ("b", D(2026, 1, 2), None), ("c", D(2025, 1, 1), D(2026, 1, 1)), ("d", D(2025, 1, 1), D(2025, 12, 31))],
                                  "login string, hire_date date, leave_date date")
    assert rows(employed_on(staff, F.lit(D(2026, 1, 1))), "login") == [("a",), ("c",)]


def test_account_holders_by_day(spark):
    snapshot = "period int, customer_tax_id string, customer_name string, segment string, subsegment string, place string, agent_login string, supervisor_login string, status string"
    held = [(p, "12345678-9", "n", "S", "s", "P", agent, None, "A") for p, agent in ((202601, "x"), (202602, "y"), (202603, "y"))]
    case = "case_number string, customer_tax_id string, opened_at timestamp_ntz, last_modified_at timestamp_ntz, extracted_at timestamp_ntz, status string"
    t = T(2026, 5, 1)
    cases = [("1", "0012345678", T(2026, 1, 31, 23, 59), t, t, "S"), ("2", "12.345.678-9", T(2026, 2, 1), t, t, "S"), ("3", "123456789", T(2025, 1, 1), t, t, "S"),
             ("4", None, t, t, t, "S"), ("5", "1-9", t, t, t, "S")]
    got = rows(account_holders(spark.createDataFrame(cases, case), spark.createDataFrame(held, snapshot)), "case_number", "agent_login", "match")
    assert got == [("1", "x", "VALID"), ("2", "y", "VALID"), ("3", "y", "LATEST"), ("4", None, "NONE"), ("5", None, "NONE")]
