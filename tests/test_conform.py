"""Conforming operators on small rows built here.

All names, ids and labels below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from switchboard.operators.conform import (Rule, conform_by_position, conform_columns, either_key_join, first_match,
                                           lookup_enrich, lookup_override, lookup_with_fallback, recode_values,
                                           repair_swapped_columns, scd1_dimension, union_sources)


def test_conform_columns_matches_case_adds_missing_and_takes_first_duplicate(spark):
    df = spark.createDataFrame([("1", "a", "b")], "` Id ` string, NAME string, name string")
    out = conform_columns(df, ["id", "name", "extra"], {"id": "int"})
    assert out.columns == ["id", "name", "extra"]
    assert tuple(out.collect()[0]) == (1, "a", None)
    assert conform_by_position(df, ["x", "y"]).columns == ["x", "y"]


def test_union_sources_tags_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "v int")
    out = union_sources({"fixed": a, "mobile": a.withColumn("w", F.lit(2))})
    assert out.count() == 4 and set(r["source"] for r in out.collect()) == {"fixed", "mobile"}


def test_recode_values_keeps_or_nulls_unmatched(spark):
    df = spark.createDataFrame([(" juan p ",), ("Otro",)], "agent string")
    aliases = spark.createDataFrame([("JUAN P", "JUAN PEREZ")], "value string, canonical string")
    assert [r[0] for r in recode_values(df, "agent", aliases).collect()] == ["JUAN PEREZ", "Otro"]
    assert [r[0] for r in recode_values(df, "agent", aliases, keep_unmatched=False).collect()] == ["JUAN PEREZ", None]


def test_first_match_rules_respect_order_and_dates(spark):
    df = spark.createDataFrame([("COLA_PYME_1", dt.date(2026, 1, 1)), ("COLA_PYME_1", dt.date(2024, 1, 1)),
                                ("X", dt.date(2026, 1, 1)), (None, dt.date(2026, 1, 1))], "queue string, d date")
    rules = [Rule("PYME_NEW", "queue", "prefix", "COLA_PYME", since="2025-01-01"),
             Rule("PYME", "queue", "contains", "PYME"), Rule("ANY", "queue", "regex", "^.$")]
    got = [r[0] for r in df.select(first_match(rules, "OTRO", "d")).collect()]
    assert got == ["PYME_NEW", "PYME", "ANY", "OTRO"]


def test_repair_swapped_id_and_name(spark):
    df = spark.createDataFrame([("ACME SPA", "76123456-7"), ("76123456-7", "ACME SPA")], "rut string, name string")
    got = [tuple(r) for r in repair_swapped_columns(df, "rut", "name").collect()]
    assert got == [("76123456-7", "ACME SPA")] * 2


def test_lookup_enrich_never_adds_rows(spark):
    df = spark.createDataFrame([("ag1 ",), ("AG2",), (None,)], "login string")
    lookup = spark.createDataFrame([("AG1", "s1", 1), ("ag1", "s2", 2), ("ag2", "s3", 1)],
                                   "login string, supervisor string, version int")
    out = lookup_enrich(df, lookup, "login", "login", ["supervisor"], order=["version"])
    assert sorted((r["login"] or "", r["supervisor"] or "") for r in out.collect()) == [("", ""), ("AG2", "s3"),
                                                                                         ("ag1 ", "s2")]


def test_lookup_override_only_where_a_value_exists(spark):
    df = spark.createDataFrame([("a", "x", "1"), ("b", "y", "2")], "k string, seg string, agent string")
    fixes = spark.createDataFrame([("a", None, "9")], "k string, seg string, agent string")
    got = sorted(tuple(r) for r in lookup_override(df, fixes, "k", ["seg", "agent"]).collect())
    assert got == [("a", "x", "9"), ("b", "y", "2")]


def test_lookup_with_fallback_uses_latest_when_no_version_is_valid(spark):
    ev = spark.createDataFrame([("c1", dt.date(2026, 2, 10)), ("c1", dt.date(2027, 1, 1)), ("c2", dt.date(2026, 1, 1))],
                               "k string, d date")
    hist = spark.createDataFrame([("c1", dt.date(2026, 1, 1), dt.date(2026, 3, 31), "A"),
                                  ("c1", dt.date(2026, 4, 1), dt.date(2026, 6, 30), "B")],
                                 "k string, f date, t date, v string")
    got = sorted((r["k"], str(r["d"]), r["v"]) for r in lookup_with_fallback(ev, hist, "k", "d", "f", "t", ["v"]).collect())
    assert got == [("c1", "2026-02-10", "A"), ("c1", "2027-01-01", "B"), ("c2", "2026-01-01", None)]


def test_either_key_join_prefers_id_and_keeps_rows(spark):
    ev = spark.createDataFrame([(1, "L1", "Ana"), (2, "Lx", "Bea"), (3, "Lz", "Zoe")],
                               "__event_id int, login string, name string")
    dim = spark.createDataFrame([("L1", "Other", 1, "T1"), ("L9", "Ana", 2, "T9"), ("L5", "Bea", 3, "T5")],
                                "login string, name string, v int, team string")
    got = sorted(tuple(r) for r in either_key_join(ev, dim, ("login", "login"), ("name", "name"), ["team"], "v")
                 .select("__event_id", "team").collect())
    assert got == [(1, "T1"), (2, "T5"), (3, None)]


def test_scd1_dimension_prefers_master_then_latest_fact(spark):
    master = spark.createDataFrame([("m1", "Seg A", 1), ("m1", "Seg B", 2)], "member string, seg string, o int")
    facts = spark.createDataFrame([("m1", "Seg Z", 9), ("m2", "Seg F", 1), ("m2", "Seg G", 3)],
                                  "member string, seg string, o int")
    dim = spark.createDataFrame([("m1", 7)], "member string, key int")
    got = sorted(tuple(r) for r in scd1_dimension(dim, master, facts, "member", ["seg"], "o", "o").collect())
    assert got == [("m1", "Seg B", 7), ("m2", "Seg G", None)]


def test_period_filter_reads_numbers_text_and_timestamps(spark):
    from switchboard.operators.conform import period_filter
    df = spark.createDataFrame([("202601",), ("2026-01-15 10:00:00",), ("2026-02-01",), ("abc",), (None,)], "p string")
    assert period_filter(df, "p", 202601).count() == 2
    assert period_filter(df, "p", 202601, onward=True).count() == 3


def test_validity_join_inclusive_bounds_and_blank_when_missing(spark):
    from switchboard.operators.conform import validity_join
    ev = spark.createDataFrame([("c1", dt.date(2026, 1, 31)), ("c1", dt.date(2026, 2, 1)), ("c9", dt.date(2026, 1, 1))],
                               "k string, d date")
    hist = spark.createDataFrame([("c1", dt.date(2026, 1, 1), dt.date(2026, 1, 31), "A"),
                                  ("c1", dt.date(2026, 2, 1), None, "B")], "k string, f date, t date, seg string")
    got = sorted((r["k"], str(r["d"]), r["seg"]) for r in validity_join(ev, hist, "k", "d", "f", "t", ["seg"]).collect())
    assert got == [("c1", "2026-01-31", "A"), ("c1", "2026-02-01", "B"), ("c9", "2026-01-01", "")]


def test_exists_flag_and_unambiguous_mapping(spark):
    from switchboard.operators.conform import exists_flag, unambiguous_mapping
    df = spark.createDataFrame([("p1", "r1"), ("p1", "r1"), ("p2", "r1"), ("p2", "r2"), ("p3", "")], "phone string, rut string")
    assert sorted(tuple(r) for r in unambiguous_mapping(df, "phone", "rut").collect()) == [("p1", "r1")]
    members = spark.createDataFrame([("p2",)], "phone string")
    flags = {r["phone"]: r["authorised"] for r in exists_flag(df.distinct(), members, "phone", "authorised").collect()}
    assert flags == {"p1": "NO", "p2": "SI", "p3": "NO"}


def test_weekly_slot_moves_across_zones_and_midnight(spark):
    from switchboard.plans.refresh import shift_weekly_slot
    df = spark.createDataFrame([(2, 120, "UTC", "-05:00", dt.date(2026, 1, 5))],
                               "wd int, m int, src string, dst string, week date")
    wd, m = shift_weekly_slot(F.col("wd"), F.col("m"), F.col("src"), F.col("dst"), F.col("week"))
    assert tuple(df.select(wd, m).collect()[0]) == (1, 21 * 60)
