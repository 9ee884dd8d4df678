"""Edge cases of the operators on small rows built here.

Every caller number, login, tax id, mailbox and text below is made up for the
tests; damaged texts are damaged by the tests themselves.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.functions.taxids import rut_body
from switchboard.functions.time import parse_mixed_date
from switchboard.operators.loads import CheckFailed, anti_join_null_safe
from switchboard.plans.calls import flag_first_contact, roll_forward
from switchboard.plans.cases import case_quantity, quantity_cast, width_policy
from switchboard.plans.refresh import run_history_rows, to_local

T = dt.datetime

CALL_SCHEMA = ("interaction_id bigint, period string, media string, direction string, agent_start_ts timestamp_ntz, "
               "ani string, service string, login_id string, source_file string, loaded_at timestamp_ntz")


def _calls(spark, rows):
    full = [(i, "202601", "VOICE", "INBOUND", ts, ani, srv, "ag1", "f.csv", T(2026, 1, 31)) for i, ts, ani, srv in rows]
    return spark.createDataFrame(full, CALL_SCHEMA)


def _fcr(spark, rows):
    return {r["interaction_id"]: r for r in flag_first_contact(_calls(spark, rows)).collect()}


def test_gap_equal_to_threshold_is_resolved_one_second_more_is_not(spark):
    t0 = T(2026, 1, 5, 10, 0, 0)
    out = _fcr(spark, [(1, t0, "911111111", "MOVIL"), (2, t0 + dt.timedelta(seconds=1800), "911111111", "MOVIL"),
                       (3, t0, "922222222", "MOVIL"), (4, t0 + dt.timedelta(seconds=1801), "922222222", "MOVIL")])
    assert out[1]["gap_s"] == 1800 and out[1]["fcr_30m"] == 0 and out[1]["break_band"] == "Quiebre en 30 Min"
    assert out[3]["gap_s"] == 1801 and out[3]["fcr_30m"] == 1 and out[3]["fcr_1h"] == 0
    assert out[3]["break_band"] == "Quiebre en 1 Hora" and out[2]["break_band"] == "Sin Quiebre"


def test_gap_counts_second_boundaries(spark):
    out = _fcr(spark, [(1, T(2026, 1, 5, 10, 0, 0, 900000), "911111111", "FIJA"),
                       (2, T(2026, 1, 5, 10, 30, 0, 100000), "911111111", "FIJA")])
    assert out[1]["gap_s"] == 1800


def test_no_next_contact_sets_every_flag(spark):
    out = _fcr(spark, [(1, T(2026, 1, 5, 10, 0, 0), "911111111", "FIJA")])
    row = out[1]
    assert row["next_ts"] is None and row["gap_s"] is None
    assert all(row[c] == 1 for c in row.asDict() if c.startswith("fcr_"))


def test_chains_null_with_null_blank_apart_and_ignore_case_and_trailing_spaces(spark):
    t0 = T(2026, 1, 5, 10, 0, 0)
    later = t0 + dt.timedelta(minutes=5)
    out = _fcr(spark, [(1, t0, None, "TV"), (2, later, None, "TV"),
                       (3, t0, "", "PYME"), (4, later, None, "PYME"),
                       (5, t0, "abc", "EMP"), (6, later, "ABC ", "EMP")])
    assert out[1]["next_ts"] == later
    assert out[3]["next_ts"] is None and out[4]["next_ts"] is None
    assert out[5]["next_ts"] == later


def test_chain_crosses_day_buckets(spark):
    t0 = T(2026, 1, 5, 23, 50, 0)
    out = _fcr(spark, [(1, t0, "933333333", "TV"), (2, T(2026, 1, 8, 9, 0, 0), "933333333", "TV")])
    assert out[1]["next_ts"] == T(2026, 1, 8, 9, 0, 0)


def test_roll_forward_repeats_latest_period_and_wraps_december(spark):
    rows = spark.createDataFrame([("202607", "S", "INBOUND", 3, 10), ("202608", "S", "INBOUND", 5, 20)],
                                 "period string, service string, direction string, n_calls bigint, talk_s bigint")
    got = {(r["period"], r["rolled"]): r["n_calls"] for r in roll_forward(rows).collect()}
    assert got[("202609", True)] == 5 and ("202608", False) in got
    dec = spark.createDataFrame([("202512", "S", "INBOUND", 7, 1)],
                                "period string, service string, direction string, n_calls bigint, talk_s bigint")
    assert [r["period"] for r in roll_forward(dec).filter("rolled").collect()] == ["202601"]


def test_anti_join_matches_null_to_null_and_keeps_batch_repeats(spark):
    loaded = spark.createDataFrame([("20260101", None, "ag1")], "d string, s string, l string")
    batch = spark.createDataFrame([("20260101", None, "ag1"), ("20260102", "09:00", "ag1"),
                                   ("20260102", "09:00", "ag1")], "d string, s string, l string")
    out = anti_join_null_safe(batch, loaded, ["d", "s", "l"]).collect()
    assert sorted(tuple(r) for r in out) == [("20260102", "09:00", "ag1")] * 2


def test_cast_policy_lenient_gives_null_and_flags(spark):
    rows = spark.createDataFrame([("1", "12.0"), ("2", "abc"), ("3", ""), ("4", "40000"), ("5", None)],
                                 "case_number string, quantity string")
    got = {r["case_number"]: (r["value"], r["failed"]) for r in quantity_cast(rows).collect()}
    assert got["1"] == (12, False) and got["2"] == (None, True) and got["3"] == (None, False)
    assert got["4"] == (None, True) and got["5"] == (None, False)


def test_cast_policy_strict_aborts(spark, tables_root):
    from switchboard.plans.cases import cast_with_policy
    with pytest.raises(CheckFailed):
        cast_with_policy(spark, f"{tables_root}/odd", strict=True)


def test_case_quantity_defaults_and_cap(spark):
    rows = spark.createDataFrame([("0", "X"), ("", "X"), (None, "X"), ("25", "Averias Móvil"), ("2.0", "X"),
                                  ("abc", "Averias Móvil")], "q string, t string")
    got = [r[0] for r in rows.select(case_quantity(F.col("q"), F.col("t"))).collect()]
    assert got == [1, 1, 1, 10, 2, None]


def test_width_policy_strict_nulls_lenient_truncates(spark):
    rows = spark.createDataFrame([("1", "x" * 61), ("2", "y" * 60), ("3", None)], "case_number string, subject string")
    got = {r["case_number"]: r for r in width_policy(rows, "subject", 60).collect()}
    assert got["1"]["subject_strict"] is None and got["1"]["subject_lenient"] == "x" * 60 and got["1"]["over"]
    assert got["2"]["subject_strict"] == "y" * 60 and not got["2"]["over"]
    assert got["3"]["subject_strict"] is None and got["3"]["over"] is None


@pytest.mark.parametrize("text,expected", [
    ("07/11/2025", dt.date(2025, 11, 7)),
    ("09-04-2025 11:40 p. m.", dt.date(2025, 4, 9)),
    (" 2025-12-01 00:00:00 ", dt.date(2025, 12, 1)),
    ("30-SEP-25", dt.date(2025, 9, 30)),
    ("1", dt.date(1899, 12, 31)),
    ("31/02/2025", None),
    ("soon", None),
    ("", None),
    (None, None),
])
def test_mixed_date_formats(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_mixed_date("t")).collect()[0]
    assert row[0] == expected


def test_utc_to_fixed_offset_changes_weekday(spark):
    row = spark.createDataFrame([(T(2026, 1, 6, 2, 0),)], "t timestamp_ntz").select(
        to_local(F.col("t"), "-05:00").alias("l")).collect()[0]
    assert row["l"] == T(2026, 1, 5, 21, 0)


def test_exact_quantiles_match_a_brute_force_sort(spark):
    import random
    from switchboard.operators.quantiles import exact_quantiles
    # Made-up durations for the test; one large group, a tiny one and NULLs.
    rnd = random.Random(11)
    rows = [("big", rnd.random() * 50) for _ in range(2001)] + [("small", 3.0), ("small", 1.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["m"], r["p"]) for r in exact_quantiles(df, ["g"], "v", {"m": 0.5, "p": 0.9}).collect()}

    def brute(values, q):
        values = sorted(v for v in values if v is not None)
        h = (len(values) - 1) * q
        lo, hi = int(h), min(int(h) + 1, len(values) - 1)
        return values[lo] + (values[hi] - values[lo]) * (h - int(h))
    for g in ("big", "small"):
        vals = [v for k, v in rows if k == g]
        assert abs(got[g][0] - brute(vals, 0.5)) < 1e-9 and abs(got[g][1] - brute(vals, 0.9)) < 1e-9


def test_customer_ids_keep_their_last_digit(spark):
    raw = {"0012345678": "12345678", "12.345.678-9": "12345678", " 12345678k": "12345678", "1234567890": "123456789",
           "5": None, "abc": None, "": None, None: None}
    rows = spark.createDataFrame([(r,) for r in raw], "raw string").select("raw", rut_body("raw").alias("body")).collect()
    assert {r.raw: r.body for r in rows} == raw


def test_only_whole_json_texts_are_read(spark):
    texts = {'{"errorCode": "E1", "errorDescription": "full"}': ("E1", "full"), '{"errorCode": "E1"} and more': (None, '{"errorCode": "E1"} and more'),
             '{"errorCode": "E1"}]': (None, '{"errorCode": "E1"}]'), '{"errorCode": "E1"}, {}': (None, '{"errorCode": "E1"}, {}'),
             "{'errorCode': 1}": (None, "{'errorCode': 1}"), "": (None, ""), None: (None, None)}
    start = T(2026, 1, 1)
    runs = [(k, "d", str(k), "Failed", start, None, text, None, start) for k, text in enumerate(texts)]
    got = run_history_rows(spark.createDataFrame(runs, "refresh_id bigint, dataset_id string, request_id string, status string, "
                           "start_utc timestamp_ntz, end_utc timestamp_ntz, service_exception_json string, attempts array<int>, extracted_at timestamp_ntz"))
    assert [(r.error_code, r.error_detail) for r in got.orderBy("refresh_id").collect()] == list(texts.values())
