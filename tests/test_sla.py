"""SLA jobs on cases built here, with hand-computed results: each rule tier, the
default rule, all three statuses, and dates far from today."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from switchboard.plans.sla import business_minutes_job, sla_compliance, sla_due_date

T = dt.datetime
CASE = ("case_number string, business_line string, contact_reason string, typology string, subtypology string, status string, "
        "opened_at timestamp_ntz, resolved_at timestamp_ntz, closed_at timestamp_ntz, last_modified_at timestamp_ntz, extracted_at timestamp_ntz")
RULE = ("business_line string, contact_reason string, typology string, subtypology string, sla_value decimal(10,2), "
        "sla_unit string, sla_mode string, rule_status string")


@pytest.fixture(scope="module")
def root(spark):
    import tempfile
    from decimal import Decimal
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def case(number, keys, opened, resolved):
        return (number, *keys, "S", opened, resolved, None, opened, T(2026, 6, 3, 12, 0))

    cases = [case("four", ("L", "R", "T", "S"), T(2026, 6, 1, 10, 0), T(2026, 6, 1, 11, 30)),     # a Monday
             case("three", ("L", "R", "T", "x"), T(2026, 6, 1, 10, 0), T(2026, 6, 3, 12, 0)),
             case("one", ("x", "R", "x", "x"), T(2026, 6, 3, 10, 0), None),
             case("default", ("x", "x", "x", "x"), T(2026, 6, 1, 10, 0), T(2026, 6, 1, 12, 0)),
             case("evening", ("x", "R", "x", "x"), T(2026, 6, 1, 19, 0), None),
             case("old", ("L", "R", "T", "S"), T(2009, 6, 1, 10, 0), T(2009, 6, 1, 11, 0)),         # also a Monday
             case("late", ("L", "R", "T", "S"), T(2041, 6, 3, 10, 0), T(2041, 6, 3, 15, 0))]        # also a Monday
    rules = [("L", "R", "T", "S", Decimal(2), "HORAS", "HABIL", "VIGENTE"), ("L", "R", "T", None, Decimal(1), "DIAS", "HABIL", "VIGENTE"),
             (None, "R", None, None, Decimal(48), "HORAS", "CALENDARIO", "VIGENTE")]
    extra = "parent_case_number case_type origin subject description quantity customer_tax_id customer_name owner_name created_by last_modified_by committed_text".split()
    frame = spark.createDataFrame(cases, CASE)
    for name in (*extra, "status_reason"):
        frame = frame.selectExpr("*", f"cast(null as string) as {name}")
    frame.write.parquet(f"{folder}/crm_cases.parquet")
    spark.createDataFrame(rules, RULE).write.parquet(f"{folder}/sla_rules.parquet")
    spark.createDataFrame([(dt.date(2026, 6, 2), "made up")], "holiday_date date, holiday_name string").write.parquet(f"{folder}/holidays.parquet")
    return folder


def test_due_dates_by_tier(spark, root):
    got = {r.case_number: r.due_ts for r in sla_due_date(spark, root).collect()}
    assert got == {"four": T(2026, 6, 1, 12, 0),
                   "three": T(2026, 6, 3, 10, 0),    # nine working hours, over the holiday on the 2nd
                   "one": T(2026, 6, 5, 10, 0), "default": T(2026, 6, 3, 9, 0),
                   "evening": T(2026, 6, 5, 9, 0),   # 48 hours from the opening on the 3rd
                   "old": T(2009, 6, 1, 12, 0), "late": T(2041, 6, 3, 12, 0)}


def test_minutes_and_statuses(spark, root):
    minutes = {r.case_number: r.minutes for r in business_minutes_job(spark, root).collect()}
    assert (minutes["four"], minutes["default"], minutes["old"], minutes["late"]) == (90, 120, 60, 300)
    status = {r.case_number: r.status for r in sla_compliance(spark, root).collect()}
    assert status == {"four": "Cumple", "three": "No cumple", "one": "En plazo", "evening": "En plazo", "default": "Cumple", "old": "Cumple", "late": "No cumple"}


def test_fixed_moments_ignore_the_machines_zone():
    """A process of its own, as a session keeps the zone it started with."""
    code = ("import datetime as dt; from switchboard.session import build_session; from switchboard.functions.time import fixed_moment;"
            "s = build_session('zone', master='local[1]'); v = dt.datetime(2026, 1, 5, 12);"
            "print('GOT', s.range(1).select(fixed_moment(v).cast('string')).first()[0])")
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120, cwd=home,
                         env=os.environ | {"TZ": "America/Santiago", "PYTHONPATH": home})
    assert "GOT 2026-01-05 12:00:00" in out.stdout, out.stderr[-500:]
