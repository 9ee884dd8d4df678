"""The refresh schedule report and the survey sample on rows built here. All names, ids and texts are made up for the test."""

from __future__ import annotations

import datetime as dt

from switchboard.plans.refresh import derive_schedule, match_to_slots, schedule_report
from switchboard.plans.sampling import EXCLUSIONS, export_invitations, sample_invitations

T = dt.datetime
RUN = ("refresh_id bigint, dataset_id string, request_id string, refresh_type string, status string, start_utc timestamp_ntz, end_utc timestamp_ntz, "
       "extracted_at timestamp_ntz, workspace string, dataset_name string")


def runs(spark, starts):
    """Runs of 20 minutes; ``starts``: dataset, start, type."""
    return spark.createDataFrame([(k, d, str(k), kind, "Completed", s, s + dt.timedelta(minutes=20), s, "w", d) for k, (d, s, kind) in enumerate(starts)], RUN)


def test_schedules_are_read_in_their_own_zone(spark):
    # Mondays at 09:00 in New York: 14:00 UTC in winter, 13:00 in summer.
    starts = [("ny", T(2026, 1, 5, 14, 3), "Scheduled"), ("ny", T(2026, 7, 6, 13, 1), "Scheduled"), ("ny", T(2026, 7, 6, 20), "OnDemand")]
    schedule = derive_schedule(runs(spark, starts), ("America/Santiago", "UTC", "America/New_York"))
    assert [tuple(r) for r in schedule.collect()] == [("ny", "America/New_York", 540, 2)]
    matched = {r.refresh_id: (r.slot_minute, r.delay_min) for r in match_to_slots(runs(spark, starts), schedule).collect()}
    assert matched == {0: (540, 3.0), 1: (540, 1.0)}


def test_the_week_is_a_circle(spark):
    schedule = spark.createDataFrame([("a", "UTC", 0), ("a", "UTC", 30)], "dataset_id string, zone string, slot_minute int")
    # Sunday 23:58, and Mondays at 00:15, 00:15:01 and 00:26 of the next week.
    starts = [T(2026, 1, 4, 23, 58), T(2026, 1, 5, 0, 15), T(2026, 1, 5, 0, 15, 1), T(2026, 1, 5, 0, 26)]
    matched = match_to_slots(runs(spark, [("a", s, "Scheduled") for s in starts]), schedule).orderBy("refresh_id").collect()
    assert [(r.slot_minute, r.delay_min) for r in matched] == [(0, -2.0), (0, 15.0), (None, None), (30, -4.0)]


def test_colliding_jobs_are_listed_with_all_their_days(spark):
    days = (5, 6)  # a Monday and a Tuesday
    starts = [(d, T(2026, 1, day, 12, 0), "Scheduled") for day in days for d in ("a", "b")] + [("c", T(2026, 1, 5, 12, 15), "Scheduled")]
    grid = schedule_report(runs(spark, starts), "UTC").collect()
    assert len(grid) == 672
    busy = {(r.weekday, r.block_start): (r.datasets, r.collision_days, r.start_delay_min) for r in grid if r.n_jobs}
    assert busy == {(1, "12:00"): (["a", "b"], [1, 2], 0.0), (2, "12:00"): (["a", "b"], [1, 2], 0.0), (1, "12:15"): (["a", "b", "c"], [1], 0.0),
                    (2, "12:15"): (["a", "b"], [2], None), (1, "12:30"): (["c"], None, None)}


CASE = ("case_number string, customer_tax_id string, closed_at timestamp_ntz, status string, case_type string, parent_case_number string, subject string, "
        "owner_name string, resolved_at timestamp_ntz, last_modified_at timestamp_ntz, extracted_at timestamp_ntz")


def test_survey_sample_gives_each_reason_and_lets_customers_rest(spark, scratch_dir):
    day = lambda month, d: T(2026, month, d, 12)

    def case(number, rut="1000001-1", closed=day(1, 5), status="Resuelto", kind="Consulta", parent=None, subject="x", owner="Ana"):
        return number, rut, closed, status, kind, parent, subject, owner, None, closed, closed

    cases = [case("01", status="Cancelado"), case("02", kind="Caso Interno"), case("03", parent="04"), case("04"), case("05", subject="una prueba"),
             case("06", owner="Proveedor externo 1"), case("07", rut=None), case("08", rut="9999999-9"), case("09", rut="1000002-2"), case("10", rut="1000003-3"),
             case("11", rut="1000004-4"), case("12"), case("13", closed=T(2026, 1, 5, 18)), case("14", closed=day(2, 4)), case("15", closed=day(2, 5)),
             case("16", closed=day(3, 7)), case("17", status="Nuevo")]
    calls = [("911111111", "1000001-1"), ("922222222", "1000002-2"), ("933333333", "1000004-4"), ("933333333", "1000005-5"), ("944444444", "9999999-9")]
    calls = spark.createDataFrame([(a, r, day(1, 1)) for a, r in calls], "ani string, customer_tax_id string, start_ts timestamp_ntz")
    held = [(p, f"100000{k}-{k}", "BAJA" if k == 2 else "ACTIVO") for p in (202601, 202602, 202603) for k in (1, 2, 3, 4)]
    sample = sample_invitations(spark.createDataFrame(cases, CASE), calls, spark.createDataFrame(held, "period int, customer_tax_id string, status string"))
    got = {r.case_number: r.exclusion for r in sample.collect()}
    want = {f"{k:02d}": reason for k, reason in enumerate(EXCLUSIONS[:11], 1)}
    want |= {"12": None, "13": "NOT_FIRST_CASE_OF_CUSTOMER", "14": "RECENTLY_INVITED", "15": None, "16": "RECENTLY_INVITED"}
    assert got == want and set(want.values()) == {None, *EXCLUSIONS}
    for _ in range(2):
        path = export_invitations(sample, f"{scratch_dir}/{_}", f"{scratch_dir}/log", dt.date(2026, 3, 8))
    lines = sorted(r.value for r in spark.read.text(path).collect() if "case_number" not in r.value)
    assert len(lines) == 2 and lines[0].startswith('"12";"1000001-1";"2026-01-05 12:00:00";"911111111"')
    log = {r.outcome: r.cases for r in spark.read.parquet(f"{scratch_dir}/log").collect()}
    assert log["INVITED"] == 2 and log["RECENTLY_INVITED"] == 2 and sum(log.values()) == 16
