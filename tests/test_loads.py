"""Load patterns: replaced partitions, reruns, merges folded over extracts,
the validity history and streamed ingestion with restarts."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from switchboard.operators.joins import match_by_slot
from switchboard.operators.loads import (CheckFailed, publish, read_stored, replace_by_key, replace_from_period,
                                         replace_periods, replace_time_range, upsert_buckets)
from switchboard.plans import calls, cases, portfolio
from switchboard.sources.tables import read_table
from switchboard.streaming.ingest import ingest_comments, merge_case_versions, upsert_cases
from tests.oracle import bag


def _bag(df):
    return bag(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(tables_root):
    return f"{tables_root}/sf0.001"


def test_failed_check_leaves_the_table_as_it_was(spark, scratch_dir, small):
    result = calls.first_contact_resolution(spark, small)
    target = f"{scratch_dir}/fcr"
    calls.load_first_contact_resolution(result, target, 202501)
    before = _bag(read_stored(spark, target))
    broken = result.withColumn("fcr_1h", F.lit(None).cast("int"))
    with pytest.raises(CheckFailed):
        calls.load_first_contact_resolution(broken, target, 202601)
    assert _bag(read_stored(spark, target)) == before


def files(path):
    """Data files of a table by partition folder."""
    found = {}
    for f in glob.glob(f"{path}/*/*.parquet"):
        found.setdefault(f.split("/")[-2], set()).add(f.split("/")[-1])
    return found


def values(spark, path, *columns):
    return sorted(read_stored(spark, path).select(*columns).collect(), key=str)


def test_replace_from_period_drops_stale_later_periods(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    first = spark.createDataFrame([(202601, "a"), (202602, "b"), (202603, "c")], "period int, v string")
    replace_from_period(first, path, "period", 202601)
    before = files(path)
    replace_from_period(spark.createDataFrame([(202601, "no"), (202602, "B")], "period int, v string"), path, "period", 202602)
    assert values(spark, path, "period", "v") == [(202601, "a"), (202602, "B")]
    assert files(path)["period=202601"] == before["period=202601"]
    replace_from_period(first.limit(0), path, "period", 202602)
    assert values(spark, path, "period", "v") == [(202601, "a")]


def test_replace_periods_leaves_other_folders_untouched(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    replace_periods(spark.createDataFrame([(1, "a"), (2, "b"), (None, "z")], "period int, v string"), path, "period")
    before = files(path)
    replace_periods(spark.createDataFrame([(2, "B"), (3, "C")], "period int, v string"), path, "period")
    assert values(spark, path, "v") == [("B",), ("C",), ("a",), ("z",)]
    assert files(path)["period=1"] == before["period=1"]
    replace_periods(spark.createDataFrame([(1, "no"), (3, "D")], "period int, v string"), path, "period", floor=2)
    assert values(spark, path, "period", "v") == [(2, "B"), (3, "D")]


def test_replace_time_range_is_half_open(spark, scratch_dir):
    path, kind = f"{scratch_dir}/t", "ts timestamp_ntz, v string"
    day = lambda month, d: dt.datetime(2026, month, d)
    rows = [(day(1, 1), "old 1"), (day(1, 5), "old 5"), (day(1, 10), "old 10"), (day(3, 1), "march")]
    replace_time_range(spark.createDataFrame(rows, kind), path, "ts", day(1, 1), day(4, 1))
    before = files(path)
    fresh = [(day(1, 2), "new 2"), (day(1, 10), "ignored"), (day(2, 1), "ignored")]
    replace_time_range(spark.createDataFrame(fresh, kind), path, "ts", day(1, 2), day(1, 10))
    assert values(spark, path, "v") == [("march",), ("new 2",), ("old 1",), ("old 10",)]
    assert files(path)["month=202603"] == before["month=202603"]


def test_publish_replaces_a_table_by_rows_computed_from_it(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    publish(spark.createDataFrame([(1,), (2,)], "x int"), path)
    publish(read_stored(spark, path).select((F.col("x") * 10).alias("x")), path)
    assert values(spark, path, "x") == [(10,), (20,)]
    assert read_stored(spark, f"{scratch_dir}/none") is None


def test_case_load_rerun_leaves_targets_unchanged(spark, scratch_dir, small):
    target = f"{scratch_dir}/cases"
    cases.load_cases(spark, small, target)
    first = {t: _bag(read_stored(spark, f"{target}/{t}")) for t in ("cases", "history", "comments")}
    cases.load_cases(spark, small, target)
    second = {t: _bag(read_stored(spark, f"{target}/{t}")) for t in ("cases", "history", "comments")}
    assert first == second
    assert sum(first["cases"].values()) == read_table(spark, small, "crm_cases").select("case_number").distinct().count()


def test_history_merges_folded_over_extracts_equal_the_batch_result(spark, small):
    history = read_table(spark, small, "case_history")
    stamps = [r[0] for r in history.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    target = None
    for i in range(0, len(stamps), max(1, len(stamps) // 6)):
        chunk = stamps[i:i + max(1, len(stamps) // 6)]
        batch = history.filter(F.col("extracted_at").isin(chunk))
        target = spark.createDataFrame(cases.merge_history_batch(target, batch).collect(), history.schema)
    assert _bag(target) == _bag(cases.crm_history_upsert(spark, small))
    again = cases.merge_history_batch(target, history.filter(F.col("extracted_at").isin(stamps[-1:])))
    assert _bag(again) == _bag(target)


def test_validity_history_by_snapshot_equals_batch_history(spark, small):
    snaps = read_table(spark, small, "portfolio_snapshots")
    periods = [r[0] for r in snaps.select("period").distinct().orderBy("period").collect()]
    history = None
    for p in periods:
        history = portfolio.apply_snapshot(history, snaps, p)
        history = spark.createDataFrame(history.collect(), history.schema)
    cols = ["customer_tax_id", "agent_login", "segment", "valid_from", "valid_to"]
    assert _bag(history.select(*cols)) == _bag(portfolio.portfolio_history(spark, small))
    rows = history.select(cols).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["customer_tax_id"], []).append((r["valid_from"], r["valid_to"]))
    for spans in by_key.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to is not None and a_to < b_from


def test_streamed_comments_survive_a_restart(spark, scratch_dir, small):
    comments = read_table(spark, small, "case_comments")
    landing = f"{scratch_dir}/landing"
    months = [r[0] for r in comments.select(F.date_format("loaded_at", "yyyyMM")).distinct().orderBy(1).collect()]
    half = len(months) // 2
    for m in months[:half]:
        comments.filter(F.date_format("loaded_at", "yyyyMM") == m).write.parquet(f"{landing}/x_{m}")
    known = read_table(spark, small, "crm_cases")
    args = (f"{landing}/*", f"{scratch_dir}/ckpt", f"{scratch_dir}/target", known, comments.schema)
    ingest_comments(spark, *args)
    for m in months[half:]:
        comments.filter(F.date_format("loaded_at", "yyyyMM") == m).write.parquet(f"{landing}/x_{m}")
    ingest_comments(spark, *args)
    final = ingest_comments(spark, *args)
    expected = comments.join(known.select("case_number").distinct(), "case_number", "left_semi") \
        .groupBy("case_number", "author", "created_at", "body").agg(F.min("loaded_at").alias("loaded_at"))
    assert _bag(final.select(*expected.columns)) == _bag(expected)


def test_streamed_comment_keeps_its_earliest_load(spark, scratch_dir):
    # Made-up comments for the test; the later load arrives first.
    schema = "case_number string, author string, created_at timestamp_ntz, body string, loaded_at timestamp_ntz"
    known = spark.createDataFrame([("1",), ("2",)], "case_number string")
    made = dt.datetime(2026, 1, 1)
    landing = f"{scratch_dir}/late"
    args = (f"{landing}/*", f"{scratch_dir}/ck3", f"{scratch_dir}/t3", known, spark.createDataFrame([], schema).schema)
    for day, cases in ((9, ["1", "3"]), (5, ["1", "2"]), (7, ["1", "3"])):
        rows = [(c, None, made, "call back", dt.datetime(2026, 1, day)) for c in cases]
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/day_{day}")
        final = ingest_comments(spark, *args, buckets=4)
    assert sorted((r.case_number, r.loaded_at.day) for r in final.collect()) == [("1", 5), ("2", 5)]


def test_slots_lose_no_match(spark):
    rows = spark.createDataFrame([(k, "x") for k in range(300)] + [(None, "x")], "k bigint, v string")
    keys = spark.createDataFrame([(k,) for k in range(0, 300, 3)] + [(None,), (999,)], "k bigint")
    may, none = (match_by_slot(rows, keys, ["k"], how) for how in ("left_semi", "left_anti"))
    assert may.columns == none.columns == ["k", "v"]
    may, none = {r.k for r in may.collect()}, {r.k for r in none.collect()}
    assert may >= {None, *range(0, 300, 3)} and not may & none and may | none == {None, *range(300)} and len(none) > 150


def test_new_comments_leave_stored_files_alone(spark, scratch_dir):
    # Made-up comments for the test.
    schema = "case_number string, author string, created_at timestamp_ntz, body string, loaded_at timestamp_ntz"

    def batch(day, bodies):
        rows = [("1", None, dt.datetime(2026, 1, 1), body, dt.datetime(2026, 1, day)) for body in bodies]
        return spark.createDataFrame(rows, schema)

    target, landing = f"{scratch_dir}/t4", f"{scratch_dir}/daily"
    known = spark.createDataFrame([("1",)], "case_number string")
    args = (f"{landing}/*", f"{scratch_dir}/ck4", target, known, batch(1, []).schema)
    batch(2, ["a", "b"]).write.parquet(f"{landing}/day_2")
    ingest_comments(spark, *args)
    before = files(target)
    batch(3, ["b", "c", "c"]).write.parquet(f"{landing}/day_3")
    final = ingest_comments(spark, *args)
    assert sorted((r.body, r.loaded_at.day) for r in final.collect()) == [("a", 2), ("b", 2), ("c", 3)]
    after = files(target)
    assert before and all(set(before[b]) <= set(after[b]) for b in before)


def test_streamed_case_versions_equal_current_cases(spark, scratch_dir, small):
    raw = read_table(spark, small, "crm_cases")
    landing = f"{scratch_dir}/cases_landing"
    for m in [r[0] for r in raw.select(F.date_format("extracted_at", "yyyyMM")).distinct().orderBy(1).collect()]:
        raw.filter(F.date_format("extracted_at", "yyyyMM") == m).write.parquet(f"{landing}/x_{m}")
    out = upsert_cases(spark, f"{landing}/*", f"{scratch_dir}/ck2", f"{scratch_dir}/t2", raw.schema)
    cols = ["case_number", "status", "owner_name", "last_modified_at", "extracted_at"]
    assert _bag(out.select(*cols)) == _bag(cases.current_cases(raw).select(*cols))


def test_replace_by_key_allows_several_rows_per_key(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("a", 10), ("a", 11)], "k string, v int")
    assert sorted(tuple(r) for r in replace_by_key(target, batch, ["k"]).collect()) == [("a", 10), ("a", 11), ("b", 2)]


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, scratch_dir):
    root = f"{scratch_dir}/bucketed"
    # Made-up case versions for the test.
    rows = [(f"{i:09d}", "Nuevo", "x", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)) for i in range(40)]
    schema = "case_number string, status string, owner_name string, last_modified_at timestamp_ntz, " \
             "extracted_at timestamp_ntz"
    upsert_buckets(spark.createDataFrame(rows, schema), root, ["case_number"], merge_case_versions, buckets=8)
    before = files(root)
    later = [("000000003", "Cerrado", "y", dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)),
             ("000000003", "Nuevo", "y", dt.datetime(2025, 1, 1), dt.datetime(2026, 2, 2))]
    upsert_buckets(spark.createDataFrame(later, schema), root, ["case_number"], merge_case_versions, buckets=8)
    after = files(root)
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1
    table = {r["case_number"]: r["status"] for r in read_stored(spark, root).collect()}
    assert len(table) == 40 and table["000000003"] == "Cerrado"
