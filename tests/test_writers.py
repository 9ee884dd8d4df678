"""The writers of the jobs: checks before writing, reruns that change
nothing, and counts that reconcile."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from switchboard.operators.loads import CheckFailed, read_stored
from switchboard.plans import calls, cases, portfolio
from switchboard.sources.tables import read_table
from tests.oracle import bag


def _bag(df):
    return bag(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(tables_root):
    return f"{tables_root}/sf0.001"


def test_call_traffic_load_writes_one_table_per_route(spark, scratch_dir, small):
    written = calls.load_call_traffic(spark, small, f"{scratch_dir}/traffic", 202501)
    assert set(written) == {"VOICE_INBOUND", "VOICE_OUTBOUND", "CHAT"}
    total = sum(spark.read.parquet(p).count() for p in written.values())
    assert total == calls.call_traffic_load(spark, small).filter(F.col("route").isNotNull()).count()


def test_portfolio_load_checks_then_applies_history(spark, scratch_dir, small):
    snaps = read_table(spark, small, "portfolio_snapshots")
    periods = [r[0] for r in snaps.select("period").distinct().orderBy("period").collect()]
    tables = f"{scratch_dir}/current", f"{scratch_dir}/history"
    columns = ["customer_tax_id", "agent_login", "segment", "valid_from", "valid_to"]
    for p in [*periods, periods[-1]]:
        portfolio.load_portfolio(snaps, p, *tables)
    history = _bag(read_stored(spark, tables[1]).select(*columns))
    assert history == _bag(portfolio.portfolio_history(spark, small))
    with pytest.raises(CheckFailed):
        portfolio.load_portfolio(snaps, 190001, *tables)
    assert _bag(read_stored(spark, tables[1]).select(*columns)) == history


def test_specialised_refresh_reports_counts(spark, scratch_dir, small):
    raw = read_table(spark, small, "crm_cases")
    report = cases.refresh_specialised(raw, f"{scratch_dir}/special")
    assert report["inserted"] + report["dropped"] == raw.count()


def test_purge_reconciles_counts(spark, scratch_dir, small):
    comments = read_table(spark, small, "case_comments")
    report = cases.purge_reinserted(comments, f"{scratch_dir}/kept", f"{scratch_dir}/backup")
    assert report["kept"] + report["backup"] == report["input"] == comments.count()


def test_conditional_split_fails_on_null_route(spark):
    # Made-up rows for the test: one call without media.
    rows = spark.createDataFrame([(1, "VOICE", "INBOUND"), (2, None, "INBOUND")],
                                 "interaction_id bigint, media string, direction string")
    with pytest.raises(CheckFailed):
        calls.split_calls(rows, strict=True)
    assert calls.split_calls(rows.filter("media IS NOT NULL"))["VOICE_INBOUND"].count() == 1


def test_period_export_writes_what_it_returns(spark, scratch_dir, small):
    rows = calls.export_last_periods(spark, small, 1, f"{scratch_dir}/periods")
    written = spark.read.schema(rows.schema).option("sep", ";").option("header", True).csv(f"{scratch_dir}/periods/*")
    assert rows.count() > 0 and written.exceptAll(rows).isEmpty() and rows.exceptAll(written).isEmpty()


def test_landing_report_tells_every_state(spark, tmp_path):
    """File contents are made up for the test; one is in code page 1252."""
    from switchboard.sources.landing import landed_files, landing_report
    contents = {"ok.csv": "teléfono;día\r\n1;2".encode("cp1252"), "same.csv": "\ufeffteléfono;día\n".encode(),
                "empty.csv": b"", "old.csv": b"a;b\n", "x.csv": b"a;b\n", "y.csv": b"a;c\n"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    os.utime(tmp_path / "old.csv", (0, 0))
    expected = spark.createDataFrame([("A", "ok.csv"), ("A", "same.csv"), ("B", "empty.csv"), ("C", "old.csv"),
                                      ("D", "x.csv"), ("D", "y.csv"), ("E", "none.csv")], "extract string, file_name string")
    now = F.current_timestamp().cast("timestamp_ntz")
    report = landing_report(expected, landed_files(spark, str(tmp_path)), now, 60)
    assert {r.file_name: r.status for r in report.collect()} == {
        "ok.csv": "OK", "same.csv": "OK", "empty.csv": "EMPTY", "old.csv": "STALE", "x.csv": "HEADER_MISMATCH",
        "y.csv": "HEADER_MISMATCH", "none.csv": "MISSING"}
