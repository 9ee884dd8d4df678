"""Every query that has a DuckDB statement returns the same rows as it.

Run on the smallest tables and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from switchboard.plans import calls, cases, holders, mailboxes, performance, portfolio, refresh, sla
from tests.conftest import data_root
from tests.oracle import compare, duckdb_over

# (module, job function, SQL constant) of every query with a DuckDB statement.
QUERIES = [
    (calls, "first_contact_resolution", "FIRST_CONTACT_RESOLUTION_SQL"),
    (calls, "call_traffic_load", "CALL_TRAFFIC_LOAD_SQL"),
    (calls, "identity_waterfall", "IDENTITY_WATERFALL_SQL"),
    (calls, "unambiguous_phone_customer", "UNAMBIGUOUS_PHONE_CUSTOMER_SQL"),
    (calls, "normalize_phones", "NORMALIZE_PHONES_SQL"),
    (calls, "time_bands", "TIME_BANDS_SQL"),
    (calls, "check_data_freshness", "CHECK_DATA_FRESHNESS_SQL"),
    (calls, "export_last_periods", "EXPORT_LAST_PERIODS_SQL"),
    (calls, "conditional_split", "CONDITIONAL_SPLIT_SQL"),
    (calls, "grouped_sum", "GROUPED_SUM_SQL"),
    (calls, "roll_forward_period", "ROLL_FORWARD_PERIOD_SQL"),
    (calls, "normalize_nulls", "NORMALIZE_NULLS_SQL"),
    (calls, "reload_window", "RELOAD_WINDOW_SQL"),
    (calls, "normalize_tax_ids", "NORMALIZE_TAX_IDS_SQL"),
    (calls, "check_constraints", "CHECK_CONSTRAINTS_SQL"),
    (cases, "case_ingest", "CASE_INGEST_SQL"),
    (cases, "case_ownership", "CASE_OWNERSHIP_SQL"),
    (cases, "case_tracking", "CASE_TRACKING_SQL"),
    (cases, "pivot_child_counts", "PIVOT_CHILD_COUNTS_SQL"),
    (cases, "last_transition", "LAST_TRANSITION_SQL"),
    (cases, "case_credit_note_folios", "CASE_CREDIT_NOTE_FOLIOS_SQL"),
    (cases, "extract_tagged_fields", "EXTRACT_TAGGED_FIELDS_SQL"),
    (cases, "purge_reinserted_comments", "PURGE_REINSERTED_COMMENTS_SQL"),
    (cases, "extract_bracket_codes", "EXTRACT_BRACKET_CODES_SQL"),
    (cases, "enforce_charset", "ENFORCE_CHARSET_SQL"),
    (cases, "clean_text_job", "CLEAN_TEXT_SQL"),
    (cases, "cast_with_policy", "CAST_WITH_POLICY_SQL"),
    (cases, "enforce_width", "ENFORCE_WIDTH_SQL"),
    (cases, "diff_by_key", "DIFF_BY_KEY_SQL"),
    (cases, "diff_multiset", "DIFF_MULTISET_SQL"),
    (cases, "crm_history_upsert", "CRM_HISTORY_UPSERT_SQL"),
    (cases, "case_description_upsert", "CASE_DESCRIPTION_UPSERT_SQL"),
    (cases, "specialised_case_refresh", "SPECIALISED_CASE_REFRESH_SQL"),
    (sla, "sla_rule_conflicts", "SLA_RULE_CONFLICTS_SQL"),
    (sla, "working_calendar_job", "WORKING_CALENDAR_SQL"),
    (sla, "working_days_met", "WORKING_DAYS_MET_SQL"),
    (refresh, "refresh_run_history", "REFRESH_RUN_HISTORY_SQL"),
    (refresh, "localize_times", "LOCALIZE_TIMES_SQL"),
    (refresh, "interval_overlap_join", "INTERVAL_OVERLAP_JOIN_SQL"),
    (refresh, "hourly_concurrency", "HOURLY_CONCURRENCY_SQL"),
    (refresh, "duration_profile", "DURATION_PROFILE_SQL"),
    (refresh, "sorted_failure_report", "SORTED_FAILURE_REPORT_SQL"),
    (refresh, "entity_summary", "ENTITY_SUMMARY_SQL"),
    (portfolio, "portfolio_history", "PORTFOLIO_HISTORY_SQL"),
    (portfolio, "membership_status", "MEMBERSHIP_STATUS_SQL"),
    (portfolio, "check_unique", "CHECK_UNIQUE_SQL"),
    (performance, "agent_scorecard", "AGENT_SCORECARD_SQL"),
    (performance, "queue_service_level", "QUEUE_SERVICE_LEVEL_SQL"),
    (holders, "case_account_holder", "CASE_ACCOUNT_HOLDER_SQL"),
]

FOLDERS = ["sf0.001", "odd"]
_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duckdb_over(folder)
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job,sql", QUERIES, ids=[q[1] for q in QUERIES])
def test_query_matches_sql(spark, folder, module, job, sql):
    path = os.path.join(data_root(), folder)
    df = getattr(module, job)(spark, path)
    compare(df, _con(path), getattr(module, sql))


@pytest.mark.parametrize("folder", FOLDERS)
def test_mailboxes_match_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    df = mailboxes.mailbox_dimension(spark, path)
    assert sorted(r.mailbox_key for r in df.collect()) == list(range(1, df.count() + 1))
    compare(df.drop("mailbox_key"), _con(path), mailboxes.MAILBOX_ATTRIBUTES_SQL)
