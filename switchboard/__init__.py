"""switchboard: Spark jobs for contact-centre and customer-operations data.

The package turns raw call, case, survey, mail, workforce and BI-refresh
extracts into typed, validated tables and computes the operational metrics
built on them (first-contact resolution, SLA compliance, case ownership,
satisfaction scores, agent time budgets).

Layout:
    functions/  column expressions (phones, tax ids, text, time bands, dates)
    operators/  generic DataFrame operators (dedup, joins, merges, checks, business time)
    sources/    readers and writers for tables, CSV, flat files and workbooks
    plans/      the jobs themselves, one module per subject area
    streaming/  incremental ingestion with Structured Streaming
"""

__all__ = ["session"]
