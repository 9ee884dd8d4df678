"""CRM case jobs: typed current cases, merges of history and comments,
ownership, tracking and the text fields pulled out of descriptions.

The daily case extract carries one row per case version. The current version
of a case is its row with the latest ``last_modified_at``, then the latest
``extracted_at``, then the greatest ``status``; exact repeats count once.
Most jobs shuffle on the case number only, so their stages share one
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.keys import trimmed_key
from switchboard.functions.text import (MISREAD, SECOND_BYTES, clean_text, count_not_cp1252, repair_misread, spaces_for_breaks,
                                        to_cp1252_or_question)
from switchboard.functions.time import fixed_moment, parse_mixed_date
from switchboard.operators.dedup import latest_per_key
from switchboard.operators.stages import materialize
from switchboard.operators.loads import (CheckFailed, missing_rows, publish, read_stored, replace_by_key, require_unique,
                                         upsert_buckets)
from switchboard.sources.tables import read_table

CASE_ORDER = ["last_modified_at", "extracted_at", "status"]

# Statuses that end a case.
RESOLVED_STATUSES = ("Resuelto", "Cerrado", "Finalizado")
CANCELLED_STATUSES = ("Cancelado", "Canceled", "Rechazado")
TERMINAL_STATUSES = ("Resuelto", "Cerrado", "Finalizado", "Cancelado", "Rechazado")

# DuckDB view of the current version of every case.
CURRENT_CASES_CTE = """current_cases AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY
            last_modified_at DESC NULLS LAST, extracted_at DESC NULLS LAST, status DESC NULLS LAST,
            parent_case_number DESC NULLS LAST, case_type DESC NULLS LAST, status_reason DESC NULLS LAST,
            business_line DESC NULLS LAST, contact_reason DESC NULLS LAST, typology DESC NULLS LAST,
            subtypology DESC NULLS LAST, origin DESC NULLS LAST, subject DESC NULLS LAST,
            description DESC NULLS LAST, quantity DESC NULLS LAST, customer_tax_id DESC NULLS LAST,
            customer_name DESC NULLS LAST, owner_name DESC NULLS LAST, created_by DESC NULLS LAST,
            opened_at DESC NULLS LAST, resolved_at DESC NULLS LAST, closed_at DESC NULLS LAST,
            last_modified_by DESC NULLS LAST, committed_text DESC NULLS LAST) AS rn
        FROM crm_cases) WHERE rn = 1)"""

# DuckDB view of the field-change log with one row per history row id.
HISTORY_ROWS_CTE = """history_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY history_id ORDER BY
            extracted_at DESC NULLS LAST, changed_by DESC NULLS LAST, new_value DESC NULLS LAST,
            case_number DESC NULLS LAST, changed_at DESC NULLS LAST, field DESC NULLS LAST,
            old_value DESC NULLS LAST) AS rn
        FROM case_history) WHERE rn = 1)"""


def current_cases(cases: DataFrame, *columns: str) -> DataFrame:
    """The current version of every case (see module docstring).

    With ``columns``, only these, the case number and the columns that order
    the versions are read.
    """
    if columns:
        cases = cases.select(*dict.fromkeys(["case_number", *CASE_ORDER, *columns]))
    return latest_per_key(cases, ["case_number"], CASE_ORDER)


def history_rows(history: DataFrame) -> DataFrame:
    """The field-change log with one row per history_id (case-sensitive): the
    latest extraction wins, then the greatest changed_by, then the greatest
    new_value."""
    return latest_per_key(history, ["history_id"], ["extracted_at", "changed_by", "new_value"])


# ---------------------------------------------------------------------------
# typed current cases
# ---------------------------------------------------------------------------

def clean_subject(col: Column | str) -> Column:
    """Encoding repaired, breaks and non-breaking spaces as spaces, trimmed."""
    return F.trim(spaces_for_breaks(repair_misread(col)))


def case_quantity(quantity: Column, typology: Column) -> Column:
    """Units of a case: NULL, '' or '0' mean 1; a whole number (optionally
    '.0') is that number, at most 10 for mobile faults; anything else NULL."""
    whole = F.when(quantity.rlike(r"^[0-9]+(\.0)?$"),
                   F.regexp_replace(quantity, r"\.0$", "").try_cast("int"))
    capped = F.when(typology == "Averias Móvil", F.when(whole.isNotNull(), F.least(whole, F.lit(10)))) \
        .otherwise(whole)
    return F.when(quantity.isNull() | quantity.isin("", "0"), F.lit(1)).otherwise(capped).cast("int")


def typed_cases(cases: DataFrame) -> DataFrame:
    """Current cases with repaired subject, typed quantity and committed date."""
    cur = current_cases(cases, "parent_case_number", "typology", "subject", "quantity", "committed_text", "opened_at",
                        "resolved_at", "closed_at")
    return cur.select(
        "case_number", "parent_case_number", "status", "typology",
        clean_subject("subject").alias("subject"),
        case_quantity(F.col("quantity"), F.col("typology")).alias("quantity"),
        parse_mixed_date("committed_text").alias("committed_date"),
        "opened_at", "resolved_at", "closed_at", "last_modified_at")


def case_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed current-cases table from the whole CRM extract."""
    return typed_cases(read_table(spark, root, "crm_cases"))


def ingest_quality_counts(cases: DataFrame) -> DataFrame:
    """Per column, how many values were repaired or could not be parsed."""
    cur = current_cases(cases, "subject", "quantity", "typology", "committed_text")
    return cur.agg(
        F.count_if(clean_subject("subject") != F.trim(F.col("subject"))).alias("subject_repaired"),
        F.count_if(F.col("quantity").isNotNull() & ~F.col("quantity").isin("", "0")
                   & case_quantity(F.col("quantity"), F.col("typology")).isNull()).alias("quantity_unparseable"),
        F.count_if(F.col("committed_text").isNotNull() & (F.trim("committed_text") != "")
                   & parse_mixed_date("committed_text").isNull()).alias("committed_unparseable"))


def load_cases(spark: SparkSession, root: str, target_root: str) -> dict[str, object]:
    """Load the extract: replace current cases by key, then insert history and
    comment rows of known cases that are not already present (NULL equal to
    NULL); those two tables only receive the new rows. A rerun with the same
    extract leaves every table's content unchanged.
    """
    raw = read_table(spark, root, "crm_cases")
    batch = typed_cases(raw)
    require_unique(batch, ["case_number"], "case_number")
    counts = ingest_quality_counts(raw).first().asDict()
    cases_root = f"{target_root.rstrip('/')}/cases"
    upsert_buckets(batch, cases_root, ["case_number"], lambda old, new: replace_by_key(old, new, ["case_number"]))
    known = read_stored(spark, cases_root).select("case_number")
    hist_root = f"{target_root.rstrip('/')}/history"
    hist_cols = ["history_id", "case_number", "changed_by", "changed_at", "field", "old_value", "new_value"]
    hist_batch = read_table(spark, root, "case_history").select(*hist_cols).distinct()
    missing_rows(read_stored(spark, hist_root), hist_batch, hist_cols, known, "case_number").write.mode("append").parquet(hist_root)
    com_root = f"{target_root.rstrip('/')}/comments"
    com_cols = ["case_number", "author", "created_at", "body"]
    com_batch = read_table(spark, root, "case_comments").select(*com_cols).distinct()
    missing_rows(read_stored(spark, com_root), com_batch, com_cols, known, "case_number").write.mode("append").parquet(com_root)
    return {"cases": cases_root, "history": hist_root, "comments": com_root, "counts": counts}


CASE_INGEST_SQL = f"""
WITH {CURRENT_CASES_CTE}
SELECT case_number, parent_case_number, status, typology,
       trim(translate(regexp_replace({{repaired}}, '\\r\\n?', chr(10), 'g'), chr(9) || chr(10) || chr(160), '   ')) AS subject,
       CAST(CASE WHEN quantity IS NULL OR quantity IN ('', '0') THEN 1
                 WHEN regexp_full_match(quantity, '[0-9]+(\\.0)?') THEN
                      CASE WHEN typology = 'Averias Móvil'
                           THEN least(TRY_CAST(regexp_replace(quantity, '\\.0$', '') AS INTEGER), 10)
                           ELSE TRY_CAST(regexp_replace(quantity, '\\.0$', '') AS INTEGER) END END AS INTEGER) AS quantity,
       {{committed}} AS committed_date,
       opened_at, resolved_at, closed_at, last_modified_at
FROM current_cases
"""


def _duck_repair(expr: str) -> str:
    """DuckDB expression for UTF-8 misread as code page 1252: cut before each misread pair, replace the pair."""
    cut = f"string_split(regexp_replace({expr}, '([ÂÃ][{SECOND_BYTES}])', chr(1) || '\\1', 'g'), chr(1))"
    fixed = " ".join(f"WHEN regexp_matches(p, '^{lead}[{SECOND_BYTES}]') "
                     f"THEN translate(substring(p, 2, 1), '{SECOND_BYTES}', '{meant}') || substring(p, 3)"
                     for lead, meant in MISREAD.items())
    return f"array_to_string(list_transform({cut}, lambda p: CASE {fixed} ELSE p END), '')"


_DUCK_COMMITTED = """coalesce(
    CAST(try_strptime(trim(committed_text), '%Y-%m-%d %H:%M:%S') AS DATE),
    CAST(try_strptime(trim(committed_text), '%d/%m/%Y') AS DATE),
    CASE WHEN regexp_full_match(trim(committed_text), '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}:[0-9]{2} [ap]\\. m\\.')
         THEN CAST(try_strptime(regexp_replace(regexp_replace(trim(committed_text), '\\s*a\\.\\s*m\\.$', ' AM'),
                                               '\\s*p\\.\\s*m\\.$', ' PM'), '%d-%m-%Y %I:%M %p') AS DATE) END,
    CASE WHEN regexp_full_match(trim(committed_text), '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
         THEN CAST(try_strptime(trim(committed_text), '%d-%b-%y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(committed_text), '[0-9]{1,5}')
         THEN CAST(DATE '1899-12-30' + CAST(trim(committed_text) AS INTEGER) AS DATE) END)"""

CASE_INGEST_SQL = CASE_INGEST_SQL.replace("{repaired}", _duck_repair("subject")).replace(
    "{committed}", _DUCK_COMMITTED)


# ---------------------------------------------------------------------------
# ownership
# ---------------------------------------------------------------------------

LOGIN_TAG = r"@([A-Za-z0-9_]+)"
BRACKET_CODE = r"\[([^\[\]]+)\]"


def staff_logins(staff: DataFrame) -> DataFrame:
    """Distinct staff logins with a name key (upper-cased, trimmed)."""
    return staff.select("login_id", trimmed_key("agent_name").alias("__name_k")).distinct()


def name_to_login(staff: DataFrame) -> DataFrame:
    """One login per staff name: the smallest login carrying that name."""
    return staff_logins(staff).groupBy("__name_k").agg(F.min("login_id").alias("login"))


def last_transitions(history: DataFrame, statuses=TERMINAL_STATUSES) -> DataFrame:
    """Latest change into each terminal status per case, with its author
    (ties by greatest author)."""
    rows = history_rows(history).filter((F.col("field") == "Estado") & F.col("new_value").isin(*statuses))
    best = rows.groupBy("case_number", F.col("new_value").alias("status")).agg(
        F.max(F.struct("changed_at", "changed_by")).alias("__b"))
    return best.select("case_number", "status", F.col("__b.changed_at").alias("changed_at"),
                       F.col("__b.changed_by").alias("changed_by"))


def latest_change_by(history: DataFrame, statuses) -> DataFrame:
    """Author of the latest change into any of ``statuses`` per case."""
    rows = history_rows(history).filter((F.col("field") == "Estado") & F.col("new_value").isin(*statuses))
    return rows.groupBy("case_number").agg(F.max(F.struct("changed_at", "changed_by")).alias("__b")) \
        .select("case_number", F.col("__b.changed_by").alias("changed_by"))


def latest_closers(history: DataFrame) -> DataFrame:
    """Per case, the author of the latest change to a resolved status and of
    the latest change to a cancelled or rejected status, in one aggregation."""
    rows = history_rows(history).filter(
        (F.col("field") == "Estado") & F.col("new_value").isin(*RESOLVED_STATUSES, *CANCELLED_STATUSES))
    change = F.struct("changed_at", "changed_by")
    resolved = F.col("new_value").isin(*RESOLVED_STATUSES)
    return rows.groupBy("case_number").agg(F.max(F.when(resolved, change)).alias("__r"),
                                           F.max(F.when(~resolved, change)).alias("__c")) \
        .select("case_number", F.col("__r.changed_by").alias("resolved_by"),
                F.col("__c.changed_by").alias("cancelled_by"))


def comment_tags(comments: DataFrame, staff: DataFrame) -> DataFrame:
    """Per case, the staff login tagged ('@login') in its latest comment that
    tags a known login; ties by greatest login."""
    tags = comments.select("case_number", "created_at",
                           F.explode(F.regexp_extract_all("body", F.lit(LOGIN_TAG), 1)).alias("__tag"))
    logins = staff.select("login_id").distinct() \
        .groupBy(F.upper("login_id").alias("__tag_k")).agg(F.min("login_id").alias("login"))
    known = tags.join(logins, F.upper(tags["__tag"]) == logins["__tag_k"], "inner")
    return known.groupBy("case_number").agg(F.max(F.struct("created_at", "login")).alias("__b")) \
        .select("case_number", F.col("__b.login").alias("comment_login"))


def pending_codes(comments: DataFrame) -> DataFrame:
    """Per case, the last bracketed code of its latest comment carrying one, upper-cased."""
    codes = comments.select("case_number", "created_at",
                            F.regexp_extract_all("body", F.lit(BRACKET_CODE), 1).alias("__codes")) \
        .filter(F.size("__codes") > 0) \
        .select("case_number", "created_at", F.upper(F.element_at("__codes", -1)).alias("code"))
    return codes.groupBy("case_number").agg(F.max(F.struct("created_at", "code")).alias("__b")) \
        .select("case_number", F.col("__b.code").alias("pending_code"))


def assign_owners(cases: DataFrame, comments: DataFrame, history: DataFrame, staff: DataFrame) -> DataFrame:
    """Owner of every current case, by the first rule that gives one.

    1. COMMENT: the staff login tagged in the latest comment that tags one.
    2. HOLDER: for an open case, the smallest login whose name is the owner.
    3. RESOLVER: the author of the latest change to a resolved status, as a login.
    4. CANCELLER: the same for cancelled or rejected statuses.
    5. EXTERNAL: the owner is outside the staff ('EXTERNO').
    Every input is reduced to one row per case before joining, so the result
    has exactly one row per case.
    """
    cur = current_cases(cases, "owner_name", "created_by")
    by_name = name_to_login(staff)
    closers = latest_closers(history)
    res_names = by_name.select(F.col("__name_k").alias("__rk"), F.col("login").alias("resolver_login"))
    can_names = by_name.select(F.col("__name_k").alias("__ck"), F.col("login").alias("canceller_login"))
    closers = closers.join(res_names, trimmed_key("resolved_by") == F.col("__rk"), "left") \
        .join(can_names, trimmed_key("cancelled_by") == F.col("__ck"), "left") \
        .select("case_number", "resolver_login", "canceller_login")
    holder = cur.select("case_number", "status", "owner_name", "created_by",
                        trimmed_key("owner_name").alias("__name_k")) \
        .join(by_name, on="__name_k", how="left") \
        .withColumn("holder_login",
                    F.when(~F.col("status").isin(*RESOLVED_STATUSES, *CANCELLED_STATUSES)
                           | F.col("status").isNull(), F.col("login")))
    out = holder.join(comment_tags(comments, staff), "case_number", "left") \
        .join(closers, "case_number", "left") \
        .join(pending_codes(comments), "case_number", "left")
    owner = F.coalesce("comment_login", "holder_login", "resolver_login", "canceller_login", F.lit("EXTERNO"))
    source = (F.when(F.col("comment_login").isNotNull(), F.lit("COMMENT"))
               .when(F.col("holder_login").isNotNull(), F.lit("HOLDER"))
               .when(F.col("resolver_login").isNotNull(), F.lit("RESOLVER"))
               .when(F.col("canceller_login").isNotNull(), F.lit("CANCELLER"))
               .otherwise(F.lit("EXTERNAL")))
    return out.select("case_number", owner.alias("owner_login"), source.alias("owner_source"),
                      F.col("created_by").alias("creator"), "pending_code")


def case_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Owner of every case."""
    return assign_owners(read_table(spark, root, "crm_cases"), read_table(spark, root, "case_comments"),
                         read_table(spark, root, "case_history"), read_table(spark, root, "staff_months"))


def publish_ownership(owners: DataFrame, target_root: str) -> str:
    """Write the ownership table after checking one row per case."""
    require_unique(owners, ["case_number"], "case_number")
    return publish(owners, target_root)


def _sql_list(values) -> str:
    """SQL list literal of text values."""
    return ", ".join(f"'{v}'" for v in values)

CASE_OWNERSHIP_SQL = f"""
WITH {CURRENT_CASES_CTE}, {HISTORY_ROWS_CTE},
names AS (SELECT upper(trim(agent_name)) AS name_k, min(login_id) AS login FROM staff_months GROUP BY ALL),
logins AS (SELECT upper(login_id) AS tag_k, min(login_id) AS login FROM staff_months GROUP BY ALL),
tags AS (SELECT case_number, created_at, unnest(regexp_extract_all(body, '@([A-Za-z0-9_]+)', 1)) AS tag
         FROM case_comments),
ct AS (SELECT case_number, arg_max(login, (created_at, login)) AS comment_login
       FROM tags JOIN logins ON upper(tags.tag) = logins.tag_k GROUP BY case_number),
res AS (SELECT case_number, arg_max(changed_by, (changed_at, changed_by)) AS changed_by FROM history_rows
        WHERE field = 'Estado' AND new_value IN ({_sql_list(RESOLVED_STATUSES)}) GROUP BY case_number),
can AS (SELECT case_number, arg_max(changed_by, (changed_at, changed_by)) AS changed_by FROM history_rows
        WHERE field = 'Estado' AND new_value IN ({_sql_list(CANCELLED_STATUSES)}) GROUP BY case_number),
codes AS (SELECT case_number, created_at,
                 upper(regexp_extract_all(body, '\\[([^\\[\\]]+)\\]', 1)[-1]) AS code
          FROM case_comments WHERE len(regexp_extract_all(body, '\\[([^\\[\\]]+)\\]', 1)) > 0),
pc AS (SELECT case_number, arg_max(code, (created_at, code)) AS pending_code FROM codes GROUP BY case_number),
j AS (
    SELECT c.case_number, c.created_by,
           ct.comment_login,
           CASE WHEN c.status IS NULL OR c.status NOT IN ({_sql_list(RESOLVED_STATUSES + CANCELLED_STATUSES)})
                THEN h.login END AS holder_login,
           rn.login AS resolver_login, cn.login AS canceller_login, pc.pending_code
    FROM current_cases c
    LEFT JOIN names h ON upper(trim(c.owner_name)) = h.name_k
    LEFT JOIN ct ON c.case_number = ct.case_number
    LEFT JOIN res ON c.case_number = res.case_number
    LEFT JOIN names rn ON upper(trim(res.changed_by)) = rn.name_k
    LEFT JOIN can ON c.case_number = can.case_number
    LEFT JOIN names cn ON upper(trim(can.changed_by)) = cn.name_k
    LEFT JOIN pc ON c.case_number = pc.case_number)
SELECT case_number,
       coalesce(comment_login, holder_login, resolver_login, canceller_login, 'EXTERNO') AS owner_login,
       CASE WHEN comment_login IS NOT NULL THEN 'COMMENT' WHEN holder_login IS NOT NULL THEN 'HOLDER'
            WHEN resolver_login IS NOT NULL THEN 'RESOLVER' WHEN canceller_login IS NOT NULL THEN 'CANCELLER'
            ELSE 'EXTERNAL' END AS owner_source,
       created_by AS creator, pending_code
FROM j
"""


# ---------------------------------------------------------------------------
# tracking
# ---------------------------------------------------------------------------

MOBILE_LINES = ("Móviles", "Móvil", "CHI_Móviles")
FIXED_LINES = ("Fija", "Voz Fija", "Servicios Multimedia (TV)", "CHI_Servicios fijos")


def general_status(status: Column) -> Column:
    """Cancelado, Rechazado, Finalizado or 'En proceso'."""
    return (F.when(status.isin("Cancelado", "Canceled"), F.lit("Cancelado"))
             .when(status == "Rechazado", F.lit("Rechazado"))
             .when(status.isin("Cerrado", "Resuelto", "Finalizado"), F.lit("Finalizado"))
             .otherwise(F.lit("En proceso")))


def line_group(line: Column) -> Column:
    """Móviles, Fija, Otros for another non-empty value, else NULL."""
    return (F.when(line.isin(*MOBILE_LINES), F.lit("Móviles"))
             .when(line.isin(*FIXED_LINES), F.lit("Fija"))
             .when(line.isNotNull() & (line != ""), F.lit("Otros")))


def track_cases(cases: DataFrame, comments: DataFrame, as_of: Column) -> DataFrame:
    """One tracking row per current case: status group, line group, ageing,
    number of child cases and the latest comment time."""
    cur = materialize(current_cases(cases, "parent_case_number", "business_line", "opened_at", "resolved_at", "closed_at"))
    children = cur.filter(F.col("parent_case_number").isNotNull()) \
        .groupBy(F.col("parent_case_number").alias("case_number")) \
        .agg(F.countDistinct("case_number").alias("n_children"))
    last_comment = comments.groupBy("case_number").agg(F.max("created_at").alias("last_comment_at"))
    g = general_status(F.col("status"))
    end_ts = F.coalesce("resolved_at", "closed_at", F.when(g != "En proceso", F.col("last_modified_at")), as_of)
    base = cur.select("case_number", g.alias("general_status"),
                      line_group(F.col("business_line")).alias("line_group"),
                      end_ts.alias("end_ts"), "opened_at")
    out = base.join(children, "case_number", "left").join(last_comment, "case_number", "left")
    return out.select(
        "case_number", "general_status", "line_group", "end_ts",
        F.datediff(F.to_date("end_ts"), F.to_date("opened_at")).cast("int").alias("days_open"),
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "last_comment_at", F.lit(1).alias("count_once"))


def _max_extracted(spark: SparkSession, root: str):
    return read_table(spark, root, "crm_cases").agg(F.max("extracted_at")).first()[0]


def case_tracking(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Tracking row per case; ``as_of`` defaults to the newest extraction time."""
    stamp = _max_extracted(spark, root) if as_of is None else as_of
    return track_cases(read_table(spark, root, "crm_cases"), read_table(spark, root, "case_comments"),
                       fixed_moment(stamp))


def publish_tracking(rows: DataFrame, target_root: str) -> str:
    """Write the tracking mart after checking that case numbers do not repeat."""
    require_unique(rows, ["case_number"], "case_number")
    return publish(rows, target_root)


CASE_TRACKING_SQL = f"""
WITH {CURRENT_CASES_CTE},
p AS (SELECT max(extracted_at) AS as_of FROM crm_cases),
ch AS (SELECT parent_case_number AS case_number, count(DISTINCT case_number) AS n_children
       FROM current_cases WHERE parent_case_number IS NOT NULL GROUP BY 1),
lc AS (SELECT case_number, max(created_at) AS last_comment_at FROM case_comments GROUP BY 1),
b AS (
    SELECT case_number, opened_at, resolved_at, closed_at, last_modified_at,
           CASE WHEN status IN ('Cancelado', 'Canceled') THEN 'Cancelado' WHEN status = 'Rechazado' THEN 'Rechazado'
                WHEN status IN ('Cerrado', 'Resuelto', 'Finalizado') THEN 'Finalizado' ELSE 'En proceso' END
                AS general_status,
           CASE WHEN business_line IN ({_sql_list(MOBILE_LINES)}) THEN 'Móviles'
                WHEN business_line IN ({_sql_list(FIXED_LINES)}) THEN 'Fija'
                WHEN business_line IS NOT NULL AND business_line <> '' THEN 'Otros' END AS line_group
    FROM current_cases)
SELECT b.case_number, general_status, line_group,
       coalesce(resolved_at, closed_at, CASE WHEN general_status <> 'En proceso' THEN last_modified_at END, p.as_of)
           AS end_ts,
       CAST(date_diff('day', CAST(opened_at AS DATE),
            CAST(coalesce(resolved_at, closed_at, CASE WHEN general_status <> 'En proceso' THEN last_modified_at END,
                          p.as_of) AS DATE)) AS INTEGER) AS days_open,
       coalesce(ch.n_children, 0) AS n_children, lc.last_comment_at, 1 AS count_once
FROM b CROSS JOIN p LEFT JOIN ch ON b.case_number = ch.case_number LEFT JOIN lc ON b.case_number = lc.case_number
"""


# ---------------------------------------------------------------------------
# parent roll-up and transitions
# ---------------------------------------------------------------------------

CHILD_TYPES = (("n_reclamo", "Reclamo"), ("n_solicitud", "Solicitud"), ("n_consulta", "Consulta"),
               ("n_interno", "Caso Interno"))


def child_counts(cases: DataFrame) -> DataFrame:
    """Children of each parent case by type, and the one type they all share."""
    kids = current_cases(cases, "parent_case_number", "case_type").filter(F.col("parent_case_number").isNotNull())
    types = F.min("case_type"), F.max("case_type")
    return kids.groupBy("parent_case_number").agg(
        *[F.count_if(F.col("case_type") == t).alias(n) for n, t in CHILD_TYPES], F.count("*").alias("n_total"),
        F.when(types[0] == types[1], types[0]).when(types[0] < types[1], F.lit("MIXTO")).alias("single_type"))


def pivot_child_counts(spark: SparkSession, root: str) -> DataFrame:
    """Child counts per parent case."""
    return child_counts(read_table(spark, root, "crm_cases"))


PIVOT_CHILD_COUNTS_SQL = f"""
WITH {CURRENT_CASES_CTE}
SELECT parent_case_number,
       {", ".join(f"count(DISTINCT CASE WHEN case_type = '{t}' THEN case_number END) AS {n}" for n, t in CHILD_TYPES)},
       count(DISTINCT case_number) AS n_total,
       CASE WHEN count(DISTINCT case_type) = 1 THEN min(case_type)
            WHEN count(DISTINCT case_type) > 1 THEN 'MIXTO' END AS single_type
FROM current_cases WHERE parent_case_number IS NOT NULL GROUP BY parent_case_number
"""


def last_transition(spark: SparkSession, root: str) -> DataFrame:
    """Latest change into each terminal status per case."""
    return last_transitions(read_table(spark, root, "case_history"))


LAST_TRANSITION_SQL = f"""
WITH {HISTORY_ROWS_CTE}
SELECT case_number, new_value AS status, max(changed_at) AS changed_at,
       arg_max(changed_by, (changed_at, changed_by)) AS changed_by
FROM history_rows WHERE field = 'Estado' AND new_value IN ({_sql_list(TERMINAL_STATUSES)})
GROUP BY case_number, new_value
"""


# ---------------------------------------------------------------------------
# fields pulled from descriptions and comments
# ---------------------------------------------------------------------------

FOLIO_MARKER = "FOLIOS NC:"


def credit_note_folios(cases: DataFrame) -> DataFrame:
    """Credit-note folios listed after 'FOLIOS NC:' in the current description,
    one row per case and folio (tokens of 6 to 10 digits)."""
    line = F.regexp_extract("description", r"FOLIOS NC:([^\r\n]*)", 1)
    cur = current_cases(cases, "description").filter(F.col("description").contains(FOLIO_MARKER))
    tokens = cur.select("case_number", F.explode(F.split(line, r"[, ;]+")).alias("folio"))
    return tokens.filter(F.col("folio").rlike(r"^[0-9]{6,10}$")).distinct()


def case_credit_note_folios(spark: SparkSession, root: str) -> DataFrame:
    """Credit-note folios per case."""
    return credit_note_folios(read_table(spark, root, "crm_cases"))


CASE_CREDIT_NOTE_FOLIOS_SQL = f"""
WITH {CURRENT_CASES_CTE},
t AS (SELECT case_number, unnest(regexp_split_to_array(regexp_extract(description, 'FOLIOS NC:([^\\r\\n]*)', 1),
                                                        '[, ;]+')) AS folio
      FROM current_cases WHERE contains(description, 'FOLIOS NC:'))
SELECT DISTINCT case_number, folio FROM t WHERE regexp_full_match(folio, '[0-9]{{6,10}}')
"""


def tagged_fields(cases: DataFrame) -> DataFrame:
    """Root cause, area ('<2...>') and reason ('<3...>') tags of the current description."""
    def tag(pattern: str) -> Column:
        value = F.trim(F.regexp_extract("description", pattern, 1))
        found = F.col("description").rlike(pattern)
        return F.when(found & (value != ""), value)
    return current_cases(cases, "description").select(
        "case_number",
        tag(r"<((?:[^23<>][^<>]*)?)>").alias("root_cause"),
        tag(r"<2([^<>]*)>").alias("area"),
        tag(r"<3([^<>]*)>").alias("reason"))


def extract_tagged_fields(spark: SparkSession, root: str) -> DataFrame:
    """Angle-bracket tags of every current case."""
    return tagged_fields(read_table(spark, root, "crm_cases"))


EXTRACT_TAGGED_FIELDS_SQL = f"""
WITH {CURRENT_CASES_CTE}
SELECT case_number,
       nullif(trim(regexp_extract(description, '<((?:[^23<>][^<>]*)?)>', 1)), '') AS root_cause,
       nullif(trim(regexp_extract(description, '<2([^<>]*)>', 1)), '') AS area,
       nullif(trim(regexp_extract(description, '<3([^<>]*)>', 1)), '') AS reason
FROM current_cases
"""


def first_load_flags(comments: DataFrame) -> DataFrame:
    """Every comment row flagged ``kept`` when it belongs to the comment's
    first load (minimum loaded_at); later reloads are not kept."""
    keys = ["case_number", "author", "created_at", "body"]
    rows = comments.select(*keys, "loaded_at").alias("c")
    first = comments.groupBy(*keys).agg(F.min("loaded_at").alias("__first")) \
        .select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__first").alias("f")
    joined = rows.join(first, [F.col(f"c.{k}").eqNullSafe(F.col(f"f.__k_{k}")) for k in keys], "left")
    return joined.select(*[F.col(f"c.{k}").alias(k) for k in keys], F.col("c.loaded_at").alias("loaded_at"),
                         (F.col("c.loaded_at") == F.col("f.__first")).alias("kept"))


def purge_reinserted_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comment rows with their first-load flag."""
    return first_load_flags(read_table(spark, root, "case_comments")) \
        .select("case_number", "author", "created_at", "loaded_at", "kept")


def purge_reinserted(comments: DataFrame, target_root: str, backup_root: str) -> dict[str, int]:
    """Move comments loaded again on later runs to a backup and keep the rest.

    Counts are reconciled before anything is published: kept plus backed-up
    rows must equal the input rows.
    """
    flagged = first_load_flags(comments).cache()
    total = comments.count()
    kept = flagged.filter("kept")
    backup = flagged.filter(~F.col("kept"))
    n_kept, n_backup = kept.count(), backup.count()
    if n_kept + n_backup != total:
        raise CheckFailed(f"kept {n_kept} + backup {n_backup} != input {total}")
    publish(backup.drop("kept"), backup_root)
    publish(kept.drop("kept"), target_root)
    flagged.unpersist()
    return {"input": total, "kept": n_kept, "backup": n_backup}


PURGE_REINSERTED_COMMENTS_SQL = """
SELECT c.case_number, c.author, c.created_at, c.loaded_at,
       c.loaded_at = min(c.loaded_at) OVER (PARTITION BY c.case_number, c.author, c.created_at, c.body) AS kept
FROM case_comments c
"""


def recent_codes(comments: DataFrame, as_of: Column, days: int = 5) -> DataFrame:
    """Bracketed codes of comments created from ``as_of - days`` up to the end
    of ``as_of``, one row per (case, time, upper-cased code)."""
    day = F.to_date(as_of)
    start = F.date_sub(day, days).cast("timestamp_ntz")
    stop = F.date_add(day, 1).cast("timestamp_ntz")
    recent = comments.filter((F.col("created_at") >= start) & (F.col("created_at") < stop))
    return recent.select("case_number", "created_at",
                         F.explode(F.regexp_extract_all("body", F.lit(BRACKET_CODE), 1)).alias("code")) \
        .select("case_number", "created_at", F.upper("code").alias("code")).distinct()


def extract_bracket_codes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Pending codes of recent comments; ``as_of`` defaults to the day of the
    newest comment that carries a code."""
    comments = read_table(spark, root, "case_comments")
    if as_of is None:
        stamp = comments.filter(F.col("body").rlike(BRACKET_CODE)) \
            .agg(F.to_date(F.max("created_at"))).first()[0]
    else:
        stamp = as_of
    return recent_codes(comments, F.lit(stamp).cast("date"))


EXTRACT_BRACKET_CODES_SQL = """
WITH p AS (SELECT CAST(max(created_at) AS DATE) AS d FROM case_comments
           WHERE regexp_matches(body, '\\[[^\\[\\]]+\\]')),
r AS (SELECT case_number, created_at, unnest(regexp_extract_all(body, '\\[([^\\[\\]]+)\\]', 1)) AS code
      FROM case_comments, p
      WHERE created_at >= CAST(p.d - INTERVAL 5 DAY AS TIMESTAMP) AND created_at < CAST(p.d + INTERVAL 1 DAY AS TIMESTAMP))
SELECT DISTINCT case_number, created_at, upper(code) AS code FROM r
"""


def charset_report(comments: DataFrame) -> DataFrame:
    """Per comment: code points code page 1252 cannot store, the body with
    each replaced by '?', and the body blanked when any is present."""
    n_bad = count_not_cp1252("body")
    return comments.select("case_number", "created_at", n_bad.alias("n_bad"),
                           to_cp1252_or_question("body").alias("subst"),
                           F.when(n_bad == 0, F.col("body")).alias("blanked"))


def enforce_charset(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Code page 1252 report of every comment; ``strict`` fails on any bad character."""
    report = charset_report(read_table(spark, root, "case_comments"))
    if strict and report.filter(F.col("n_bad") > 0).limit(1).count() > 0:
        raise CheckFailed("comments hold characters code page 1252 cannot store")
    return report


ENFORCE_CHARSET_SQL = """
SELECT case_number, created_at,
       CAST(coalesce(length(body) - length(regexp_replace(body, '[^\\x00-\\x7F\\xA0-\\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '', 'g')), 0) AS INTEGER) AS n_bad,
       regexp_replace(body, '[^\\x00-\\x7F\\xA0-\\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g') AS subst,
       CASE WHEN coalesce(length(body) - length(regexp_replace(body, '[^\\x00-\\x7F\\xA0-\\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '', 'g')), 0) = 0
            THEN body END AS blanked
FROM case_comments
"""


def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Every comment with its cleaned, upper-cased text."""
    comments = read_table(spark, root, "case_comments")
    return comments.select("case_number", "created_at", clean_text("body").alias("clean"))


CLEAN_TEXT_SQL = """
SELECT case_number, created_at,
       upper(trim(translate(regexp_replace(body, '\\r\\n?', chr(10), 'g'), chr(9) || chr(10) || chr(160), '   '))) AS clean
FROM case_comments
"""


# ---------------------------------------------------------------------------
# casts, widths and comparisons
# ---------------------------------------------------------------------------

def quantity_cast(cases: DataFrame) -> DataFrame:
    """Raw quantity cast to a small integer: digits with an optional '.0' or
    '.00' in 0-32767; '' is NULL; ``failed`` marks non-empty values that did not cast."""
    q = F.trim("quantity")
    digits = F.regexp_replace(q, r"\.00?$", "")
    as_int = F.when(q.rlike(r"^[0-9]+(\.00?)?$"), digits.try_cast("int"))
    value = F.when((as_int >= 0) & (as_int <= 32767), as_int).cast("int")
    return cases.select("case_number", "quantity", value.alias("value"),
                        F.coalesce((q != "") & value.isNull(), F.lit(False)).alias("failed"))


def cast_with_policy(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Quantity cast of every extract row; ``strict`` aborts when any cast fails."""
    out = quantity_cast(read_table(spark, root, "crm_cases"))
    if strict and out.filter("failed").limit(1).count() > 0:
        raise CheckFailed("quantity holds values that are not small whole numbers")
    return out


CAST_WITH_POLICY_SQL = """
WITH v AS (SELECT case_number, quantity,
                  CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\\.00?)?')
                       THEN TRY_CAST(regexp_replace(trim(quantity), '\\.00?$', '') AS INTEGER) END AS n
           FROM crm_cases)
SELECT case_number, quantity, CAST(CASE WHEN n BETWEEN 0 AND 32767 THEN n END AS INTEGER) AS value,
       coalesce(trim(quantity) <> '' AND (CASE WHEN n BETWEEN 0 AND 32767 THEN n END) IS NULL, false) AS failed
FROM v
"""


def width_policy(df: DataFrame, col: str, width: int, key: str = "case_number") -> DataFrame:
    """Strict (NULL when too long, row kept) and lenient (truncated) versions of a text column."""
    over = F.length(col) > width
    return df.select(key, F.when(~over, F.col(col)).alias(f"{col}_strict"),
                     F.substring(col, 1, width).alias(f"{col}_lenient"), over.alias("over"))


def enforce_width(spark: SparkSession, root: str, width: int = 60) -> DataFrame:
    """Subject width policy over every extract row."""
    return width_policy(read_table(spark, root, "crm_cases"), "subject", width)


ENFORCE_WIDTH_SQL = """
SELECT case_number, CASE WHEN length(subject) <= 60 THEN subject END AS subject_strict,
       substring(subject, 1, 60) AS subject_lenient, length(subject) > 60 AS over
FROM crm_cases
"""


DIFF_COLUMNS = ("status", "owner_name", "resolved_at", "closed_at", "quantity")


def _as_text(col: str) -> Column:
    """The whole value as text: times keep their fractions of a second."""
    return F.col(col).cast("string")


def diff_by_key_frames(base: DataFrame, new: DataFrame, key: str, columns) -> DataFrame:
    """Keys on one side only, and per-column mismatches with NULL equal to NULL.

    One full outer join on the key; mismatches are unpivoted with ``explode``.
    """
    b = base.select(key, *[_as_text(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("__in_b"))
    n = new.select(key, *[_as_text(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("__in_n"))
    j = b.join(n, key, "full_outer")
    entries = [F.when(F.col("__in_b").isNull(), F.struct(F.lit("ONLY_NEW").alias("kind"),
                                                          F.lit(None).cast("string").alias("column_name"),
                                                          F.lit(None).cast("string").alias("base_value"),
                                                          F.lit(None).cast("string").alias("new_value"))),
               F.when(F.col("__in_n").isNull(), F.struct(F.lit("ONLY_BASE").alias("kind"),
                                                          F.lit(None).cast("string").alias("column_name"),
                                                          F.lit(None).cast("string").alias("base_value"),
                                                          F.lit(None).cast("string").alias("new_value")))]
    both = F.col("__in_b").isNotNull() & F.col("__in_n").isNotNull()
    for c in columns:
        entries.append(F.when(both & ~F.col(f"b_{c}").eqNullSafe(F.col(f"n_{c}")),
                              F.struct(F.lit("MISMATCH").alias("kind"), F.lit(c).alias("column_name"),
                                       F.col(f"b_{c}").alias("base_value"), F.col(f"n_{c}").alias("new_value"))))
    found = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return j.select(key, F.explode(found).alias("__d")) \
        .select(key, "__d.kind", "__d.column_name", "__d.base_value", "__d.new_value")


def comparable_cases(cases: DataFrame) -> DataFrame:
    """Current cases with the columns compared between two versions of the table."""
    return current_cases(cases, "owner_name", "resolved_at", "closed_at", "quantity", "typology").select(
        "case_number", "status", "owner_name", "resolved_at", "closed_at",
        case_quantity(F.col("quantity"), F.col("typology")).alias("quantity"))


def diff_by_key(spark: SparkSession, root: str, cut: str | None = None) -> DataFrame:
    """Differences between the case table as extracted before ``cut`` and now.

    ``cut`` defaults to the start of the newest extraction day.
    """
    raw = read_table(spark, root, "crm_cases")
    if cut is None:
        cut = raw.agg(F.date_trunc("day", F.max("extracted_at")).cast("timestamp_ntz")).first()[0]
    cut_col = fixed_moment(cut)
    base = comparable_cases(raw.filter(F.col("extracted_at") < cut_col))
    return diff_by_key_frames(base, comparable_cases(raw), "case_number", DIFF_COLUMNS)


def _duck_diff_side(name: str, where: str) -> str:
    """DuckDB CTE of the comparable columns of current cases among filtered rows."""
    cte = CURRENT_CASES_CTE.replace("current_cases AS", f"{name}_cur AS").replace(
        "FROM crm_cases)", f"FROM crm_cases {where})")
    qty = ("CAST(CASE WHEN quantity IS NULL OR quantity IN ('', '0') THEN 1 "
           "WHEN regexp_full_match(quantity, '[0-9]+(\\.0)?') THEN CASE WHEN typology = 'Averias Móvil' "
           "THEN least(TRY_CAST(regexp_replace(quantity, '\\.0$', '') AS INTEGER), 10) "
           "ELSE TRY_CAST(regexp_replace(quantity, '\\.0$', '') AS INTEGER) END END AS INTEGER)")
    return (f"{cte},\n{name} AS (SELECT case_number, status AS status, owner_name AS owner_name, "
            f"CAST(resolved_at AS VARCHAR) AS resolved_at, "
            f"CAST(closed_at AS VARCHAR) AS closed_at, CAST({qty} AS VARCHAR) AS quantity "
            f"FROM {name}_cur)")


DIFF_BY_KEY_SQL = "WITH p AS (SELECT date_trunc('day', max(extracted_at)) AS cut FROM crm_cases),\n" + \
    _duck_diff_side("b", "WHERE extracted_at < (SELECT cut FROM p)") + ",\n" + _duck_diff_side("n", "") + """
SELECT coalesce(b.case_number, n.case_number) AS case_number,
       CASE WHEN b.case_number IS NULL THEN 'ONLY_NEW' ELSE 'ONLY_BASE' END AS kind,
       NULL::VARCHAR AS column_name, NULL::VARCHAR AS base_value, NULL::VARCHAR AS new_value
FROM b FULL OUTER JOIN n ON b.case_number = n.case_number
WHERE b.case_number IS NULL OR n.case_number IS NULL
""" + "".join(f"""UNION ALL
SELECT b.case_number, 'MISMATCH', '{c}', b.{c}, n.{c} FROM b JOIN n ON b.case_number = n.case_number
WHERE b.{c} IS DISTINCT FROM n.{c}
""" for c in DIFF_COLUMNS)


def bag_difference(a: DataFrame, b: DataFrame, columns) -> DataFrame:
    """Rows whose count differs between bags ``a`` and ``b`` (NULL equal to
    NULL), with both counts and a verdict; one row with NULLs and IDENTICAL
    when the bags are equal. Signed counts take a single shuffle."""
    tagged = a.select(*columns, F.lit(1).alias("__a"), F.lit(0).alias("__b")) \
        .unionByName(b.select(*columns, F.lit(0).alias("__a"), F.lit(1).alias("__b")))
    counts = tagged.groupBy(*columns).agg(F.sum("__a").cast("bigint").alias("n_a"),
                                          F.sum("__b").cast("bigint").alias("n_b"))
    diffs = counts.filter(F.col("n_a") != F.col("n_b"))
    n = diffs.agg(F.count(F.lit(1)).alias("__n"))
    schema = {f.name: f.dataType for f in a.schema.fields}
    identical = n.filter(F.col("__n") == 0).select(
        *[F.lit(None).cast(schema[c]).alias(c) for c in columns],
        F.lit(None).cast("bigint").alias("n_a"), F.lit(None).cast("bigint").alias("n_b"),
        F.lit("IDENTICAL").alias("verdict"))
    return diffs.withColumn("verdict", F.lit("DIFFERENT")).unionByName(identical)


HISTORY_COLUMNS = ["case_number", "changed_by", "changed_at", "field", "old_value", "new_value"]


def diff_multiset(spark: SparkSession, root: str) -> DataFrame:
    """Bag difference between the raw history extract and its distinct rows."""
    a = read_table(spark, root, "case_history").select(*HISTORY_COLUMNS)
    return bag_difference(a, a.distinct(), HISTORY_COLUMNS)


DIFF_MULTISET_SQL = """
WITH a AS (SELECT case_number, changed_by, changed_at, field, old_value, new_value FROM case_history),
c AS (SELECT case_number, changed_by, changed_at, field, old_value, new_value, count(*) AS n_a, 1 AS n_b
      FROM a GROUP BY ALL HAVING count(*) <> 1),
d AS (SELECT *, 'DIFFERENT' AS verdict FROM c)
SELECT case_number, changed_by, changed_at, field, old_value, new_value, CAST(n_a AS BIGINT) AS n_a,
       CAST(n_b AS BIGINT) AS n_b, verdict FROM d
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'IDENTICAL' WHERE (SELECT count(*) FROM d) = 0
"""


# ---------------------------------------------------------------------------
# merges of successive extracts
# ---------------------------------------------------------------------------

def merge_history_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one history extract by history_id (case-sensitive); the batch is
    first checked to hold one row per id."""
    one = history_rows(batch)
    require_unique(one, ["history_id"], "history_id")
    return replace_by_key(target, one, ["history_id"])


def crm_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """History table after merging every extract in extraction order.

    Merging extracts in order keeps, per history_id, the row of the latest
    extraction; that is computed here in one aggregation over all extracts.
    """
    return history_rows(read_table(spark, root, "case_history"))


CRM_HISTORY_UPSERT_SQL = f"""
WITH {HISTORY_ROWS_CTE}
SELECT history_id, case_number, changed_by, changed_at, field, old_value, new_value, extracted_at FROM history_rows
"""


def merge_descriptions_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one case extract into the description table: an incoming version
    replaces the stored one when its last_modified_at is later or equal."""
    cols = ["case_number", "subject", "description", "last_modified_at", "extracted_at", "status"]
    incoming = current_cases(batch).select(*cols)
    if target is None:
        return incoming
    both = target.select(*cols).unionByName(incoming)
    return latest_per_key(both, ["case_number"], CASE_ORDER)


def case_description_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest subject and description of every case after merging all extracts."""
    cur = current_cases(read_table(spark, root, "crm_cases"))
    return cur.select("case_number", "subject", "description", "last_modified_at")


CASE_DESCRIPTION_UPSERT_SQL = f"""
WITH {CURRENT_CASES_CTE}
SELECT case_number, subject, description, last_modified_at FROM current_cases
"""


def specialised_rows(cases: DataFrame) -> DataFrame:
    """Extract rows with a case key, trimmed, with text a code page 1252
    target cannot store replaced by '?'."""
    keyed = cases.filter(F.col("case_number").isNotNull() & (F.trim("case_number") != ""))
    return keyed.select(F.trim("case_number").alias("case_number"), "status",
                        to_cp1252_or_question("subject").alias("subject"),
                        to_cp1252_or_question("owner_name").alias("owner_name"), "opened_at")


def specialised_case_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the specialised-case volume table, mirroring the extract."""
    return specialised_rows(read_table(spark, root, "crm_cases"))


def refresh_specialised(cases: DataFrame, target_root: str) -> dict[str, int]:
    """Replace the specialised-case table whole and report inserted and dropped rows.

    Counts come from one pass with ``observe``.
    """
    from pyspark.sql import Observation
    obs = Observation("specialised")
    rows = specialised_rows(cases.observe(obs, F.count(F.lit(1)).alias("input")))
    path = publish(rows, target_root)
    inserted = rows.sparkSession.read.parquet(path).count()
    total = obs.get["input"]
    return {"inserted": inserted, "dropped": total - inserted}


SPECIALISED_CASE_REFRESH_SQL = """
SELECT trim(case_number) AS case_number, status,
       regexp_replace(subject, '[^\\x00-\\x7F\\xA0-\\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g') AS subject,
       regexp_replace(owner_name, '[^\\x00-\\x7F\\xA0-\\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g') AS owner_name,
       opened_at
FROM crm_cases WHERE case_number IS NOT NULL AND trim(case_number) <> ''
"""
