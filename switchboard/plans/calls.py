"""Call and chat feed jobs.

The daily feed delivers one row per interaction, some of them twice and some
days late. Every job here first reduces the feed to one row per interaction
(latest delivery wins) unless it is a check over the raw rows.

Each job is a function ``(spark, root, ...) -> DataFrame`` over the tables
stored under ``root``; the DataFrame-level building blocks are exposed too.
Where a job's result can be stated in SQL, a DuckDB statement computing the
same rows sits beside it as ``<NAME>_SQL``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchboard.functions.keys import collation_key
from switchboard.functions.phones import national_phone, phone_format
from switchboard.functions.taxids import rut_body, split_rut
from switchboard.functions.text import null_if_placeholder
from switchboard.functions.time import (fixed_moment, clock_text, epoch_seconds, half_hour, hour_band, hour_label,
                                        is_valid_period_text, next_period, seconds_between)
from switchboard.operators.dedup import latest_per_key
from switchboard.operators.joins import left_join_skipping_nulls
from switchboard.operators.loads import CheckFailed, replace_from_period, staged
from switchboard.operators.quality import ColumnSpec, compare_schema, require_schema
from switchboard.operators.stages import materialize
from switchboard.session import checkpoint_dir
from switchboard.sources.tables import read_table

# ---------------------------------------------------------------------------
# shared building blocks
# ---------------------------------------------------------------------------

# DuckDB view of the feed reduced to one row per interaction (latest delivery wins).
DISTINCT_CALLS_CTE = """distinct_calls AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY interaction_id
            ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, period DESC NULLS LAST,
                     start_ts DESC NULLS LAST, ani DESC NULLS LAST, customer_tax_id DESC NULLS LAST) AS rn
        FROM call_records) WHERE rn = 1)"""

# DuckDB expressions for the phone and customer id rules.
PHONE_SQL_EXPR = """CASE
    WHEN regexp_full_match(trim(ani), '\\+56[0-9]{9}') THEN right(trim(ani), 9)
    WHEN regexp_full_match(trim(ani), '56[0-9]{9}') THEN right(trim(ani), 9)
    WHEN regexp_full_match(trim(ani), '[0-9]9[0-9]{8}') THEN right(trim(ani), 9)
    WHEN regexp_full_match(trim(ani), '[0-9]{9}') THEN trim(ani) END"""

RUT_SQL_EXPR = """CASE
    WHEN regexp_full_match(regexp_replace(customer_tax_id, '[ .\\-]', '', 'g'), '0[0-9]{9}')
    THEN ltrim(regexp_replace(customer_tax_id, '[ .\\-]', '', 'g'), '0')
    WHEN regexp_full_match(upper(regexp_replace(customer_tax_id, '[ .\\-]', '', 'g')), '[0-9]+[0-9K]')
    THEN ltrim(regexp_replace(regexp_replace(customer_tax_id, '[ .\\-]', '', 'g'), '.$', ''), '0') END"""


def distinct_calls(calls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per interaction_id: the delivery with the latest loaded_at, then
    the greatest source_file.

    Deliveries of one interaction are copies, so only the ``columns`` a job
    needs are carried through the deduplication; the Parquet scan then reads
    just those columns.
    """
    if columns is not None:
        keep = ["interaction_id", "loaded_at", "source_file"] + [c for c in columns if c not in
                                                                 ("interaction_id", "loaded_at", "source_file")]
        calls = calls.select(*keep)
    return latest_per_key(calls, ["interaction_id"], ["loaded_at", "source_file"])


def route_of(media: Column, direction: Column) -> Column:
    """VOICE_INBOUND, VOICE_OUTBOUND or CHAT from media and direction."""
    return (F.when(media == "CHAT", F.lit("CHAT"))
             .when((media == "VOICE") & (direction == "INBOUND"), F.lit("VOICE_INBOUND"))
             .when((media == "VOICE") & (direction == "OUTBOUND"), F.lit("VOICE_OUTBOUND")))


# ---------------------------------------------------------------------------
# first-contact resolution
# ---------------------------------------------------------------------------

# Thresholds of first-contact resolution: flag column, seconds, label of the band.
FCR_THRESHOLDS = (
    ("fcr_30m", 1800, "Quiebre en 30 Min"),
    ("fcr_1h", 3600, "Quiebre en 1 Hora"),
    ("fcr_2h", 7200, "Quiebre en 2 Horas"),
    ("fcr_3h", 10800, "Quiebre en 3 Horas"),
    ("fcr_4h", 14400, "Quiebre en 4 Horas"),
    ("fcr_6h", 21600, "Quiebre en 6 Horas"),
    ("fcr_8h", 28800, "Quiebre en 8 Horas"),
    ("fcr_10h", 36000, "Quiebre en 10 Horas"),
    ("fcr_12h", 43200, "Quiebre en 12 Horas"),
    ("fcr_24h", 86400, "Quiebre en 24 Horas"),
    ("fcr_48h", 172800, "Quiebre en 48 Horas"),
    ("fcr_72h", 259200, "Quiebre en 72 Horas"),
    ("fcr_7d", 604800, "Quiebre en 7 Días"),
    ("fcr_15d", 1296000, "Quiebre en 15 Días"),
)
NO_BREAK = "Sin Quiebre"


def next_in_chain(rows: DataFrame, chain: list[str], ts: str, tie: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``next_ts``: the ``ts`` of the following row of the same chain,
    ordered by ``ts`` then ``tie``; NULL for the last row.

    A chain can be very hot (a shared trunk number, or every anonymous
    caller), and a window over it would put the whole chain in one task. The
    rows are therefore windowed per (chain, time bucket), an hour by default,
    and the last row of each bucket is stitched to the first row of the chain's
    next non-empty bucket through a per-bucket summary that holds at most one
    row per chain and hour.
    """
    bucket = F.floor(epoch_seconds(ts) / 3600) if bucket is None else bucket
    with_bucket = rows.withColumn("__bucket", bucket)
    parts = chain + ["__bucket"]
    w = Window.partitionBy(*parts).orderBy(F.col(ts), F.col(tie))
    inside = with_bucket.withColumn("__next_in", F.lead(ts).over(w)).withColumn("__pos", F.row_number().over(w))
    firsts = inside.filter(F.col("__pos") == 1).select(*parts, F.col(ts).alias("__first"))
    w_chain = Window.partitionBy(*chain).orderBy("__bucket")
    following = firsts.withColumn("__next_bucket_first", F.lead("__first").over(w_chain)) \
        .select(*parts, "__next_bucket_first")
    joined = inside.join(following, on=parts, how="left")
    return joined.withColumn("next_ts", F.coalesce("__next_in", "__next_bucket_first")) \
        .drop("__next_in", "__next_bucket_first", "__bucket", "__pos")


def flag_first_contact(calls: DataFrame) -> DataFrame:
    """First-contact resolution flags of every answered inbound contact.

    A chain is (channel, caller, service), comparing caller and service
    without trailing spaces or case; unknown (NULL) callers chain together but
    apart from ''. Each contact is compared with the next one of its chain;
    ``break_band`` names the first threshold within which it came.
    Repeated deliveries of an interaction are copies, so the direction and
    answer filters run before deduplication and reach the Parquet scan.
    """
    inbound = calls.filter((F.col("direction") == "INBOUND") & F.col("agent_start_ts").isNotNull())
    answered = distinct_calls(inbound, ["media", "ani", "service", "login_id", "agent_start_ts"])
    base = answered.select(
        "interaction_id",
        F.when(F.col("media") == "VOICE", F.lit("LLAMADAS"))
         .when(F.col("media") == "CHAT", F.lit("WHATSAPP")).alias("channel"),
        "ani", "service", "login_id",
        F.col("agent_start_ts").alias("start_ts"),
        F.coalesce(F.concat(F.lit("="), collation_key("ani")), F.lit("NULL")).alias("__ani_k"),
        F.coalesce(F.concat(F.lit("="), collation_key("service")), F.lit("NULL")).alias("__srv_k"),
        F.coalesce(F.col("media"), F.lit("")).alias("__ch_k"),
    )
    chained = next_in_chain(materialize(base), ["__ch_k", "__ani_k", "__srv_k"], "start_ts", "interaction_id")
    gap = seconds_between("start_ts", "next_ts")
    flags = [F.when(gap <= secs, F.lit(0)).otherwise(F.lit(1)).cast("int").alias(name)
             for name, secs, _ in FCR_THRESHOLDS]
    out = chained.select(
        "interaction_id", "channel",
        F.to_date("start_ts").alias("contact_date"),
        clock_text("start_ts").alias("contact_time"),
        "ani", "service", "login_id", "start_ts", "next_ts",
        gap.cast("bigint").alias("gap_s"),
        *flags,
    )
    band = F.lit(NO_BREAK)
    for name, _, label in reversed(FCR_THRESHOLDS):
        band = F.when(F.col(name) == 0, F.lit(label)).otherwise(band)
    return out.withColumn("break_band", band)


def first_contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """First-contact resolution over the whole call feed stored under ``root``."""
    return flag_first_contact(read_table(spark, root, "call_records"))


def load_first_contact_resolution(result: DataFrame, target_root: str, from_period: int) -> str:
    """Validate the flags, then replace target rows from ``from_period`` on.

    The table is partitioned by the yyyyMM period of the contact date. Nothing
    is written when any flag is NULL.
    """
    flag_names = [name for name, _, _ in FCR_THRESHOLDS]
    bad = result.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in flag_names]) > 0)
    if bad.limit(1).count() > 0:
        raise CheckFailed("first-contact flags must never be NULL")
    batch = result.withColumn("period", F.date_format("contact_date", "yyyyMM").cast("int")) \
        .filter(F.col("period") >= F.lit(from_period))
    return replace_from_period(batch, target_root, "period", from_period)


FIRST_CONTACT_RESOLUTION_SQL = f"""
WITH {DISTINCT_CALLS_CTE},
base AS (
    SELECT interaction_id,
           CASE media WHEN 'VOICE' THEN 'LLAMADAS' WHEN 'CHAT' THEN 'WHATSAPP' END AS channel,
           ani, service, login_id, agent_start_ts AS start_ts,
           coalesce(media, '') AS ch_k,
           coalesce('=' || upper(rtrim(ani)), 'NULL') AS ani_k,
           coalesce('=' || upper(rtrim(service)), 'NULL') AS srv_k
    FROM distinct_calls
    WHERE direction = 'INBOUND' AND agent_start_ts IS NOT NULL),
nx AS (
    SELECT *, lead(start_ts) OVER (PARTITION BY ch_k, ani_k, srv_k ORDER BY start_ts, interaction_id) AS next_ts
    FROM base),
g AS (
    SELECT *, date_diff('second', start_ts, next_ts) AS gap_s FROM nx),
f AS (
    SELECT interaction_id, channel, CAST(start_ts AS DATE) AS contact_date,
           strftime(start_ts, '%H:%M:%S') AS contact_time, ani, service, login_id, start_ts, next_ts,
           CAST(gap_s AS BIGINT) AS gap_s,
           {", ".join(f"CAST(CASE WHEN gap_s <= {s} THEN 0 ELSE 1 END AS INTEGER) AS {n}" for n, s, _ in FCR_THRESHOLDS)}
    FROM g)
SELECT *, CASE {" ".join(f"WHEN {n} = 0 THEN '{lab}'" for n, _, lab in FCR_THRESHOLDS)} ELSE '{NO_BREAK}' END AS break_band
FROM f
"""


# ---------------------------------------------------------------------------
# typed call fact
# ---------------------------------------------------------------------------

# Declared layout of the raw call feed, checked before a load.
CALL_FEED_SPEC = (
    ColumnSpec("interaction_id", "bigint"), ColumnSpec("period", "string"),
    ColumnSpec("media", "string"), ColumnSpec("direction", "string"),
    ColumnSpec("start_ts", "timestamp_ntz"), ColumnSpec("queue_start_ts", "timestamp_ntz"),
    ColumnSpec("agent_start_ts", "timestamp_ntz"), ColumnSpec("agent_end_ts", "timestamp_ntz"),
    ColumnSpec("end_ts", "timestamp_ntz"), ColumnSpec("ani", "string"), ColumnSpec("dnis", "string"),
    ColumnSpec("service", "string"), ColumnSpec("queue", "string"), ColumnSpec("login_id", "string"),
    ColumnSpec("place", "string"), ColumnSpec("t_queue", "int"), ColumnSpec("t_ring", "int"),
    ColumnSpec("t_talk", "int"), ColumnSpec("t_hold", "int"), ColumnSpec("ending_type", "string"),
    ColumnSpec("customer_tax_id", "string"), ColumnSpec("source_file", "string"),
    ColumnSpec("loaded_at", "timestamp_ntz"),
)


def call_fact(calls: DataFrame, staff: DataFrame, portfolio: DataFrame) -> DataFrame:
    """One typed fact row per interaction with period, bands, phone, customer,
    supervisor, portfolio segment and route.

    Rows whose period is not a valid yyyyMM are dropped. The staff and
    portfolio sides are first reduced to one row per join key, so the joins
    never multiply calls; calls without a login or customer id skip the
    corresponding join instead of crowding one partition.
    """
    facts = distinct_calls(calls, ["period", "media", "direction", "start_ts", "ani", "customer_tax_id", "login_id",
                                   "t_talk"]).filter(is_valid_period_text("period")).select(
        "interaction_id",
        F.col("period").cast("int").alias("period"),
        route_of(F.col("media"), F.col("direction")).alias("route"),
        "start_ts",
        hour_band("start_ts").alias("hour_band"),
        half_hour("start_ts").alias("half_hour"),
        national_phone("ani").alias("phone"),
        rut_body("customer_tax_id").alias("customer_rut"),
        "login_id",
        collation_key("login_id").alias("__login_k"),
        "t_talk",
    )
    facts = materialize(facts)
    supervisors = staff.groupBy(F.col("period"), collation_key("login_id").alias("__login_k")) \
        .agg(F.min("supervisor_login").alias("supervisor_login"))
    segments = portfolio.groupBy(
        F.col("period"), F.split_part(F.col("customer_tax_id"), F.lit("-"), F.lit(1)).alias("customer_rut")
    ).agg(F.min("segment").alias("segment"))
    out = left_join_skipping_nulls(left_join_skipping_nulls(facts, supervisors, ["period", "__login_k"]),
                                   segments, ["period", "customer_rut"])
    return out.select(
        "interaction_id", "period", "route", "start_ts", "hour_band", "half_hour", "phone",
        "customer_rut", "login_id", "supervisor_login",
        F.coalesce("segment", F.lit("")).alias("segment"), "t_talk")


def call_traffic_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed call fact over the whole feed under ``root``."""
    return call_fact(read_table(spark, root, "call_records"),
                     read_table(spark, root, "staff_months"),
                     read_table(spark, root, "portfolio_snapshots"))


def load_call_traffic(spark: SparkSession, root: str, target_root: str, from_period: int) -> dict[str, str]:
    """Check the feed layout, then replace each route's table from ``from_period`` on.

    One table per route, partitioned by period; the joined facts are computed once for all three.
    """
    calls = read_table(spark, root, "call_records")
    require_schema(calls, CALL_FEED_SPEC)
    fact = call_fact(calls, read_table(spark, root, "staff_months"),
                     read_table(spark, root, "portfolio_snapshots")).filter(F.col("period") >= from_period)
    written = {}
    with staged(fact) as rows:
        for route in ("VOICE_INBOUND", "VOICE_OUTBOUND", "CHAT"):
            table = f"{target_root.rstrip('/')}/{route.lower()}"
            written[route] = replace_from_period(rows.filter(F.col("route") == route), table, "period", from_period)
    return written


CALL_TRAFFIC_LOAD_SQL = f"""
WITH {DISTINCT_CALLS_CTE},
f AS (
    SELECT interaction_id, CAST(period AS INTEGER) AS period,
           CASE WHEN media = 'CHAT' THEN 'CHAT'
                WHEN media = 'VOICE' AND direction = 'INBOUND' THEN 'VOICE_INBOUND'
                WHEN media = 'VOICE' AND direction = 'OUTBOUND' THEN 'VOICE_OUTBOUND' END AS route,
           start_ts, strftime(start_ts, '%H') AS hour_band,
           strftime(start_ts, '%H') || CASE WHEN minute(start_ts) <= 30 THEN ':00' ELSE ':30' END AS half_hour,
           {PHONE_SQL_EXPR} AS phone,
           {RUT_SQL_EXPR} AS customer_rut,
           login_id, upper(rtrim(login_id)) AS login_k, t_talk
    FROM distinct_calls
    WHERE regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])')),
sup AS (SELECT period, upper(rtrim(login_id)) AS login_k, min(supervisor_login) AS supervisor_login
        FROM staff_months GROUP BY ALL),
seg AS (SELECT period, split_part(customer_tax_id, '-', 1) AS customer_rut, min(segment) AS segment
        FROM portfolio_snapshots GROUP BY ALL)
SELECT f.interaction_id, f.period, f.route, f.start_ts, f.hour_band, f.half_hour, f.phone, f.customer_rut,
       f.login_id, sup.supervisor_login, coalesce(seg.segment, '') AS segment, f.t_talk
FROM f LEFT JOIN sup ON f.period = sup.period AND f.login_k = sup.login_k
       LEFT JOIN seg ON f.period = seg.period AND f.customer_rut = seg.customer_rut
"""


# ---------------------------------------------------------------------------
# customer identity from the caller's phone
# ---------------------------------------------------------------------------

def phone_and_customer(calls: DataFrame) -> DataFrame:
    """Distinct interactions with normalised phone, customer id and start date."""
    return distinct_calls(calls, ["ani", "customer_tax_id", "start_ts"]).select(
        "interaction_id",
        national_phone("ani").alias("phone"),
        rut_body("customer_tax_id").alias("customer_rut"),
        F.to_date("start_ts").alias("call_date"))


def fill_customer_from_phone(calls: DataFrame) -> DataFrame:
    """Fill a missing customer id from the caller phone, in order of trust.

    An existing id is kept ('OWN'). Otherwise: the smallest id seen with the
    same phone that day ('SAME_DAY'); the only id ever seen with that phone
    ('HISTORY'); the smallest id ever seen with it ('ANY'). The per-phone and
    per-day summaries are aggregations (partial map-side), joined back once.
    """
    rows = materialize(phone_and_customer(calls))
    known = rows.filter(F.col("phone").isNotNull() & F.col("customer_rut").isNotNull())
    same_day = known.groupBy("phone", "call_date").agg(F.min("customer_rut").alias("__same_day"))
    per_phone = known.groupBy("phone").agg(
        F.min("customer_rut").alias("__any"),
        F.countDistinct("customer_rut").alias("__n_ruts"))
    out = left_join_skipping_nulls(left_join_skipping_nulls(rows, same_day, ["phone", "call_date"]),
                                   per_phone, ["phone"])
    history = F.when(F.col("__n_ruts") == 1, F.col("__any"))
    filled = F.coalesce("customer_rut", "__same_day", history, "__any")
    source = (F.when(F.col("customer_rut").isNotNull(), F.lit("OWN"))
               .when(F.col("__same_day").isNotNull(), F.lit("SAME_DAY"))
               .when(history.isNotNull(), F.lit("HISTORY"))
               .when(F.col("__any").isNotNull(), F.lit("ANY")))
    return out.select("interaction_id", "phone", filled.alias("filled_rut"), source.alias("source"))


def identity_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Customer id filled from the phone for every interaction of the feed."""
    return fill_customer_from_phone(read_table(spark, root, "call_records"))


IDENTITY_WATERFALL_SQL = f"""
WITH {DISTINCT_CALLS_CTE},
r AS (SELECT interaction_id, {PHONE_SQL_EXPR} AS phone, {RUT_SQL_EXPR} AS customer_rut,
             CAST(start_ts AS DATE) AS call_date FROM distinct_calls),
k AS (SELECT * FROM r WHERE phone IS NOT NULL AND customer_rut IS NOT NULL),
sd AS (SELECT phone, call_date, min(customer_rut) AS same_day FROM k GROUP BY ALL),
pp AS (SELECT phone, min(customer_rut) AS any_rut, count(DISTINCT customer_rut) AS n FROM k GROUP BY ALL),
j AS (SELECT r.*, sd.same_day, CASE WHEN pp.n = 1 THEN pp.any_rut END AS hist, pp.any_rut
      FROM r LEFT JOIN sd ON r.phone = sd.phone AND r.call_date = sd.call_date
             LEFT JOIN pp ON r.phone = pp.phone)
SELECT interaction_id, phone, coalesce(customer_rut, same_day, hist, any_rut) AS filled_rut,
       CASE WHEN customer_rut IS NOT NULL THEN 'OWN' WHEN same_day IS NOT NULL THEN 'SAME_DAY'
            WHEN hist IS NOT NULL THEN 'HISTORY' WHEN any_rut IS NOT NULL THEN 'ANY' END AS source
FROM j
"""


def phones_with_one_customer(calls: DataFrame) -> DataFrame:
    """Phones seen with exactly one customer id, with that id and the number of
    distinct interactions carrying both."""
    rows = calls.select("interaction_id", national_phone("ani").alias("phone"),
                        rut_body("customer_tax_id").alias("customer_rut")) \
        .filter(F.col("phone").isNotNull() & F.col("customer_rut").isNotNull() & (F.col("customer_rut") != ""))
    per_phone = rows.groupBy("phone").agg(
        F.countDistinct("customer_rut").alias("__n"),
        F.min("customer_rut").alias("customer_rut"),
        F.countDistinct("interaction_id").alias("n_calls"))
    return per_phone.filter(F.col("__n") == 1).select("phone", "customer_rut", "n_calls")


def unambiguous_phone_customer(spark: SparkSession, root: str) -> DataFrame:
    """Phones that belong to exactly one customer across the whole feed."""
    return phones_with_one_customer(read_table(spark, root, "call_records"))


UNAMBIGUOUS_PHONE_CUSTOMER_SQL = f"""
WITH r AS (SELECT interaction_id, {PHONE_SQL_EXPR} AS phone, {RUT_SQL_EXPR} AS customer_rut FROM call_records)
SELECT phone, min(customer_rut) AS customer_rut, count(DISTINCT interaction_id) AS n_calls
FROM r WHERE phone IS NOT NULL AND customer_rut IS NOT NULL AND customer_rut <> ''
GROUP BY phone HAVING count(DISTINCT customer_rut) = 1
"""


def phone_format_counts(calls: DataFrame) -> DataFrame:
    """How many rows of each raw caller-number shape became a phone or NULL."""
    return calls.select(
        phone_format("ani").alias("raw_format"),
        F.when(national_phone("ani").isNotNull(), F.lit("KEPT")).otherwise(F.lit("NULL")).alias("result_kind"),
    ).groupBy("raw_format", "result_kind").agg(F.count(F.lit(1)).alias("n"))


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw caller-number shapes and what each became."""
    return phone_format_counts(read_table(spark, root, "call_records"))


NORMALIZE_PHONES_SQL = f"""
SELECT CASE WHEN starts_with(trim(ani), '+56') THEN 'PLUS56'
            WHEN starts_with(trim(ani), '56') THEN '56'
            WHEN regexp_matches(trim(ani), '^[0-9]9') AND length(trim(ani)) = 10 THEN 'PREFIXED10'
            WHEN regexp_matches(trim(ani), '^[0-9]{{9}}$') THEN 'NINE'
            WHEN ani IS NULL OR trim(ani) = '' THEN 'BLANK'
            ELSE 'OTHER' END AS raw_format,
       CASE WHEN ({PHONE_SQL_EXPR}) IS NOT NULL THEN 'KEPT' ELSE 'NULL' END AS result_kind,
       count(*) AS n
FROM call_records GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# bands, windows and exports
# ---------------------------------------------------------------------------

def calls_per_half_hour(calls: DataFrame) -> DataFrame:
    """Calls and answered calls per day and half-hour band (minute 30 closes the first half)."""
    rows = distinct_calls(calls, ["start_ts", "agent_start_ts"]).select(
        F.to_date("start_ts").alias("call_date"),
        half_hour("start_ts").alias("half_hour"),
        hour_label("start_ts").alias("hour_label"),
        "agent_start_ts")
    return rows.groupBy("call_date", "half_hour", "hour_label").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count("agent_start_ts").alias("n_answered")) \
        .select("call_date", "half_hour", "hour_label", "n_calls", "n_answered")


def time_bands(spark: SparkSession, root: str) -> DataFrame:
    """Call counts per day and half-hour band."""
    return calls_per_half_hour(read_table(spark, root, "call_records"))


TIME_BANDS_SQL = f"""
WITH {DISTINCT_CALLS_CTE}
SELECT CAST(start_ts AS DATE) AS call_date,
       strftime(start_ts, '%H') || CASE WHEN minute(start_ts) <= 30 THEN ':00' ELSE ':30' END AS half_hour,
       printf('%02d A %02d', hour(start_ts), hour(start_ts) + 1) AS hour_label,
       count(*) AS n_calls, count(agent_start_ts) AS n_answered
FROM distinct_calls GROUP BY ALL
"""


def feed_freshness(feeds: dict[str, Column | DataFrame], as_of: Column,
                   friday_rule: tuple[str, ...] = ("surveys",)) -> DataFrame:
    """Per feed: latest event at or before ``as_of``, the limit it must reach
    and whether it is fresh.

    ``feeds`` maps a feed name to a one-column DataFrame of event times. The
    limit is 17:00 on the day before ``as_of``; feeds listed in ``friday_rule``
    use 17:00 of the previous Friday when ``as_of`` is a Monday.
    """
    parts = None
    for name, times in feeds.items():
        col = times.columns[0]
        latest = times.filter(F.col(col) <= as_of).agg(F.max(col).alias("latest")) \
            .select(F.lit(name).alias("feed"), "latest")
        parts = latest if parts is None else parts.unionByName(latest)
    day = F.to_date(as_of)
    monday = F.dayofweek(day) == 2
    prev = F.when(F.col("feed").isin(*friday_rule) & monday, F.date_sub(day, 3)).otherwise(F.date_sub(day, 1))
    limit_ts = F.make_timestamp_ntz(F.year(prev), F.month(prev), F.dayofmonth(prev), F.lit(17), F.lit(0), F.lit(0))
    return parts.select("feed", "latest", limit_ts.alias("limit_ts")) \
        .withColumn("fresh", F.coalesce(F.col("latest") >= F.col("limit_ts"), F.lit(False)))


def check_data_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Freshness of the call, survey and case feeds.

    ``as_of`` defaults to the latest load time of the call feed, i.e. the
    moment the newest call file arrived.
    """
    calls = read_table(spark, root, "call_records")
    if as_of is None:
        as_of_col = fixed_moment(calls.agg(F.max("loaded_at")).first()[0])
    else:
        as_of_col = fixed_moment(as_of)
    feeds = {
        "calls": calls.select("start_ts"),
        "surveys": read_table(spark, root, "survey_responses").select("responded_at"),
        "cases": read_table(spark, root, "crm_cases").select("last_modified_at"),
    }
    return feed_freshness(feeds, as_of_col)


CHECK_DATA_FRESHNESS_SQL = """
WITH p AS (SELECT max(loaded_at) AS as_of FROM call_records),
f AS (
    SELECT 'calls' AS feed, (SELECT max(start_ts) FROM call_records, p WHERE start_ts <= p.as_of) AS latest
    UNION ALL SELECT 'surveys', (SELECT max(responded_at) FROM survey_responses, p WHERE responded_at <= p.as_of)
    UNION ALL SELECT 'cases', (SELECT max(last_modified_at) FROM crm_cases, p WHERE last_modified_at <= p.as_of)),
l AS (
    SELECT feed, latest,
           CAST(CAST(p.as_of AS DATE) - CASE WHEN feed = 'surveys' AND isodow(p.as_of) = 1 THEN 3 ELSE 1 END
                AS TIMESTAMP) + INTERVAL 17 HOUR AS limit_ts
    FROM f, p)
SELECT feed, latest, limit_ts, coalesce(latest >= limit_ts, false) AS fresh FROM l
"""


def rows_of_last_periods(calls: DataFrame, n: int = 2) -> DataFrame:
    """Feed rows of the ``n`` greatest distinct non-NULL periods (as text);
    ``n = 0`` exports everything. Repeated rows are kept.

    The period list is bounded by ``n``, so it is broadcast for a semi join.
    """
    cols = ["interaction_id", "period", "start_ts", "ani", "loaded_at"]
    if n == 0:
        return calls.select(*cols)
    periods = calls.select("period").filter(F.col("period").isNotNull()).distinct() \
        .orderBy(F.col("period").desc()).limit(n)
    return calls.join(F.broadcast(periods), on="period", how="left_semi").select(*cols)


def export_last_periods(spark: SparkSession, root: str, n: int = 2, folder: str | None = None) -> DataFrame:
    """Export the call rows of the latest ``n`` periods present in the feed and return them.

    Each run writes its own folder of ';'-separated CSV files with a header
    below ``folder``, by default the session's shared checkpoint directory.
    """
    rows = rows_of_last_periods(read_table(spark, root, "call_records"), n)
    folder = (folder or checkpoint_dir(spark)).rstrip("/")
    rows.write.option("sep", ";").option("header", True).csv(f"{folder}/call-export-{uuid.uuid4().hex}")
    return rows


EXPORT_LAST_PERIODS_SQL = """
SELECT interaction_id, period, start_ts, ani, loaded_at FROM call_records
WHERE period IN (SELECT DISTINCT period FROM call_records WHERE period IS NOT NULL ORDER BY period DESC LIMIT 2)
"""


def route_calls(calls: DataFrame) -> DataFrame:
    """Route of every feed row: CHAT, VOICE_INBOUND, VOICE_OUTBOUND, DISCARD
    when no rule matches, or ERROR when media or direction is NULL."""
    media, direction = F.col("media"), F.col("direction")
    route = (F.when(media.isNull() | direction.isNull(), F.lit("ERROR"))
              .otherwise(F.coalesce(route_of(media, direction), F.lit("DISCARD"))))
    return calls.select("interaction_id", route.alias("route"))


def split_calls(calls: DataFrame, strict: bool = True) -> dict[str, DataFrame]:
    """Outputs of the conditional split; with ``strict`` an ERROR row fails it."""
    media, direction = F.col("media"), F.col("direction")
    routed = calls.withColumn("route", F.when(media.isNull() | direction.isNull(), F.lit("ERROR"))
                              .otherwise(F.coalesce(route_of(media, direction), F.lit("DISCARD"))))
    if strict and routed.filter(F.col("route") == "ERROR").limit(1).count() > 0:
        raise CheckFailed("a call has NULL media or direction")
    return {r: routed.filter(F.col("route") == r).drop("route")
            for r in ("CHAT", "VOICE_INBOUND", "VOICE_OUTBOUND")}


def conditional_split(spark: SparkSession, root: str) -> DataFrame:
    """Route of every feed row."""
    return route_calls(read_table(spark, root, "call_records"))


CONDITIONAL_SPLIT_SQL = """
SELECT interaction_id,
       CASE WHEN media IS NULL OR direction IS NULL THEN 'ERROR'
            WHEN media = 'CHAT' THEN 'CHAT'
            WHEN media = 'VOICE' AND direction = 'INBOUND' THEN 'VOICE_INBOUND'
            WHEN media = 'VOICE' AND direction = 'OUTBOUND' THEN 'VOICE_OUTBOUND'
            ELSE 'DISCARD' END AS route
FROM call_records
"""


def talk_totals(calls: DataFrame) -> DataFrame:
    """Calls and talk seconds by period, service and direction; NULL groups kept."""
    rows = distinct_calls(calls, ["period", "service", "direction", "t_talk"]).select(
        "period", F.upper(F.trim("service")).alias("service"), "direction", "t_talk")
    return rows.groupBy("period", "service", "direction").agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("t_talk").cast("bigint").alias("talk_s"))


def grouped_sum(spark: SparkSession, root: str) -> DataFrame:
    """Talk time and calls by period, service and direction."""
    return talk_totals(read_table(spark, root, "call_records"))


GROUPED_SUM_SQL = f"""
WITH {DISTINCT_CALLS_CTE}
SELECT period, upper(trim(service)) AS service, direction, count(*) AS n_calls,
       CAST(sum(t_talk) AS BIGINT) AS talk_s
FROM distinct_calls GROUP BY ALL
"""


def roll_forward(totals: DataFrame, period_col: str = "period") -> DataFrame:
    """Totals of valid periods plus a copy of the latest period's rows as the
    following period (December rolls into January); ``rolled`` marks the copies."""
    valid = totals.filter(is_valid_period_text(period_col))
    latest = valid.agg(F.max(period_col).alias("__latest"))
    copies = valid.join(F.broadcast(latest), F.col(period_col) == F.col("__latest"), "left_semi") \
        .withColumn(period_col, next_period(F.col(period_col).cast("int")).cast("string")) \
        .withColumn("rolled", F.lit(True))
    return valid.withColumn("rolled", F.lit(False)).unionByName(copies)


def roll_forward_period(spark: SparkSession, root: str) -> DataFrame:
    """Call totals with the latest period repeated as the next one."""
    return roll_forward(talk_totals(read_table(spark, root, "call_records")))


ROLL_FORWARD_PERIOD_SQL = f"""
WITH {DISTINCT_CALLS_CTE},
t AS (SELECT period, upper(trim(service)) AS service, direction, count(*) AS n_calls,
             CAST(sum(t_talk) AS BIGINT) AS talk_s
      FROM distinct_calls WHERE regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])') GROUP BY ALL),
l AS (SELECT max(period) AS p FROM t)
SELECT period, service, direction, n_calls, talk_s, false AS rolled FROM t
UNION ALL
SELECT CAST(CASE WHEN CAST(period AS INTEGER) % 100 = 12 THEN (CAST(period AS INTEGER) // 100 + 1) * 100 + 1
                 ELSE CAST(period AS INTEGER) + 1 END AS VARCHAR),
       service, direction, n_calls, talk_s, true FROM t, l WHERE t.period = l.p
"""


def null_placeholders(calls: DataFrame) -> DataFrame:
    """Caller and tax-id columns with blanks and placeholder words as NULL."""
    return calls.select("interaction_id", null_if_placeholder("ani").alias("ani"),
                        null_if_placeholder("customer_tax_id").alias("customer_tax_id"))


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with placeholder caller and tax ids turned into NULL."""
    return null_placeholders(read_table(spark, root, "call_records"))


NORMALIZE_NULLS_SQL = """
SELECT interaction_id,
       CASE WHEN lower(trim(ani)) IN ('', 'nan', 'none', 'null', 'anonymous') THEN NULL ELSE ani END AS ani,
       CASE WHEN lower(trim(customer_tax_id)) IN ('', 'nan', 'none', 'null', 'anonymous') THEN NULL
            ELSE customer_tax_id END AS customer_tax_id
FROM call_records
"""


def open_for_reload(calls: DataFrame, today: Column) -> DataFrame:
    """Feed rows of the periods still open on ``today``: its own month, plus
    the previous month through day 4."""
    own = F.date_format(today, "yyyyMM")
    prev = F.date_format(F.add_months(today, -1), "yyyyMM")
    open_period = (F.col("period") == own) | ((F.dayofmonth(today) <= 4) & (F.col("period") == prev))
    return calls.filter(open_period).select("interaction_id", "period", "loaded_at")


def reload_window(spark: SparkSession, root: str, today: str | None = None) -> DataFrame:
    """Rows still open for reload; ``today`` defaults to the day of the newest call."""
    calls = read_table(spark, root, "call_records")
    if today is None:
        day = F.lit(calls.agg(F.to_date(F.max("start_ts"))).first()[0])
    else:
        day = F.lit(today).cast("date")
    return open_for_reload(calls, day)


RELOAD_WINDOW_SQL = """
WITH p AS (SELECT CAST(max(start_ts) AS DATE) AS today FROM call_records)
SELECT interaction_id, period, loaded_at FROM call_records, p
WHERE period = strftime(p.today, '%Y%m')
   OR (day(p.today) <= 4 AND period = strftime(p.today - INTERVAL 1 MONTH, '%Y%m'))
"""


def tax_id_parts(calls: DataFrame) -> DataFrame:
    """Body, check digit, padded body and matching key of each distinct raw tax id."""
    raw = calls.select(F.col("customer_tax_id").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    parts = split_rut("raw")
    return raw.select("raw", *[parts[k].alias(k) for k in ("body", "check_digit", "padded", "match_key")])


def normalize_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    """Normalised parts of every distinct raw customer tax id of the feed."""
    return tax_id_parts(read_table(spark, root, "call_records"))


NORMALIZE_TAX_IDS_SQL = """
WITH r AS (SELECT DISTINCT customer_tax_id AS raw FROM call_records WHERE customer_tax_id IS NOT NULL),
s AS (SELECT raw, upper(regexp_replace(raw, '[ .\\-]', '', 'g')) AS s FROM r),
c AS (SELECT raw, s,
             regexp_full_match(s, '[0-9]+K?') AND length(s) >= 2 AS ok,
             regexp_full_match(s, '0[0-9]{9}') AS padded_body FROM s),
b AS (SELECT raw,
             CASE WHEN padded_body THEN s WHEN ok THEN left(s, length(s) - 1) END AS raw_body,
             CASE WHEN padded_body THEN NULL WHEN ok THEN right(s, 1) END AS check_digit FROM c)
SELECT raw, regexp_replace(raw_body, '^0+', '') AS body, check_digit,
       lpad(regexp_replace(raw_body, '^0+', ''), 10, '0') AS padded,
       CASE WHEN raw_body IS NOT NULL
            THEN regexp_replace(raw_body, '^0+', '') || coalesce(replace(check_digit, 'K', '1'), '') END AS match_key
FROM b
"""


# ---------------------------------------------------------------------------
# checks over the raw feed
# ---------------------------------------------------------------------------

# Rules checked on every feed row: name and the condition that makes a row fail.
def feed_rules() -> list[tuple[str, Column]]:
    period, start = F.col("period"), F.col("start_ts")
    return [
        ("ID_NOT_NULL", F.col("interaction_id").isNull()),
        ("PERIOD_VALID", ~is_valid_period_text(period)),
        ("MEDIA_ALLOWED", ~F.coalesce(F.col("media").isin("VOICE", "CHAT"), F.lit(False))),
        ("DIRECTION_ALLOWED", ~F.coalesce(F.col("direction").isin("INBOUND", "OUTBOUND"), F.lit(False))),
        ("ANI_PATTERN", F.col("ani").isNotNull() & ~F.col("ani").rlike(r"^\+?[0-9]{9,12}$")),
        ("PERIOD_MATCHES_START", ~period.eqNullSafe(F.date_format(start, "yyyyMM"))),
        ("ORDER_OF_TIMES", F.coalesce(F.col("end_ts") < start, F.lit(False))),
    ]


SAMPLE_BUCKETS = 1024


def rule_violations(df: DataFrame, rules: list[tuple[str, Column]], id_col: str,
                    n_samples: int = 5) -> DataFrame:
    """One row per rule with its failure count and up to ``n_samples`` failing ids.

    Everything is counted in one pass. Samples are drawn without collecting a
    rule's failures in one place: the ids are spread over a fixed number of
    residue classes, the smallest failing id of each class is kept, and the
    smallest of those (a bounded list) become the samples.
    """
    flags = df.select(F.pmod(F.col(id_col), F.lit(SAMPLE_BUCKETS)).alias("__b"), F.col(id_col).alias("__id"),
                      *[cond.alias(f"__f{i}") for i, (_, cond) in enumerate(rules)])
    per_bucket = flags.groupBy("__b").agg(
        *[F.count_if(F.col(f"__f{i}")).alias(f"__n{i}") for i in range(len(rules))],
        *[F.min(F.when(F.col(f"__f{i}"), F.col("__id"))).alias(f"__s{i}") for i in range(len(rules))])
    totals = per_bucket.agg(
        *[F.sum(f"__n{i}").alias(f"__n{i}") for i in range(len(rules))],
        *[F.slice(F.array_sort(F.collect_list(f"__s{i}")), 1, n_samples).alias(f"__s{i}")
          for i in range(len(rules))])
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"),
                                           F.coalesce(F.col(f"__n{i}"), F.lit(0)).cast("bigint").alias("n_failed"),
                                           F.coalesce(F.col(f"__s{i}"), F.array().cast("array<bigint>"))
                                           .cast("array<bigint>").alias("samples"))
                                  for i, (name, _) in enumerate(rules)]))
    return totals.select(stacked.alias("r")).select("r.rule", "r.n_failed", "r.samples")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the feed's not-null, allowed-value, pattern and period rules."""
    return rule_violations(read_table(spark, root, "call_records"), feed_rules(), "interaction_id")


_RULE_SQL = [
    ("ID_NOT_NULL", "interaction_id IS NULL"),
    ("PERIOD_VALID", "NOT coalesce(regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])'), false)"),
    ("MEDIA_ALLOWED", "NOT coalesce(media IN ('VOICE', 'CHAT'), false)"),
    ("DIRECTION_ALLOWED", "NOT coalesce(direction IN ('INBOUND', 'OUTBOUND'), false)"),
    ("ANI_PATTERN", "ani IS NOT NULL AND NOT regexp_full_match(ani, '\\+?[0-9]{9,12}')"),
    ("PERIOD_MATCHES_START", "period IS DISTINCT FROM strftime(start_ts, '%Y%m')"),
    ("ORDER_OF_TIMES", "coalesce(end_ts < start_ts, false)"),
]

CHECK_CONSTRAINTS_SQL = "WITH f AS (SELECT interaction_id % 1024 AS b, interaction_id AS id, " + ", ".join(
    f"({cond}) AS f{i}" for i, (_, cond) in enumerate(_RULE_SQL)) + " FROM call_records),\n" + \
    "pb AS (SELECT b, " + ", ".join(
        f"count_if(f{i}) AS n{i}, min(CASE WHEN f{i} THEN id END) AS s{i}" for i in range(len(_RULE_SQL))) + \
    " FROM f GROUP BY b)\n" + " UNION ALL ".join(
        f"SELECT '{name}' AS rule, CAST(coalesce(sum(n{i}), 0) AS BIGINT) AS n_failed, "
        f"coalesce(list_sort(list(s{i}) FILTER (WHERE s{i} IS NOT NULL))[1:5], []::BIGINT[]) AS samples FROM pb"
        for i, (name, _) in enumerate(_RULE_SQL))


# The feed layout a downstream table expects: the documented columns with
# t_talk widened to bigint, an extra customer_segment, and no loaded_at.
EXPECTED_FEED_SPEC = tuple(
    spec for c in CALL_FEED_SPEC if c.name != "loaded_at"
    for spec in ((ColumnSpec("t_talk", "bigint"),) if c.name == "t_talk" else
                 (c, ColumnSpec("customer_segment", "string")) if c.name == "customer_tax_id" else (c,))
)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the live call feed layout and the expected spec."""
    calls = read_table(spark, root, "call_records")
    return compare_schema(spark, calls.schema, EXPECTED_FEED_SPEC)
