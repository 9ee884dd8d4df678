"""Customer portfolio jobs: checks on the monthly snapshot, the validity
history of who held each customer (slowly changing dimension, type 2), the
membership status of a snapshot and duplicate-key reports.

History runs are computed per customer with windows over its snapshot
months; a customer has at most one row per month, so no window partition
grows beyond the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchboard.functions.time import is_valid_period_text
from switchboard.operators.loads import CheckFailed, publish, read_stored, replace_partitions
from switchboard.operators.quality import duplicate_keys
from switchboard.sources.tables import read_table

KEY = "customer_tax_id"
ATTRIBUTES = ("customer_name", "segment", "subsegment", "place", "agent_login", "supervisor_login", "status")


def one_row_per_key_period(snapshots: DataFrame) -> DataFrame:
    """Snapshots with exact repeats once and, when a customer repeats in a
    month with different values, the row with the smallest agent_login (then
    the most complete row)."""
    rest = [c for c in ATTRIBUTES if c != "agent_login"]
    order = [F.col("agent_login")]
    for c in rest:
        order += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c)]
    best = snapshots.groupBy("period", KEY).agg(F.min(F.struct(*order)).alias("__r"))
    return best.select("period", KEY, *[F.col(f"__r.{c}").alias(c) for c in ATTRIBUTES])


def snapshot_checks(snapshots: DataFrame) -> dict:
    """Counts of failed checks on a snapshot batch: NULL key, invalid period,
    empty batch and repeated keys."""
    totals = snapshots.agg(
        F.count_if(F.col(KEY).isNull()).alias("null_key"),
        F.count_if(~is_valid_period_text(F.col("period").cast("string"))).alias("bad_period"),
        F.count(F.lit(1)).alias("rows")).first().asDict()
    totals["dup_keys"] = duplicate_keys(snapshots, ["period", KEY], "portfolio_snapshots").count()
    return totals


def require_valid_snapshot(snapshots: DataFrame) -> dict:
    """Raise ``CheckFailed`` when the batch is empty, has a NULL key or an
    invalid period; report repeated keys (they are resolved, not fatal)."""
    r = snapshot_checks(snapshots)
    if r["rows"] == 0 or r["null_key"] > 0 or r["bad_period"] > 0:
        raise CheckFailed(f"portfolio snapshot failed its checks: {r}")
    return r


def _attr_key():
    return F.struct(*[F.col(c) for c in ATTRIBUTES])


def validity_history(snapshots: DataFrame) -> DataFrame:
    """Validity history of every customer over all snapshots.

    One row per uninterrupted run of equal attributes (compared NULL-safely):
    valid_from is the first day of its first month; valid_to is the day
    before the first month where the customer changed or was absent, NULL
    when the run is still open in the newest month. A customer who leaves
    and returns opens a new row.
    """
    rows = one_row_per_key_period(snapshots)
    months = rows.select("period").distinct()
    seq = months.withColumn("__seq", F.row_number().over(Window.orderBy("period")))
    ranked = rows.join(F.broadcast(seq), "period")
    w = Window.partitionBy(KEY).orderBy("__seq")
    prev_seq = F.lag("__seq").over(w)
    prev_attr = F.lag(_attr_key()).over(w)
    starts = ranked.withColumn("__new", F.when(prev_seq.isNull() | (prev_seq != F.col("__seq") - 1)
                                               | ~prev_attr.eqNullSafe(_attr_key()), 1).otherwise(0))
    islands = starts.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = islands.groupBy(KEY, "__island").agg(
        F.min(F.struct("__seq", "period", *ATTRIBUTES)).alias("__first"), F.max("__seq").alias("__last_seq"))
    after = seq.select(F.col("__seq").alias("__after_seq"), F.col("period").alias("__after_period"))
    out = runs.join(F.broadcast(after), F.col("__after_seq") == F.col("__last_seq") + 1, "left")
    first_day = F.to_date(F.concat(F.col("__first.period").cast("string"), F.lit("01")), "yyyyMMdd")
    next_day = F.to_date(F.concat(F.col("__after_period").cast("string"), F.lit("01")), "yyyyMMdd")
    return out.select(KEY, *[F.col(f"__first.{c}").alias(c) for c in ATTRIBUTES],
                      first_day.alias("valid_from"), F.date_sub(next_day, 1).alias("valid_to"))


def portfolio_history(spark: SparkSession, root: str) -> DataFrame:
    """Who held each customer, as validity intervals."""
    h = validity_history(read_table(spark, root, "portfolio_snapshots"))
    return h.select(KEY, "agent_login", "segment", "valid_from", "valid_to")


def apply_snapshot(history: DataFrame | None, snapshot: DataFrame, period: int) -> DataFrame:
    """Apply one month's snapshot to a validity history (type 2).

    Open rows whose customer is missing or changed are closed the day before
    the month starts; unchanged open rows stay; new, returning and changed
    customers get a new open row. Closed rows are kept as they are.
    """
    snap = one_row_per_key_period(snapshot.filter(F.col("period") == period)).drop("period")
    start = F.to_date(F.lit(f"{period}01"), "yyyyMMdd")
    fresh = snap.withColumn("valid_from", start).withColumn("valid_to", F.lit(None).cast("date"))
    if history is None:
        return fresh
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    o = open_rows.alias("o")
    n = snap.select(KEY, _attr_key().alias("__attrs")).alias("n")
    j = o.join(n, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "left")
    same = F.col("n.__attrs").isNotNull() & F.col("n.__attrs").eqNullSafe(
        F.struct(*[F.col(f"o.{c}") for c in ATTRIBUTES]))
    kept = j.filter(same).select("o.*")
    ended = j.filter(~same).select("o.*").withColumn("valid_to", F.date_sub(start, 1))
    unchanged_keys = kept.select(KEY)
    opened = fresh.join(unchanged_keys, KEY, "left_anti")
    cols = history.columns
    return closed.select(*cols).unionByName(kept.select(*cols)).unionByName(ended.select(*cols)) \
        .unionByName(opened.select(*cols))


def load_portfolio(snapshots: DataFrame, period: int, current_root: str, history_root: str) -> dict:
    """Check the month's snapshot, replace the current portfolio and apply the
    snapshot to the stored history. A failed check writes nothing.

    The history is partitioned by ``ended``, the month in which a row's validity
    ended (0 while it is open). A load rewrites the open rows and the rows that
    end right before its month; what ended earlier stays as it is.
    """
    batch = snapshots.filter(F.col("period") == period)
    report = require_valid_snapshot(batch)
    publish(one_row_per_key_period(batch), current_root)
    last_month = period - 1 if period % 100 > 1 else period - 89
    touched = F.col("ended").isin(0, last_month)
    history = read_stored(snapshots.sparkSession, history_root)
    changed = apply_snapshot(None if history is None else history.filter(touched).drop("ended"), snapshots, period)
    ended = F.coalesce(F.date_format("valid_to", "yyyyMM").cast("int"), F.lit(0))
    replace_partitions(changed.withColumn("ended", ended), history_root, "ended", touched)
    return report


PORTFOLIO_ROWS_CTE = """rows AS (
    SELECT period, customer_tax_id,
           arg_min({'customer_name': customer_name, 'segment': segment, 'subsegment': subsegment, 'place': place,
                    'agent_login': agent_login, 'supervisor_login': supervisor_login, 'status': status},
                   (agent_login, customer_name IS NULL, customer_name, segment IS NULL, segment,
                    subsegment IS NULL, subsegment, place IS NULL, place, supervisor_login IS NULL, supervisor_login,
                    status IS NULL, status)) AS a
    FROM portfolio_snapshots GROUP BY ALL),
seq AS (SELECT period, row_number() OVER (ORDER BY period) AS s FROM (SELECT DISTINCT period FROM rows))"""

PORTFOLIO_HISTORY_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
r AS (SELECT rows.*, seq.s FROM rows JOIN seq USING (period)),
f AS (SELECT *, CASE WHEN lag(s) OVER w IS NULL OR lag(s) OVER w <> s - 1 OR lag(a) OVER w IS DISTINCT FROM a
                     THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY customer_tax_id ORDER BY s)),
i AS (SELECT *, sum(new) OVER (PARTITION BY customer_tax_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS island FROM f),
g AS (SELECT customer_tax_id, island, min(period) AS first_period, arg_min(a, s) AS a, max(s) AS last_s
      FROM i GROUP BY ALL)
SELECT g.customer_tax_id, g.a.agent_login AS agent_login, g.a.segment AS segment,
       CAST(strptime(CAST(g.first_period AS VARCHAR) || '01', '%Y%m%d') AS DATE) AS valid_from,
       CAST(strptime(CAST(nx.period AS VARCHAR) || '01', '%Y%m%d') - INTERVAL 1 DAY AS DATE) AS valid_to
FROM g LEFT JOIN seq nx ON nx.s = g.last_s + 1
"""


def membership(snapshots: DataFrame, period: int | None = None) -> DataFrame:
    """Status of each customer of month ``period`` against the months before it.

    RETAINED when present in the newest earlier month, NEW when never present
    before, otherwise RETURNING; with the first and last month of the latest
    unbroken run before ``period`` (NULL for NEW). ``period`` defaults to the
    newest month.
    """
    rows = snapshots.select("period", KEY).distinct()
    p = F.lit(period) if period is not None else rows.agg(F.max("period")).first()[0]
    p = F.lit(p) if not hasattr(p, "alias") else p
    current = rows.filter(F.col("period") == p).select(KEY)
    before = rows.filter(F.col("period") < p)
    seq = before.select("period").distinct().withColumn("__seq", F.row_number().over(Window.orderBy("period")))
    last_seq = seq.count()
    ranked = before.join(F.broadcast(seq), "period")
    w = Window.partitionBy(KEY).orderBy("__seq")
    prev = F.lag("__seq").over(w)
    flagged = ranked.withColumn("__new", F.when(prev.isNull() | (prev != F.col("__seq") - 1), 1).otherwise(0))
    islands = flagged.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = islands.groupBy(KEY, "__island").agg(F.min("period").alias("__start"), F.max("period").alias("__end"),
                                                F.max("__seq").alias("__end_seq"))
    latest = runs.groupBy(KEY).agg(F.max(F.struct("__island", "__start", "__end", "__end_seq")).alias("__r")) \
        .select(KEY, F.col("__r.__start").alias("last_start"), F.col("__r.__end").alias("last_end"),
                F.col("__r.__end_seq").alias("__end_seq"))
    out = current.join(latest, KEY, "left")
    status = (F.when(F.col("last_start").isNull(), F.lit("NEW"))
               .when(F.col("__end_seq") == F.lit(last_seq), F.lit("RETAINED"))
               .otherwise(F.lit("RETURNING")))
    return out.select(KEY, status.alias("status"), F.col("last_start").cast("int"), F.col("last_end").cast("int"))


def membership_status(spark: SparkSession, root: str, period: int | None = None) -> DataFrame:
    """Retained, new or returning customers of a portfolio month (default the newest)."""
    return membership(read_table(spark, root, "portfolio_snapshots"), period)


MEMBERSHIP_STATUS_SQL = """
WITH rows AS (SELECT DISTINCT period, customer_tax_id FROM portfolio_snapshots),
p AS (SELECT max(period) AS p FROM rows),
cur AS (SELECT customer_tax_id FROM rows, p WHERE period = p.p),
b AS (SELECT rows.* FROM rows, p WHERE period < p.p),
seq AS (SELECT period, row_number() OVER (ORDER BY period) AS s FROM (SELECT DISTINCT period FROM b)),
r AS (SELECT b.*, seq.s FROM b JOIN seq USING (period)),
f AS (SELECT *, CASE WHEN lag(s) OVER w IS NULL OR lag(s) OVER w <> s - 1 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY customer_tax_id ORDER BY s)),
i AS (SELECT *, sum(new) OVER (PARTITION BY customer_tax_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS island FROM f),
g AS (SELECT customer_tax_id, island, min(period) AS st, max(period) AS en, max(s) AS es FROM i GROUP BY ALL),
l AS (SELECT customer_tax_id, arg_max(st, island) AS st, arg_max(en, island) AS en, arg_max(es, island) AS es
      FROM g GROUP BY 1)
SELECT cur.customer_tax_id,
       CASE WHEN l.st IS NULL THEN 'NEW' WHEN l.es = (SELECT max(s) FROM seq) THEN 'RETAINED' ELSE 'RETURNING' END
           AS status,
       CAST(l.st AS INTEGER) AS last_start, CAST(l.en AS INTEGER) AS last_end
FROM cur LEFT JOIN l ON cur.customer_tax_id = l.customer_tax_id
"""


def unique_key_report(snapshots: DataFrame, staff: DataFrame) -> DataFrame:
    """Keys that repeat where they must be unique: (period, customer) in the
    portfolio and (period, login) in the staff list."""
    return duplicate_keys(snapshots, ["period", KEY], "portfolio_snapshots") \
        .unionByName(duplicate_keys(staff, ["period", "login_id"], "staff_months"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of the portfolio and staff tables."""
    return unique_key_report(read_table(spark, root, "portfolio_snapshots"), read_table(spark, root, "staff_months"))


CHECK_UNIQUE_SQL = """
SELECT 'portfolio_snapshots' AS table_name, CAST(period AS VARCHAR) || '|' || coalesce(customer_tax_id, 'NULL') AS key_value,
       count(*) AS n FROM portfolio_snapshots GROUP BY period, customer_tax_id HAVING count(*) > 1
UNION ALL
SELECT 'staff_months', CAST(period AS VARCHAR) || '|' || coalesce(login_id, 'NULL'), count(*)
FROM staff_months GROUP BY period, login_id HAVING count(*) > 1
"""
