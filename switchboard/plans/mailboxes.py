"""The mailbox dimension: who sits behind each mailbox today, under a key that never changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.operators.loads import publish, read_stored
from switchboard.plans.mail import seat_of
from switchboard.sources.tables import read_table

ATTRIBUTES = ("place", "agent_name", "supervisor_name", "source")
#: Slices in which new members are numbered side by side.
SLICES = 1024


def numbered(members: DataFrame, column: str, start: int, out: str) -> DataFrame:
    """Distinct ``column`` values with consecutive numbers after ``start`` in ``out``.

    Values are numbered within slices by hash; what the slices before a value's own
    hold is known from counts, so no task sees all values.
    """
    rows = members.select(column).distinct().withColumn("slice", F.pmod(F.xxhash64(column), F.lit(SLICES)))
    before = rows.groupBy("slice").agg(F.count("*").alias("own")).select(
        "slice", (F.sum("own").over(Window.orderBy("slice")) - F.col("own")).alias("before"))  # at most SLICES rows
    place = F.row_number().over(Window.partitionBy("slice").orderBy(column))
    return rows.withColumn("place", place).join(F.broadcast(before), "slice").select(
        column, (F.col("before") + F.col("place") + start).cast("int").alias(out))


def current_mailboxes(messages: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per mailbox with its seat and who works there.

    The latest staff record of the seat decides ('STAFF'); a seat without one takes the agent of the mailbox's
    latest message ('MENSAJE') and has no supervisor. Mailboxes compare without outer spaces and case.
    """
    latest = messages.groupBy(F.lower(F.trim("mailbox")).alias("mailbox")).agg(F.min(F.struct(
        (-F.unix_micros(F.col("sent_local").cast("timestamp"))).alias("newest"), "message_id",
        F.col("agent_name").isNull().alias("unnamed"), F.trim("agent_name").alias("agent_name"))).alias("m"))
    seats = staff.filter(F.col("place").isNotNull()).groupBy(F.upper(F.trim("place")).alias("place")).agg(F.min(F.struct(
        (-F.col("period")).alias("newest"), "login_id", F.trim("agent_name").alias("agent_name"),
        F.trim("supervisor_name").alias("supervisor_name"))).alias("s"))
    found = F.col("s").isNotNull()
    return latest.withColumn("place", seat_of(F.col("mailbox"))).join(seats, "place", "left").select(
        "mailbox", "place", F.when(found, F.col("s.agent_name")).otherwise(F.col("m.agent_name")).alias("agent_name"),
        F.col("s.supervisor_name").alias("supervisor_name"), F.when(found, "STAFF").otherwise("MENSAJE").alias("source"))


def updated_mailboxes(known: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """The dimension after a load: known mailboxes keep their key and take the fresh attributes, new ones get the
    next keys, and none disappears."""
    if known is None:
        return fresh.join(numbered(fresh, "mailbox", 0, "mailbox_key"), "mailbox").select("mailbox", "mailbox_key", *ATTRIBUTES)
    top = known.agg(F.max("mailbox_key")).first()[0] or 0
    new = numbered(fresh.join(known, "mailbox", "left_anti"), "mailbox", top, "mailbox_key")
    keys = known.select("mailbox", "mailbox_key", F.struct(*ATTRIBUTES).alias("old")).unionByName(new, allowMissingColumns=True)
    both = keys.join(fresh.select("mailbox", F.struct(*ATTRIBUTES).alias("new")), "mailbox", "left")
    return both.withColumn("now", F.coalesce("new", "old")).select("mailbox", "mailbox_key", *(F.col(f"now.{a}").alias(a) for a in ATTRIBUTES))


def load_mailboxes(messages: DataFrame, staff: DataFrame, target_root: str) -> str:
    """Update the stored dimension in place from the messages and staff list of a load."""
    return publish(updated_mailboxes(read_stored(messages.sparkSession, target_root), current_mailboxes(messages, staff)), target_root)


def mailbox_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The dimension as a first load of all messages makes it."""
    return updated_mailboxes(None, current_mailboxes(read_table(spark, root, "mail_messages"), read_table(spark, root, "staff_months")))


# All but the keys, which are free to choose.
MAILBOX_ATTRIBUTES_SQL = """
WITH m AS (SELECT lower(trim(mailbox)) AS mailbox, trim(agent_name) AS agent_name,
                  row_number() OVER (PARTITION BY lower(trim(mailbox)) ORDER BY sent_local DESC, message_id, trim(agent_name) NULLS LAST) AS rn
           FROM mail_messages),
b AS (SELECT *, nullif(upper(regexp_extract(mailbox, 'buzon\\.([^@]+)@', 1)), '') AS place FROM m WHERE rn = 1),
s AS (SELECT upper(trim(place)) AS place, trim(agent_name) AS agent_name, trim(supervisor_name) AS supervisor_name,
             row_number() OVER (PARTITION BY upper(trim(place)) ORDER BY period DESC, login_id) AS rn
      FROM staff_months WHERE place IS NOT NULL)
SELECT b.mailbox, b.place, CASE WHEN s.rn = 1 THEN s.agent_name ELSE b.agent_name END AS agent_name, s.supervisor_name,
       CASE WHEN s.rn = 1 THEN 'STAFF' ELSE 'MENSAJE' END AS source
FROM b LEFT JOIN s ON b.place = s.place AND s.rn = 1
"""
