"""Join helpers that keep row counts and avoid hot partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots that keys are hashed to, 64 to a row: the table of them stays below 20 MB, however many keys there are.
SLOTS = 1 << 25


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join on ``keys`` where rows with a NULL key bypass the shuffle.

    A NULL key never matches, yet a plain join hashes every such row to the
    same partition; when a large share of the rows has no key (calls without a
    customer id, say) that partition holds them all. Here they are appended
    with NULL right-hand columns instead. ``right`` should hold one row per
    key, so the result has one row per left row.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    extra = [f for f in right.schema.fields if f.name not in keys]
    joined = left.filter(has_key).join(right, list(keys), "left")
    bypass = left.filter(~has_key).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return joined.unionByName(bypass)


def match_by_slot(rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi") -> DataFrame:
    """``rows`` that may have a match in ``keys`` (``left_semi``), or those that surely have none (``left_anti``).

    Spark shuffles both sides of a large join. Where few of the rows match,
    this leaves out most others first: executors receive the hash slots that
    the keys fill, and no row is shuffled. No match is lost (NULL matches
    NULL), but some rows without one stay, so an exact join must follow.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(SLOTS))
    filled = (keys.select(slot.alias("__slot")).groupBy(F.shiftright("__slot", 6).alias("__word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(__slot % 64 AS int)))").alias("__bits")))
    taken = F.getbit("__bits", (slot % 64).cast("int")) == 1
    return rows.join(F.broadcast(filled), (F.shiftright(slot, 6) == F.col("__word")) & taken, how)
