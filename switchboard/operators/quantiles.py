"""Exact quantiles per group without holding a group's values in one place.

The rows are sorted globally by (group, value) with a range-partitioned sort,
so a large group spreads over many tasks. Each row then gets its position in
that order: its partition's row offset (from per-partition counts, a table
with one row per partition) plus its place within the partition. A group's
first position turns positions into ranks, and the quantile is read from the
one or two ranks it needs, with linear interpolation between closest ranks
(position 1 + (n - 1) q).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchboard.operators.stages import materialize


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with one column per entry of ``quantiles`` (name ->
    q in [0, 1]); NULL values are ignored and a group without values is absent."""
    rows = df.select(*groups, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    ordered = rows.orderBy(*groups, "__v").select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
    # Positions must come from one evaluation of the sort: checkpoint it, or
    # keep it persisted when no checkpoint folder is configured.
    staged = materialize(ordered)
    ordered = staged if staged is not ordered else ordered.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"), F.min("__mid").alias("__first_mid"))
    # One row per partition: the running offset is a bounded window.
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    indexed = ordered.join(F.broadcast(offsets.select("__pid", "__offset", "__first_mid")), "__pid") \
        .withColumn("__pos", F.col("__offset") + F.col("__mid") - F.col("__first_mid"))
    spans = indexed.groupBy(*groups).agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__n"))
    wanted = []
    for name, q in quantiles.items():
        h = (F.col("__n") - 1) * F.lit(float(q))
        wanted.append(F.struct(F.lit(name).alias("q"), F.floor(h).cast("long").alias("lo"),
                               F.ceil(h).cast("long").alias("hi"), (h - F.floor(h)).alias("frac")))
    targets = spans.select(*groups, "__start", F.explode(F.array(*wanted)).alias("__t")) \
        .select(*groups, "__start", "__t.q", "__t.lo", "__t.hi", "__t.frac")
    ends = targets.select(*groups, "q", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), (F.col("__start") + F.col("lo")).alias("__pos")),
        F.struct(F.lit("hi").alias("side"), (F.col("__start") + F.col("hi")).alias("__pos")))).alias("__e")) \
        .select(*groups, "q", "frac", "__e.side", "__e.__pos")
    picked = ends.join(indexed.select(*groups, "__pos", "__v"), [*groups, "__pos"])
    both = picked.groupBy(*groups, "q", "frac").agg(
        F.max(F.when(F.col("side") == "lo", F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("side") == "hi", F.col("__v"))).alias("__hi"))
    value_at = F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("frac")
    return both.groupBy(*groups).pivot("q", list(quantiles)).agg(F.first(value_at))
