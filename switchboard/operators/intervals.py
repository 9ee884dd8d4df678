"""How many other intervals each interval overlaps, without building a pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.operators.stages import materialize


def overlap_counts(intervals: DataFrame, keys: Sequence[str], start: str, end: str, out: str) -> DataFrame:
    """``keys`` and ``out``: how many other rows strictly overlap each row (every start lies before its end).

    What overlaps an interval has started before its end and has not ended by its start. All starts and ends are
    sorted by time, ends first; running counts along that order give both numbers. The order is range-partitioned, and
    what the partitions before a row's own hold is known from one row of counts each.
    """
    events = intervals.select(*keys, F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("opens")), F.struct(F.col(end).alias("at"), F.lit(0).alias("opens")))).alias("e")) \
        .select(*keys, "e.at", "e.opens")
    order = ["at", "opens", *keys]
    ordered = events.repartitionByRange(*order).sortWithinPartitions(*order).select(
        *keys, "opens", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    # Places must come from one evaluation of the sort.
    staged = materialize(ordered)
    ordered = staged if staged is not ordered else ordered.persist(StorageLevel.MEMORY_AND_DISK)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = ordered.groupBy("part").agg(F.sum("opens").alias("s"), F.sum(1 - F.col("opens")).alias("e")).select(
        "part", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("starts"), F.coalesce(F.sum("e").over(before), F.lit(0)).alias("ends"))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    opened, closed = F.sum("opens").over(earlier), F.sum(1 - F.col("opens")).over(earlier)
    counted = ordered.withColumn("opened", opened).withColumn("closed", closed).join(F.broadcast(held), "part")
    # At an interval's end count the starts so far, at its start take off the ends so far; the interval itself is no other.
    part = F.when(F.col("opens") == 0, F.col("starts") + F.col("opened")).otherwise(-F.col("ends") - F.col("closed"))
    return counted.groupBy(*keys).agg((F.sum(part) - 1).alias(out))
