"""Incremental ingestion with Structured Streaming.

A landing folder receives extract files over the day. A file stream picks up
what is new, and each micro-batch is merged into a target table
with a merge that is idempotent: replaying a batch, or restarting after a
stop, gives the same table. The stream's checkpoint records which files were
committed, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.dedup import latest_per_key
from switchboard.operators.joins import match_by_slot
from switchboard.operators.loads import BUCKET, append_buckets, read_stored, staged, upsert_buckets

COMMENT_KEY = ["case_number", "author", "created_at", "body"]
CASE_ORDER = ["last_modified_at", "extracted_at", "status"]


def merge_comments(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add the comments of a batch that are not stored yet; each keeps its earliest load,
    in whatever order the extracts arrive."""
    both = batch if target is None else target.unionByName(batch)
    return both.groupBy(*COMMENT_KEY).agg(F.min("loaded_at").alias("loaded_at"))


def insert_comments(batch: DataFrame, path: str, buckets: int = 64) -> None:
    """Add to the table at ``path`` the comments of a batch that it lacks.

    Stored comments are read but neither shuffled nor written again, so a batch costs
    what it holds, however large the table is. Only where a batch brings an earlier load
    of a stored comment are the partitions of such comments rewritten.
    """
    stored, columns = read_stored(batch.sparkSession, path), [*COMMENT_KEY, "loaded_at"]
    rows = batch.select(*columns, F.lit(False).alias("known"))
    if stored is not None:
        rows = rows.unionByName(match_by_slot(stored, batch, COMMENT_KEY).select(*columns, F.lit(True).alias("known")))
    merged = rows.groupBy(*COMMENT_KEY).agg(F.min("loaded_at").alias("loaded_at"), F.max("known").alias("known"),
                                            F.min(F.when(F.col("known"), F.col("loaded_at"))).alias("since"))
    with staged(merged.filter(~F.col("known") | ~F.col("loaded_at").eqNullSafe(F.col("since")))) as changes:
        earlier = changes.filter("known").select(*columns)
        if not earlier.isEmpty():
            upsert_buckets(earlier, path, ["case_number"], merge_comments, buckets)
        append_buckets(changes.filter("not known").select(*columns), path, ["case_number"], buckets)


CASE_COLUMNS = ["case_number", "status", "owner_name", "last_modified_at", "extracted_at"]


def merge_case_versions(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Replace a case only when the batch holds a later version
    (last_modified_at, then extracted_at, then status)."""
    rows = batch.select(*CASE_COLUMNS)
    both = rows if target is None else target.select(*CASE_COLUMNS).unionByName(rows)
    return latest_per_key(both, ["case_number"], CASE_ORDER)


def merge_stream(spark: SparkSession, landing: str, schema, checkpoint: str, target_root: str,
                 rows_of: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], object],
                 files_per_batch: int) -> DataFrame:
    """Process every file that has landed, batch by batch, then stop; returns the target.

    ``rows_of`` picks a batch's rows for the target, which is bucketed by case
    number, and ``merge`` brings them into it. ``trigger(availableNow=True)`` makes the run finite, so the
    same code serves scheduled intraday runs and catch-up after a stop.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = rows_of(batch)
        if not rows.isEmpty():
            merge(rows)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()
    stored = read_stored(spark, target_root)
    return stored.drop(BUCKET) if stored is not None else rows_of(spark.createDataFrame([], schema))


def ingest_comments(spark: SparkSession, landing: str, checkpoint: str, target_root: str,
                    known_cases: DataFrame, schema, files_per_batch: int = 1, buckets: int = 64) -> DataFrame:
    """Stream comment extracts into the comments of known cases; returns the target."""
    cases = known_cases.select("case_number").distinct()

    def rows_of(batch: DataFrame) -> DataFrame:
        return batch.select(*COMMENT_KEY, "loaded_at").join(cases, "case_number", "left_semi")

    return merge_stream(spark, landing, schema, checkpoint, target_root, rows_of,
                        lambda rows: insert_comments(rows, target_root, buckets), files_per_batch)


def upsert_cases(spark: SparkSession, landing: str, checkpoint: str, target_root: str, schema,
                 files_per_batch: int = 1, buckets: int = 64) -> DataFrame:
    """Stream case extracts keeping one current row per case; returns the target."""
    def merge(rows: DataFrame) -> None:
        upsert_buckets(rows, target_root, ["case_number"], merge_case_versions, buckets)

    return merge_stream(spark, landing, schema, checkpoint, target_root, lambda batch: batch.select(*CASE_COLUMNS),
                        merge, files_per_batch)
