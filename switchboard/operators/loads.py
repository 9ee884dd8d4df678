"""Load patterns over ordinary partitioned Parquet tables.

A load replaces whole partitions with Spark's dynamic partition overwrite: the
new files are written aside and moved in when the job commits, and all other
partitions stay as they are. Checks run before a load writes anything. A table
that is replaced whole is first written to the shared checkpoint folder, so it
may be computed from its own old rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.time import fixed_moment
from switchboard.session import checkpoint_dir


class CheckFailed(RuntimeError):
    """A validation step found rows that must not be loaded."""


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, None when nothing was loaded yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` written once to the shared checkpoint folder and read from there.

    The copy is removed after use; when the block fails it stays for recovery."""
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    yield spark.read.schema(rows.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Make ``rows`` the whole content of the table at ``path``; returns the path."""
    if read_stored(rows.sparkSession, path) is None:
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        with staged(rows) as ready:
            ready.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return path


def overwrite_periods(batch: DataFrame, path: str, period_col: str) -> None:
    """Replace just the periods that ``batch`` delivers in the partitioned
    Parquet table at ``path``; the folders of all other periods stay as they are.

    ``batch`` may be computed from the table itself. Large periods are split
    over several tasks and small ones share a task."""
    batch.hint("rebalance", period_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(period_col).parquet(path)


def replace_partitions(rows: DataFrame, path: str, column: str, scope: Column) -> str:
    """Make ``rows`` the whole content of the partitions that meet ``scope``.

    Stored partitions in scope that ``rows`` lacks are left without rows, which
    a dynamic overwrite alone would keep."""
    spark = rows.sparkSession
    stored = read_stored(spark, path)
    with staged(rows) as ready:
        gone = [] if stored is None else stored.filter(scope).select(column).distinct() \
            .join(ready.select(column).distinct(), column, "left_anti").collect()
        overwrite_periods(ready, path, column)
    for (value,) in gone:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        spark.createDataFrame([], stored.drop(column).schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={folder}")
    return path


def replace_from_period(batch: DataFrame, path: str, period_col: str, cut) -> str:
    """Replace all periods from ``cut`` on; stored later periods that the batch lacks end up empty."""
    return replace_partitions(batch.filter(F.col(period_col) >= F.lit(cut)), path, period_col, F.col(period_col) >= F.lit(cut))


def replace_periods(batch: DataFrame, path: str, period_col: str, floor=None) -> str:
    """Replace only the periods present in the batch; with a retention ``floor``, rows below it
    or without a period go from the table and the batch."""
    if floor is None:
        overwrite_periods(batch, path, period_col)
        return path
    expired = F.col(period_col).isNull() | (F.col(period_col) < F.lit(floor))
    return replace_partitions(batch.filter(~expired), path, period_col, expired)


def replace_time_range(batch: DataFrame, path: str, ts_col: str, start: dt.datetime, end: dt.datetime) -> str:
    """Replace the half-open range ``[start, end)``; batch rows outside it are ignored.

    The table is partitioned by ``month`` (yyyyMM of ``ts_col``), and only the months of the range are rewritten."""
    inside = (F.col(ts_col) >= fixed_moment(start)) & (F.col(ts_col) < fixed_moment(end))
    rows = batch.filter(inside).withColumn("month", F.date_format(ts_col, "yyyyMM").cast("int"))
    reach = F.col("month").between(start.year * 100 + start.month, end.year * 100 + end.month)
    stored = read_stored(batch.sparkSession, path)
    if stored is not None:
        rows = rows.unionByName(stored.filter(reach & ~inside))
    return replace_partitions(rows, path, "month", reach)


def replace_by_key(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the batch.

    Several batch rows per key are allowed and all go in.
    """
    if target is None:
        return batch
    batch_keys = batch.select(*keys).distinct()
    return target.join(batch_keys, on=list(keys), how="left_anti").unionByName(batch)


def anti_join_null_safe(batch: DataFrame, loaded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is absent from ``loaded``; NULL matches NULL.

    Duplicates inside the batch all survive.
    """
    ref = loaded.select(*keys).distinct()
    ref = ref.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = batch[k].eqNullSafe(ref[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return batch.join(ref, on=cond, how="left_anti")


def missing_rows(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 parents: DataFrame | None = None, parent_key: str | None = None) -> DataFrame:
    """Batch rows whose parent exists and whose key (NULL-safe) the target
    lacks: what an insert-only merge adds. Duplicates inside the batch all stay."""
    fresh = batch
    if parents is not None and parent_key is not None:
        fresh = fresh.join(parents.select(parent_key).distinct(), on=parent_key, how="left_semi")
    return fresh if target is None else anti_join_null_safe(fresh, target, keys)


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "key") -> None:
    """Raise ``CheckFailed`` when a key repeats in ``df``."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise CheckFailed(f"{what} repeats: {[tuple(r[:len(keys)]) for r in dup]}")


#: Partition column of tables that are merged by key.
BUCKET = "key_bucket"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The partition of a row in a table that is merged by ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def append_buckets(rows: DataFrame, path: str, keys: Sequence[str], buckets: int = 64) -> str:
    """Add ``rows`` to a table partitioned by a hash of its key; stored files stay as they are."""
    rows.withColumn(BUCKET, key_bucket(keys, buckets)).hint("rebalance", BUCKET) \
        .write.mode("append").partitionBy(BUCKET).parquet(path)
    return path


def upsert_buckets(batch: DataFrame, path: str, keys: Sequence[str],
                   merge: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int = 64) -> str:
    """Merge ``batch`` into a table partitioned by a hash of its key, rewriting
    only the partitions that hold batch keys.

    ``merge(old, batch)`` returns the new rows of those partitions and must keep
    every key. A table keeps its number of ``buckets`` for life. Loading a batch
    again gives the same table when ``merge`` is idempotent.
    """
    bucket = key_bucket(keys, buckets)
    old = read_stored(batch.sparkSession, path)
    if old is not None:
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most one value per bucket
        old = old.filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
    overwrite_periods(merge(old, batch).withColumn(BUCKET, bucket), path, BUCKET)
    return path
