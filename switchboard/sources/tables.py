"""Access to the landed extract tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    The scan is lazy: Catalyst pushes column pruning and filters of the
    calling job into the Parquet reader.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
