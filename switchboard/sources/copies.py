"""Copies of whole tables, or of their rows from a period onward, between
storage locations: Parquet folders, or a database reached over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.loads import publish


def rows_to_copy(df: DataFrame, period_col: str | None = None, from_period=None) -> DataFrame:
    """The whole table, or its rows at or after ``from_period``."""
    if period_col is None or from_period is None:
        return df
    return df.filter(F.col(period_col) >= F.lit(from_period))


def copy_table(source: DataFrame, target_root: str, period_col: str | None = None, from_period=None,
               partition_by: tuple[str, ...] = ()) -> str:
    """Copy a table (schema included) to a Parquet table."""
    return publish(rows_to_copy(source, period_col, from_period), target_root, partition_by)


def column_types_ddl(df: DataFrame) -> str:
    """``createTableColumnTypes`` text that recreates the table definition on
    the target database (text columns keep their longest width)."""
    widths = df.agg(*[F.max(F.length(f.name)).alias(f.name) for f in df.schema.fields
                      if f.dataType.simpleString() == "string"]).first() if any(
        f.dataType.simpleString() == "string" for f in df.schema.fields) else None
    parts = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            parts.append(f"{f.name} VARCHAR({max(1, (widths[f.name] or 1))})")
    return ", ".join(parts)


def copy_to_database(source: DataFrame, url: str, table: str, properties: dict[str, str],
                     period_col: str | None = None, from_period=None, batch_size: int = 5000) -> None:
    """Append a table, or its rows from a period onward, to a database table in
    batches; the table is created with text widths taken from the data."""
    rows = rows_to_copy(source, period_col, from_period)
    rows.write.mode("append").option("batchsize", batch_size) \
        .option("createTableColumnTypes", column_types_ddl(rows)).jdbc(url, table, properties=properties)


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                        partition_column: str | None = None, lower=None, upper=None,
                        partitions: int = 8) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
