"""Data-quality operators: declared column specs, schema comparison and
per-row validation that returns violations as data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.operators.loads import CheckFailed


@dataclass(frozen=True)
class ColumnSpec:
    """Declared column: name, Spark SQL type, optional width and failure policy.

    ``on_error`` is 'fail' (abort the load) or 'null' (give NULL and count).
    ``on_overflow`` is 'fail', 'null' (keep the row, NULL the value) or
    'truncate' for text longer than ``width``.
    """

    name: str
    dtype: str
    width: int | None = None
    on_error: str = "fail"
    on_overflow: str = "fail"
    source: str | None = None


def spec_schema(specs: Sequence[ColumnSpec]) -> T.StructType:
    """StructType of a column spec list."""
    return T.StructType([T.StructField(s.name, T._parse_datatype_string(s.dtype), True) for s in specs])


COMPARE_SCHEMA_TYPE = "column_name string, issue string, expected string, actual string"


def schema_findings(actual: T.StructType, specs: Sequence[ColumnSpec]) -> list[tuple]:
    """Findings of comparing a live schema with a spec; names ignore case.

    MISSING: in the spec only. EXTRA: in the table only. RETYPED: types
    differ. MOVED: present in both but at another position among the columns
    both have. NARROWER: a text column with a declared width... is reported by
    the data checks, not here, as Parquet carries no widths.
    """
    live = {f.name.lower(): f for f in actual.fields}
    declared = {s.name.lower(): s for s in specs}
    out = []
    for s in specs:
        if s.name.lower() not in live:
            out.append((s.name, "MISSING", s.dtype, None))
    for f in actual.fields:
        if f.name.lower() not in declared:
            out.append((f.name, "EXTRA", None, f.dataType.simpleString()))
    for s in specs:
        f = live.get(s.name.lower())
        if f is not None:
            want = T._parse_datatype_string(s.dtype).simpleString()
            if f.dataType.simpleString() != want:
                out.append((s.name, "RETYPED", want, f.dataType.simpleString()))
    common_spec = [s.name.lower() for s in specs if s.name.lower() in live]
    common_live = [f.name.lower() for f in actual.fields if f.name.lower() in declared]
    for pos, name in enumerate(common_spec):
        if common_live.index(name) != pos:
            out.append((declared[name].name, "MOVED", str(pos + 1), str(common_live.index(name) + 1)))
    return out


def compare_schema(spark: SparkSession, actual: T.StructType, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Schema findings as a DataFrame (see ``schema_findings``)."""
    return spark.createDataFrame(schema_findings(actual, specs), COMPARE_SCHEMA_TYPE)


def require_schema(df: DataFrame, specs: Sequence[ColumnSpec]) -> None:
    """Raise ``CheckFailed`` when ``df`` does not have the declared layout."""
    findings = schema_findings(df.schema, specs)
    if findings:
        raise CheckFailed(f"layout differs from the spec: {findings}")


def failed_checks(df: DataFrame, checks: Sequence[tuple[str, str, Column]], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, failed check): ``keep`` columns, column name and reason.

    ``checks`` holds (column name, reason code, failing condition). The
    conditions are evaluated once per row and exploded, so this is a single
    narrow pass over the input.
    """
    entries = F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(reason).alias("reason")))
                        for col, reason, cond in checks])
    failures = F.filter(entries, lambda e: e.isNotNull())
    return df.select(*keep, F.explode(failures).alias("__f")) \
        .select(*keep, "__f.column_name", "__f.reason")


def split_valid(df: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Rows passing every check, and rows failing any, with the failures listed."""
    any_failed = F.lit(False)
    for _, _, cond in checks:
        any_failed = any_failed | F.coalesce(cond, F.lit(False))
    return df.filter(~any_failed), df.filter(any_failed)


def duplicate_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values occurring more than once, with their row count."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1) \
        .select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"), "n")
