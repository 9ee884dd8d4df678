"""Type and width inference for all-text extracts before their table is created."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
UNBOUNDED_ABOVE = 2000
WIDTH_MARGIN = 10


def infer_types(text: DataFrame) -> DataFrame:
    """Per column of an all-text frame: 'int', 'float', 'datetime' or 'text'
    and, for text, the width (longest value + 10, NULL above 2000).

    Blank values count as NULL. A column is int when every value is an
    integer, float when every value is a number, datetime when every value
    reads as 'yyyy-MM-dd HH:mm:ss'; all-NULL columns are text of width 10.
    Everything is measured in one aggregation pass.
    """
    aggs = []
    for c in text.columns:
        v = F.when(F.trim(F.col(f"`{c}`")) != "", F.col(f"`{c}`"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count_if(v.rlike(INTEGER_PATTERN)).alias(f"{c}__int"),
            F.count_if(v.rlike(NUMBER_PATTERN)).alias(f"{c}__num"),
            F.count_if(F.try_to_timestamp(v, F.lit(DATETIME_FORMAT)).isNotNull()).alias(f"{c}__dt"),
            F.coalesce(F.max(F.length(v)), F.lit(0)).alias(f"{c}__len"),
        ]
    stats = text.agg(*aggs)
    rows = []
    for c in text.columns:
        n, i, num, d, ln = (F.col(f"{c}__{k}") for k in ("n", "int", "num", "dt", "len"))
        inferred = (F.when(n == 0, F.lit("text")).when(i == n, F.lit("int")).when(num == n, F.lit("float"))
                     .when(d == n, F.lit("datetime")).otherwise(F.lit("text")))
        width = F.when((inferred == "text") & (ln + WIDTH_MARGIN <= UNBOUNDED_ABOVE), ln + WIDTH_MARGIN)
        rows.append(F.struct(F.lit(c).alias("column_name"), inferred.alias("inferred"),
                             width.cast("int").alias("width")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def create_table_ddl(inferred: DataFrame, table: str) -> str:
    """CREATE TABLE statement for the inferred columns (a handful of rows)."""
    types = {"int": "BIGINT", "float": "DOUBLE", "datetime": "TIMESTAMP"}
    cols = []
    for r in inferred.collect():
        t = types.get(r["inferred"]) or (f"VARCHAR({r['width']})" if r["width"] else "STRING")
        cols.append(f"`{r['column_name']}` {t}")
    return f"CREATE TABLE {table} ({', '.join(cols)})"
