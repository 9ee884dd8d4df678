"""Deduplication operators: keep one row per key by a stated order.

They are written as aggregations rather than windows. An aggregation combines
rows map-side before the shuffle, so a key holding a large share of the rows
(repeated deliveries of the same record) does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   order_names: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    ``order`` is compared left to right, NULL lowest. Remaining ties are broken
    by the other columns in schema order, so the choice is deterministic.
    Identical rows collapse to one. The output keeps ``df``'s columns and order.
    """
    order_cols = _names(order)
    tags = list(order_names) if order_names else [f"__o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(t) for c, t in zip(order_cols, tags)],
                      *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values, NULL lowest."""
    order_cols = _names(order)
    tags = [f"__o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(t) for c, t in zip(order_cols, tags)],
                      *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in rest]) \
        .select(*df.columns)
