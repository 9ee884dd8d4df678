"""Comparison keys that mirror how the source systems compare text.

The source database compares text ignoring letter case and trailing spaces
(but not accents), and keeps NULL apart from ''. ``collation_key`` builds that
key as a plain expression so joins and windows stay equi-joins on a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collation_key(col: Column | str) -> Column:
    """Upper-cased value without trailing spaces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def trimmed_key(col: Column | str) -> Column:
    """Upper-cased value without surrounding spaces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
