"""Caller-number normalisation to the nine-digit national form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw shapes recognised in caller numbers, tested in this order on the trimmed value.
PHONE_FORMATS = ("PLUS56", "56", "PREFIXED10", "NINE", "BLANK", "OTHER")


def national_phone(col: Column | str) -> Column:
    """Nine-digit phone from a raw caller number, NULL when it has no such form.

    '+56' + 9 digits, '56' + 9 digits and a digit + '9' + 8 digits keep their
    last nine characters; exactly nine digits are kept; anything else is NULL.
    """
    raw = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when(raw.rlike(r"^\+56[0-9]{9}$"), F.substring(raw, -9, 9))
             .when(raw.rlike(r"^56[0-9]{9}$"), F.substring(raw, -9, 9))
             .when(raw.rlike(r"^[0-9]9[0-9]{8}$"), F.substring(raw, -9, 9))
             .when(raw.rlike(r"^[0-9]{9}$"), raw))


def phone_format(col: Column | str) -> Column:
    """Label of the raw shape of a caller number (see ``PHONE_FORMATS``)."""
    raw = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when(raw.startswith("+56"), F.lit("PLUS56"))
             .when(raw.startswith("56"), F.lit("56"))
             .when(raw.rlike(r"^[0-9]9") & (F.length(raw) == 10), F.lit("PREFIXED10"))
             .when(raw.rlike("^[0-9]{9}$"), F.lit("NINE"))
             .when(raw.isNull() | (raw == ""), F.lit("BLANK"))
             .otherwise(F.lit("OTHER")))
