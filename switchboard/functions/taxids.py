"""Customer tax id (RUT) normalisation.

A RUT is a numeric body followed by a check digit 0-9 or K. Extracts carry it
with dots, with or without the dash, with a lower-case k, zero-padded or with
surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"[ .\-]", ""))


def rut_body(col: Column | str) -> Column:
    """Body of a raw tax id without leading zeros (see ``split_rut``); NULL when unparseable."""
    return split_rut(col)["body"]


def split_rut(col: Column | str) -> dict[str, Column]:
    """Body, check digit, padded body and matching key of a raw tax id.

    The value is read after removing spaces, dots and dashes and upper-casing.
    Digits optionally followed by K end in the check digit, except that exactly
    ten digits with a leading zero are a zero-padded body without check digit.
    The matching key is the body followed by the check digit with K read as 1.
    Unparseable values give NULL everywhere.
    """
    s = _strip(col)
    parseable = s.rlike(r"^[0-9]+K?$") & (F.length(s) >= 2)
    padded_body = s.rlike(r"^0[0-9]{9}$")
    raw_body = F.when(padded_body, s).when(parseable, F.substring(s, F.lit(1), F.length(s) - 1))
    body = F.regexp_replace(raw_body, r"^0+", "")
    check = F.when(padded_body, F.lit(None).cast("string")).when(parseable, F.substring(s, -1, 1))
    match_key = F.when(raw_body.isNotNull(),
                       F.concat(body, F.coalesce(F.translate(check, "K", "1"), F.lit(""))))
    return {
        "body": body,
        "check_digit": check,
        "padded": F.lpad(body, 10, "0"),
        "match_key": match_key,
    }
