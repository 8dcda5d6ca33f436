"""String helpers for ids, campaign names and money display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def leading_numeric_token(c: Column | str) -> Column:
    """First space-delimited token of the stripped text when it is all ASCII digits, else NULL.

    ``" 123 promo A "`` -> ``"123"``; ``"007 x"`` -> ``"007"``; ``"12a b"`` -> NULL.
    """
    token = F.regexp_extract(strip_whitespace(c), r"^([0-9]+)(?: |$)", 1)
    return F.when(token != "", token)


def integer_id(c: Column | str) -> Column:
    """Stripped text as BIGINT when it is all ASCII digits (and fits), else NULL."""
    s = strip_whitespace(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def money_text(c: Column | str, suffix: str = " VND") -> Column:
    """Amount rounded half to even to an integer, with thousands separators and a suffix.

    ``2.5`` -> ``"2 VND"``, ``1234567.5`` -> ``"1,234,568 VND"``; NULL stays NULL.
    """
    return F.concat(F.format_number(_col(c), 0), F.lit(suffix))
