"""Numeric cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal numbers with an optional exponent; casts alone would also take Java's "12d" and "1f".
NUMBER = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)\s*$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that max/min/sum skip it as pandas would."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def lenient_double(c: Column | str) -> Column:
    """Text or number -> double; anything that is not a number (``''``, ``n/a``, ``12d``, ``NaN``) -> NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return nan_to_null(F.when(F.regexp_like(text, F.lit(NUMBER)), text.try_cast("double")))
