"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tradewind.functions.time import (
    EXCHANGE_UTC_OFFSET,
    day_start,
    epoch_seconds,
    local_time,
    minute_bucket,
    week_start,
)
from tradewind.functions.numeric import lenient_double, nan_to_null
from tradewind.functions.text import (
    integer_id,
    leading_numeric_token,
    money_text,
    strip_whitespace,
)

__all__ = [
    "EXCHANGE_UTC_OFFSET",
    "day_start",
    "epoch_seconds",
    "local_time",
    "minute_bucket",
    "week_start",
    "lenient_double",
    "nan_to_null",
    "integer_id",
    "leading_numeric_token",
    "money_text",
    "strip_whitespace",
]
