"""Time helpers.

Bars and events are kept as exchange wall-clock time in ``TIMESTAMP_NTZ``, so the
session time zone can never move a bucket edge.  Epoch columns are true UTC
seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange clock runs at UTC+7 all year (no daylight saving).
EXCHANGE_UTC_OFFSET = 7 * 3600

_EPOCH = "1970-01-01 00:00:00"


def _epoch_ntz() -> Column:
    return F.to_timestamp_ntz(F.lit(_EPOCH))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(epoch: Column | str, offset_seconds: int = EXCHANGE_UTC_OFFSET) -> Column:
    """UTC epoch seconds -> exchange wall-clock ``TIMESTAMP_NTZ``; null stays null."""
    return F.timestamp_add("SECOND", _col(epoch) + F.lit(offset_seconds), _epoch_ntz())


def epoch_seconds(wall: Column | str, offset_seconds: int = EXCHANGE_UTC_OFFSET) -> Column:
    """Exchange wall-clock ``TIMESTAMP_NTZ`` -> UTC epoch seconds."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(wall)) - F.lit(offset_seconds)


def wall_epoch(wall: Column | str) -> Column:
    """Seconds of a wall-clock time read as if it were UTC (not a true epoch; for systems keyed that way)."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(wall))


def day_start(wall: Column | str) -> Column:
    """00:00 of the wall-clock day, as ``TIMESTAMP_NTZ``."""
    return F.to_date(_col(wall)).cast("timestamp_ntz")


def week_start(wall: Column | str) -> Column:
    """Monday 00:00 of the wall-clock week, as ``TIMESTAMP_NTZ``.

    ``date_trunc('week', ...)`` would return a zoned timestamp, so the Monday is
    derived from the date instead.
    """
    d = F.to_date(_col(wall))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7).cast("timestamp_ntz")


def minute_bucket(wall: Column | str, minutes: Column | int) -> Column:
    """Start of the ``minutes``-wide bucket holding ``wall``, aligned to midnight.

    Buckets are closed on the left and labelled by their start.  Widths of a day
    or more give midnight.
    """
    w = _col(wall)
    n = F.lit(minutes) if isinstance(minutes, int) else minutes
    minute_of_day = F.hour(w) * 60 + F.minute(w)
    return F.timestamp_add("MINUTE", minute_of_day - F.pmod(minute_of_day, n), day_start(w))


def local_day_bounds(day, offset_seconds: int = EXCHANGE_UTC_OFFSET) -> tuple[int, int]:
    """UTC epoch seconds ``[start, end)`` of one exchange-local calendar day."""
    import datetime as _dt

    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
    first = int(start.timestamp()) - offset_seconds
    return first, first + 86_400


def epoch_on_local_days(epoch: Column | str, first_day, last_day=None, offset_seconds: int = EXCHANGE_UTC_OFFSET) -> Column:
    """Epoch column falls on the local days ``first_day..last_day``: a plain range the scan can push down."""
    lo, _ = local_day_bounds(first_day, offset_seconds)
    _, hi = local_day_bounds(last_day or first_day, offset_seconds)
    c = _col(epoch)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def wall_from_day(wall: Column | str, day) -> Column:
    """Wall-clock column is on or after 00:00 of ``day`` (pushable, unlike ``to_date(col) >= day``)."""
    return _col(wall) >= F.lit(str(day) + " 00:00:00").cast("timestamp_ntz")


def wall_before_day(wall: Column | str, day) -> Column:
    """Wall-clock column is before 00:00 of ``day``."""
    return _col(wall) < F.lit(str(day) + " 00:00:00").cast("timestamp_ntz")
