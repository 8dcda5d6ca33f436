"""The nearest earlier and later value of each row's day, without a task per symbol.

Days are looked at month by month: windows run inside (key, month), and a small
table of each month's first and last value fills in where a month has none
before or after a day.  So the history of a busy symbol spreads over as many
tasks as it has months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_nearest_values(days: DataFrame, value: str, keys: Sequence[str] = ("symbol",), date: str = "date") -> DataFrame:
    """Add ``before`` and ``after``: structs (date, value) of the nearest other days that have a ``value``.

    ``days`` has one row per key and date; a null ``value`` marks days that are
    asked about but have none.  A row's own value never counts.  Both columns
    are null where the key has no value on that side.
    """
    point = F.when(F.col(value).isNotNull(), F.struct(F.col(date).alias("date"), F.col(value).alias("value")))
    rows = days.withColumns({"_month": F.trunc(date, "MM"), "_point": point})
    inside = Window.partitionBy(*keys, "_month").orderBy(date)
    rows = rows.withColumns({
        "_before": F.last("_point", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)),
        "_after": F.first("_point", ignorenulls=True).over(inside.rowsBetween(1, Window.unboundedFollowing)),
    })
    dated = F.when(F.col("_point").isNotNull(), F.col(date))
    months = days.withColumns({"_month": F.trunc(date, "MM"), "_point": point}).groupBy(*keys, "_month").agg(
        F.min_by("_point", dated).alias("_first"), F.max_by("_point", dated).alias("_last")
    )
    by_month = Window.partitionBy(*keys).orderBy("_month")
    edges = months.select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_month").alias("_at"),
        F.last("_last", ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", ignorenulls=True).over(by_month.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    same = [F.col(k) == F.col(f"_of_{k}") for k in keys] + [F.col("_month") == F.col("_at")]
    return rows.join(edges, same, "left").select(
        *days.columns, F.coalesce("_before", "_earlier").alias("before"), F.coalesce("_after", "_later").alias("after")
    )
