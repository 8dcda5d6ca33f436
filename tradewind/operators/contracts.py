"""Index-futures calendar: expiry days, listed contract months and contract codes.

Pure column expressions over a column of dates, so any date table (trading
days, run dates) resolves in place without a calendar service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Year letters of the exchange contract code, one per year from 2020, cycling every 21 years.
YEAR_LETTERS = "ABCDEFGHJKLMNPQRSTVWX"
CODE_PREFIX = "41I1"
CODE_SUFFIX = "000"
ALIASES = ("VN30F1M", "VN30F2M", "VN30F1Q", "VN30F2Q")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def third_thursday(month_start: Column | str) -> Column:
    """The third Thursday of the month that starts at ``month_start`` (no holiday shift)."""
    first_thursday = F.next_day(F.date_sub(_col(month_start), 1), "TH")
    return F.date_add(first_thursday, 14)


def contract_months(d: Column | str) -> Column:
    """Struct of the four listed due months (first day of each) for date ``d``.

    The front month runs through its third Thursday; the second is one month
    later; the two quarterly months are the next quarter-end months after it.
    """
    d = _col(d)
    month = F.trunc(d, "MM")
    m1 = F.when(d <= third_thursday(month), month).otherwise(F.add_months(month, 1))
    m2 = F.add_months(m1, 1)
    q1 = F.add_months(m2, F.lit(3) - F.month(m2) % 3)
    q2 = F.add_months(q1, 3)
    return F.struct(m1.alias("m1"), m2.alias("m2"), q1.alias("q1"), q2.alias("q2"))


def contract_code(due_month: Column | str) -> Column:
    """Exchange code of the contract due in ``due_month``: prefix, year letter, month char, suffix."""
    m = _col(due_month)
    letter = F.substring(F.lit(YEAR_LETTERS), F.pmod(F.year(m) - 2020, F.lit(len(YEAR_LETTERS))) + 1, 1)
    return F.concat(F.lit(CODE_PREFIX), letter, F.upper(F.hex(F.month(m))), F.lit(CODE_SUFFIX))


def expiry_calendar(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """``(month, expiry)`` for every calendar month containing one of the dates."""
    return (
        dates.select(F.trunc(date_col, "MM").alias("month"))
        .distinct()
        .select("month", third_thursday("month").alias("expiry"))
    )


def contract_calendar(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """``(date, alias, due_month, code)``: the four listed contracts on each distinct date."""
    months = contract_months(F.col("date"))
    pairs = F.array(
        *[F.struct(F.lit(a).alias("alias"), months[f].alias("due_month"))
          for a, f in zip(ALIASES, ("m1", "m2", "q1", "q2"))]
    )
    return (
        dates.select(F.col(date_col).alias("date"))
        .distinct()
        .select("date", F.inline(pairs))
        .withColumn("code", contract_code("due_month"))
    )


def resolve_symbols(requests: DataFrame, date_col: str = "date") -> DataFrame:
    """Resolve ``(symbol, market_type, date)`` requests to the tradable symbol.

    Derivative aliases become that date's contract code (NULL for an unknown
    alias); other symbols pass through.  The lookup is computed from the date,
    so no calendar join is needed.
    """
    months = contract_months(F.col(date_col))
    by_alias = None
    for a, f in zip(ALIASES, ("m1", "m2", "q1", "q2")):
        branch = contract_code(months[f])
        by_alias = F.when(F.col("symbol") == a, branch) if by_alias is None else by_alias.when(F.col("symbol") == a, branch)
    return requests.withColumn(
        "resolved",
        F.when(F.col("market_type") == "derivative", by_alias).otherwise(F.col("symbol")),
    )


def continuous_series(tables: DataFrame, aliases: DataFrame) -> DataFrame:
    """One series per alias and resolution: on each date the bars of the contract it stands for.

    ``tables`` holds the contracts' bars ``(resolution, symbol, time, ...)``,
    ``aliases`` the aliases wanted.  ``rolled`` is true on all rows of a date
    whose contract isn't that of the series' previous date, however long ago
    that is.  Prices are not adjusted.  Contract changes are found on a table
    with one row per alias and date.
    """
    dated = tables.withColumnRenamed("symbol", "contract").withColumn("date", F.to_date("time"))
    listed = contract_calendar(dated).join(aliases.select("alias").distinct(), "alias", "left_semi")
    days = (
        dated.select("resolution", "date", "contract").distinct()
        .join(listed.select("date", "alias", F.col("code").alias("contract")), ["date", "contract"])
    )
    series = Window.partitionBy("resolution", "alias").orderBy("date")
    rolled = F.coalesce(F.lag("contract").over(series) != F.col("contract"), F.lit(False))
    return dated.join(days.withColumn("rolled", rolled), ["resolution", "date", "contract"]).select(
        "resolution", "alias", "time", "contract", "open", "high", "low", "close", "volume", "rolled"
    )
