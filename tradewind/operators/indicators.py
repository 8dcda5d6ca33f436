"""Chart indicators and correlations of stocks, from their adjusted closes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.adjust import adjust_prices
from tradewind.operators.nearest import with_nearest_values
from tradewind.session import ship_library

AVERAGED = 20
CHANGES = 14
BLOCK_ROWS = 1_000
# After so many rows a double keeps nothing of a value that fades by 13/14 a row.
FADED_ROWS = 10_000
BLOCK_SYMBOLS = 128


def _in_order(closes: DataFrame) -> DataFrame:
    """Number each symbol's rows by time, from 0, counting year by year so that no task needs a whole symbol."""
    rows = closes.withColumn("_year", F.year("time"))
    earlier = Window.partitionBy("symbol").orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy("symbol", "_year").agg(F.count(F.lit(1)).alias("_rows"))
    years = years.select("symbol", "_year", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("symbol", "_year").orderBy("time"))
    return rows.withColumn("_inside", inside).join(years, ["symbol", "_year"]).select(
        "symbol", "time", "close", (F.col("_before") + F.col("_inside") - 1).alias("place")
    )


def price_indicators(daily_bars: DataFrame, actions: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Moving averages and relative strength of each stock, one row per day with an adjusted close.

    ``sma20`` is the mean of 20 closes, null before there are as many.
    ``ema12`` and ``ema26`` start at the first close and move by 2/13 and 2/27
    of the distance to each next one.  ``rsi14`` weighs average gains against
    average losses, 0 to 100; it is null before the 14th change, and while the
    price has never moved.

    Every fading average is a sum of earlier values, each weighted by a power of
    the same factor.  So it is summed in blocks of ``block_rows`` rows, and what
    earlier blocks ended with is added, faded by the rows since.  Blocks also get
    the rows just before them, for changes and plain means.
    """
    adjusted = adjust_prices(daily_bars, actions).select("symbol", "time", F.col("adjusted_close").alias("close"))
    rows = _in_order(adjusted.where("close IS NOT NULL AND NOT isnan(close)"))
    home = F.floor(F.col("place") / block_rows)
    needed_next = F.col("place") % block_rows > block_rows - AVERAGED
    rows = rows.withColumn("home", home).withColumn("block", F.explode(F.when(needed_next, F.array("home", F.col("home") + 1)).otherwise(F.array("home"))))
    by_place = Window.partitionBy("symbol", "block").orderBy("place")
    change = F.col("close") - F.lag("close").over(by_place)
    rows = rows.withColumns({
        "change": change,
        "sma20": F.when(F.col("place") >= AVERAGED - 1, F.avg("close").over(by_place.rowsBetween(1 - AVERAGED, 0))),
    })

    def smoothed(days: int) -> tuple[float, Column]:
        share = 2 / (days + 1)
        return 1 - share, F.when(F.col("place") == 0, F.col("close")).otherwise(F.col("close") * share)

    def moved(amount: Column) -> tuple[float, Column]:
        # The first average is a plain mean, so its changes don't fade until then.
        kept = 1 - 1 / CHANGES
        unfaded = F.pow(F.lit(kept), F.least(F.col("place") - CHANGES, F.lit(0)))
        return kept, F.greatest(amount, F.lit(0.0)) / CHANGES * unfaded

    series = {"ema12": smoothed(12), "ema26": smoothed(26), "gain": moved(F.col("change")), "loss": moved(-F.col("change"))}
    at = F.col("place") % block_rows
    so_far = by_place.rowsBetween(Window.unboundedPreceding, 0)
    own = F.col("home") == F.col("block")
    local = rows.withColumns({
        name: F.pow(F.lit(kept), at) * F.sum(F.when(own, value * F.pow(F.lit(kept), -at))).over(so_far)
        for name, (kept, value) in series.items()
    }).where(own)

    ends = local.groupBy("symbol", "block").agg(*(F.max_by(name, "place").alias(name) for name in series))
    before = Window.partitionBy("symbol").orderBy("block").rowsBetween(-FADED_ROWS // block_rows, -1)

    def carry(name: str, kept: float) -> Column:
        fade = kept**block_rows
        return F.aggregate(F.collect_list(name).over(before), F.lit(0.0), lambda total, end: total * fade + end).alias(f"{name}_before")

    carried = ends.select("symbol", "block", *(carry(name, kept) for name, (kept, _) in series.items()))
    whole = local.join(carried, ["symbol", "block"]).withColumns({
        name: F.col(name) + F.pow(F.lit(kept), at + 1) * F.col(f"{name}_before") for name, (kept, _) in series.items()
    })
    strength = F.try_divide(F.col("gain") * 100, F.col("gain") + F.col("loss"))
    return whole.select(
        "symbol", "time", F.col("close").alias("adjusted_close"), "sma20", "ema12", "ema26",
        F.when(F.col("place") >= CHANGES, strength).alias("rsi14"),
    )


def _closest_in_block(rows: pd.DataFrame, peers: int, min_days: int) -> pd.DataFrame:
    """The closest peers of each symbol among the pairs that one unit of work compares."""
    times, time_names = pd.factorize(rows["time"])
    codes, symbols = pd.factorize(rows["symbol"], sort=True)
    second = np.zeros(len(symbols), bool)
    second[codes] = rows["second"]
    value, known = np.zeros((2, len(symbols), len(time_names)))
    value[codes, times], known[codes, times] = rows["change"], 1
    # Entry (a, b): sums over the times at which both have a return.
    days, total, squares, products = known @ known.T, value @ known.T, value**2 @ known.T, value @ value.T
    spread = days * squares - total**2
    spread[spread <= 1e-13 * days * squares] = 0  # all returns equal, but for rounding
    compared = np.triu((days >= min_days) & (spread > 0) & (spread.T > 0), 1)
    if second.any():  # two blocks: pairs inside them are compared elsewhere
        compared &= second[:, None] != second
    a, b = np.nonzero(compared)
    found = (days * products - total * total.T)[a, b] / np.sqrt(spread[a, b]) / np.sqrt(spread[b, a])
    pairs = pd.DataFrame({"days": days[a, b].astype("int64"), "correlation": found.clip(-1, 1).round(12)})
    both = pd.concat([pairs.assign(symbol=symbols[x], peer=symbols[y]) for x, y in ((a, b), (b, a))])
    best = both.sort_values(["correlation", "peer"], ascending=[False, True]).groupby("symbol").head(peers)
    return best[["symbol", "peer", "days", "correlation"]]


def correlated_symbols(
    daily_bars: DataFrame, actions: DataFrame, peers: int = 10, min_days: int = 60, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """For each stock the ``peers`` others whose daily returns correlate most with its own.

    Only times at which both have a return count, and there must be ``min_days``
    of them.  Pairs in which one side's returns never differ are left out.
    Correlations are rounded to 12 places, so that equal ones tie; the peer
    first by name then wins.

    Symbols are dealt into blocks of about ``block_symbols``, and each pair of
    blocks is compared in one task by matrix products.  A task holds the days of
    two blocks and passes on the closest peers only.
    """
    ship_library(daily_bars.sparkSession)
    closes = adjust_prices(daily_bars, actions).select("symbol", "time", F.col("adjusted_close").alias("close"))
    priced = with_nearest_values(closes.where("close > 0 AND NOT isnan(close)"), "close", date="time")
    returns = priced.where("before IS NOT NULL").select("symbol", "time", (F.col("close") / F.col("before.value") - 1).alias("change"))
    blocks = daily_bars.select("symbol").distinct().count() // block_symbols + 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    units = returns.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second"),
        "symbol", "time", "change",
    )
    closest = units.groupBy("low", "high").applyInPandas(
        lambda rows: _closest_in_block(rows, peers, min_days), "symbol string, peer string, days bigint, correlation double"
    )
    order = Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer")
    return closest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers).select(
        "symbol", "rank", "peer", "days", "correlation"
    )
