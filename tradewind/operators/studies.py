"""Studies of the adjusted daily history: reactions to events, and an audit of the adjustment itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.adjust import adjust_prices
from tradewind.operators.events import event_load
from tradewind.operators.nearest import with_nearest_values

LARGE_JUMP = 0.15


def event_price_reaction(events: DataFrame, daily_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Price change around each event, from the last adjusted close before its day to the first after it.

    One row per event of the event table.  Events without a close on one side
    keep nulls there; ``change`` is null without both closes, or if the first
    is 0.
    """
    loaded = event_load(events).select("symbol", "timestamp", "date")
    closes = adjust_prices(daily_bars, actions).select("symbol", F.to_date("time").alias("date"), F.col("adjusted_close").alias("close"))
    asked = loaded.select("symbol", "date", F.lit(None).cast("double").alias("close"))
    days = closes.join(loaded.select("symbol").distinct(), "symbol", "left_semi").unionByName(asked)
    days = days.groupBy("symbol", "date").agg(F.max("close").alias("close"))
    around = with_nearest_values(days, "close").select("symbol", "date", "before", "after")
    return loaded.join(around, ["symbol", "date"], "left").select(
        "symbol", "timestamp", "date",
        F.col("before.date").alias("before_date"), F.col("before.value").alias("before_close"),
        F.col("after.date").alias("after_date"), F.col("after.value").alias("after_close"),
        (F.try_divide("after.value", "before.value") - 1).alias("change"),
    )


def adjustment_audit(daily_bars: DataFrame, actions: DataFrame, large: float = LARGE_JUMP) -> DataFrame:
    """Price jumps left at ex-dates, and jumps beyond ``large`` that no corporate action explains.

    Each bar with a close above 0 is compared with the symbol's previous such
    bar.  An action belongs to the first bar on or after its ex-date, so a large
    jump with an action means wrong terms, and one without means that an action
    is missing.
    """
    bars = adjust_prices(daily_bars, actions).where("close > 0").select(
        "symbol", F.to_date("time").alias("date"), F.struct("time", "close", "adjusted_close").alias("bar")
    )
    ex_dates = actions.select("symbol", F.col("ex_date").alias("date"), F.lit(True).alias("ex"))
    days = bars.withColumn("ex", F.lit(False)).unionByName(ex_dates, allowMissingColumns=True)
    days = days.groupBy("symbol", "date").agg(F.max("bar").alias("bar"), F.max("ex").alias("ex"))
    days = with_nearest_values(days, "bar")
    marked = days.where("ex").select(
        "symbol", F.when(F.col("bar").isNotNull(), F.col("date")).otherwise(F.col("after.date")).alias("date"), F.lit(True).alias("has_action")
    ).distinct()
    compared = days.where("bar IS NOT NULL AND before IS NOT NULL").join(marked, ["symbol", "date"], "left").select(
        "symbol", "bar.time", F.col("before.value.time").alias("previous_time"),
        F.coalesce("has_action", F.lit(False)).alias("has_action"),
        (F.col("bar.adjusted_close") / F.col("before.value.adjusted_close") - 1).alias("jump"),
        (F.col("bar.close") / F.col("before.value.close") - 1).alias("raw_jump"),
    )
    return compared.where(F.col("has_action") | (F.abs("jump") > large))
