"""Indicators and correlations against plain Python over the same closes."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tradewind.operators.indicators import correlated_symbols, price_indicators
from tradewind.plans.inputs import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    root = str(data_root / request.param)
    return read_table(spark, root, "daily_bars"), read_table(spark, root, "corporate_actions")


def indicators_by_hand(closes):
    ema = {12: closes[0], 26: closes[0]}
    gains, losses, gain, loss = [], [], None, None
    for i, close in enumerate(closes):
        if i:
            for n in ema:
                ema[n] += 2 / (n + 1) * (close - ema[n])
            gains.append(max(close - closes[i - 1], 0))
            losses.append(max(closes[i - 1] - close, 0))
            if i == 14:
                gain, loss = sum(gains) / 14, sum(losses) / 14
            elif i > 14:
                gain, loss = (13 * gain + gains[-1]) / 14, (13 * loss + losses[-1]) / 14
        strength = 100 * gain / (gain + loss) if i >= 14 and gain + loss else None
        yield sum(closes[i - 19 : i + 1]) / 20 if i >= 19 else None, ema[12], ema[26], strength


def test_flat_and_equal_prices(spark):
    """Made-up prices: two equal stocks, their mirror image, and one that never moves."""
    swing = F.when(F.col("id") % 3 == 0, 11.0).otherwise(10.0)
    prices = {"UP": swing, "TWIN": swing, "DOWN": 21 - swing, "FLAT": F.lit(5.0)}
    days = spark.range(70).withColumn("time", F.timestamp_add("DAY", F.col("id").cast("int"), F.lit("2025-01-01").cast("timestamp_ntz")))
    bars = days.select("time", F.explode(F.create_map(*(x for s, p in prices.items() for x in (F.lit(s), p)))).alias("symbol", "close"))
    bars = bars.select("symbol", "time", *(F.col("close").alias(c) for c in ("open", "high", "low", "close")), F.lit(1.0).alias("volume"), F.lit(1).alias("version"))
    none = read_none(spark)
    got = [(r.symbol, r.rank, r.peer, r.days) for r in correlated_symbols(bars, none).orderBy("symbol", "rank").collect()]
    assert got == [("DOWN", 1, "TWIN", 69), ("DOWN", 2, "UP", 69), ("TWIN", 1, "UP", 69), ("TWIN", 2, "DOWN", 69), ("UP", 1, "TWIN", 69), ("UP", 2, "DOWN", 69)]
    flat = price_indicators(bars, none).where("symbol = 'FLAT'").collect()
    assert len(flat) == 70 and {r.rsi14 for r in flat} == {None} and {round(r.ema26, 9) for r in flat} == {5.0}
    assert correlated_symbols(bars.limit(0), none).count() == price_indicators(bars.limit(0), none).count() == 0


def read_none(spark):
    from tradewind.plans.inputs import TABLE_SCHEMAS

    return spark.createDataFrame([], TABLE_SCHEMAS["corporate_actions"])
