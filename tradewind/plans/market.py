"""Market-data jobs over the stored tables: bars, corporate actions and futures contracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions import EXCHANGE_UTC_OFFSET, local_time, nan_to_null
from tradewind.functions.time import epoch_on_local_days, wall_before_day, wall_from_day
from tradewind.operators import adjust, bars, contracts, indicators, studies
from tradewind.plans.inputs import read_table

PRICE_RESOLUTIONS = ("1m", "5m", "30m", "1d")


def _minute_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_bars")


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


# ---------------------------------------------------------------------------
# Minute bars
# ---------------------------------------------------------------------------


def run_normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.normalize_bars(_minute_bars(spark, root))


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return bars.quality_gate(_minute_bars(spark, root))


def run_rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    return bars.rejected_batches(_minute_bars(spark, root))


def run_dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    out = bars.dedup_keep_last(_minute_bars(spark, root))
    return out.select("symbol", "timestamp", "seq", "open", "high", "low", "close", "volume", "run_date")


def run_session_grid(spark: SparkSession, root: str) -> DataFrame:
    return bars.session_grid(_minute_bars(spark, root), _listings(spark, root))


def run_align_to_grid(spark: SparkSession, root: str) -> DataFrame:
    return bars.align_to_grid(_minute_bars(spark, root), _listings(spark, root))


def run_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    return bars.fill_gaps(_minute_bars(spark, root), _listings(spark, root))


def run_resample_ohlcv(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    filled = bars.filled_minutes(_minute_bars(spark, root), _listings(spark, root))
    return bars.resample_ohlcv(filled, minutes)


def run_resample_many(
    spark: SparkSession, root: str, labels: Sequence[str] = ("1m", "5m", "30m", "1h", "1D", "7m")
) -> DataFrame:
    filled = bars.filled_minutes(_minute_bars(spark, root), _listings(spark, root))
    return bars.resample_many(filled, labels)


def run_off_grid_bars(spark: SparkSession, root: str) -> DataFrame:
    """Latest-delivered minute bars outside the trading sessions: what gap filling drops."""
    return bars.off_grid_rows(_minute_bars(spark, root), _listings(spark, root))


def run_bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return bars.bar_quality_report(_minute_bars(spark, root), _listings(spark, root))


# ---------------------------------------------------------------------------
# Price loads
# ---------------------------------------------------------------------------


def price_tables(
    minute_bars: DataFrame, listings: DataFrame, resolutions: Sequence[str] = PRICE_RESOLUTIONS, one_pass: bool = False
) -> DataFrame:
    """All bar tables of a price load in one frame ``(resolution, symbol, time, open..volume)``.

    Batches with a NULL time are rejected whole, unlisted symbols drop, the
    latest delivery per minute wins, the grid is filled per day and every
    resolution is aggregated from the filled minutes in the same partitioning.
    """
    accepted = bars.quality_gate(minute_bars, deal=not one_pass)
    filled = bars.filled_minutes(accepted, listings)
    return bars.resample_many(filled, resolutions, one_pass=one_pass)


def run_price_load_job(spark: SparkSession, root: str) -> DataFrame:
    return price_tables(_minute_bars(spark, root), _listings(spark, root), one_pass=True)


def load_summary(minute_bars: DataFrame, listings: DataFrame, tables: DataFrame) -> DataFrame:
    """Per bar table: rows written and symbols processed, succeeded and failed.

    A symbol fails when it has a rejected batch or no listing.  Symbol outcomes
    fan out to each resolution by an explode (no join on a constant key).
    """
    resolutions = [r[0] for r in bars.resolution_widths(PRICE_RESOLUTIONS)]
    rejected = bars.rejected_batches(minute_bars).select("symbol").distinct().withColumn("_rejected", F.lit(True))
    listed = listings.select("symbol").distinct().withColumn("_listed", F.lit(True))
    outcome = (
        minute_bars.select("symbol").distinct()
        .join(rejected, "symbol", "left")
        .join(listed, "symbol", "left")
        .select("symbol", (F.col("_rejected").isNotNull() | F.col("_listed").isNull()).alias("failed"))
        .withColumn("resolution", F.explode(F.array(*[F.lit(r) for r in resolutions])))
        .groupBy("resolution")
        .agg(F.count(F.lit(1)).alias("processed"), F.count_if("failed").alias("failed"))
    )
    written = tables.groupBy("resolution").agg(F.count(F.lit(1)).alias("rows"))
    return (
        outcome.join(written, "resolution", "left")
        .select(
            "resolution",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "processed",
            (F.col("processed") - F.col("failed")).alias("succeeded"),
            "failed",
        )
    )


def run_load_summary(spark: SparkSession, root: str) -> DataFrame:
    mb, li = _minute_bars(spark, root), _listings(spark, root)
    return load_summary(mb, li, price_tables(mb, li))


def price_refetch_plan(minute_bars: DataFrame, listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Date ranges to fetch again: days on which a stock traded, but the price load has no bar of it.

    Only dates between the first and the last loaded one count.  Missing days
    form one range unless a traded day that was loaded lies between them.
    ``rejected_days`` are those that came, but in a rejected batch.
    """
    loaded = price_tables(minute_bars, listings, ["1d"]).select("symbol", F.to_date("time").alias("date"), F.lit(1).alias("covered"))
    span = loaded.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    stocks = listings.where(F.col("market_type") == "base_stock").select("symbol")
    traded = daily_bars.where(nan_to_null("close").isNotNull()).select("symbol", F.to_date("time").alias("date")).join(stocks, "symbol", "left_semi").distinct()
    batch = ["symbol", "run_date"]
    rejected = minute_bars.join(bars.rejected_batches(minute_bars).select(*batch), batch, "left_semi").where("timestamp IS NOT NULL").select(
        "symbol", F.to_date(local_time("timestamp")).alias("date"), F.lit(1).alias("rejected")
    ).distinct()
    days = (
        traded.join(span, F.col("date").between(F.col("first"), F.col("last")))
        .join(loaded, ["symbol", "date"], "left").join(rejected, ["symbol", "date"], "left")
    )
    # Loaded days up to a date number the ranges between them; a symbol has one row per trading day here.
    before = Window.partitionBy("symbol").orderBy("date")
    ranges = days.withColumn("range", F.count("covered").over(before)).where("covered IS NULL").groupBy("symbol", "range")
    return ranges.agg(
        F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count(F.lit(1)).alias("days"), F.count("rejected").alias("rejected_days")
    ).drop("range")


def run_price_refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    return price_refetch_plan(_minute_bars(spark, root), _listings(spark, root), read_table(spark, root, "daily_bars"))


def derivative_price_tables(
    minute_bars: DataFrame,
    listings: DataFrame,
    resolutions: Sequence[str] = PRICE_RESOLUTIONS,
    exchange: str = "hnx_derivative",
) -> DataFrame:
    """Price load for index futures: aliases resolve to contract codes once per run date.

    A batch ``(symbol, run_date)`` loads only when its symbol is a code that an
    alias resolves to on that run date.  The resolved set is four codes per run
    date per alias group, joined by equality; every code uses ``exchange``'s
    sessions.
    """
    aliases = listings.where(F.col("market_type") == "derivative").select(F.col("symbol").alias("alias")).distinct()
    runs = minute_bars.select("run_date").distinct()
    codes = (
        contracts.contract_calendar(runs, "run_date")
        .join(aliases, "alias", "left_semi")
        .select(F.col("date").alias("run_date"), F.col("code").alias("symbol"))
        .distinct()
    )
    wanted = minute_bars.join(codes, ["symbol", "run_date"], "left_semi")
    accepted = bars.quality_gate(wanted, deal=True)
    filled = bars.filled_minutes(accepted, None, exchange=exchange)
    return bars.resample_many(filled, resolutions)


def run_derivative_price_load_job(spark: SparkSession, root: str) -> DataFrame:
    return derivative_price_tables(_minute_bars(spark, root), _listings(spark, root))


def run_continuous_futures_bars(spark: SparkSession, root: str) -> DataFrame:
    """Continuous series of the futures aliases, each moving to its next contract when the old one expires."""
    listings = _listings(spark, root)
    aliases = listings.where(F.col("market_type") == "derivative").select(F.col("symbol").alias("alias"))
    return contracts.continuous_series(derivative_price_tables(_minute_bars(spark, root), listings), aliases)


def daily_price_run(
    minute_bars: DataFrame,
    listings: DataFrame,
    data_date: dt.date,
    back_days: int,
    symbols: DataFrame,
    resolutions: Sequence[str] = PRICE_RESOLUTIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
) -> DataFrame:
    """Bars one scheduled run writes: its input is the run date's delivery for ``symbols``.

    A symbol whose input holds a NULL time is rejected before anything is
    deleted.  Only the ``back_days`` local dates ending on ``data_date`` are
    written; the caller replaces exactly those dates for the accepted symbols.
    """
    window = [data_date - dt.timedelta(days=i) for i in range(back_days)]
    run_input = minute_bars.where(F.col("run_date") == F.lit(data_date)).join(
        symbols.select("symbol").distinct(), "symbol", "left_semi"
    )
    accepted = bars.quality_gate(run_input, ["symbol"])
    in_window = accepted.where(epoch_on_local_days("timestamp", min(window), max(window), offset_seconds))
    filled = bars.filled_minutes(in_window, listings)
    return bars.resample_many(filled, resolutions)


def run_daily_price_run(spark: SparkSession, root: str) -> DataFrame:
    li = _listings(spark, root)
    hose = li.where((F.col("exchange") == "hose_stock") & (F.col("market_type") == "base_stock"))
    return daily_price_run(_minute_bars(spark, root), li, dt.date(2025, 3, 14), 1, hose)


def latest_run_slices(minute_bars: DataFrame, offset_seconds: int = EXCHANGE_UTC_OFFSET) -> DataFrame:
    """Rows of the last accepted run delivering each ``(symbol, local date)``.

    Replaying runs in order, each replacing the symbol-days it delivers, leaves
    every symbol-day as the last run that delivered it; this computes that
    final state in one pass.  The last run per symbol-day is a mergeable
    aggregate (copies collapse map-side) joined back by a semi join.
    """
    accepted = bars.quality_gate(minute_bars, deal=True)
    day = F.to_date(local_time("timestamp", offset_seconds))
    keyed = accepted.withColumn("_date", day)
    last_runs = keyed.where(F.col("_date").isNotNull()).groupBy("symbol", "_date").agg(F.max("run_date").alias("run_date"))
    return keyed.join(last_runs, ["symbol", "_date", "run_date"], "left_semi").drop("_date")


def run_price_backfill_runs(spark: SparkSession, root: str) -> DataFrame:
    return bars.fill_gaps(latest_run_slices(_minute_bars(spark, root)), _listings(spark, root))


# ---------------------------------------------------------------------------
# Daily history, live states and corporate actions
# ---------------------------------------------------------------------------


def run_compact_table(spark: SparkSession, root: str) -> DataFrame:
    return bars.current_daily_bars(read_table(spark, root, "daily_bars"))


def run_weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.weekly_bars(bars.current_daily_bars(read_table(spark, root, "daily_bars")))


def run_merge_bar_states(spark: SparkSession, root: str) -> DataFrame:
    return bars.merge_bar_states(read_table(spark, root, "bar_states"))


def run_latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    return adjust.current_actions(read_table(spark, root, "corporate_actions")).select(*adjust.ACTION_COLS)


def run_action_rates(spark: SparkSession, root: str) -> DataFrame:
    return adjust.action_rates(read_table(spark, root, "corporate_actions"))


def run_adjustment_intervals(spark: SparkSession, root: str) -> DataFrame:
    return adjust.adjustment_intervals(read_table(spark, root, "corporate_actions"))


def run_cumulative_factors(spark: SparkSession, root: str) -> DataFrame:
    return adjust.cumulative_factors(read_table(spark, root, "corporate_actions"))


def run_adjust_prices(spark: SparkSession, root: str) -> DataFrame:
    return adjust.adjust_prices(read_table(spark, root, "daily_bars"), read_table(spark, root, "corporate_actions"))


def run_adjusted_weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    return adjust.adjusted_weekly_bars(
        read_table(spark, root, "daily_bars"), read_table(spark, root, "corporate_actions")
    )


def run_unified_daily_bars(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 3, 24)) -> DataFrame:
    return adjust.unified_daily_bars(
        read_table(spark, root, "daily_bars"),
        read_table(spark, root, "corporate_actions"),
        read_table(spark, root, "bar_states"),
        as_of,
    )


def run_event_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """How the adjusted close moved around each corporate event."""
    return studies.event_price_reaction(
        read_table(spark, root, "corporate_events"), read_table(spark, root, "daily_bars"), read_table(spark, root, "corporate_actions")
    )


def run_adjustment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Jumps that adjustment leaves at ex-dates, and large ones without a corporate action."""
    return studies.adjustment_audit(read_table(spark, root, "daily_bars"), read_table(spark, root, "corporate_actions"))


def run_price_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages and relative strength of every stock and day."""
    return indicators.price_indicators(read_table(spark, root, "daily_bars"), read_table(spark, root, "corporate_actions"))


def run_correlated_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The ten stocks whose returns move most closely with each stock's own."""
    return indicators.correlated_symbols(read_table(spark, root, "daily_bars"), read_table(spark, root, "corporate_actions"))


def run_daily_live_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily bars against merged live states on the days the live states cover."""
    return adjust.reconcile_live_with_history(read_table(spark, root, "daily_bars"), read_table(spark, root, "bar_states"))


def replace_live_window(
    daily_bars: DataFrame, states: DataFrame, window: Sequence[dt.date]
) -> DataFrame:
    """Reload a window of daily bars from merged live states for the symbols that have them."""
    from tradewind.operators.tables import replace_slices

    target = bars.current_daily_bars(daily_bars).select(*bars.BAR_COLS)
    fresh = bars.merge_bar_states(
        states.where(wall_from_day("time", min(window)) & wall_before_day("time", max(window) + dt.timedelta(days=1)))
    ).where(F.to_date("time").isin(list(window)))
    return replace_slices(target, fresh, window)


def run_replace_slices(spark: SparkSession, root: str) -> DataFrame:
    window = [dt.date(2025, 3, 24) + dt.timedelta(days=i) for i in range(5)]
    return replace_live_window(read_table(spark, root, "daily_bars"), read_table(spark, root, "bar_states"), window)


def run_delete_where(spark: SparkSession, root: str) -> DataFrame:
    from tradewind.operators.tables import delete_where

    return delete_where(read_table(spark, root, "daily_bars"), "volume < 100000 OR close > 60")


def run_delete_slices(spark: SparkSession, root: str) -> DataFrame:
    from tradewind.operators.tables import delete_slices

    li = _listings(spark, root)
    symbols = li.where(F.col("exchange") == "upcom_stock").select("symbol").unionByName(
        li.sparkSession.range(1).select(F.lit("KXT").alias("symbol"))
    )
    return delete_slices(
        read_table(spark, root, "daily_bars"), ["2025-03-03", "2025-03-04", "2025-02-30", None], symbols
    )


# ---------------------------------------------------------------------------
# Futures calendar
# ---------------------------------------------------------------------------


def _daily_dates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars").select(F.to_date("time").alias("date"))


def run_expiry_calendar(spark: SparkSession, root: str) -> DataFrame:
    return contracts.expiry_calendar(_daily_dates(spark, root))


def run_contract_calendar(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_calendar(_daily_dates(spark, root))


def run_resolve_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every listing on every trading date of the minute bars, resolved.

    The request list is listings times dates by definition; the date list is
    bounded by the calendar (one row per trading day).
    """
    dates = _minute_bars(spark, root).where(F.col("timestamp").isNotNull()).select(
        F.to_date(local_time("timestamp")).alias("date")
    ).distinct()
    requests = _listings(spark, root).select("symbol", "market_type").crossJoin(dates)
    return contracts.resolve_symbols(requests).select("symbol", "date", "market_type", "resolved")
