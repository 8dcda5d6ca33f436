"""Price bars: normalization, validation, session grids, gap filling and resampling.

Design for scale: repeated deliveries of a minute first collapse in a mergeable
aggregate (combined map-side, so copies never pile up in one task).  Everything
after that works inside one hash partitioning on ``(symbol, local date)``: a key
holds at most one day of one symbol's minutes, so however hot a symbol is, its
rows spread over as many keys as it has trading days.  Gap filling sorts only the
delivered minutes: in one window pass each learns the close carried to it and the
time of the next one, and then gives the slots up to there.  Resampling groups by
``(symbol, date, bucket)`` and so reuses the partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions import (
    EXCHANGE_UTC_OFFSET,
    day_start,
    local_time,
    minute_bucket,
    nan_to_null,
    week_start,
)

PRICE_COLS = ("open", "high", "low", "close")
BAR_COLS = ("symbol", "time", "open", "high", "low", "close", "volume")

# Trading sessions per exchange key, as inclusive (start, end) local times.  The
# grid steps one minute from each session start and includes both ends.
SESSIONS: Mapping[str, Sequence[tuple[str, str]]] = {
    "hose_stock": (("09:15", "11:30"), ("13:00", "14:30"), ("14:45", "14:45")),
    "hnx_stock": (("09:00", "11:30"), ("13:00", "14:30"), ("14:45", "14:45")),
    "hnx_derivative": (("09:00", "11:30"), ("13:00", "14:30"), ("14:45", "14:45")),
    "upcom_stock": (("09:00", "11:30"), ("13:00", "15:00")),
}

# Bar resolution labels and their width in minutes (matched case-insensitively).
RESOLUTION_MINUTES: Mapping[str, int] = {
    "1m": 1,
    "3m": 3,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "1h": 60,
    "2h": 120,
    "1d": 1440,
    "1w": 10080,
}


def _minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def session_ranges(sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS) -> list[tuple[str, int, int]]:
    """``(exchange, start_minute, end_minute)`` rows of a session calendar."""
    return [(ex, _minutes(a), _minutes(b)) for ex, ranges in sessions.items() for a, b in ranges]


def sessions_frame(spark: SparkSession, sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS) -> DataFrame:
    """The session calendar as a small DataFrame ``(exchange, start_minute, end_minute)``."""
    return spark.createDataFrame(
        session_ranges(sessions), "exchange string, start_minute int, end_minute int"
    )


def slots_per_day(sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS) -> dict[str, int]:
    """Number of one-minute grid slots per trading day for each exchange."""
    out: dict[str, int] = {}
    for ex, a, b in session_ranges(sessions):
        out[ex] = out.get(ex, 0) + (b - a + 1)
    return out


def _checked_exchange(exchange: Column, sessions: Mapping[str, Sequence[tuple[str, str]]]) -> Column:
    """The exchange key, or a runtime error when the calendar does not know it."""
    return F.when(exchange.isin(list(sessions)), exchange).otherwise(
        F.raise_error(F.concat(F.lit("no trading sessions for exchange "), F.coalesce(exchange, F.lit("NULL"))))
    )


def on_grid(
    exchange: Column, wall: Column, sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS
) -> Column:
    """True when the wall-clock time is a one-minute slot of the exchange's sessions.

    A plain expression over the constant calendar, so it needs no join.
    """
    return _is_slot(exchange, F.hour(wall) * 60 + F.minute(wall), sessions) & (F.second(wall) == 0)


def _is_slot(
    exchange: Column, minute: Column, sessions: Mapping[str, Sequence[tuple[str, str]]], step: int = 1
) -> Column:
    """True when a minute of the day starts a slot; slots are ``step`` minutes apart from each session's start."""
    by_exchange = None
    for ex, ranges in sessions.items():
        inside = None
        for a, b in ranges:
            term = minute.between(_minutes(a), _minutes(b))
            if step > 1:
                term &= (minute - _minutes(a)) % step == 0
            inside = term if inside is None else (inside | term)
        by_exchange = (F.when(exchange == ex, inside) if by_exchange is None
                       else by_exchange.when(exchange == ex, inside))
    return by_exchange.otherwise(
        F.raise_error(F.concat(F.lit("no trading sessions for exchange "), F.coalesce(exchange, F.lit("NULL"))))
    )


def _slot_count(exchange: Column, sessions: Mapping[str, Sequence[tuple[str, str]]]) -> Column:
    counts = slots_per_day(sessions)
    expr = None
    for ex, n in counts.items():
        expr = F.when(exchange == ex, F.lit(n)) if expr is None else expr.when(exchange == ex, F.lit(n))
    return expr


# ---------------------------------------------------------------------------
# Row-level normalization and validation
# ---------------------------------------------------------------------------


def clean_prices(df: DataFrame, cols: Iterable[str] = PRICE_COLS + ("volume",)) -> DataFrame:
    """NaN -> NULL in the given numeric columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def normalize_bars(bars: DataFrame, offset_seconds: int = EXCHANGE_UTC_OFFSET) -> DataFrame:
    """Raw bar rows -> fixed columns with local ``datetime`` and ``date``; NaN becomes NULL.

    One row per input row; rows without a timestamp keep NULL datetime and date.
    ``seq`` and ``run_date`` are carried along when present.
    """
    t = local_time("timestamp", offset_seconds)
    out = [
        F.col("symbol"),
        F.col("timestamp"),
        t.alias("datetime"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLS + ("volume",)],
        F.to_date(t).alias("date"),
    ]
    out += [F.col(c) for c in ("seq", "run_date") if c in bars.columns]
    return bars.select(*out)


def rejected_batches(
    bars: DataFrame, batch_cols: Sequence[str] = ("symbol", "run_date"), time_col: str = "timestamp"
) -> DataFrame:
    """Batches holding at least one row without a time, with their row counts.

    ``(batch cols..., rows, null_times)``.  A per-batch aggregate with map-side
    combining, so a hot batch costs one partial row per task.
    """
    return (
        bars.groupBy(*batch_cols)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(time_col).isNull()).alias("null_times"))
        .where(F.col("null_times") > 0)
    )


def quality_gate(
    bars: DataFrame, batch_cols: Sequence[str] = ("symbol", "run_date"), time_col: str = "timestamp", deal: bool = False
) -> DataFrame:
    """Drop every row of a batch in which any time is NULL; other rows pass unchanged.

    The rejected-batch list is small (one row per bad batch); adaptive execution
    broadcasts it when its measured size allows, and otherwise keeps a sort-merge
    anti join.  With ``deal`` the rows are dealt out by batch instead: a task of the
    next step then gets a share of limited size, not all that one file holds, which
    matters to steps that keep their rows in memory.
    """
    bad = rejected_batches(bars, batch_cols, time_col).select(*batch_cols)
    if deal:
        bad = bad.hint("shuffle_hash")
    return bars.join(bad, list(batch_cols), "left_anti").select(*bars.columns)


def dedup_keep_last(
    bars: DataFrame, keys: Sequence[str] = ("symbol", "timestamp"), order_col: str = "seq"
) -> DataFrame:
    """One row per key: the one with the highest ``order_col`` (the last delivered).

    Rows with a NULL key part are dropped.  Planned as a window group limit,
    which also trims each key map-side before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else (not_null & cond)
    return (
        bars.where(not_null)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """One row per key, the greatest by ``order_cols`` (e.g. highest version, latest insert)."""
    order = [F.col(c).desc() if isinstance(c, str) else c for c in order_cols]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# ---------------------------------------------------------------------------
# Session grid, alignment and gap filling
# ---------------------------------------------------------------------------


def _listed_bars(
    bars: DataFrame, listings: DataFrame, offset_seconds: int, exchange: str | None = None
) -> DataFrame:
    """Bars with local time and date, joined to the symbol's exchange (unlisted symbols drop).

    With ``exchange`` given, every symbol is placed on that exchange's calendar
    instead (used for futures contracts, which are not in the listings).
    """
    t = local_time("timestamp", offset_seconds)
    extra = [F.lit(exchange).alias("exchange")] if exchange is not None else []
    staged = bars.where(F.col("timestamp").isNotNull()).select("*", t.alias("time"), F.to_date(t).alias("date"), *extra)
    if exchange is not None:
        return staged
    # Listings hold one row per symbol (a listing table's key), so the join never
    # multiplies bars.  It is small-side: adaptive execution broadcasts it.
    ex = listings.select("symbol", "exchange")
    return staged.join(ex, "symbol", "inner")


def _session_minutes(exchange: Column, sessions: Mapping[str, Sequence[tuple[str, str]]], step: int = 1) -> Column:
    """Array of the exchange's slot minutes, from a literal map (no join needed).

    Slots are ``step`` minutes apart, counted from each session's start; the last one may be shorter.
    """
    pairs = []
    for ex, ranges in sessions.items():
        slots = [F.sequence(F.lit(_minutes(a)), F.lit(_minutes(b)), F.lit(step)) for a, b in ranges]
        pairs += [F.lit(ex), F.array(*slots)]
    return F.flatten(F.create_map(*pairs)[_checked_exchange(exchange, sessions)])


def session_step(
    exchange: Column, wall: Column, step: int, sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS
) -> Column:
    """Start of the ``step`` minutes wide slot that a time in a session lies in; NULL outside the sessions."""
    minute = F.hour(wall) * 60 + F.minute(wall)
    slots = F.filter(_session_minutes(exchange, sessions, step), lambda m: m <= minute)
    whole = F.timestamp_add("SECOND", -F.second(wall), wall)
    return F.when(on_grid(exchange, whole, sessions), F.timestamp_add("MINUTE", F.array_max(slots), day_start(wall)))


def _grid_for_days(days: DataFrame, sessions: Mapping[str, Sequence[tuple[str, str]]], step: int = 1) -> DataFrame:
    """Expected slots ``(symbol, date, exchange, time)`` for distinct symbol-days."""
    return days.select(
        "symbol",
        "date",
        "exchange",
        F.explode(_session_minutes(F.col("exchange"), sessions, step)).alias("_minute"),
    ).select(
        "symbol",
        "date",
        "exchange",
        F.timestamp_add("MINUTE", F.col("_minute"), F.col("date").cast("timestamp_ntz")).alias("time"),
    )


def session_grid(
    bars: DataFrame,
    listings: DataFrame,
    sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
    step: int = 1,
) -> DataFrame:
    """Expected slots ``(symbol, date, time, exchange)``, ``step`` minutes apart, for every listed symbol-day with bars."""
    days = _listed_bars(bars, listings, offset_seconds).select("symbol", "date", "exchange").distinct()
    return _grid_for_days(days, sessions, step).select("symbol", "date", "time", "exchange")


def latest_deliveries(bars: DataFrame, time_col: str = "timestamp", order_col: str = "seq") -> DataFrame:
    """The last delivery of each ``(symbol, time)``: highest ``order_col``, values as delivered (NaN -> NULL).

    Written as one mergeable aggregate (``max`` and ``max_by`` per column), so
    repeated deliveries of a minute (copies, re-fetched days) collapse inside
    each map task before the shuffle: a batch of copies never piles up in one
    task.
    """
    values = PRICE_COLS + ("volume",)
    return (
        bars.where(F.col(time_col).isNotNull())
        .groupBy("symbol", time_col)
        .agg(F.max(order_col).alias(order_col), *[F.max_by(nan_to_null(c), order_col).alias(c) for c in values])
    )


def _delivered_minutes(
    bars: DataFrame,
    listings: DataFrame | None,
    sessions: Mapping[str, Sequence[tuple[str, str]]],
    offset_seconds: int,
    exchange: str | None = None,
    step: int = 1,
) -> DataFrame:
    """The latest delivery of each listed symbol and time, with its ``date``, ``exchange`` and ``_on_grid``."""
    if listings is not None:
        listings = listings.select("symbol", "exchange").distinct()
    listed = _listed_bars(latest_deliveries(bars), listings, offset_seconds, exchange)
    minute = F.hour("time") * 60 + F.minute("time")
    return listed.withColumn("_on_grid", _is_slot(F.col("exchange"), minute, sessions, step) & (F.second("time") == 0))


def _slots(
    delivered: DataFrame, sessions: Mapping[str, Sequence[tuple[str, str]]], step: int = 1
) -> DataFrame:
    """One row per slot of each symbol-day that has a delivery.

    Each delivery gives the slots from its own time to the next one's, and the
    first of a day those before it too, so that only deliveries are sorted.
    Prices and volume are those delivered at the slot (``on_input``), else NULL;
    ``_close`` is the last close on the grid so far.
    """
    # Rows to sort are kept short.  Values off the grid aren't used.
    second = F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")
    short = delivered.select(
        "symbol", "date", "exchange", second.alias("_second"),
        *[F.when(F.col("_on_grid"), F.col(c)).alias(c) for c in PRICE_COLS + ("volume",)],
    )
    day = Window.partitionBy("symbol", "date").orderBy("_second")
    neighbours = short.select(
        "*",
        F.last("close", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_carried"),
        F.lag("_second").over(day).alias("_before"),
        F.lead("_second").over(day).alias("_after"),
    )
    ranges = session_ranges(sessions)
    opening, closing = F.lit(min(a for _, a, _ in ranges)), F.lit(max(b for _, _, b in ranges))
    # Whole minutes from the delivery (or the opening) to the one before the next delivery.
    own, after = [F.ceil(F.col(c) / 60).cast("int") for c in ("_second", "_after")]
    start = F.when(F.col("_before").isNull(), opening).otherwise(F.greatest(opening, own))
    end = F.least(closing, after - 1)
    here = F.col("_second") == F.col("_slot") * 60
    return (
        neighbours.withColumn("_slot", F.explode(F.when(start <= end, F.sequence(start, end))))
        .where(_is_slot(F.col("exchange"), F.col("_slot"), sessions, step))
        .select(
            "symbol",
            "date",
            F.timestamp_add("MINUTE", F.col("_slot"), F.col("date").cast("timestamp_ntz")).alias("time"),
            *[F.when(here, F.col(c)).alias(c) for c in PRICE_COLS + ("volume",)],
            here.alias("on_input"),
            F.when(F.col("_second") <= F.col("_slot") * 60, F.col("_carried")).alias("_close"),
        )
    )


def align_to_grid(
    bars: DataFrame,
    listings: DataFrame,
    sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
) -> DataFrame:
    """One row per grid slot: the latest delivered bar at that minute, or NULLs.

    ``on_input`` tells whether a raw bar filled the slot.  Off-grid rows are
    dropped (see :func:`off_grid_rows`).
    """
    return _slots(_delivered_minutes(bars, listings, sessions, offset_seconds), sessions).drop("date", "_close")


def off_grid_rows(
    bars: DataFrame,
    listings: DataFrame,
    sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
) -> DataFrame:
    """Side output of alignment: latest-delivered bars whose time is not a grid slot."""
    return _delivered_minutes(bars, listings, sessions, offset_seconds).where(~F.col("_on_grid")).select(
        "seq", "symbol", "time", *PRICE_COLS, "volume"
    )


def _fill(slots: DataFrame) -> DataFrame:
    """Carry the close forward within each symbol-day (lunch bridged, never overnight)."""
    return slots.select(
        "symbol",
        "date",
        "time",
        *[F.coalesce(c, "_close").alias(c) for c in ("open", "high", "low")],
        F.col("_close").alias("close"),
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
    )


def filled_minutes(
    bars: DataFrame,
    listings: DataFrame | None,
    sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
    exchange: str | None = None,
    step: int = 1,
) -> DataFrame:
    """Gap-filled bars keeping the ``date`` column (partitioning key).

    Bars are one minute wide, or ``step`` minutes for vendors that deliver
    coarser ones, whose steps count from each session's start.
    """
    return _fill(_slots(_delivered_minutes(bars, listings, sessions, offset_seconds, exchange, step), sessions, step))


def fill_gaps(
    bars: DataFrame,
    listings: DataFrame,
    sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
    fill: bool = True,
) -> DataFrame:
    """Gap-filled one-minute bars on exchange sessions, one row per grid slot.

    Latest delivery per minute wins, off-grid rows are dropped before filling,
    the close carries forward within the day and NULL open/high/low take it;
    NULL volume becomes 0.  Slots before the day's first close keep NULL prices.
    With ``fill=False`` the aligned slots are returned as delivered (missing
    minutes NULL).
    """
    if not fill:
        return align_to_grid(bars, listings, sessions, offset_seconds).select(*BAR_COLS)
    return filled_minutes(bars, listings, sessions, offset_seconds).select(*BAR_COLS)


# ---------------------------------------------------------------------------
# Aggregation into coarser bars
# ---------------------------------------------------------------------------


def ohlcv_aggs(time_col: str = "time") -> list[Column]:
    """First non-null open, max high, min low, last non-null close, volume sum (0 if none)."""
    t = F.col(time_col)
    return [
        F.min_by("open", F.when(F.col("open").isNotNull(), t)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), t)).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    ]


def _has_price() -> Column:
    return F.coalesce(*[F.col(c) for c in PRICE_COLS]).isNotNull()


def resample_ohlcv(filled: DataFrame, minutes: int) -> DataFrame:
    """N-minute bars aligned to midnight from one-minute bars.

    Buckets are left-closed and labelled by their start; buckets without any
    price are dropped.  A width of 1 or less returns the input unchanged.
    Grouping includes the local date, so input partitioned by
    ``(symbol, date)`` aggregates without another shuffle.
    """
    if minutes <= 1:
        return filled.select(*BAR_COLS)
    src = filled if "date" in filled.columns else filled.withColumn("date", F.to_date("time"))
    bucket = minute_bucket(F.col("time"), minutes) if minutes < 1440 else day_start(F.col("time"))
    return (
        src.withColumn("_bucket", bucket)
        .groupBy("symbol", "date", "_bucket")
        .agg(*ohlcv_aggs("time"))
        .where(_has_price())
        .select("symbol", F.col("_bucket").alias("time"), "open", "high", "low", "close", "volume")
    )


def resolution_widths(labels: Iterable[str], base_minutes: int = 1) -> list[tuple[str, int]]:
    """Known labels (lower-cased) whose width is a multiple of the base; others are skipped."""
    out = []
    for label in labels:
        key = label.lower()
        width = RESOLUTION_MINUTES.get(key)
        if width is None or width % base_minutes:
            continue
        if key not in [k for k, _ in out]:
            out.append((key, width))
    return out


def resample_many(
    filled: DataFrame, labels: Iterable[str], base_minutes: int = 1, one_pass: bool = False
) -> DataFrame:
    """Fan one filled series out to several resolutions in one pass.

    Output ``(resolution, symbol, time, open..volume)``.  All coarser widths are
    bucketed from one exploded copy and aggregated together, grouped with the
    local date, so the ``(symbol, date)`` partitioning of the filled series is
    reused; buckets without any price are dropped.  The input has one row per
    ``(symbol, time)`` (as gap filling gives), so bars of the base width are its
    rows, NULL prices included.  They take no part in the aggregation, which
    would hold every one of them in memory; the series is shuffled once, but
    filled again for them.  With ``one_pass`` they are aggregated too, which
    suits small input.
    Weekly bars span several dates and are aggregated apart, by Monday weeks.
    """
    widths = resolution_widths(labels, base_minutes)
    if not widths:
        raise ValueError("no usable resolution among the requested labels")
    src = filled if "date" in filled.columns else filled.withColumn("date", F.to_date("time"))
    apart = [] if one_pass else [label for label, width in widths if width <= base_minutes]
    volume = F.coalesce("volume", F.lit(0.0)).alias("volume")
    tables = [filled.select(F.lit(label).alias("resolution"), "symbol", "time", *PRICE_COLS, volume) for label in apart]
    bucketed = [(label, width) for label, width in widths if label not in apart and width <= 1440]
    if bucketed:
        spec = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(width).alias("width")) for label, width in bucketed])
        width = F.col("_res.width")
        bucket = (
            F.when(width <= base_minutes, F.col("time"))
            .when(width >= 1440, day_start(F.col("time")))
            .otherwise(minute_bucket(F.col("time"), width))
        )
        tables.append(
            src.withColumn("_res", F.explode(spec))
            .withColumn("_bucket", bucket)
            .groupBy(F.col("_res.label").alias("resolution"), "symbol", "date", "_bucket", F.col("_res.width").alias("_width"))
            .agg(*ohlcv_aggs("time"))
            .where((F.col("_width") <= base_minutes) | _has_price())
            .select("resolution", "symbol", F.col("_bucket").alias("time"), *PRICE_COLS, "volume")
        )
    tables += [weekly_bars(filled).select(F.lit(label).alias("resolution"), *BAR_COLS) for label, width in widths if width > 1440]
    return reduce(DataFrame.unionByName, tables)


def coarse_price_tables(
    deliveries: DataFrame, listings: DataFrame, base: str, resolutions: Iterable[str] = ("5m", "30m", "1h", "1d", "1w")
) -> DataFrame:
    """Bar tables from a vendor that delivers bars of the width ``base``, such as ``30m``.

    Deliveries look like minute bars, stamped with the start of their step; steps
    count from each session's start.  Gaps are filled at that width.  Tables of
    the ``resolutions`` that are multiples of it, its own included, have buckets
    from midnight, so a step that starts at 09:15 counts to 09:00 at 30 minutes.
    """
    width = RESOLUTION_MINUTES[base]
    filled = filled_minutes(deliveries, listings, step=width)
    return resample_many(filled, [label for label, _ in resolution_widths(resolutions, width)]).withColumn("base", F.lit(base))


def weekly_bars(daily: DataFrame, origin=None) -> DataFrame:
    """Weekly bars from daily bars ``(symbol, time, open..volume)``.

    Weeks start Monday 00:00 by default; with ``origin`` (a date) they are
    seven-day buckets counted from that date instead, e.g. from a batch's
    first day.
    """
    if origin is None:
        week = week_start(F.col("time"))
    else:
        d = F.to_date("time")
        start = F.lit(origin).cast("date")
        week = F.date_add(start, F.floor(F.datediff(d, start) / 7).cast("int") * 7).cast("timestamp_ntz")
    return (
        daily.withColumn("_week", week)
        .groupBy("symbol", "_week")
        .agg(*ohlcv_aggs("time"))
        .where(_has_price())
        .select("symbol", F.col("_week").alias("time"), "open", "high", "low", "close", "volume")
    )


def current_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """The stored daily history with superseded versions removed (one row per symbol and day)."""
    return latest_by_key(daily_bars, ["symbol", "time"], ["version"])


def merge_bar_states(states: DataFrame) -> DataFrame:
    """Merge partial bar states into one bar per ``(symbol, time)``.

    open comes from the state with the smallest non-null ``open_at`` (ties: the
    smallest open), close from the largest ``close_at`` (ties: the largest
    close); NULL prices are skipped; volume sums non-null values (0 if none).
    Repeated identical states each count.  All parts are mergeable aggregates,
    so a hot symbol is combined map-side before the shuffle.
    """
    open_key = F.when(F.col("open").isNotNull() & F.col("open_at").isNotNull(), F.struct("open_at", "open"))
    close_key = F.when(F.col("close").isNotNull() & F.col("close_at").isNotNull(), F.struct("close_at", "close"))
    return states.groupBy("symbol", "time").agg(
        F.min_by("open", open_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_key).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    )


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def bar_quality_report(
    bars: DataFrame,
    listings: DataFrame,
    sessions: Mapping[str, Sequence[tuple[str, str]]] = SESSIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
) -> DataFrame:
    """Per symbol and local day: what loading would keep and drop.

    raw_rows, repeated_rows (rows beyond one per timestamp), revised_keys
    (timestamps delivered with different values), off_grid (timestamps outside
    the sessions), missing_slots (grid slots without a row) and null_close
    (timestamps whose latest delivery lacks a close).  Two mergeable aggregates;
    the grid test is an expression, so no grid is materialized.
    """
    listed = clean_prices(_listed_bars(bars, listings, offset_seconds))
    value_cols = PRICE_COLS + ("volume",)
    # Two deliveries of a minute differ iff some column has two values, or a value and a NULL.
    # Per-column min/max and non-null counts find that with fixed-width (hash) aggregation buffers.
    per_col = []
    for c in value_cols:
        per_col += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    per_time = listed.groupBy("symbol", "date", "timestamp", "time", "exchange").agg(
        F.count(F.lit(1)).alias("n"),
        *per_col,
        F.max_by(F.col("close").isNull(), "seq").alias("_null_close"),
    )
    revised = None
    for c in value_cols:
        differs = (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("n")))
        revised = differs if revised is None else (revised | differs)
    per_time = per_time.withColumn("_revised", F.coalesce(revised, F.lit(False)))
    grid_flag = on_grid(F.col("exchange"), F.col("time"), sessions)
    return (
        per_time.withColumn("_on", grid_flag)
        .groupBy("symbol", "date", "exchange")
        .agg(
            F.sum("n").alias("raw_rows"),
            F.count(F.lit(1)).alias("_keys"),
            F.count_if(F.col("_revised")).alias("revised_keys"),
            F.count_if(~F.col("_on")).alias("off_grid"),
            F.count_if(F.col("_on")).alias("_on_keys"),
            F.count_if(F.col("_null_close")).alias("null_close"),
        )
        .select(
            "symbol",
            "date",
            F.col("raw_rows").cast("bigint").alias("raw_rows"),
            (F.col("raw_rows") - F.col("_keys")).cast("bigint").alias("repeated_rows"),
            "revised_keys",
            "off_grid",
            (_slot_count(F.col("exchange"), sessions) - F.col("_on_keys")).cast("bigint").alias("missing_slots"),
            "null_close",
        )
    )
