"""Gap filling, resampling, validation and live-state merging on small hand-built bars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradewind.operators import bars

BAR_SCHEMA = (
    "seq bigint, symbol string, timestamp bigint, open double, high double, low double, "
    "close double, volume double, run_date date"
)
DAY = dt.date(2024, 1, 2)
RUN = dt.date(2024, 1, 3)


def epoch(hhmm: str, day: dt.date = DAY) -> int:
    """UTC epoch seconds of a local (UTC+7) wall-clock time."""
    h, m = map(int, hhmm.split(":"))
    local = dt.datetime(day.year, day.month, day.day, h, m, tzinfo=dt.timezone.utc)
    return int(local.timestamp()) - 7 * 3600


def wall(hhmm: str, day: dt.date = DAY) -> dt.datetime:
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m)


@pytest.fixture()
def day_bars(spark):
    # Made-up deliveries for one HOSE symbol: an off-grid pre-open row, a minute
    # delivered twice, a lunch-time row and the closing auction.
    rows = [
        (0, "AAA", epoch("09:00"), 9.0, 9.0, 9.0, 9.0, 10.0, RUN),
        (1, "AAA", epoch("09:17"), 10.0, 11.0, 9.0, 10.5, 100.0, RUN),
        (2, "AAA", epoch("09:17"), 10.0, 12.0, 9.0, 11.0, 150.0, RUN),
        (3, "AAA", epoch("09:20"), 11.5, 13.0, 11.0, 12.0, 200.0, RUN),
        (4, "AAA", epoch("12:00"), 99.0, 99.0, 99.0, 99.0, 1.0, RUN),
        (5, "AAA", epoch("14:45"), 12.5, 12.5, 12.5, 12.5, 500.0, RUN),
    ]
    listings = spark.createDataFrame(
        [("AAA", "hose_stock", "base_stock", None, DAY)],
        "symbol string, exchange string, market_type string, company string, listed_on date",
    )
    return spark.createDataFrame(rows, BAR_SCHEMA), listings


def _by_time(df):
    return {r["time"]: (r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in df.collect()}


def test_fill_and_resample_one_day(day_bars):
    mb, listings = day_bars
    filled = bars.fill_gaps(mb, listings)
    rows = _by_time(filled)
    assert len(rows) == 228
    assert sum(1 for v in rows.values() if v[3] is not None) == 226
    assert rows[wall("09:15")] == (None, None, None, None, 0.0)
    assert rows[wall("09:17")] == (10.0, 12.0, 9.0, 11.0, 150.0)
    assert rows[wall("09:18")] == (11.0, 11.0, 11.0, 11.0, 0.0)
    assert rows[wall("13:00")][3] == 12.0  # the close carries over lunch
    assert wall("12:00") not in rows and wall("09:00") not in rows

    fm = bars.filled_minutes(mb, listings)
    five = _by_time(bars.resample_ohlcv(fm, 5))
    assert len(five) == 48
    assert five[wall("09:15")] == (10.0, 12.0, 9.0, 11.0, 150.0)
    assert five[wall("09:20")] == (11.5, 13.0, 11.0, 12.0, 200.0)
    thirty = _by_time(bars.resample_ohlcv(fm, 30))
    assert len(thirty) == 10
    assert thirty[wall("09:00")] == (10.0, 13.0, 9.0, 12.0, 350.0)
    assert thirty[wall("09:30")] == (12.0, 12.0, 12.0, 12.0, 0.0)
    assert thirty[wall("14:30")] == (12.0, 12.5, 12.0, 12.5, 500.0)
    daily = _by_time(bars.resample_ohlcv(fm, 1440))
    assert daily == {wall("00:00"): (10.0, 13.0, 9.0, 12.5, 850.0)}


def test_resample_many_equals_single_widths_and_conserves_volume(day_bars):
    mb, listings = day_bars
    fm = bars.filled_minutes(mb, listings)
    many = bars.resample_many(fm, ["1m", "5M", "30m", "1d", "7m", "bogus"])
    labels = {r[0] for r in many.select("resolution").distinct().collect()}
    assert labels == {"1m", "5m", "30m", "1d"}
    for label, width in (("5m", 5), ("30m", 30), ("1d", 1440)):
        got = _by_time(many.where(F.col("resolution") == label).drop("resolution"))
        assert got == _by_time(bars.resample_ohlcv(fm, width))
    one = many.where(F.col("resolution") == "1m").drop("resolution")
    assert _by_time(one) == _by_time(fm)
    vols = {r[0]: r[1] for r in many.groupBy("resolution").agg(F.sum("volume")).collect()}
    assert len(set(vols.values())) == 1 and vols["1m"] == 850.0


def test_five_then_thirty_equals_thirty(day_bars):
    mb, listings = day_bars
    fm = bars.filled_minutes(mb, listings)
    five = bars.resample_ohlcv(fm, 5)
    assert _by_time(bars.resample_ohlcv(five, 30)) == _by_time(bars.resample_ohlcv(fm, 30))


def test_partitioning_does_not_change_the_result(day_bars):
    mb, listings = day_bars
    a = _by_time(bars.fill_gaps(mb, listings))
    b = _by_time(bars.fill_gaps(mb.repartition(7, "seq"), listings))
    assert a == b


def test_unknown_exchange_is_an_error(spark, day_bars):
    mb, _ = day_bars
    odd_listing = spark.createDataFrame(
        [("AAA", "moon_exchange", "base_stock", None, DAY)],
        "symbol string, exchange string, market_type string, company string, listed_on date",
    )
    with pytest.raises(Exception, match="no trading sessions"):
        bars.fill_gaps(mb, odd_listing).collect()


def test_quality_gate_rejects_whole_batch(spark):
    rows = [
        (1, "AAA", epoch("09:30"), 1.0, 1.0, 1.0, 1.0, 1.0, RUN),
        (2, "AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, RUN),
        (3, "AAA", epoch("09:31"), 1.0, 1.0, 1.0, 1.0, 1.0, DAY),
        (4, "BBB", epoch("09:30"), None, None, None, float("nan"), None, RUN),
    ]
    mb = spark.createDataFrame(rows, BAR_SCHEMA)
    kept = sorted(r.seq for r in bars.quality_gate(mb).collect())
    assert kept == [3, 4]
    rej = bars.rejected_batches(mb).collect()
    assert [(r.symbol, r.run_date, r.rows, r.null_times) for r in rej] == [("AAA", RUN, 2, 1)]


def test_dedup_keeps_highest_seq_even_with_null_values(spark):
    rows = [
        (1, "AAA", 100, 1.0, 1.0, 1.0, 1.0, 1.0, RUN),
        (5, "AAA", 100, None, None, None, None, None, DAY),
        (3, "AAA", 100, 2.0, 2.0, 2.0, 2.0, 2.0, RUN),
        (4, "AAA", None, 3.0, 3.0, 3.0, 3.0, 3.0, RUN),
    ]
    out = bars.dedup_keep_last(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    assert [(r.seq, r.close) for r in out] == [(5, None)]


def test_merge_bar_states_breaks_ties_and_skips_empty_states(spark):
    t0 = dt.datetime(2025, 3, 17)

    def at(h, m):
        return dt.datetime(2025, 3, 17, h, m)

    rows = [
        ("AAA", t0, 10.0, at(9, 15), 12.0, 9.0, 11.0, at(10, 0), 100.0, at(10, 1)),
        ("AAA", t0, 9.5, at(9, 15), 11.0, 9.5, 11.5, at(11, 0), None, at(11, 1)),
        ("AAA", t0, None, None, None, None, None, None, 0.0, at(11, 2)),
        ("AAA", t0, 10.5, at(9, 30), 13.0, 10.0, 12.5, at(11, 0), 50.0, at(11, 3)),
        ("AAA", t0, 10.5, at(9, 30), 13.0, 10.0, 12.5, at(11, 0), 50.0, at(11, 3)),
        ("BBB", t0, None, None, None, None, None, None, None, at(9, 0)),
    ]
    schema = (
        "symbol string, time timestamp_ntz, open double, open_at timestamp_ntz, high double, low double, "
        "close double, close_at timestamp_ntz, volume double, written_at timestamp_ntz"
    )
    out = {r.symbol: r for r in bars.merge_bar_states(spark.createDataFrame(rows, schema)).collect()}
    a = out["AAA"]
    assert (a.open, a.high, a.low, a.close, a.volume) == (9.5, 13.0, 9.0, 12.5, 200.0)
    b = out["BBB"]
    assert (b.open, b.high, b.low, b.close, b.volume) == (None, None, None, None, 0.0)


def test_weekly_bars_start_on_monday(spark):
    days = [dt.datetime(2025, 3, d) for d in (3, 4, 7, 10)]  # Mon, Tue, Fri, next Mon
    rows = [("AAA", d, float(i + 1), float(i + 2), float(i), float(i + 1), 10.0) for i, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double")
    got = _by_time(bars.weekly_bars(daily))
    assert got == {
        dt.datetime(2025, 3, 3): (1.0, 4.0, 0.0, 3.0, 30.0),
        dt.datetime(2025, 3, 10): (4.0, 5.0, 3.0, 4.0, 10.0),
    }


def test_quality_report_counts(spark, day_bars):
    mb, listings = day_bars
    r = bars.bar_quality_report(mb, listings).collect()[0]
    assert (r.raw_rows, r.repeated_rows, r.revised_keys, r.off_grid, r.null_close) == (6, 1, 1, 2, 0)
    assert r.missing_slots == 228 - 3


def test_weeks_are_resampled_with_the_other_widths(spark):
    days = [dt.datetime(2025, 3, d, 9, 15) for d in (3, 7, 10)]  # a Monday, its Friday, the next Monday
    rows = [("AAA", day, 1.0, 2.0, 0.5, float(day.day), 10.0) for day in days]
    schema = "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double"
    got = bars.resample_many(spark.createDataFrame(rows, schema), ["1d", "1W"])
    weeks = {(r.time.day, r.close, r.volume) for r in got.where("resolution = '1w'").collect()}
    assert weeks == {(3, 7.0, 20.0), (10, 10.0, 10.0)}
    assert got.where("resolution = '1d'").count() == 3
