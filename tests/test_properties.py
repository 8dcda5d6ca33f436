"""Properties of gap filling and resampling on random bars (duplicates, off-grid rows, NULLs, NaN)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradewind.operators import bars

SCHEMA = (
    "seq bigint, symbol string, timestamp bigint, open double, high double, low double, "
    "close double, volume double, run_date date"
)
DAYS = [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]
LISTINGS = [("AAA", "hose_stock"), ("BBB", "upcom_stock")]


def _epoch(day: dt.date, minute_of_day: int) -> int:
    base = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()
    return int(base) + minute_of_day * 60 - 7 * 3600


price = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=1, max_value=100, allow_nan=False))
row = st.tuples(
    st.sampled_from(["AAA", "BBB"]),
    st.sampled_from(DAYS),
    st.integers(min_value=8 * 60 + 50, max_value=15 * 60 + 10),  # includes pre-open, lunch and after-close minutes
    price,
    st.one_of(st.none(), st.floats(min_value=0, max_value=1000, allow_nan=False)),
)


def _priced(p):
    return p is not None and not math.isnan(p)


def _frames(spark, rows, volume_needs_price=False):
    data = [
        (i, sym, _epoch(day, m), p, p, p, p, (v if _priced(p) or not volume_needs_price else None), day)
        for i, (sym, day, m, p, v) in enumerate(rows)
    ]
    mb = spark.createDataFrame(data, SCHEMA)
    li = spark.createDataFrame(LISTINGS, "symbol string, exchange string")
    return mb, li


def _by_key(df):
    return {(r.symbol, r.time): (r.open, r.high, r.low, r.close, r.volume) for r in df.collect()}


def _same(a, b):
    if a.keys() != b.keys():
        return False
    for k in a:
        for x, y in zip(a[k], b[k]):
            if (x is None) != (y is None) or (x is not None and not math.isclose(x, y, rel_tol=1e-9)):
                return False
    return True


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_fill_and_resample_properties(spark, rows):
    mb, li = _frames(spark, rows)
    fm = bars.filled_minutes(mb, li)
    filled = _by_key(fm)
    slots = bars.slots_per_day()
    days = {(sym, day) for sym, day, *_ in rows}
    exch = dict(LISTINGS)
    assert len(filled) == sum(slots[exch[s]] for s, _ in days)

    # volume is conserved from the latest on-grid deliveries
    latest = {}
    for i, (sym, day, m, p, v) in enumerate(rows):
        latest[(sym, day, m)] = (i, v)
    grid = {ex: set() for ex in slots}
    for ex, a, b in bars.session_ranges():
        grid[ex].update(range(a, b + 1))
    expected_volume = sum(v or 0.0 for (sym, day, m), (_, v) in latest.items() if m in grid[exch[sym]])
    assert math.isclose(sum(v[4] for v in filled.values()), expected_volume, rel_tol=1e-9, abs_tol=1e-9)

    thirty = _by_key(bars.resample_ohlcv(fm, 30))
    many = bars.resample_many(fm, ["1m", "30m"])
    assert _same(_by_key(many.where(F.col("resolution") == "30m").drop("resolution")), thirty)
    assert _same(_by_key(bars.fill_gaps(mb.repartition(3), li)), _by_key(bars.fill_gaps(mb, li)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_resampling_composes_when_priceless_minutes_carry_no_volume(spark, rows):
    # A bucket without any price is dropped with its volume, so 5m -> 30m equals
    # 1m -> 30m only when minutes without a price carry no volume.
    mb, li = _frames(spark, rows, volume_needs_price=True)
    fm = bars.filled_minutes(mb, li)
    thirty = _by_key(bars.resample_ohlcv(fm, 30))
    assert _same(_by_key(bars.resample_ohlcv(bars.resample_ohlcv(fm, 5), 30)), thirty)


AD_SCHEMA = (
    "id bigint, day string, campaign string, zone string, geo string, impressions bigint, clicks bigint, "
    "conversions bigint, money double, cpm double, cpc double, cp double, ctr double"
)


def _brute_cutoff(rows, page_size, coverage):
    """Read pages in spend order one at a time, as a paging client does, and stop by the same rule."""
    from decimal import ROUND_HALF_EVEN, Decimal

    def dec(x):
        return Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)

    kept = set()
    by_day = {}
    for r in rows:
        by_day.setdefault(r[1], []).append(r)
    for day_rows in by_day.values():
        day_rows.sort(key=lambda r: (-r[8], r[2], r[3], r[4] is None, r[4] or "", -r[5], -r[6], -r[7], r[0]))
        total = sum(dec(r[8]) for r in day_rows)
        cum = Decimal(0)
        for start in range(0, len(day_rows), page_size):
            page = day_rows[start:start + page_size]
            kept.update(r[0] for r in page)
            cum += sum(dec(r[8]) for r in page)
            last = start + page_size >= len(day_rows)
            if (total > 0 and cum >= Decimal(str(coverage)) * total) or dec(page[0][8]) <= 0 or last:
                break
    return kept


ad_row = st.tuples(
    st.sampled_from(["1/3/2025", "2/3/2025"]),
    st.sampled_from(["11 kestrel a", "12 Kestrel b", "13 KESTREL c"]),
    st.sampled_from(["1", "2"]),
    st.sampled_from(["VN", None]),
    st.sampled_from([0.0, 0.5, 1.0, 2.0, 10.0, 33.3333]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ad_row, min_size=1, max_size=30), st.integers(min_value=1, max_value=4),
       st.sampled_from([0.5, 0.9, 0.99]))
def test_spend_cutoff_equals_page_by_page_reading(spark, rows, page_size, coverage):
    from tradewind.operators import marketing

    data = [(i + 1, day, camp, zone, geo, 10, 1, 0, money, None, None, None, None)
            for i, (day, camp, zone, geo, money) in enumerate(rows)]
    ads = spark.createDataFrame(data, AD_SCHEMA)
    ranked = marketing.ranked_pages(marketing.keyword_rows(ads), page_size)
    got = {r.id for r in marketing.spend_cutoff(ranked, coverage, page_size).collect()}
    assert got == _brute_cutoff(data, page_size, coverage)


keyed_row = st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
                      st.one_of(st.none(), st.integers(min_value=0, max_value=9)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(keyed_row, max_size=8, unique_by=lambda r: r[0]), st.lists(keyed_row, max_size=8))
def test_upsert_equals_dictionary_semantics(spark, target, source):
    from tradewind.operators import tables as K

    tgt = [(k, v, f"note{k}") for k, v in target]
    src = [(k, v, i) for i, (k, v) in enumerate(source)]
    t_df = spark.createDataFrame(tgt, "id int, v int, note string")
    s_df = spark.createDataFrame(src, "id int, v int, seq int")
    got = sorted(map(tuple, K.upsert(t_df, s_df, ["id"], order_col="seq").collect()), key=repr)

    table = {k: (v, n) for k, v, n in tgt if k is not None}
    expected = [(None, v, n) for k, v, n in tgt if k is None]
    latest = {}
    for k, v, i in src:
        if k is None:
            expected.append((None, v, None))
        else:
            latest[k] = v  # later reads win
    for k, v in latest.items():
        note = table[k][1] if k in table else None
        table[k] = (v, note)
    expected += [(k, v, n) for k, (v, n) in table.items()]
    assert got == sorted(expected, key=repr)


def _third_thursday(year: int, month: int) -> dt.date:
    first = dt.date(year, month, 1)
    return first + dt.timedelta(days=(3 - first.weekday()) % 7 + 14)


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def _codes(day: dt.date) -> list[str]:
    month = dt.date(day.year, day.month, 1)
    m1 = month if day <= _third_thursday(day.year, day.month) else _add_months(month, 1)
    m2 = _add_months(m1, 1)
    q1 = _add_months(m2, 3 - m2.month % 3)
    q2 = _add_months(q1, 3)
    letters = "ABCDEFGHJKLMNPQRSTVWX"
    return ["41I1" + letters[(d.year - 2020) % 21] + "123456789ABC"[d.month - 1] + "000" for d in (m1, m2, q1, q2)]


def test_contract_codes_for_every_day_match_the_calendar_rules(spark):
    from tradewind.operators import contracts

    start = dt.date(2019, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range((dt.date(2027, 12, 31) - start).days + 1)]
    cal = contracts.contract_calendar(spark.createDataFrame([(d,) for d in days], "date date"))
    got: dict[dt.date, dict[str, str]] = {}
    for r in cal.collect():
        got.setdefault(r.date, {})[r.alias] = r.code
    for d in days:
        assert [got[d][a] for a in contracts.ALIASES] == _codes(d), d
