"""Loads from raw vendor responses, on small made-up responses."""

import datetime as dt
import json

import pytest

from tests.conftest import spark_rows
from tradewind.operators import bars, marketing
from tradewind.operators.nearest import with_nearest_values
from tradewind.plans.inputs import TABLE_SCHEMAS

NINE = 1_741_572_000  # 2025-03-10 09:00 on the exchange's clock


def arrays(*bar_rows):
    keys = ("t", "o", "h", "l", "c", "v")
    return json.dumps({k: [row[i] for row in bar_rows] for i, k in enumerate(keys)})


def responses(spark, *rows):
    data = [
        (i, symbol, "history", resolution, 0, 0, payload, None, dt.datetime(2025, 3, 10, hour))
        for i, (symbol, resolution, hour, payload) in enumerate(rows)
    ]
    return spark.createDataFrame(data, TABLE_SCHEMAS["bar_payloads"])


def listings(spark, *symbols, exchange="hnx_stock"):
    return spark.createDataFrame([(s, exchange, "base_stock", None, None) for s in symbols], TABLE_SCHEMAS["listings"])


def test_coarse_deliveries_are_filled_at_their_own_width(spark):
    # 13:00 and 14:00 are delivered, 13:30 and 14:30 are missing; 09:10 isn't the start of a step.
    rows = [(1, "AAA", NINE + m * 60, c, c, c, c, v, None) for m, c, v in ((0, 1.0, 5.0), (240, 2.0, 6.0), (300, 3.0, 7.0), (10, 9.0, 9.0))]
    given = spark.createDataFrame(rows, TABLE_SCHEMAS["minute_bars"])
    tables = bars.coarse_price_tables(given, listings(spark, "AAA", exchange="hose_stock"), "30m", ["5m", "30m", "1h", "1d", "1w"])
    found = {(r.resolution, r.time.strftime("%d %H%M")): (r.close, r.volume) for r in tables.collect()}
    assert {k for k, _ in found} == {"30m", "1h", "1d", "1w"}
    # Sessions start at 09:15, so the bar of 09:00 isn't on the grid and the morning has no price.
    assert [k for k in found if k[0] == "30m"] and found["30m", "10 1330"] == (2, 0) and found["30m", "10 1430"] == (3, 0)
    assert found["1h", "10 1300"] == (2, 6) and found["1d", "10 0000"] == (3, 13) == found["1w", "10 0000"]
    grid = bars.session_grid(given, listings(spark, "AAA", exchange="hose_stock"), step=30)
    times = sorted(r.time.strftime("%H%M") for r in grid.collect())
    assert times == ["0915", "0945", "1015", "1045", "1115", "1300", "1330", "1400", "1430", "1445"]


def report_by_hand(pages, size, coverage):
    kept = []
    for day in sorted({p[0] for p in pages}):
        spent = 0.0
        for _, _, body in sorted(p for p in pages if p[0] == day):
            page = json.loads(body)
            kept += [(day, r["campaign"], r["money"]) for r in page["rows"]]
            spent += sum(r["money"] for r in page["rows"])
            total = page["total"]["money"]
            if (total and spent >= coverage * total) or page["countRows"] < size or page["rows"][0]["money"] <= 0:
                break
        kept.append((day, "Total", page["total"]["money"]))
    return sorted(kept)


@pytest.mark.parametrize("total", [0, 50, 1000])
def test_reading_of_report_pages_stops_as_the_vendor_is_read(spark, total):
    def page(day, number, money):
        rows = [{"campaign": f"{number}{i} x", "money": m, "clicks": 1} for i, m in enumerate(money)]
        return dt.date(2025, 1, day), number, json.dumps({"rows": rows, "countRows": len(rows), "total": {"money": total, "clicks": 9}})

    pages = [page(1, 1, [30, 10]), page(1, 2, [9.5, 0.5]), page(1, 3, [0, 0]), page(1, 4, [0, 0]), page(2, 1, [5]), page(2, 2, [4, 3])]
    table = spark.createDataFrame(pages[::-1], "date date, page int, body string")
    found = marketing.spend_report_from_pages(table, 2, 0.99).collect()
    assert sorted((r.date, r.campaign, float(r.money)) for r in found) == report_by_hand(pages, 2, 0.99)


def test_nearest_values_across_months(spark):
    days = [("A", dt.date(2024, 1, 5), 1.0), ("A", dt.date(2024, 1, 9), None), ("A", dt.date(2024, 4, 1), None), ("A", dt.date(2024, 9, 3), 2.0),
            ("A", dt.date(2024, 9, 4), 3.0), ("B", dt.date(2024, 4, 1), None)]
    found = spark_rows(with_nearest_values(spark.createDataFrame(days, "symbol string, date date, close double"), "close"))
    got = {(r.symbol, r.date): (r.before and r.before["value"], r.after and r.after["value"]) for r in found.itertuples()}
    for symbol, day, _ in days:
        known = [(d, v) for s, d, v in days if s == symbol and v is not None]
        before, after = [v for d, v in known if d < day], [v for d, v in known if d > day]
        assert got[symbol, day] == (before[-1] if before else None, after[0] if after else None)
