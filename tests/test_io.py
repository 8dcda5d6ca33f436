"""Sources and sinks: exports, staging, partition maintenance, load state, vendor and paged sources."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tradewind.sinks import rest
from tradewind.sinks import tables as T
from tradewind.sources import pages, vendor, windows

EVENT_SCHEMA = "seq bigint, symbol string, timestamp bigint, date date, event string"


def _staged_batches(spark, n: int):
    # made-up bars, one per symbol
    prices = [f"1D AS {c}" for c in ("open", "high", "low", "close", "volume")]
    return spark.range(n).selectExpr("id AS seq", "concat('S', id) AS symbol", "id AS timestamp", *prices, "DATE'2025-03-03' AS run_date")


def test_expiry_keeps_recent_and_non_date_partitions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "runs")
    for d in ("2025-03-20", "2025-03-24", "2025-03-28", "manifest"):
        spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(root, f"run={d}"))
    assert T.expired_partitions(spark, root, "run", dt.date(2025, 3, 28), 0) == []
    gone = T.expire_partitions(spark, root, "run", dt.date(2025, 3, 28), 5)
    assert gone == ["2025-03-20"]
    left = spark.read.schema("x int, run string").option("basePath", root).parquet(root)
    assert sorted(r.run for r in left.collect()) == ["2025-03-24", "2025-03-28", "manifest"]


def test_reload_rewrites_touched_years_and_empties_them_when_needed(spark, scratch_dir):
    schema = "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double"
    rows = [
        ("A", dt.datetime(2024, 12, 30), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("B", dt.datetime(2024, 12, 30), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("A", dt.datetime(2025, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    path = os.path.join(scratch_dir, "daily")
    T.write_daily_table(spark.createDataFrame(rows, schema), path)
    fresh = spark.createDataFrame([("A", dt.datetime(2024, 12, 30), 2.0, 2.0, 2.0, 2.0, 2.0)], schema)
    window = [dt.date(2024, 12, 30), dt.date(2025, 1, 2)]
    for _ in range(2):  # repeatable
        T.reload_daily_window(spark, path, fresh, window)
    got = {(r.symbol, r.time, r.close) for r in spark.read.parquet(path).collect()}
    assert got == {("A", dt.datetime(2024, 12, 30), 2.0), ("B", dt.datetime(2024, 12, 30), 1.0)}


def test_compaction_rewrites_only_affected_years(spark, scratch_dir):
    schema = "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double, version bigint"
    rows = [
        ("A", dt.datetime(2023, 5, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        ("A", dt.datetime(2024, 5, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        ("A", dt.datetime(2024, 5, 1), 2.0, 2.0, 2.0, 2.0, 2.0, 2),
        ("A", dt.datetime(2024, 5, 1), 2.0, 2.0, 2.0, 2.0, 2.0, 2),
    ]
    path = os.path.join(scratch_dir, "daily")
    T.write_daily_table(spark.createDataFrame(rows, schema), path)
    before = sorted(os.listdir(os.path.join(path, "part_year=2023")))
    assert T.compact_daily_table(spark, path) == ["2024"]
    assert sorted(os.listdir(os.path.join(path, "part_year=2023"))) == before
    assert T.compact_daily_table(spark, path) == []
    got = sorted((r.time.year, r.version) for r in spark.read.parquet(path).collect())
    assert got == [(2023, 1), (2024, 2)]


def test_load_windows_with_floor(spark):
    runs = spark.createDataFrame([(dt.date(2026, 5, 1),)], "run_date date")
    got = {r.source: (r.from_date, r.to_date) for r in windows.load_windows(runs).collect()}
    assert got["market"] == (dt.date(2026, 4, 30), dt.date(2026, 5, 1))
    assert got["ads_first"] == (dt.date(2026, 4, 17), dt.date(2026, 4, 30))
    assert got["payouts_c"] == (dt.date(2026, 4, 1), dt.date(2026, 4, 30))
    assert got["orders_b"] == (dt.date(2026, 1, 31), dt.date(2026, 5, 1))


def test_incremental_state_advances_only_after_the_write(spark, scratch_dir):
    recs = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1)), (2, dt.datetime(2025, 3, 14)), (3, dt.datetime(2025, 3, 15))],
        "fetch_seq bigint, updated_at timestamp_ntz",
    )
    state = windows.LoadState(spark, os.path.join(scratch_dir, "state"))

    def failing(_):
        raise RuntimeError("target down")

    with pytest.raises(RuntimeError):
        windows.run_incremental_load(state, "s", recs, dt.date(2025, 3, 15), failing)
    assert not state.loaded_once("s")
    sink = []
    first = windows.run_incremental_load(state, "s", recs, dt.date(2025, 3, 15), sink.append)
    assert sorted(r.fetch_seq for r in first.collect()) == [1, 2]
    assert state.loaded_once("s")
    second = windows.run_incremental_load(state, "s", recs, dt.date(2025, 3, 16), sink.append)
    assert [r.fetch_seq for r in second.collect()] == [3]


def flaky_transport(symbol, kind, resolution, range_from, range_to):
    if symbol == "BAD":
        raise ConnectionError("vendor refused")
    return json.dumps({"s": "ok", "t": [range_from], "o": ["1"], "h": ["1"], "l": ["1"], "c": ["1"], "v": ["1"]})


def test_vendor_failures_become_status_rows(spark):
    symbols = spark.createDataFrame([("AAA",), ("BAD",)], "symbol string")
    req = vendor.symbol_requests(symbols, "history", "1m", dt.datetime(2025, 3, 3, 12))
    out = {r.symbol: r for r in vendor.response_status(vendor.fetch_responses(req, flaky_transport, 2)).collect()}
    assert out["AAA"].status == "fetched" and out["AAA"].range_to - out["AAA"].range_from == 86_400
    assert out["BAD"].status == "failed" and "vendor refused" in out["BAD"].error


def test_json_batches_are_bounded_and_complete(spark):
    df = spark.range(0, 2503).repartition(3).withColumn("v", F.col("id") * 2)
    receipts = rest.export_json_batches(df, rest.count_rows_endpoint, batch_size=1000).collect()
    assert all(r.rows <= 1000 and r.status == "sent" for r in receipts)
    assert sum(r.rows for r in receipts) == 2503
    assert sum(int(r.response) for r in receipts) == 2503
    assert len({r.batch_id for r in receipts}) == len(receipts)


def test_receipts_can_be_used_twice_without_sending_again(spark):
    sent = spark.sparkContext.accumulator(0)

    def send(batch_id, body):
        sent.add(1)
        return "ok"

    receipts = rest.export_json_batches(spark.range(0, 50, 1, 2), send, batch_size=10)
    assert receipts.count() == len(receipts.collect()) == 6 == sent.value


# A made-up vendor: 250 records per day, pages of 100, as each envelope type.
def fake_pages(day, page, page_size, options):
    total = 250
    start = (page - 1) * page_size
    rows = [{"fetch_seq": i, "adv_order_id": str(1000 + i)} for i in range(start, min(start + page_size, total))]
    kind = options["rule"]
    if kind == "conversion":
        nxt = page + 1 if start + page_size < total else None
        return json.dumps({"status": "success", "data": {"nextPage": nxt, "data": rows}})
    if kind == "order":
        return json.dumps({"ResponseStatus": {"Ack": "Success"}, "orderCount": total, "allianceOrderList": rows})
    if kind == "payout":
        return json.dumps({"data": rows, "meta": {"total": total, "skip": start, "limit": page_size}})
    return json.dumps({"rows": rows, "total": {"money": 1}, "countRows": len(rows)})


@pytest.mark.parametrize("rule", ["conversion", "order", "payout", "ad"])
def test_paged_source_reads_every_page(spark, rule):
    pages.register_paged_source(spark)
    df = (
        spark.read.format("tradewind_pages")
        .option("transport", "tests.test_io:fake_pages")
        .option("rule", rule)
        .option("date_from", "2025-03-01")
        .option("date_to", "2025-03-02")
        .option("page_size", "100")
        .load()
    )
    got = df.groupBy("day").agg(F.count("*").alias("pages")).collect()
    assert sorted((r.day, r.pages) for r in got) == [(dt.date(2025, 3, 1), 3), (dt.date(2025, 3, 2), 3)]
    fields = [("fetch_seq", "bigint"), ("adv_order_id", "string")]
    decoded = {
        "conversion": lambda p: pages.decode_conversion_pages(p, fields),
        "order": lambda p: pages.decode_order_pages(p, fields, 100),
        "payout": lambda p: pages.decode_payout_pages(p, fields),
        "ad": lambda p: pages.decode_ad_pages(p, fields),
    }[rule](df)
    assert decoded.count() == 500
    assert decoded.select("fetch_seq").distinct().count() == 250


def test_page_rejects(spark):
    bodies = [
        (1, json.dumps({"status": "success", "data": {"nextPage": 2, "data": [{"fetch_seq": 1}]}})),
        (2, json.dumps({"status": "error", "data": {"nextPage": None, "data": [{"fetch_seq": 2}]}})),
        (3, json.dumps({"status": "success", "data": {"nextPage": None, "data": None}})),
        (4, "{truncated"),
    ]
    df = spark.createDataFrame(bodies, "page bigint, body string")
    ok = pages.decode_conversion_pages(df, [("fetch_seq", "bigint")]).collect()
    assert [(r.page, r.fetch_seq, r.has_next) for r in ok] == [(1, 1, True)]
    assert sorted(r.page for r in pages.rejected_conversion_pages(df).collect()) == [2, 4]
