"""Writing loads: replays resume where they stopped, reloads are repeatable, other symbols stay."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match
from tradewind.operators import bars
from tradewind.plans import events as ev
from tradewind.plans import loading as ld
from tradewind.plans import loads
from tradewind.plans import market as mk
from tradewind.plans import marketing as ads
from tradewind.plans.marketing import current_conversion_rows
from tradewind.sources import windows


def _tables(spark, root):
    return spark.read.parquet(f"{root}/minute_bars.parquet"), spark.read.parquet(f"{root}/listings.parquet")


def _fail_at_commit(monkeypatch, number):
    """Make the replay fail when it is about to commit its step ``number``."""
    commit, steps = loads.ReplayState.commit, []

    def failing(self, step):
        steps.append(step)
        if len(steps) == number:
            raise ConnectionError("stopped")
        commit(self, step)

    monkeypatch.setattr(loads.ReplayState, "commit", failing)


def test_price_run_replay_resumes_and_equals_final_state(spark, data_root, scratch_dir, monkeypatch):
    root = str(data_root / "sf0.001")
    mb, li = _tables(spark, root)
    table, state = os.path.join(scratch_dir, "minutes"), os.path.join(scratch_dir, "state.json")
    runs = sorted(r[0] for r in mb.select("run_date").distinct().collect())
    with monkeypatch.context() as broken, pytest.raises(ConnectionError):
        _fail_at_commit(broken, 4)
        loads.replay_price_runs(spark, mb, li, table, state)
    assert loads.replay_price_runs(spark, mb, li, table, state) == runs[3:]
    assert loads.replay_price_runs(spark, mb, li, table, state) == []
    got = spark.read.schema(loads.MINUTE_SCHEMA).parquet(table).select(*bars.BAR_COLS).toPandas()
    expected = mk.run_price_backfill_runs(spark, root).toPandas()
    assert_frames_match(got, expected)


def test_conversion_page_replay_resumes_after_last_commit(spark, data_root, scratch_dir, monkeypatch):
    recs = spark.read.parquet(str(data_root / "odd" / "payout_records.parquet"))
    table, state = os.path.join(scratch_dir, "conv"), os.path.join(scratch_dir, "pages.json")
    with monkeypatch.context() as broken, pytest.raises(ConnectionError):
        _fail_at_commit(broken, 3)
        loads.replay_conversion_pages(spark, recs, table, state, pages_per_commit=4)
    assert loads.ReplayState(spark, state).last() == 8
    loads.replay_conversion_pages(spark, recs, table, state, pages_per_commit=4)
    cols = ["id", "network", "status", "sale_amount", "payout", "updated_at", "fetch_seq"]
    got = spark.read.parquet(table).select(*cols).toPandas()
    assert_frames_match(got, current_conversion_rows(recs).toPandas())


def test_price_load_is_repeatable_and_keeps_other_symbols(spark, data_root, scratch_dir):
    root = str(data_root / "sf0.001")
    mb, li = _tables(spark, root)
    out = os.path.join(scratch_dir, "prices")
    symbols = sorted(r[0] for r in mb.select("symbol").distinct().collect())
    keep_sym = symbols[0]
    loads.load_price_tables(spark, mb, li, out)
    loads.load_price_tables(spark, mb, li, out)
    read = spark.read.schema(loads.PRICE_SCHEMA).option("basePath", out).parquet(out)
    cols = ["resolution", "symbol", "time", "open", "high", "low", "close", "volume"]
    assert_frames_match(read.select(*cols).toPandas(), mk.price_tables(mb, li).select(*cols).toPandas())
    # a later load of the other symbols leaves the first symbol's bars untouched
    before = read.where(F.col("symbol") == keep_sym).select(*cols).toPandas()
    loads.load_price_tables(spark, mb.where(F.col("symbol") != keep_sym), li, out)
    after = spark.read.schema(loads.PRICE_SCHEMA).option("basePath", out).parquet(out).where(F.col("symbol") == keep_sym)
    assert_frames_match(after.select(*cols).toPandas(), before)


def test_daily_run_replaces_only_accepted_symbols(spark, data_root, scratch_dir):
    root = str(data_root / "sf0.01")
    mb, li = _tables(spark, root)
    out = os.path.join(scratch_dir, "daily-run")
    hose = li.where((F.col("exchange") == "hose_stock") & (F.col("market_type") == "base_stock"))
    summary = loads.run_daily_prices(spark, mb, li, hose, dt.date(2025, 3, 14), 1, out)
    assert summary.count() == 4
    again = loads.run_daily_prices(spark, mb, li, hose, dt.date(2025, 3, 14), 1, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, summary.collect()))
    cols = ["resolution", "symbol", "time", "open", "high", "low", "close", "volume"]
    got = spark.read.schema(loads.PRICE_SCHEMA).option("basePath", out).parquet(out).select(*cols).toPandas()
    assert_frames_match(got, mk.run_daily_price_run(spark, root).toPandas())


def test_conversion_load_advances_state_after_writing(spark, data_root, scratch_dir):
    recs = spark.read.parquet(str(data_root / "odd" / "payout_records.parquet"))
    state = windows.LoadState(spark, os.path.join(scratch_dir, "state"))
    table, quarantine = os.path.join(scratch_dir, "conv"), os.path.join(scratch_dir, "quarantine")
    first = loads.load_conversions(spark, recs, table, quarantine, state, "net", dt.date(2025, 3, 15), "2025-03-15 06:00:00")
    assert state.loaded_once("net")
    second = loads.load_conversions(spark, recs, table, quarantine, state, "net", dt.date(2025, 3, 16), "2025-03-16 06:00:00")
    assert second.where(F.to_date("updated_at") != F.lit(dt.date(2025, 3, 15))).count() == 0
    both = first.unionByName(second)
    stored = spark.read.parquet(table)
    assert stored.count() == current_conversion_rows(both).count()
    assert stored.where(F.col("id").isNull()).count() == 0


def test_merge_into_leaves_the_table_unchanged_on_repeated_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "target")
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").write.parquet(path)
    bad = spark.createDataFrame([(2, "x"), (2, "y")], "id int, v string")
    try:
        loads.merge_into(spark, path, bad, ["id"])
        raised = False
    except Exception as exc:
        raised = "repeats a key" in str(exc)
    assert raised
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "b")]
    loads.merge_into(spark, path, spark.createDataFrame([(2, "x"), (3, "z")], "id int, v string"), ["id"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "x"), (3, "z")]


def test_ad_report_append_and_derivative_load(spark, data_root, scratch_dir):
    root = str(data_root / "sf0.01")
    ads = spark.read.parquet(f"{root}/ad_stats.parquet")
    path = os.path.join(scratch_dir, "report")
    sent = loads.append_ad_report(ads, path)
    assert sent == spark.read.parquet(path).count() > 0
    mb, li = _tables(spark, root)
    out = os.path.join(scratch_dir, "futures")
    loads.load_derivative_price_tables(spark, mb, li, out)
    cols = ["resolution", "symbol", "time", "open", "high", "low", "close", "volume"]
    got = spark.read.schema(loads.PRICE_SCHEMA).option("basePath", out).parquet(out).select(*cols).toPandas()
    assert_frames_match(got, mk.run_derivative_price_load_job(spark, root).toPandas())


@pytest.mark.parametrize("load, batch", [
    (ld.run_price_load, mk.run_price_load_job),
    (ld.run_derivative_price_load, mk.run_derivative_price_load_job),
    (ld.run_event_load, ev.run_event_load_job),
    (ld.run_event_outbox, ev.run_event_digest),
    (ld.run_ad_spend_load, ads.run_ad_spend_job),
    (ld.run_conversion_load, ads.run_conversion_load_job),
])
def test_written_tables_hold_what_the_job_computes(spark, data_root, load, batch):
    for folder in ("sf0.001", "odd"):
        root = str(data_root / folder)
        written, computed = load(spark, root), batch(spark, root)
        assert dict(written.dtypes) == dict(computed.dtypes)
        assert_frames_match(written.select(computed.columns).toPandas(), computed.toPandas())


def test_every_listed_symbol_is_requested(spark, data_root):
    root = str(data_root / "sf0.01")
    answers = ld.run_symbol_source(spark, root)
    listed = {r.symbol for r in spark.read.parquet(f"{root}/listings.parquet").collect()}
    archived = {r.symbol for r in spark.read.parquet(f"{root}/bar_payloads.parquet").collect()}
    assert {r.symbol for r in answers.collect()} == listed
    assert {r.symbol for r in answers.where("status = 'fetched'").collect()} <= archived
    assert {r.status for r in answers.where(~F.col("symbol").isin(*archived)).collect()} == {"failed"}


def test_price_tables_are_loaded_in_small_shares_with_few_shuffle_partitions(spark, scratch_dir):
    # Made-up prices: 600,000 seconds of one day.
    rows = spark.range(600_000).select(
        F.lit("1m").alias("resolution"),
        F.concat(F.lit("S"), F.col("id") % 10).alias("symbol"),
        F.timestamp_add("SECOND", F.floor(F.col("id") / 10).cast("int"), F.lit("2025-03-03").cast("timestamp_ntz")).alias("time"),
        *[F.rand(i).alias(c) for i, c in enumerate((*bars.PRICE_COLS, "volume"))],
    )
    partitions, grown = spark.conf.get("spark.sql.shuffle.partitions"), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        written = loads.replace_price_tables(spark, rows.repartition("symbol", "time"), os.path.join(scratch_dir, "bars"), ["1m"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stored = spark.read.parquet(os.path.join(scratch_dir, "bars"))
    assert stored.count() == 600_000
    assert written.rdd.getNumPartitions() > 1 and len(stored.inputFiles()) > 1
    assert spark.conf.get(grown, None) is None
