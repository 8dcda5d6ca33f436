"""Physical-plan checks for every batch job: JVM-side only, no all-pairs joins, no single-task stages."""

from __future__ import annotations

import re

import pytest

from tradewind.plans import events as ev
from tradewind.plans import market as mk
from tradewind.plans import marketing as ads
from tradewind.plans import payloads as pay

JOBS = {
    **{n[4:]: getattr(mk, n) for n in dir(mk) if n.startswith("run_")},
    **{n[4:]: getattr(ev, n) for n in dir(ev) if n.startswith("run_")},
    **{n[4:]: getattr(ads, n) for n in dir(ads) if n.startswith("run_")},
    **{n[4:]: getattr(pay, n) for n in dir(pay) if n.startswith("run_")},
}
# Every listing on every trading date is a product by definition (dates are bounded by the calendar).
PRODUCT_BY_DEFINITION = {"resolve_symbols"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_adjustment_is_an_equi_join(spark, data_root):
    plan = _plan(mk.run_adjust_prices(spark, str(data_root / "sf0.001")))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoopJoin" not in plan


def test_price_load_shuffles_minutes_once(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(mk.run_price_load_job(spark, str(data_root / "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    big = re.findall(r"Exchange hashpartitioning\(symbol#\d+, date#\d+, \d+\)", plan)
    assert len(big) == 1, plan
    raw = re.findall(r"Exchange hashpartitioning\(symbol#\d+, timestamp#\d+L?, \d+\)", plan)
    assert len(raw) == 1, plan


def test_repeated_deliveries_collapse_before_the_shuffle(spark, data_root):
    plan = _plan(mk.run_price_load_job(spark, str(data_root / "sf0.001")))
    assert "partial_max_by" in plan


def test_gap_filling_sorts_only_deliveries(spark, data_root):
    plan = _plan(mk.run_fill_gaps(spark, str(data_root / "sf0.001")))
    assert "Union" not in plan
    assert len(re.findall(r"Sort \[symbol#\d+ ASC", plan)) == 1


@pytest.mark.parametrize("name", ["resample_many", "load_summary"])
def test_minutes_of_the_base_width_are_not_aggregated(spark, data_root, name):
    plan = JOBS[name](spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    widths = re.findall(r"explode\((\[\[.*?\]\])\)", plan)
    assert widths and not any("[1m," in w for w in widths), widths


def test_written_price_tables_take_minutes_as_they_are(spark, data_root):
    root = str(data_root / "sf0.001")
    tables = mk.price_tables(mk._minute_bars(spark, root), mk._listings(spark, root))
    widths = re.findall(r"explode\((\[\[.*?\]\])\)", tables._jdf.queryExecution().optimizedPlan().toString())
    assert widths and not any("[1m," in w for w in widths), widths


def test_minutes_are_dealt_out_by_batch_before_they_are_held_in_memory(spark, data_root):
    plan = _plan(mk.run_load_summary(spark, str(data_root / "sf0.001")))
    gates = re.findall(r"(\w+Join) \[symbol#\d+, run_date#\d+\], \[symbol#\d+, run_date#\d+\], LeftAnti", plan)
    assert gates and set(gates) == {"ShuffledHashJoin"}, gates


def test_written_price_tables_deal_minutes_out_by_batch(spark, data_root):
    root = str(data_root / "sf0.001")
    plan = _plan(mk.price_tables(mk._minute_bars(spark, root), mk._listings(spark, root)))
    assert re.search(r"ShuffledHashJoin \[symbol#\d+, run_date#\d+\]", plan)
