"""Streams equal their batch forms, also when stopped halfway and restarted from the checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_frames_match
from tradewind.operators import bars
from tradewind.operators import conversions as conv
from tradewind.operators.marketing import keyword_rows, report_totals
from tradewind.streaming import jobs


def _split(src: str, folder: str, name: str, order_col: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in ``order_col`` order (made-up landing layout for the test)."""
    table = pq.read_table(src).sort_by(order_col)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _run_in_two_halves(spark, tmp, table_path, name, order_col, start, parts=4):
    landing = os.path.join(tmp, "landing")
    staged = os.path.join(tmp, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    files = _split(table_path, staged, name, order_col, parts)
    schema = spark.read.parquet(table_path).schema
    ckpt = os.path.join(tmp, "ckpt")
    for half in (files[: parts // 2], files[parts // 2:]):
        for f in half:
            os.rename(f, os.path.join(landing, os.path.basename(f)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        q = start(stream, ckpt)
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture()
def tables(data_root):
    return str(data_root / "odd")


def test_live_bars_stream_equals_batch(spark, tables, scratch_dir):
    target = os.path.join(scratch_dir, "live")
    _run_in_two_halves(spark, scratch_dir, f"{tables}/minute_bars.parquet", "minute_bars", "seq",
                       lambda s, c: jobs.stream_live_bars(s, c, target, os.path.join(scratch_dir, "minutes")))
    got = spark.read.parquet(target).select(*bars.BAR_COLS).toPandas()
    mb = spark.read.parquet(f"{tables}/minute_bars.parquet")
    latest = bars.clean_prices(bars.dedup_keep_last(mb))
    from tradewind.functions import local_time
    from pyspark.sql import functions as F

    expected = bars.resample_ohlcv(
        latest.withColumn("time", local_time("timestamp")).select(*bars.BAR_COLS), 1440
    ).toPandas()
    assert_frames_match(got, expected)


def test_state_merge_stream_equals_batch(spark, tables, scratch_dir):
    target = os.path.join(scratch_dir, "merged")
    _run_in_two_halves(spark, scratch_dir, f"{tables}/bar_states.parquet", "bar_states", "written_at",
                       lambda s, c: jobs.stream_state_merge(s, c, target))
    got = spark.read.parquet(target).select(*bars.BAR_COLS).toPandas()
    expected = bars.merge_bar_states(spark.read.parquet(f"{tables}/bar_states.parquet")).select(*bars.BAR_COLS).toPandas()
    assert_frames_match(got, expected)


def test_conversion_stream_equals_batch(spark, tables, scratch_dir):
    target = os.path.join(scratch_dir, "conv")
    quarantine = os.path.join(scratch_dir, "quarantine")
    _run_in_two_halves(spark, scratch_dir, f"{tables}/payout_records.parquet", "payout_records", "fetch_seq",
                       lambda s, c: jobs.stream_upsert(s, c, target, quarantine))
    cols = ["id", "network", "status", "sale_amount", "payout", "updated_at", "fetch_seq"]
    got = spark.read.parquet(target).select(*cols).toPandas()
    recs = spark.read.parquet(f"{tables}/payout_records.parquet")
    expected = conv.current_conversions(recs).select(
        "id", "network", "status", "sale_amount", conv.first_payout().alias("payout"), "updated_at", "fetch_seq"
    ).toPandas()
    assert_frames_match(got, expected)
    rejects = spark.read.parquet(quarantine).count()
    assert rejects == conv.conversion_rejects(recs).count()


def test_ad_totals_stream_equals_batch(spark, tables, scratch_dir):
    target = os.path.join(scratch_dir, "totals")
    _run_in_two_halves(spark, scratch_dir, f"{tables}/ad_stats.parquet", "ad_stats", "id",
                       lambda s, c: jobs.stream_ad_totals(s, c, target))
    got = spark.read.parquet(target).toPandas()
    expected = report_totals(keyword_rows(spark.read.parquet(f"{tables}/ad_stats.parquet"))).toPandas()
    assert_frames_match(got[list(expected.columns)], expected)
