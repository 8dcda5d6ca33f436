"""Stream jobs over the stored tables: each table is read as a file stream and run to the end.

The stream reads ``<root>/<table>.parquet`` as a file source, processes all
available input (``availableNow``) with a checkpoint under the session's
checkpoint folder, and the target table is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.plans.inputs import read_table
from tradewind.session import scratch_path
from tradewind.sinks import fs
from tradewind.streaming import jobs


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the table in ``root``, one file or a folder of part files, with the stored schema."""
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if (f"{name}.parquet", True) in fs.list_children(spark, root):
        return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_live_bars(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_path(spark, "live-bars"), scratch_path(spark, "live-bars-ckpt")
    _run(jobs.stream_live_bars(table_stream(spark, root, "minute_bars"), ckpt, target, scratch_path(spark, "live-minutes")))
    return spark.read.parquet(target).select("symbol", "time", "open", "high", "low", "close", "volume")


def run_stream_state_merge(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_path(spark, "merged-states"), scratch_path(spark, "merged-states-ckpt")
    _run(jobs.stream_state_merge(table_stream(spark, root, "bar_states"), ckpt, target))
    return spark.read.parquet(target).select("symbol", "time", "open", "high", "low", "close", "volume")


def run_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_path(spark, "conversions"), scratch_path(spark, "conversions-ckpt")
    quarantine = scratch_path(spark, "conversions-quarantine")
    _run(jobs.stream_upsert(table_stream(spark, root, "payout_records"), ckpt, target, quarantine))
    return spark.read.parquet(target).select("id", "network", "status", "sale_amount", "payout", "updated_at", "fetch_seq")


def run_stream_event_load(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_path(spark, "events"), scratch_path(spark, "events-ckpt")
    rejected = scratch_path(spark, "events-rejected")
    _run(jobs.stream_event_load(table_stream(spark, root, "corporate_events"), ckpt, target, rejected))
    return spark.read.parquet(target).select("symbol", "timestamp", F.col("date").cast("date"), "event")


def run_stream_ad_totals(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_path(spark, "ad-totals"), scratch_path(spark, "ad-totals-ckpt")
    _run(jobs.stream_ad_totals(table_stream(spark, root, "ad_stats"), ckpt, target))
    return spark.read.parquet(target).select(
        "date", "campaign", "campaign_id", "zone", "geo", "impressions", "clicks", "conversions", "money"
    )
