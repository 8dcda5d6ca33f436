"""Jobs over raw vendor responses: decoding, quarantine and fetch manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.plans.inputs import read_table
from tradewind.session import scratch_path
from tradewind.sources import payloads, staging


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_payloads")


def run_decode_bar_arrays(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_bar_arrays(_payloads(spark, root))


def run_decode_bar_records(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_bar_records(_payloads(spark, root))


def run_decode_events(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_events(_payloads(spark, root))


def run_fetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Write the manifest of all requests as JSON, as the staging area keeps it; returns what a reader finds there."""
    area = scratch_path(spark, "staging")
    staging.write_fetch_manifest(payloads.fetch_manifest(_payloads(spark, root)).drop("fetched_at"), area)
    return staging.read_fetch_manifest(spark, area)


def run_run_manifest_summary(spark: SparkSession, root: str) -> DataFrame:
    return payloads.run_manifest_summary(payloads.fetch_manifest(_payloads(spark, root)))


def run_payload_price_load_job(spark: SparkSession, root: str) -> DataFrame:
    return payloads.normalized_history(_payloads(spark, root), "1m")


def run_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable responses of the price load, with the reason."""
    src = _payloads(spark, root)
    return payloads.payload_rejects(src.where(src["kind"] == "history"))
