"""Corporate-event jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import events
from tradewind.plans.inputs import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corporate_events")


def run_normalize_events(spark: SparkSession, root: str) -> DataFrame:
    return events.normalize_events(_events(spark, root))


def run_events_on_date(spark: SparkSession, root: str, target: dt.date = dt.date(2025, 3, 14)) -> DataFrame:
    return events.events_on_date(_events(spark, root), target)


def run_event_load_job(spark: SparkSession, root: str) -> DataFrame:
    return events.event_load(_events(spark, root))


def run_event_digest(spark: SparkSession, root: str) -> DataFrame:
    return events.event_digest(_events(spark, root))
