"""Loading jobs: staging, exports, appends, table writes, load windows and incremental loads.

Jobs that write take their output location from the session's checkpoint
folder (a fresh subfolder per run) and return what a reader sees afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import bars, events
from tradewind.plans import loads, vendor_loads
from tradewind.plans.inputs import read_table
from tradewind.session import scratch_path
from tradewind.sinks import files, rest
from tradewind.sources import staging, vendor, windows

EVENT_SCHEMA = "seq bigint, symbol string, timestamp bigint, date date, event string"


def run_write_staged(spark: SparkSession, root: str) -> DataFrame:
    """Stage every minute bar by run date and symbol; returns the manifest."""
    area = scratch_path(spark, "staging")
    return staging.write_staged(read_table(spark, root, "minute_bars"), area).select(
        "run_date", "symbol", "record_count", "status"
    )


def run_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the event table to CSV and read it back with the same schema."""
    path = scratch_path(spark, "events-csv")
    src = read_table(spark, root, "corporate_events").select("seq", "symbol", "timestamp", "date", "event")
    files.export_csv(src, path)
    return files.read_csv(spark, path, EVENT_SCHEMA)


def run_append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the mapped event rows to a new table; returns the table's rows afterwards."""
    path = scratch_path(spark, "events-append")
    mapping = {"symbol": "symbol", "timestamp": "timestamp", "date": "date", "event": "event"}
    files.append_rows(read_table(spark, root, "corporate_events"), path, mapping)
    return spark.read.parquet(path)


def run_write_bar_table(spark: SparkSession, root: str) -> DataFrame:
    """Write gap-filled minute bars partitioned by day; returns the table read back."""
    path = scratch_path(spark, "bars-1m")
    filled = bars.fill_gaps(read_table(spark, root, "minute_bars"), read_table(spark, root, "listings"))
    files.write_bar_table(filled.withColumn("part_day", F.date_format("time", "yyyyMMdd")), path)
    return (
        spark.read.option("basePath", path)
        .schema("symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double, part_day string")
        .parquet(path)
    )


def run_copy_table(spark: SparkSession, root: str) -> DataFrame:
    """Copy the corporate actions into a new table of the same shape, by column position."""
    src = read_table(spark, root, "corporate_actions")
    path = scratch_path(spark, "actions-copy")
    target_names = [f"c{i}" for i in range(len(src.columns))]
    spark.createDataFrame([], src.toDF(*target_names).schema).write.parquet(path)
    target = spark.read.parquet(path)
    by_position = src.select(*[F.col(s).cast(t.dataType).alias(t.name) for s, t in zip(src.columns, target.schema)])
    by_position.write.mode("append").parquet(path)
    return spark.read.parquet(path).toDF(*src.columns)


def run_load_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows.load_windows(read_table(spark, root, "minute_bars"))


def run_incremental_scan(spark: SparkSession, root: str) -> DataFrame:
    """Two daily runs of the conversion load on an empty state; returns what each run read."""
    state = windows.LoadState(spark, scratch_path(spark, "load-state"))
    target = scratch_path(spark, "conversions-incremental")
    records = read_table(spark, root, "payout_records").select("fetch_seq", "adv_order_id", "updated_at")
    reads = []
    for run in (dt.date(2025, 3, 15), dt.date(2025, 3, 16)):
        def write(batch: DataFrame) -> None:
            batch.write.mode("append").parquet(target)

        batch = windows.run_incremental_load(state, "payouts", records, run, write)
        reads.append(batch.select(F.lit(run).alias("run"), "fetch_seq", "adv_order_id", "updated_at"))
    return reads[0].unionByName(reads[1])


def run_symbol_source(spark: SparkSession, root: str) -> DataFrame:
    """Request the history of every listed symbol, served by the archive of responses.

    A symbol is asked for the ranges that the archive has of it; one that the
    archive lacks is asked for the latest archived range and gives a failure row.
    """
    archive = read_table(spark, root, "bar_payloads")
    listed = read_table(spark, root, "listings").select("symbol").distinct()
    asked = archive.select(*vendor.REQUEST_COLS)
    known = asked.join(listed, "symbol", "left_semi")
    end, start, kind, resolution = (
        asked.agg(F.max(F.struct("range_to", "range_from", "kind", "resolution")).alias("last")).select("last.*").first()
    )
    absent = listed.join(asked, "symbol", "left_anti").select(
        "symbol", F.lit(kind).cast("string").alias("kind"), F.lit(resolution).cast("string").alias("resolution"),
        F.lit(start).cast("bigint").alias("range_from"), F.lit(end).cast("bigint").alias("range_to"),
    )
    return vendor.response_status(vendor.fetch_from_archive(known.unionByName(absent), archive))


def run_export_json_batches(spark: SparkSession, root: str) -> DataFrame:
    """Send the ad report rows as JSON arrays of at most 1,000 rows; returns the receipts."""
    return rest.export_json_batches(read_table(spark, root, "ad_stats"), rest.count_rows_endpoint, 1000)


# ---------------------------------------------------------------------------
# Whole loads: tables written, then read as their users see them
# ---------------------------------------------------------------------------


def _bar_tables(spark: SparkSession, path: str) -> DataFrame:
    tables = spark.read.schema(loads.PRICE_SCHEMA).option("basePath", path).parquet(path)
    return tables.select("resolution", *bars.BAR_COLS)


def run_price_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw minutes into bar tables, with a summary of the run beside them; returns the tables."""
    out = scratch_path(spark, "price-load")
    minutes, listings = read_table(spark, root, "minute_bars"), read_table(spark, root, "listings")
    loads.load_price_tables(spark, minutes, listings, f"{out}/bars").write.parquet(f"{out}/summary")
    return _bar_tables(spark, f"{out}/bars")


def run_price_tables_written(
    spark: SparkSession, root: str, first_to: str = "2025-03-21", second_from: str = "2025-03-10"
) -> DataFrame:
    """Two price loads into the same tables, whose runs overlap; returns what a reader finds after the second."""
    out = scratch_path(spark, "price-reload")
    minutes, listings = read_table(spark, root, "minute_bars"), read_table(spark, root, "listings")
    for name, part in (("first", minutes.where(F.col("run_date") <= first_to)), ("second", minutes.where(F.col("run_date") >= second_from))):
        loads.load_price_tables(spark, part, listings, f"{out}/bars").write.parquet(f"{out}/summary-{name}")
    tables = spark.read.schema(loads.PRICE_SCHEMA).option("basePath", f"{out}/bars").parquet(f"{out}/bars")
    return tables.select("resolution", *bars.BAR_COLS, "part")


def run_vendor_price_load(spark: SparkSession, root: str) -> DataFrame:
    """Load raw vendor responses into bar tables, with quarantine, manifest and summary beside them; returns the tables."""
    out = scratch_path(spark, "vendor-load")
    payloads, listings = read_table(spark, root, "bar_payloads"), read_table(spark, root, "listings")
    vendor_loads.load_vendor_prices(spark, payloads, listings, out).write.parquet(f"{out}/summary")
    return _bar_tables(spark, f"{out}/bars")


def run_daily_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Update the stored daily history from raw daily responses; returns the whole history afterwards."""
    out = scratch_path(spark, "history-load")
    payloads, daily = read_table(spark, root, "bar_payloads"), read_table(spark, root, "daily_bars")
    vendor_loads.load_daily_history(spark, payloads, daily, out).write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/daily").select(*bars.BAR_COLS)


def run_derivative_price_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the futures minutes into bar tables by contract, with a summary beside them; returns the tables."""
    out = scratch_path(spark, "futures-load")
    minutes, listings = read_table(spark, root, "minute_bars"), read_table(spark, root, "listings")
    loads.load_derivative_price_tables(spark, minutes, listings, f"{out}/bars").write.parquet(f"{out}/summary")
    return _bar_tables(spark, f"{out}/bars")


def run_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Load corporate events into the event table, digests into an outbox and a summary; returns the event table."""
    out = scratch_path(spark, "event-load")
    raw = read_table(spark, root, "corporate_events")
    loads.load_event_table(spark, raw, f"{out}/events", f"{out}/outbox").write.parquet(f"{out}/summary")
    schema = "symbol string, timestamp bigint, event string, date date"
    return spark.read.schema(schema).parquet(f"{out}/events").select("symbol", "timestamp", "date", "event")


def run_event_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily event messages to an outbox table; returns what a sender finds there."""
    outbox = scratch_path(spark, "outbox")
    events.event_digest(read_table(spark, root, "corporate_events")).write.parquet(outbox)
    return spark.read.schema("day date, n_events bigint, message string").parquet(outbox)


def run_ad_spend_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the top-spending rows and the totals of each day to a new report table; returns the table."""
    report = scratch_path(spark, "ad-report")
    loads.append_ad_report(read_table(spark, root, "ad_stats"), report)
    return spark.read.parquet(report)


def run_conversion_load(spark: SparkSession, root: str, load_time: str = "2025-04-01 06:00:00") -> DataFrame:
    """First load of all conversion records: table, quarantine and load state; returns the table."""
    out = scratch_path(spark, "conversion-load")
    records = read_table(spark, root, "payout_records")
    latest = records.agg(F.max(F.to_date("updated_at"))).first()[0] or dt.date.fromisoformat(load_time[:10])
    state = windows.LoadState(spark, f"{out}/state")
    loads.load_conversions(
        spark, records, f"{out}/table", f"{out}/quarantine", state, "payouts", latest + dt.timedelta(days=1), load_time
    )
    return spark.read.parquet(f"{out}/table").select(
        "id", "network", "adv_order_id", "status", "sale_amount", "payout", "sale_amount_text", "payout_text", "sub1", "updated_at"
    )
