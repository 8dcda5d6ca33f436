"""Loads that write: they replace what a run delivers in partitioned tables and report what they did.

Every load computes the new content of the partitions it touches as a
DataFrame, checkpoints it (cutting lineage to the files it replaces) and
overwrites exactly those partitions, so rerunning a load gives the same tables.
Replays that must commit step by step keep their progress in a small state
file and resume after the last committed step.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind.session import checkpoint_in_shares, ensure_checkpoint_dir

from tradewind.functions import EXCHANGE_UTC_OFFSET, local_time, money_text
from tradewind.operators import bars, conversions, events
from tradewind.operators.ranking import ordered_positions
from tradewind.plans.market import PRICE_RESOLUTIONS, load_summary, price_tables
from tradewind.sinks import fs
from tradewind.sinks.files import price_table_partition
from tradewind.sinks.tables import overwrite_partitions
from tradewind.sources import windows
from tradewind.streaming.sinks import KeyedTableSink

PRICE_SCHEMA = (
    "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double, "
    "resolution string, part string"
)
MINUTE_SCHEMA = (
    "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double, "
    "part_day string"
)


def _replace_slices_in(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    slices: DataFrame,
    partition_cols: Sequence[str],
    schema: str,
    row_date: str = "time",
    checkpointed: bool = False,
) -> DataFrame:
    """Replace the ``(symbol, date)`` slices in the partitioned table at ``path`` by ``new_rows``.

    ``slices`` lists the ``(symbol, _date)`` pairs being replaced (their old
    rows go even when no new row comes); the partitions to rewrite are those
    the slices and the new rows touch.  A stored row's date is
    ``to_date(row_date)``.  Returns the checkpointed new rows, for summaries
    that should not recompute them.
    """
    frozen = new_rows if checkpointed else checkpoint_in_shares(new_rows)
    touched = [
        {c: str(r[c]) for c in partition_cols}
        for r in frozen.select(*partition_cols).union(
            slices.select(*[F.col(c) for c in partition_cols])
        ).distinct().collect()
    ]
    if fs.exists(spark, path):
        current = spark.read.schema(schema).option("basePath", path).parquet(path)
        # One term per value of the leading columns, however many partitions there are.
        *leading, last = partition_cols
        values: dict[tuple[str, ...], list[str]] = {}
        for spec in touched:
            values.setdefault(tuple(spec[c] for c in leading), []).append(spec[last])
        cond = F.lit(False)
        for head, tails in values.items():
            term = F.col(last).cast("string").isin(tails)
            for c, v in zip(leading, head):
                term &= F.col(c).cast("string") == v
            cond |= term
        kept = (
            current.where(cond)
            .withColumn("_date", F.to_date(row_date))
            .join(slices.select("symbol", "_date").distinct(), ["symbol", "_date"], "left_anti")
            .drop("_date")
        )
        content, copied = kept.unionByName(frozen.select(*kept.columns)), False
    else:
        content, copied = frozen, True
    overwrite_partitions(content, path, list(partition_cols), touched=touched, checkpointed=copied)
    return frozen


def _price_slices(rows: DataFrame, resolutions: Sequence[str]) -> DataFrame:
    """Loaded (symbol, date) pairs fanned out to every resolution's partition."""
    base = rows.select("symbol", F.to_date("time").alias("_date")).distinct()
    res = base.withColumn("resolution", F.explode(F.array(*[F.lit(r) for r in resolutions])))
    return res.withColumn(
        "part",
        F.when(F.col("resolution") == "1d", F.date_format("_date", "yyyy")).otherwise(F.date_format("_date", "yyyyMMdd")),
    )


def replace_price_tables(
    spark: SparkSession, tables: DataFrame, tables_root: str, resolutions: Sequence[str] = PRICE_RESOLUTIONS
) -> DataFrame:
    """Write ``tables`` (all resolutions), replacing the symbol-dates that the first resolution has rows for.

    Returns the rows written, from a checkpoint.
    """
    # The slices and the tables both come from the checkpoint.
    new = checkpoint_in_shares(tables.withColumn("part", price_table_partition()))
    slices = _price_slices(new.where(F.col("resolution") == resolutions[0]), resolutions)
    return _replace_slices_in(spark, tables_root, new, slices, ["resolution", "part"], PRICE_SCHEMA, checkpointed=True)


def load_price_tables(
    spark: SparkSession,
    minute_bars: DataFrame,
    listings: DataFrame,
    tables_root: str,
    resolutions: Sequence[str] = PRICE_RESOLUTIONS,
) -> DataFrame:
    """Price load: build every bar table from the raw minutes and replace the loaded symbol-dates.

    Tables live under ``tables_root`` partitioned by ``resolution`` and
    ``part`` (day, or year for daily bars); other symbols and dates stay.
    Returns the run summary per table.
    """
    written = replace_price_tables(spark, price_tables(minute_bars, listings, resolutions), tables_root, resolutions)
    return load_summary(minute_bars, listings, written)


def run_daily_prices(
    spark: SparkSession,
    minute_bars: DataFrame,
    listings: DataFrame,
    symbols: DataFrame,
    data_date: dt.date,
    back_days: int,
    tables_root: str,
    resolutions: Sequence[str] = PRICE_RESOLUTIONS,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
) -> DataFrame:
    """One scheduled price run: validate, then replace the window for the accepted symbols only.

    The run's input is the data date's delivery for ``symbols``.  A symbol with
    a NULL time in it is rejected before anything is written; for accepted
    symbols every date of the window is replaced (emptied if no bar came).
    Returns the per-table summary of this run.
    """
    from tradewind.plans.market import daily_price_run

    window = [data_date - dt.timedelta(days=i) for i in range(back_days)]
    run_input = minute_bars.where(F.col("run_date") == F.lit(data_date)).join(
        symbols.select("symbol").distinct(), "symbol", "left_semi"
    )
    bad = run_input.where(F.col("timestamp").isNull()).select("symbol").distinct()
    accepted = run_input.select("symbol").distinct().join(bad, "symbol", "left_anti")
    new = daily_price_run(minute_bars, listings, data_date, back_days, symbols, resolutions, offset_seconds)
    new = new.withColumn("part", price_table_partition())
    slices = _price_slices(
        accepted.withColumn("time", F.explode(F.array(*[F.lit(d).cast("timestamp_ntz") for d in window]))),
        resolutions,
    )
    written = _replace_slices_in(spark, tables_root, new, slices, ["resolution", "part"], PRICE_SCHEMA)
    outcome = (
        run_input.groupBy("symbol")
        .agg(F.count_if(F.col("timestamp").isNull()).alias("_nulls"))
        .agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("_nulls") > 0).alias("failed"))
        .first()
    )
    per_table = written.groupBy("resolution").agg(F.count(F.lit(1)).alias("rows"))
    return per_table.join(
        spark.createDataFrame([(r,) for r in resolutions], "resolution string"), "resolution", "right"
    ).select(
        "resolution",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.lit(outcome["processed"]).alias("processed"),
        F.lit(outcome["processed"] - outcome["failed"]).alias("succeeded"),
        F.lit(outcome["failed"]).alias("failed"),
    )


# ---------------------------------------------------------------------------
# Replays with per-step commits
# ---------------------------------------------------------------------------


class ReplayState:
    """Progress of a replay: the last committed step, as a small JSON file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self):
        text = fs.read_text(self.spark, self.path)
        return json.loads(text)["last"] if text else None

    def commit(self, step) -> None:
        fs.write_text(self.spark, self.path, json.dumps({"last": step}))


def replay_price_runs(
    spark: SparkSession,
    minute_bars: DataFrame,
    listings: DataFrame,
    table_path: str,
    state_path: str,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
) -> list[dt.date]:
    """Apply daily runs in run-date order, each replacing the symbol-days it delivers.

    The one-minute table at ``table_path`` is partitioned by ``part_day``.  A
    batch ``(symbol, run_date)`` holding a NULL time is skipped.  After each run
    its date is committed to ``state_path``; a restart resumes with the first
    run not yet applied.  Returns the runs applied by this call.
    """
    state = ReplayState(spark, state_path)
    last = state.last()
    runs = sorted(r[0] for r in minute_bars.select("run_date").distinct().collect())
    todo = [r for r in runs if last is None or r.isoformat() > last]
    gated = bars.quality_gate(minute_bars)
    for run in todo:
        batch = gated.where(F.col("run_date") == F.lit(run))
        filled = bars.fill_gaps(batch, listings).withColumn("part_day", F.date_format("time", "yyyyMMdd"))
        slices = batch.where(F.col("timestamp").isNotNull()).join(listings.select("symbol"), "symbol", "left_semi").select(
            "symbol", F.to_date(local_time("timestamp", offset_seconds)).alias("_date")
        ).distinct().withColumn("part_day", F.date_format("_date", "yyyyMMdd"))
        _replace_slices_in(spark, table_path, filled, slices, ["part_day"], MINUTE_SCHEMA)
        state.commit(run.isoformat())
    return todo


def replay_conversion_pages(
    spark: SparkSession,
    records: DataFrame,
    table_path: str,
    state_path: str,
    page_size: int = 100,
    pages_per_commit: int = 1,
) -> int:
    """Upsert conversion pages in arrival order, committing after each page (or group of pages).

    Pages are ``page_size`` records in ``fetch_seq`` order.  Each commit upserts
    its records by integer id (later reads win, supplied NULLs included) into
    the table at ``table_path`` and records the last page in ``state_path``; a
    restart resumes after it.  Returns the number of commits made.
    """
    paged = ordered_positions(
        records.withColumn("_all", F.lit(1)), ["_all"], [F.col("fetch_seq").asc()], position_col="_p"
    ).withColumn("page", (F.floor((F.col("_p") - 1) / page_size) + 1).cast("bigint")).drop("_all", "_p", "group_rows")
    ensure_checkpoint_dir(spark)
    paged = paged.checkpoint(eager=True)
    n_pages = paged.agg(F.max("page")).first()[0] or 0
    state = ReplayState(spark, state_path)
    done = state.last() or 0
    sink = KeyedTableSink(table_path, ["id"], order_col="fetch_seq")
    commits = 0
    page = done + 1
    while page <= n_pages:
        last_page = min(page + pages_per_commit - 1, n_pages)
        batch = paged.where(F.col("page").between(page, last_page))
        rows = conversions.current_conversions(batch).select(
            "id", "network", "status", "sale_amount", conversions.first_payout().alias("payout"), "updated_at", "fetch_seq"
        )
        sink.merge(rows)
        state.commit(last_page)
        commits += 1
        page = last_page + 1
    return commits


# ---------------------------------------------------------------------------
# Events, conversions and the ad report
# ---------------------------------------------------------------------------


def load_event_table(
    spark: SparkSession, raw_events: DataFrame, table_path: str, outbox_path: str,
    offset_seconds: int = EXCHANGE_UTC_OFFSET,
) -> DataFrame:
    """Event load: replace the loaded symbol-dates of the event table and write the daily digests.

    The table is keyed by ``(symbol, timestamp)`` and partitioned by ``date``;
    digest messages go to an outbox table partitioned by ``day`` (a rerun
    rewrites the same days).  Returns the run summary.
    """
    rows = events.event_load(raw_events, offset_seconds).withColumn("_date", F.col("date"))
    slices = rows.select("symbol", "_date", F.col("date")).distinct()
    schema = "symbol string, timestamp bigint, event string, date date"
    written = _replace_slices_in(spark, table_path, rows.drop("_date"), slices, ["date"], schema, row_date="date")
    sent = Observation("digests")
    digests = events.event_digest(raw_events, offset_seconds).observe(sent, F.count(F.lit(1)).alias("messages"))
    digests.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(outbox_path)
    outcome = (
        raw_events.groupBy("symbol")
        .agg(F.count_if(F.col("timestamp").isNull()).alias("_nulls"))
        .agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("_nulls") > 0).alias("failed"))
        .first()
    )
    messages = int(sent.get["messages"])
    return spark.createDataFrame(
        [(written.count(), outcome["processed"], outcome["processed"] - outcome["failed"], outcome["failed"], messages)],
        "rows bigint, processed bigint, succeeded bigint, failed bigint, messages bigint",
    )


def load_conversions(
    spark: SparkSession,
    records: DataFrame,
    table_path: str,
    quarantine_path: str,
    state: windows.LoadState,
    source: str,
    run_date: dt.date,
    load_time: str,
) -> DataFrame:
    """Conversion load: incremental scan, upsert by integer id, quarantine bad ids, then advance state.

    The load time is a parameter (never the clock).  The state is set only
    after both writes succeeded.
    """
    first = not state.loaded_once(source)
    ensure_checkpoint_dir(spark)
    batch = windows.incremental_scan(records, run_date, first)
    if first:  # no later run would read records without a date
        batch = batch.unionByName(records.where(F.col("updated_at").isNull()))
    batch = batch.checkpoint(eager=True)
    payout = conversions.first_payout()
    rows = conversions.current_conversions(batch).select(
        "id",
        "network",
        "adv_order_id",
        "status",
        "sale_amount",
        payout.alias("payout"),
        money_text("sale_amount").alias("sale_amount_text"),
        money_text(payout).alias("payout_text"),
        "sub1",
        "updated_at",
        "fetch_seq",
        F.lit(load_time).alias("updated_date"),
    )
    KeyedTableSink(table_path, ["id"], order_col="fetch_seq").merge(rows)
    bad = conversions.conversion_rejects(batch).withColumn("run_date", F.lit(run_date))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(quarantine_path)
    state.mark_loaded(source, run_date)
    return batch


def load_derivative_price_tables(
    spark: SparkSession,
    minute_bars: DataFrame,
    listings: DataFrame,
    tables_root: str,
    resolutions: Sequence[str] = PRICE_RESOLUTIONS,
) -> DataFrame:
    """Futures price load: aliases resolved per run date, then the contract-dates replaced.

    Returns the rows written per table.
    """
    from tradewind.plans.market import derivative_price_tables

    written = replace_price_tables(spark, derivative_price_tables(minute_bars, listings, resolutions), tables_root, resolutions)
    return written.groupBy("resolution").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("contracts"))


def append_ad_report(ads: DataFrame, report_path: str, keyword: str = "kestrel", page_size: int = 100,
                     coverage: float = 0.99) -> int:
    """Append the day's kept report rows and Total rows to the report table; returns rows sent.

    Days without selected campaigns contribute nothing.
    """
    from tradewind.operators.marketing import ad_spend_report
    from tradewind.sinks.files import append_rows

    return append_rows(ad_spend_report(ads, keyword, page_size, coverage), report_path)


def merge_into(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str]) -> None:
    """Merge ``source`` into the Parquet table at ``path``: matched keys update, others insert.

    A source that repeats a key fails while the new content is being
    checkpointed, before the table is touched, so the table stays as it was.
    """
    from tradewind.operators.tables import merge

    current = spark.read.parquet(path)
    ensure_checkpoint_dir(spark)
    merged = merge(current, source, keys).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)
