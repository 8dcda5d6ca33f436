"""Structured Streaming jobs that keep tables current as new rows land.

Every job takes a streaming DataFrame (for example a file stream over a landing
folder), a checkpoint folder and a target table path, and returns the started
query.  Each has a batch form elsewhere in the library; after all input, the
target table equals that batch result, also across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradewind.functions import EXCHANGE_UTC_OFFSET, local_time
from tradewind.functions.text import integer_id
from tradewind.operators.bars import clean_prices, merge_bar_states
from tradewind.operators.conversions import first_payout
from tradewind.operators.marketing import keyword_rows, report_totals, DEFAULT_KEYWORD
from tradewind.streaming.sinks import KeyedTableSink


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# Live daily bars from arriving minute bars
# ---------------------------------------------------------------------------


def day_bars(minutes: DataFrame) -> DataFrame:
    """Daily bars of minutes ``(symbol, day, timestamp, open..volume)``, one per minute, without filling gaps.

    A day whose minutes carry no price keeps null prices; its volume is 0 if no minute has any.
    """
    def priced(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("timestamp"))

    return minutes.groupBy("symbol", F.col("day").cast("timestamp_ntz").alias("time")).agg(
        F.min_by("open", priced("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", priced("close")).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    )


def _day_partition() -> Column:
    return F.date_format("time", "yyyyMMdd")


def stream_live_bars(minute_stream: DataFrame, checkpoint: str, target: str, minutes: str,
                     offset_seconds: int = EXCHANGE_UTC_OFFSET, available_now: bool = True) -> StreamingQuery:
    """Keep the daily bar of every (symbol, local day) current from arriving minutes.

    The latest delivery of each minute is stored in the table ``minutes``, by
    day.  A batch then aggregates again only the symbol-days that it touches, so
    rows of any age still apply and nothing is kept in memory between batches.
    """
    stored = KeyedTableSink(minutes, ["symbol", "timestamp"], order_col="seq", partition_col="day",
                            partition_expr=F.to_date(local_time("timestamp", offset_seconds)))
    bars = KeyedTableSink(target, ["symbol", "time"], partition_col="part_day", partition_expr=_day_partition())

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = clean_prices(batch.where(F.col("timestamp").isNotNull()))
        rows = stored.merge(rows.select("symbol", "timestamp", "seq", "open", "high", "low", "close", "volume"), batch_id)
        touched = rows.select("symbol", "day").distinct()
        days = [r[0] for r in touched.select("day").distinct().collect()]
        if days:
            current = batch.sparkSession.read.schema(rows.schema).parquet(minutes).where(F.col("day").isin(days))
            same = current["symbol"].eqNullSafe(touched["symbol"]) & (current["day"] == touched["day"])
            bars.merge(day_bars(current.join(touched, same, "left_semi")), batch_id)

    return _start(minute_stream.writeStream.foreachBatch(write), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Merging partial live states
# ---------------------------------------------------------------------------


def stream_state_merge(state_stream: DataFrame, checkpoint: str, target: str, available_now: bool = True) -> StreamingQuery:
    """Streaming merge of partial bar states; the state store keeps each key's running aggregate.

    The aggregates are the same mergeable ones as the batch merge; update mode
    emits absolute values, which the keyed sink stores.
    """
    merged = merge_bar_states(state_stream)
    sink = KeyedTableSink(target, ["symbol", "time"], partition_col="part_day", partition_expr=_day_partition())
    writer = merged.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Conversions, events and ad totals
# ---------------------------------------------------------------------------


def conversion_rows(records: DataFrame) -> DataFrame:
    """Conversion table rows of a batch of records (integer ids only)."""
    keyed = records.withColumn("id", integer_id("adv_order_id")).where(F.col("id").isNotNull())
    return keyed.select(
        "id", "network", "status", "sale_amount", first_payout().alias("payout"), "updated_at", "fetch_seq"
    )


def stream_upsert(record_stream: DataFrame, checkpoint: str, target: str, quarantine: str,
                  available_now: bool = True) -> StreamingQuery:
    """Load every conversion record once, then new ones; a later read of an id overwrites it.

    The highest ``fetch_seq`` wins, so replays and revisions of any age apply
    exactly.  Records with a non-integer id go to ``quarantine``, one partition
    per micro-batch (rewritten whole when a batch replays).
    """
    sink = KeyedTableSink(target, ["id"], order_col="fetch_seq")

    def write(batch: DataFrame, batch_id: int) -> None:
        bad = batch.withColumn("id", integer_id("adv_order_id")).where(F.col("id").isNull()).drop("id")
        bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(quarantine)
        sink.merge(conversion_rows(batch), batch_id)

    writer = record_stream.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def stream_event_load(event_stream: DataFrame, checkpoint: str, target: str, rejected: str,
                      offset_seconds: int = EXCHANGE_UTC_OFFSET, available_now: bool = True) -> StreamingQuery:
    """Keep the event table current: latest ``seq`` per (symbol, timestamp), date re-derived.

    A symbol that ever delivers an event without a timestamp is rejected whole,
    as in the batch load: it is recorded in ``rejected`` and its rows are kept
    out of the table from then on, including rows stored earlier.
    """
    sink = KeyedTableSink(target, ["symbol", "timestamp"], order_col="seq", partition_col="date",
                          partition_expr=F.to_date(local_time("timestamp", offset_seconds)))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newly = batch.where(F.col("timestamp").isNull()).select("symbol").distinct()
        newly.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(rejected)
        bad = spark.read.schema("symbol string, batch_id bigint").parquet(rejected)
        rows = (
            batch.where(F.col("timestamp").isNotNull())
            .join(bad.select("symbol").distinct(), "symbol", "left_anti")
            .select("symbol", "timestamp", "event", "seq")
        )
        sink.merge(rows, batch_id)
        # Only a symbol's first rejection can find rows of it in the table.
        of_batch = F.col("batch_id") == batch_id
        first = bad.where(of_batch).select("symbol").join(bad.where(~of_batch), "symbol", "left_anti")
        if not first.isEmpty():
            _drop_symbols(spark, target, first)

    writer = event_stream.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def _drop_symbols(spark, target: str, symbols: DataFrame) -> None:
    """Rewrite the event partitions that still hold rows of rejected symbols."""
    from tradewind.sinks import fs
    from tradewind.sinks.tables import overwrite_partitions

    if not fs.exists(spark, target):
        return
    table = spark.read.parquet(target)
    days = [r[0] for r in table.join(symbols, "symbol", "left_semi").select("date").distinct().collect()]
    if not days:
        return
    kept = table.where(F.col("date").isin(days)).join(symbols, "symbol", "left_anti")
    overwrite_partitions(kept, target, ["date"], touched=[{"date": d.isoformat()} for d in days])


def stream_ad_totals(ad_stream: DataFrame, checkpoint: str, target: str, keyword: str = DEFAULT_KEYWORD,
                     available_now: bool = True) -> StreamingQuery:
    """Running per-day spend totals of keyword campaigns; a row id seen before is ignored.

    Ids are de-duplicated in the state store; the per-day sums are a streaming
    aggregation in update mode, stored by day.
    """
    totals = report_totals(keyword_rows(ad_stream, keyword))
    sink = KeyedTableSink(target, ["date"], partition_col="part_month", partition_expr=F.date_format("date", "yyyyMM"))
    writer = totals.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, available_now)
