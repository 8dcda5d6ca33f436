"""Affiliate conversions: order ids, payouts, display amounts and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions import integer_id, money_text, strip_whitespace
from tradewind.operators.bars import latest_by_key

# Payout fields in order of preference: the first that is neither NULL nor 0 is the payout.
PAYOUT_FIELDS = ("payout_pending", "payout_expect", "payout_approved", "payout_rejected")


def first_payout(fields=PAYOUT_FIELDS) -> Column:
    """First payout field that is neither NULL nor 0 (negative amounts count), else NULL."""
    return F.coalesce(*[F.nullif(F.col(f), F.lit(0.0)) for f in fields])


def with_order_id(records: DataFrame) -> DataFrame:
    """Add ``id``: the stripped order id as BIGINT when it is all ASCII digits, else NULL."""
    return records.withColumn("id", integer_id("adv_order_id"))


def conversion_rejects(records: DataFrame) -> DataFrame:
    """Records whose order id is not an integer, with the reason."""
    return with_order_id(records).where(F.col("id").isNull()).withColumn(
        "reason", F.lit("order id is not an integer")
    )


def enrich_conversions(records: DataFrame, updated_date: str) -> DataFrame:
    """Per record: integer id, payout, display texts and the load time (a parameter, never the clock)."""
    payout = first_payout()
    return with_order_id(records).select(
        "fetch_seq",
        "id",
        "adv_order_id",
        "sale_amount",
        money_text("sale_amount").alias("sale_amount_text"),
        payout.alias("payout"),
        money_text(payout).alias("payout_text"),
        F.lit(updated_date).alias("updated_date"),
    )


def current_conversions(records: DataFrame, order_col: str = "fetch_seq") -> DataFrame:
    """One record per integer id, the latest read (highest ``order_col``); non-integer ids drop."""
    keyed = with_order_id(records).where(F.col("id").isNotNull())
    return latest_by_key(keyed, ["id"], [order_col])


def conversion_table(records: DataFrame) -> DataFrame:
    """Rows of the conversions table: latest record per id with payout and display amounts."""
    payout = first_payout()
    return current_conversions(records).select(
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
    )


def key_audit(records: DataFrame) -> DataFrame:
    """Per network: records against distinct order ids as given."""
    return records.groupBy("network").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("adv_order_id").alias("distinct_ids"),
    ).withColumn("repeated", F.col("records") - F.col("distinct_ids"))


def key_audit_approx(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per network and order day: exact record count and a sketch estimate of distinct ids.

    Uses mergeable HyperLogLog sketches (Apache DataSketches), so no task ever
    holds a group's ids.  Small groups are counted almost exactly (the sketch
    keeps a list of hashes until it fills), and with ``lg_config_k`` 14 the
    relative standard error for large groups is about 0.8 %, well inside 5 %.
    """
    return records.groupBy("network", F.to_date("order_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("adv_order_id", lg_config_k)).cast("bigint").alias("approx_ids"),
    )


def payout_summary(records: DataFrame) -> DataFrame:
    """Current orders per network, status and order month with sale and payout totals."""
    keyed = records.withColumn("_key", strip_whitespace("adv_order_id")).where(F.col("_key").rlike(r"^[0-9]+$"))
    current = latest_by_key(keyed, ["_key"], ["fetch_seq"]).withColumn("payout", first_payout())
    return current.groupBy("network", "status", F.trunc("order_time", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("sale_amount").alias("sale_amount"),
        F.sum("payout").alias("payout"),
        F.count_if(F.col("payout").isNull()).alias("unpaid"),
    )


def lookback_loss(records: DataFrame, days: int = 90) -> DataFrame:
    """What loads miss that ask only for orders of the last ``days`` days: later revisions never arrive.

    Per network and order month: orders, those whose last record was never
    loaded, those whose status is wrong for it, and the payout of the final and
    of the loaded records.  Both views of an order come from one mergeable
    aggregate over its records.
    """
    record = F.struct("fetch_seq", "network", "order_time", "status", first_payout().alias("payout"))
    in_time = F.col("updated_at") <= F.col("order_time") + F.make_dt_interval(F.lit(days))
    orders = (
        with_order_id(records)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(record, "fetch_seq").alias("final"), F.max_by(record, F.when(in_time, F.col("fetch_seq"))).alias("loaded"))
    )
    missed = ~F.col("final.fetch_seq").eqNullSafe(F.col("loaded.fetch_seq"))
    zero = F.lit(0.0)
    return orders.groupBy(F.col("final.network").alias("network"), F.to_date(F.trunc("final.order_time", "MM")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(missed).alias("missed"),
        F.count_if(missed & ~F.col("final.status").eqNullSafe(F.col("loaded.status"))).alias("status_wrong"),
        F.coalesce(F.sum("final.payout"), zero).alias("final_payout"),
        F.coalesce(F.sum("loaded.payout"), zero).alias("loaded_payout"),
    )


def marketing_return(spend: DataFrame, records: DataFrame) -> DataFrame:
    """Per day, campaign spend against what that day's affiliate orders have earned so far.

    ``spend`` has ``date`` and ``money``, one row per day.  Each order counts
    once, as its last record has it, on the day of the order.  Days with only
    one of the two stay.  Currencies are not converted.
    """
    keyed = records.withColumn("_key", strip_whitespace("adv_order_id")).where(F.col("_key").rlike(r"^[0-9]+$"))
    current = latest_by_key(keyed, ["_key"], ["fetch_seq"]).withColumn("payout", first_payout())

    def earned(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("payout"))), F.lit(0.0)).alias(f"{status}_payout")

    orders = current.groupBy(F.to_date("order_time").alias("date")).agg(F.count(F.lit(1)).alias("orders"), earned("approved"), earned("pending"))
    both = spend.select("date", F.col("money").alias("spend")).join(orders, "date", "full_outer")
    days = both.na.fill(0, ["orders", "approved_payout", "pending_payout"]).withColumn("spend", F.coalesce("spend", F.lit(0)).cast("decimal(18,4)"))
    return days.select("date", "spend", "orders", "approved_payout", "pending_payout", F.try_divide("approved_payout", F.col("spend").cast("double")).alias("payout_per_spend"))
