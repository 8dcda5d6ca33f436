"""Load of the affiliate networks' raw response pages into their conversions tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.conversions import first_payout, with_order_id
from tradewind.session import scratch_path
from tradewind.sources import pages as envelopes
from tradewind.streaming.sinks import BUCKETS, KeyedTableSink

RECORD_FIELDS = (
    ("adv_order_id", "string"), ("status", "string"), ("order_time", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ("sale_amount", "double"), ("payout_pending", "double"), ("payout_expect", "double"), ("payout_approved", "double"),
    ("payout_rejected", "double"), ("sub1", "string"),
)
# Kind of envelope -> decoder, finder of pages that can't be used, and why they can't.
ENVELOPES = {
    "conversion": (envelopes.decode_conversion_pages, envelopes.rejected_conversion_pages, "status is not success"),
    "order": (envelopes.decode_order_pages, envelopes.rejected_order_pages, "not acknowledged"),
    "payout": (envelopes.decode_payout_pages, envelopes.rejected_payout_pages, "no list of records"),
}
# Which envelope each network sends.
NETWORKS = {"net_a": "conversion", "net_b": "order", "net_c": "payout"}
TABLE_COLUMNS = ("network", "id", "status", "order_time", "updated_at", "sale_amount", "payout", "sub1")


def load_affiliate_pages(
    spark: SparkSession, pages: DataFrame, out: str, networks: Mapping[str, str] = NETWORKS, buckets: int = BUCKETS
) -> DataFrame:
    """Upsert the orders in the response ``pages`` (network, page, body) into one table per network.

    An order's last record counts, by page and place on the page, with all its
    values; so neither the order of arrival nor a repeated load changes the
    tables under ``out/orders``.  Pages that report a failure or don't parse go
    to ``out/failed_pages`` with the reason, records whose order id is no
    integer to ``out/failed_records``; the pages after them still count.
    Networks that aren't listed are left alone.  Returns the summary per
    network: records read, of them with a bad id, and failed pages.
    """
    bad_pages = KeyedTableSink(f"{out}/failed_pages", ["network", "page"], partition_col="network")
    bad_records = KeyedTableSink(f"{out}/failed_records", ["network", "page", "pos"], partition_col="network")
    failed, decoded = [], []
    for network, kind in networks.items():
        decode, rejected, reason = ENVELOPES[kind]
        sent = pages.where(F.col("network") == network).select("network", "page", "body")
        failed.append(rejected(sent).select("network", "page", F.lit(reason).alias("reason")))
        decoded.append(decode(sent, RECORD_FIELDS).select("network", "page", "pos", *(name for name, _ in RECORD_FIELDS)))
    path = scratch_path(spark, "affiliate-records")
    for part in decoded:
        part.write.mode("append").parquet(path)
    records = with_order_id(spark.read.schema(decoded[0].schema).parquet(path))
    for part in failed[1:]:
        failed[0] = failed[0].unionByName(part)
    unusable = bad_pages.merge(failed[0])
    bad_records.merge(records.where("id IS NULL").drop("id"))

    orders = records.where("id IS NOT NULL").withColumns({"payout": first_payout(), "place": F.struct("page", "pos")})
    for network in networks:
        table = KeyedTableSink(f"{out}/orders/{network}", ["id"], order_col="place", buckets=buckets)
        table.merge(orders.where(F.col("network") == network).select(*TABLE_COLUMNS, "place"))
    read = records.groupBy("network").agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("id").isNull()).alias("bad_ids"))
    lost = unusable.groupBy("network").agg(F.count(F.lit(1)).alias("failed_pages"))
    return read.join(lost, "network", "full_outer").na.fill(0)


def affiliate_orders(spark: SparkSession, out: str, networks: Mapping[str, str] = NETWORKS) -> DataFrame:
    """The conversions tables of all networks that have one."""
    from tradewind.sinks import fs

    schema = ("network string, id bigint, status string, order_time timestamp_ntz, updated_at timestamp_ntz, "
              "sale_amount double, payout double, sub1 string")
    found = spark.createDataFrame([], schema)
    for network in networks:
        if fs.exists(spark, f"{out}/orders/{network}"):
            found = found.unionByName(spark.read.schema(schema).parquet(f"{out}/orders/{network}").select(*found.columns))
    return found
