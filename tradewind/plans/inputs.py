"""Access to the stored tables under one root folder (``<root>/<table>.parquet``).

The tables' schemas are declared here, so reading needs no footer scan to
infer them, and a file with unexpected types fails loudly instead of silently
changing a job's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "listings": "symbol string, exchange string, market_type string, company string, listed_on date",
    "minute_bars": (
        "seq bigint, symbol string, timestamp bigint, open double, high double, low double, close double, "
        "volume double, run_date date"
    ),
    "bar_states": (
        "symbol string, time timestamp_ntz, open double, open_at timestamp_ntz, high double, low double, "
        "close double, close_at timestamp_ntz, volume double, written_at timestamp_ntz"
    ),
    "daily_bars": (
        "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double, "
        "version bigint"
    ),
    "corporate_actions": (
        "symbol string, ex_date date, cash_amount double, bonus_rate double, issue_price double, issue_rate double, "
        "ref_price double, adjust_price double, adjust_rate double, is_active boolean, inserted_at timestamp_ntz"
    ),
    "corporate_events": "seq bigint, symbol string, timestamp bigint, date date, event string",
    "bar_payloads": (
        "request_id bigint, symbol string, kind string, resolution string, range_from bigint, range_to bigint, "
        "payload string, error string, fetched_at timestamp_ntz"
    ),
    "ad_stats": (
        "id bigint, day string, campaign string, zone string, geo string, impressions bigint, clicks bigint, "
        "conversions bigint, money double, cpm double, cpc double, cp double, ctr double"
    ),
    "payout_records": (
        "fetch_seq bigint, network string, adv_order_id string, order_time timestamp_ntz, updated_at timestamp_ntz, "
        "status string, sale_amount double, payout_pending double, payout_expect double, payout_approved double, "
        "payout_rejected double, sub1 string, page bigint, fetched_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; filters and column choices push down into the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
