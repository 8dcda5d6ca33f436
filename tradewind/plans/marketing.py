"""Ad-report and affiliate-conversion jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import conversions, marketing
from tradewind.plans.inputs import read_table

# Page size used when reporting pages and coverage at row granularity.
REPORT_PAGE_SIZE = 2


def _ads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_stats")


def _payouts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payout_records")


def run_normalize_ad_rows(spark: SparkSession, root: str) -> DataFrame:
    return marketing.normalize_ad_rows(_ads(spark, root))


def run_select_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return marketing.select_campaigns(_ads(spark, root))


def run_filter_by_campaigns(spark: SparkSession, root: str) -> DataFrame:
    ads = _ads(spark, root)
    return marketing.filter_by_campaigns(ads, marketing.select_campaigns(ads))


def run_ranked_pages(spark: SparkSession, root: str, page_size: int = REPORT_PAGE_SIZE) -> DataFrame:
    ranked = marketing.ranked_pages(marketing.keyword_rows(_ads(spark, root)), page_size)
    return ranked.select(
        "date", "rank", "page", "campaign", "campaign_id", "zone", "geo",
        "impressions", "clicks", "conversions", "money",
    )


def run_spend_cutoff(spark: SparkSession, root: str, page_size: int = REPORT_PAGE_SIZE) -> DataFrame:
    ranked = marketing.ranked_pages(marketing.keyword_rows(_ads(spark, root)), page_size)
    return marketing.spend_cutoff(ranked, marketing.DEFAULT_COVERAGE, page_size).select(
        "date", "rank", "page", "campaign", "campaign_id", "zone", "geo", "money"
    )


def run_spend_coverage_report(spark: SparkSession, root: str, page_size: int = REPORT_PAGE_SIZE) -> DataFrame:
    ranked = marketing.ranked_pages(marketing.keyword_rows(_ads(spark, root)), page_size)
    return marketing.spend_coverage(marketing.with_cutoff(ranked, marketing.DEFAULT_COVERAGE, page_size))


def run_ad_report_totals(spark: SparkSession, root: str) -> DataFrame:
    return marketing.report_totals(marketing.keyword_rows(_ads(spark, root)))


def run_ad_report(spark: SparkSession, root: str) -> DataFrame:
    return marketing.ad_report(_ads(spark, root))


def run_ad_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return marketing.ad_spend_report(_ads(spark, root))


def run_enrich_conversions(spark: SparkSession, root: str, updated_date: str = "2025-04-01 06:00:00") -> DataFrame:
    return conversions.enrich_conversions(_payouts(spark, root), updated_date)


def run_conversion_load_job(spark: SparkSession, root: str) -> DataFrame:
    return conversions.conversion_table(_payouts(spark, root))


def run_conversion_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Conversion records whose order id is not an integer, with the reason."""
    return conversions.conversion_rejects(_payouts(spark, root)).select("fetch_seq", "network", "adv_order_id", "reason")


def run_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return conversions.key_audit(_payouts(spark, root))


def run_key_audit_approx(spark: SparkSession, root: str) -> DataFrame:
    return conversions.key_audit_approx(_payouts(spark, root))


def run_payout_summary(spark: SparkSession, root: str) -> DataFrame:
    return conversions.payout_summary(_payouts(spark, root))


def run_marketing_return_report(spark: SparkSession, root: str) -> DataFrame:
    """Spend of the keyword campaigns against the earnings of each day's affiliate orders."""
    spend = marketing.report_totals(marketing.keyword_rows(_ads(spark, root)))
    return conversions.marketing_return(spend, _payouts(spark, root))


def run_lookback_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders and payout that loads with a look-back of 90 days get wrong."""
    return conversions.lookback_loss(_payouts(spark, root))


def current_conversion_rows(records: DataFrame) -> DataFrame:
    """Final conversions table of a replay: latest record per integer id, with payout."""
    return conversions.current_conversions(records).select(
        "id", "network", "status", "sale_amount",
        conversions.first_payout().alias("payout"), "updated_at", "fetch_seq",
    )


def run_conversion_replay(spark: SparkSession, root: str) -> DataFrame:
    return current_conversion_rows(_payouts(spark, root))


def run_map_columns(spark: SparkSession, root: str) -> DataFrame:
    from tradewind.operators.tables import map_columns

    mapping = {
        "order_ref": "adv_order_id",
        "payout": list(conversions.PAYOUT_FIELDS),
        "tag": {"source": "sub1", "default": "none"},
        "channel": {"source": "sub2", "default": "none"},
        "source": {"default": "affiliate"},
        "version": 1,
    }
    keys = ["order_ref", "payout", "tag", "channel", "source", "version", "missing_col"]
    return map_columns(_payouts(spark, root), mapping, keys, carry=["fetch_seq"]).withColumn(
        "version", F.col("version").cast("int")
    )
