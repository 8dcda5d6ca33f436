"""Ad-network report: campaign selection, spend ranking, coverage cutoff and totals.

The vendor returns a day's report pages by spend; reading stops once the pages
read cover a share of the day's total spend.  Here the whole report is a table,
so the same rows are chosen by ranking each day's selected rows, cutting them
into pages and finding the first page that ends the reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import leading_numeric_token
from tradewind.operators.ranking import ordered_positions
from tradewind.session import scratch_path

MONEY = "decimal(18,4)"
DIMENSIONS = ("campaign", "campaign_id", "zone", "geo")
COUNTS = ("impressions", "clicks", "conversions")
RATIOS = ("cpm", "cpc", "cp", "ctr")
TOTAL_LABEL = "Total"
DEFAULT_KEYWORD = "kestrel"
DEFAULT_PAGE_SIZE = 100
DEFAULT_COVERAGE = 0.99


def parse_report_day(day: Column | str) -> Column:
    """``d/m/yyyy`` text (zero padding optional) -> DATE; anything else -> NULL."""
    d = F.col(day) if isinstance(day, str) else day
    return F.try_to_date(d, "d/M/yyyy")


def normalize_ad_rows(rows: DataFrame) -> DataFrame:
    """Raw report rows -> ``date, day, campaign, campaign_id, ...``; the vendor id is dropped.

    ``campaign_id`` is the leading numeric token of the stripped name, kept as
    text.  ``day`` becomes NULL when it parses, and is kept when it does not.
    """
    date = parse_report_day("day")
    return rows.select(
        date.alias("date"),
        F.when(date.isNull(), F.col("day")).alias("day"),
        "campaign",
        leading_numeric_token("campaign").alias("campaign_id"),
        "zone", "geo", *COUNTS, "money", *RATIOS,
    )


def unique_report_rows(rows: DataFrame) -> DataFrame:
    """One row per vendor id (re-read copies are identical), with parsed date and campaign id.

    Rows whose day does not parse are excluded.  Copies are whole-row equal,
    so a plain ``distinct`` removes them: a hash aggregate on all columns,
    which every later branch shares (its exchange is reused).
    """
    return (
        rows.distinct()
        .withColumn("date", parse_report_day("day"))
        .withColumn("campaign_id", leading_numeric_token("campaign"))
        .where(F.col("date").isNotNull())
    )


def keyword_rows(rows: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Unique report rows of campaigns whose lower-cased name contains ``keyword`` and has an id."""
    return unique_report_rows(rows).where(
        F.lower("campaign").contains(keyword.lower()) & F.col("campaign_id").isNotNull()
    )


def select_campaigns(rows: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``(date, campaign_id BIGINT)``: each day's selected campaign ids (``007`` equals ``7``)."""
    return (
        keyword_rows(rows, keyword)
        .select("date", F.col("campaign_id").try_cast("bigint").alias("campaign_id"))
        .where(F.col("campaign_id").isNotNull())
        .distinct()
    )


def filter_by_campaigns(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Unique report rows whose ``(date, integer campaign id)`` is selected that day.

    A semi join against the small selection; days without a selected campaign
    yield nothing.
    """
    base = unique_report_rows(rows).withColumn("_cid", F.col("campaign_id").try_cast("bigint"))
    sel = selected.select("date", F.col("campaign_id").alias("_cid"))
    return base.join(sel, ["date", "_cid"], "left_semi").select(
        "id", "date", "campaign", "campaign_id", "zone", "geo", *COUNTS, "money"
    )


def _rank_order() -> list[Column]:
    return [
        F.col("money").desc(),
        F.col("campaign").asc(),
        F.col("zone").asc(),
        F.col("geo").asc_nulls_last(),
        *[F.col(c).desc() for c in COUNTS],
        F.col("id").asc(),
    ]


def ranked_pages(selected_rows: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rank each day's rows by spend (ties by the dimensions) and cut them into pages.

    Adds ``rank`` and ``page`` (both from 1), ``day_rows``, ``day_total`` and
    ``cum_money`` (exact decimal spend of the day and through this row).
    Vendor ids break the last ties, so the order is deterministic.  A day that
    holds most of the report is still ranked by many tasks, also if most of its
    rows have no spend.
    """
    staged = selected_rows.withColumn("_money", F.col("money").cast(MONEY))
    ranked = ordered_positions(
        staged, ["date"], _rank_order(), running=["_money"], position_col="rank"
    )
    return (
        ranked.withColumn("page", (F.floor((F.col("rank") - 1) / page_size) + 1).cast("bigint"))
        .withColumnRenamed("group_rows", "day_rows")
        .withColumnRenamed("group__money", "day_total")
        .withColumnRenamed("running__money", "cum_money")
        .drop("_money")
    )


def with_cutoff(ranked: DataFrame, coverage: float = DEFAULT_COVERAGE, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Mark the pages a spend-ordered reading keeps (``kept``).

    Reading keeps each page, then stops when (a) the day's total is positive and
    the running spend through the page reaches ``coverage`` of it, (b) the
    page's first row has no positive spend, or (c) it was the last page.  Sums
    are exact decimals.  The stop page is a per-day minimum (a mergeable
    aggregate) joined back by day.  The ranked rows are written to scratch
    space first, for both sides of that join would rank them again.
    """
    spark = ranked.sparkSession
    path = scratch_path(spark, "ranked-rows")
    ranked.write.parquet(path)
    ranked = spark.read.schema(ranked.schema).parquet(path)
    threshold = F.col("day_total") * F.lit(coverage).cast("decimal(10,6)")
    rank = F.col("rank")
    page_end = (rank % page_size == 0) | (rank == F.col("day_rows"))
    page_start = (rank - 1) % page_size == 0
    stops = (
        (page_end & (F.col("day_total") > 0) & (F.col("cum_money") >= threshold))
        | (page_start & (F.col("money").cast(MONEY) <= 0))
        | (rank == F.col("day_rows"))
    )
    stop_pages = ranked.groupBy("date").agg(F.min(F.when(stops, F.col("page"))).alias("_stop_page"))
    return ranked.join(stop_pages, "date").withColumn("kept", F.col("page") <= F.col("_stop_page")).drop("_stop_page")


def spend_cutoff(ranked: DataFrame, coverage: float = DEFAULT_COVERAGE, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rows of the kept pages only."""
    return with_cutoff(ranked, coverage, page_size).where("kept").drop("kept")


def report_totals(selected_rows: DataFrame) -> DataFrame:
    """One ``Total`` row per day summing all selected rows (money as decimal)."""
    return selected_rows.groupBy("date").agg(
        *[F.lit(TOTAL_LABEL).alias(c) for c in DIMENSIONS],
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        F.sum(F.col("money").cast(MONEY)).cast(MONEY).alias("money"),
    )


def spend_coverage(ranked_with_cutoff: DataFrame) -> DataFrame:
    """Per day: rows and pages kept, total and kept spend, and their ratio."""
    kept_money = F.sum(F.when(F.col("kept"), F.col("money").cast(MONEY)))
    total = F.sum(F.col("money").cast(MONEY))
    return (
        ranked_with_cutoff.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("selected_rows"),
            F.count_if("kept").alias("kept_rows"),
            F.coalesce(F.max(F.when(F.col("kept"), F.col("page"))), F.lit(0)).cast("bigint").alias("pages_kept"),
            total.cast(MONEY).alias("total_money"),
            F.coalesce(kept_money, F.lit(0)).cast(MONEY).alias("kept_money"),
        )
        .withColumn(
            "coverage",
            F.when(F.col("total_money") != 0, (F.col("kept_money") / F.col("total_money")).cast("double")),
        )
    )


def ad_report(rows: DataFrame, dimensions: tuple[str, ...] = ("date", "campaign_id")) -> DataFrame:
    """Sums of delivery and spend by the given dimensions, with cpm, cpc and ctr.

    ``cpm = 1000 * money / impressions``, ``cpc = money / clicks``,
    ``ctr = 100 * clicks / impressions``, each NULL when its denominator is 0.
    The vendor's own ratios are not used.
    """
    agg = unique_report_rows(rows).groupBy(*dimensions).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        F.sum(F.col("money").cast(MONEY)).cast(MONEY).alias("money"),
    )
    m = F.col("money").cast("double")
    return agg.select(
        *dimensions, *COUNTS, "money",
        F.when(F.col("impressions") != 0, m * 1000 / F.col("impressions")).alias("cpm"),
        F.when(F.col("clicks") != 0, m / F.col("clicks")).alias("cpc"),
        F.when(F.col("impressions") != 0, F.col("clicks") * 100.0 / F.col("impressions")).alias("ctr"),
    )


def ad_spend_report(
    rows: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    page_size: int = DEFAULT_PAGE_SIZE,
    coverage: float = DEFAULT_COVERAGE,
) -> DataFrame:
    """The daily report table: top-spending kept rows of keyword campaigns plus a Total per day."""
    selected = keyword_rows(rows, keyword)
    kept = spend_cutoff(ranked_pages(selected, page_size), coverage, page_size)
    cols = ["date", *DIMENSIONS, *COUNTS]
    detail = kept.select(*cols, F.col("money").cast(MONEY).alias("money"), *RATIOS)
    totals = report_totals(selected).select(
        *cols, "money", *[F.lit(None).cast("double").alias(c) for c in RATIOS]
    )
    return detail.unionByName(totals)


PAGE_ROW = (
    "struct<campaign:string,zone:string,geo:string,impressions:bigint,clicks:bigint,conversions:bigint,"
    "money:decimal(18,4),cpm:double,cpc:double,cp:double,ctr:double>"
)


def spend_report_from_pages(
    pages: DataFrame, page_size: int = DEFAULT_PAGE_SIZE, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """The daily report table from a vendor's response pages ``(date, page, body)``, ordered by spend.

    A body holds ``rows``, their number ``countRows`` and the day's ``total``.
    Each day's pages are read in order: a page is kept, and is the last one if
    the spend so far reaches ``coverage`` of the vendor's total, if it isn't
    full, or if its first row has no spend.  Where to stop follows from one sum
    per page, so rows are neither ranked nor moved.  The Total row is the
    vendor's own.  A body that is no JSON object fails the job.
    """
    spark = pages.sparkSession
    body = F.parse_json("body")
    rows = F.variant_get(body, "$.rows", f"array<{PAGE_ROW}>")
    parsed = pages.select(
        "date", "page", F.coalesce(rows, F.array().cast(f"array<{PAGE_ROW}>")).alias("rows"),
        F.variant_get(body, "$.countRows", "bigint").alias("count"),
        F.variant_get(body, "$.total", PAGE_ROW).alias("total"),
    )
    path = scratch_path(spark, "report-pages")
    parsed.write.parquet(path)
    parsed = spark.read.schema(parsed.schema).parquet(path)

    spend = F.aggregate("rows", F.lit(0).cast("decimal(38,4)"), lambda s, r: (s + F.coalesce(r["money"], F.lit(0))).cast("decimal(38,4)"))
    so_far = Window.partitionBy("date").orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    read = parsed.select(
        "date", "page", "count", "total", F.get("rows", F.lit(0))["money"].alias("first"), F.sum(spend).over(so_far).alias("spent")
    )
    stops = (
        ((F.col("total.money") != 0) & (F.col("spent") >= F.col("total.money") * F.lit(coverage).cast("decimal(10,6)")))
        | (F.col("count") < page_size)
        | (F.col("first") <= 0)
    )
    days = read.groupBy("date").agg(F.min(F.when(stops, F.col("page"))).alias("last"), F.min_by("total", "page").alias("total"))
    kept = parsed.join(days.select("date", "last"), "date").where(F.col("last").isNull() | (F.col("page") <= F.col("last")))
    detail = kept.select("date", F.inline("rows")).withColumn("campaign_id", leading_numeric_token("campaign"))
    totals = days.where("total IS NOT NULL").select(
        "date", *(F.lit(TOTAL_LABEL).alias(c) for c in DIMENSIONS), *(f"total.{c}" for c in (*COUNTS, "money")),
        *(F.lit(None).cast("double").alias(c) for c in RATIOS),
    )
    return detail.select(*totals.columns).unionByName(totals)
