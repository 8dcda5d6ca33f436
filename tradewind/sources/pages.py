"""Paged vendor reports: envelope decoders and a page-reading data source.

Vendors return reports one page at a time inside an envelope.  Pages are
landed as rows ``(..., page, body)`` and decoded here with VARIANT column
expressions, one output row per record.  Each envelope has its own
continuation rule:

* conversion envelope: ``{status, data: {nextPage, data: [...]}}``; another page exists while ``nextPage`` is set;
* order envelope: ``{ResponseStatus: {Ack}, orderCount, allianceOrderList: [...]}``; while ``page * size < orderCount``;
* payout envelope: ``{data: [...], meta: {total, skip, limit}}``; while ``skip + rows < total``
  (without ``skip``: ``page * limit < total``);
* ad-report envelope: ``{rows: [...], total: {...}, countRows}``; while ``countRows == limit``.

:class:`PagedReportSource` reads every page of a date range through an injected
transport, one input partition per day, so days are fetched in parallel.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Decoders
# ---------------------------------------------------------------------------


def _body(col: str = "body") -> Column:
    return F.try_parse_json(col)


def _records(items: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """Array of VARIANT records -> array of structs with the given ``(name, type)`` fields."""
    return F.transform(
        items, lambda e: F.struct(*[F.try_variant_get(e, f"$.{n}", t).alias(n) for n, t in fields])
    )


def _explode_records(pages: DataFrame, keep: Sequence[str], items: Column, fields, extra: dict[str, Column]) -> DataFrame:
    staged = pages.withColumns(extra).withColumn("_items", _records(items, fields))
    out = staged.select(*keep, *extra.keys(), F.posexplode("_items").alias("pos", "_r"))
    return out.select(
        *keep, F.col("pos").cast("int").alias("pos"), *[F.col(f"_r.{n}").alias(n) for n, _ in fields], *extra.keys()
    )


def decode_conversion_pages(pages: DataFrame, fields: Sequence[tuple[str, str]], body_col: str = "body") -> DataFrame:
    """Conversion envelopes with ``status == "success"`` -> one row per record, plus ``has_next``.

    A NULL ``data.data`` means no rows; pages with another status are left to
    :func:`rejected_conversion_pages`.
    """
    b = _body(body_col)
    ok = pages.withColumn("_b", b).where(F.try_variant_get("_b", "$.status", "string") == "success")
    items = F.try_variant_get("_b", "$.data.data", "array<variant>")
    has_next = F.try_variant_get("_b", "$.data.nextPage", "string").isNotNull()
    keep = [c for c in pages.columns if c != body_col]
    return _explode_records(ok, keep, items, fields, {"has_next": has_next})


def rejected_conversion_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    status = F.try_variant_get(_body(body_col), "$.status", "string")
    return pages.where(~F.coalesce(status == "success", F.lit(False))).withColumn("status", status).drop(body_col)


def decode_order_pages(
    pages: DataFrame, fields: Sequence[tuple[str, str]], page_size: int = 100, body_col: str = "body", page_col: str = "page"
) -> DataFrame:
    """Order envelopes acknowledged ``Success`` -> rows; ``has_next = page * size < orderCount``."""
    ok = pages.withColumn("_b", _body(body_col)).where(
        F.try_variant_get("_b", "$.ResponseStatus.Ack", "string") == "Success"
    )
    items = F.try_variant_get("_b", "$.allianceOrderList", "array<variant>")
    count = F.try_variant_get("_b", "$.orderCount", "bigint")
    keep = [c for c in pages.columns if c != body_col]
    return _explode_records(ok, keep, items, fields, {"has_next": F.col(page_col) * page_size < count})


def rejected_order_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    ack = F.try_variant_get(_body(body_col), "$.ResponseStatus.Ack", "string")
    return pages.where(~F.coalesce(ack == "Success", F.lit(False))).withColumn("ack", ack).drop(body_col)


def decode_payout_pages(
    pages: DataFrame, fields: Sequence[tuple[str, str]], body_col: str = "body", page_col: str = "page"
) -> DataFrame:
    """Payout envelopes -> rows; ``has_next = skip + rows < total`` (without skip: ``page * limit < total``)."""
    b = pages.withColumn("_b", _body(body_col))
    items = F.try_variant_get("_b", "$.data", "array<variant>")
    total = F.try_variant_get("_b", "$.meta.total", "bigint")
    skip = F.try_variant_get("_b", "$.meta.skip", "bigint")
    limit = F.try_variant_get("_b", "$.meta.limit", "bigint")
    has_next = F.when(skip.isNotNull(), skip + F.coalesce(F.size(items), F.lit(0)) < total).otherwise(
        F.col(page_col) * limit < total
    )
    keep = [c for c in pages.columns if c != body_col]
    return _explode_records(b, keep, items, fields, {"has_next": has_next})


def rejected_payout_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Pages without an array of records; an empty array is a page too."""
    return pages.where(F.try_variant_get(_body(body_col), "$.data", "array<variant>").isNull()).drop(body_col)


def decode_ad_pages(pages: DataFrame, fields: Sequence[tuple[str, str]], body_col: str = "body") -> DataFrame:
    """Ad-report envelopes -> rows plus the vendor's day total of spend; a non-object body has no rows."""
    b = pages.withColumn("_b", _body(body_col))
    is_object = F.try_variant_get("_b", "$", "map<string,variant>").isNotNull()
    items = F.when(is_object, F.try_variant_get("_b", "$.rows", "array<variant>"))
    total = F.try_variant_get("_b", "$.total.money", "double")
    keep = [c for c in pages.columns if c != body_col]
    return _explode_records(b, keep, items, fields, {"day_total_money": total})


# ---------------------------------------------------------------------------
# Continuation rules (plain Python, used while paging a live source)
# ---------------------------------------------------------------------------


def more_after_conversion_page(body: dict, page: int, page_size: int) -> bool:
    return (body.get("data") or {}).get("nextPage") is not None


def more_after_order_page(body: dict, page: int, page_size: int) -> bool:
    return page * page_size < int(body.get("orderCount") or 0)


def more_after_payout_page(body: dict, page: int, page_size: int) -> bool:
    meta = body.get("meta") or {}
    rows = len(body.get("data") or [])
    total = int(meta.get("total") or 0)
    if meta.get("skip") is not None:
        return int(meta["skip"]) + rows < total
    return page * int(meta.get("limit") or page_size) < total


def more_after_ad_page(body: dict, page: int, page_size: int) -> bool:
    return int(body.get("countRows") or 0) == page_size


CONTINUATION_RULES: dict[str, Callable[[dict, int, int], bool]] = {
    "conversion": more_after_conversion_page,
    "order": more_after_order_page,
    "payout": more_after_payout_page,
    "ad": more_after_ad_page,
}
# A full ad page only may have another after it; the other envelopes say that one follows.
ANNOUNCING_RULES = (more_after_conversion_page, more_after_order_page, more_after_payout_page)


# ---------------------------------------------------------------------------
# Page-reading data source
# ---------------------------------------------------------------------------

try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:
    DataSource = object
    DataSourceReader = object
    InputPartition = object


def _load_callable(ref: str) -> Callable:
    module, _, name = ref.partition(":")
    return getattr(importlib.import_module(module), name)


class _DayPartition(InputPartition):
    def __init__(self, day: str):
        self.day = day


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.schema = schema

    def partitions(self):
        start = dt.date.fromisoformat(self.options["date_from"])
        end = dt.date.fromisoformat(self.options["date_to"])
        days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
        return [_DayPartition(d) for d in days]

    def read(self, partition) -> Iterator[tuple]:
        transport = _load_callable(self.options["transport"])
        rule = CONTINUATION_RULES[self.options.get("rule", "conversion")]
        page_size = int(self.options.get("page_size", "100"))
        page = 1
        while True:
            body = transport(partition.day, page, page_size, self.options)
            if body is None:
                if page > 1 and rule in ANNOUNCING_RULES:
                    raise ValueError(f"page {page} of {partition.day} is missing, though page {page - 1} announces it")
                break
            yield (dt.date.fromisoformat(partition.day), page, body)
            # Only a whole page tells whether more follow, so a damaged one must not end the day quietly.
            try:
                parsed = json.loads(body)
            except ValueError as error:
                raise ValueError(f"page {page} of {partition.day} is not valid JSON") from error
            if not isinstance(parsed, dict):
                raise ValueError(f"page {page} of {partition.day} is not a JSON object")
            if not rule(parsed, page, page_size):
                break
            page += 1


class PagedReportSource(DataSource):
    """``spark.read.format("tradewind_pages")``: every page of a report over a date range.

    Options: ``transport`` (``module:function`` taking ``(day, page, page_size,
    options)`` and returning the body text or ``None``), ``rule`` (one of the
    continuation rules), ``date_from``, ``date_to`` and ``page_size``.  Output
    rows are ``(day, page, body)``; decode them with the matching decoder.
    """

    @classmethod
    def name(cls):
        return "tradewind_pages"

    def schema(self):
        return "day date, page bigint, body string"

    def reader(self, schema):
        return _PagedReader(self.options, schema)


def register_paged_source(spark) -> None:
    """Register the ``tradewind_pages`` format with the session (and ship the package to workers)."""
    from tradewind.session import ship_library

    ship_library(spark)
    spark.dataSource.register(PagedReportSource)


def archive_transport(day: str, page: int, page_size: int, options: dict) -> str | None:
    """Transport that replays archived pages stored as ``<archive>/<day>/<page>.json``.

    Returns ``None`` (no more pages) when the file does not exist, and fails
    when the archive itself doesn't.  The archive is a folder or a URI that
    every executor can read.
    """
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(options["archive"])
    path = f"{root}/{day}/{page}.json"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        if store.get_file_info(root).type == fs.FileType.NotFound:
            raise FileNotFoundError(f"no page archive at {options['archive']}")
        return None
    with store.open_input_stream(path) as body:
        return body.read().decode("utf-8")
