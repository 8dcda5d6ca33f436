"""Requests to the price vendor: one history or event response per symbol and range.

The request list is a DataFrame, so requests spread over tasks (the partition
count bounds the request rate), and each task calls an injected transport.  A
failed call becomes a row with the error instead of failing the job.  When the
responses are already archived, :func:`fetch_from_archive` serves the same
request list by a join instead of calls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import ship_library

REQUEST_COLS = ("symbol", "kind", "resolution", "range_from", "range_to")
RESPONSE_SCHEMA = (
    "symbol string, kind string, resolution string, range_from bigint, range_to bigint, "
    "payload string, error string"
)
# Default request range: the last day before the range end.
DEFAULT_RANGE_SECONDS = 86_400

Transport = Callable[[str, str, str | None, int, int], str | None]


def symbol_requests(symbols: DataFrame, kind: str, resolution: str | None, range_to: dt.datetime,
                    range_seconds: int = DEFAULT_RANGE_SECONDS) -> DataFrame:
    """One request per symbol for ``[range_to - range_seconds, range_to]`` (UTC epoch seconds)."""
    end = int(range_to.replace(tzinfo=dt.timezone.utc).timestamp()) if range_to.tzinfo is None else int(range_to.timestamp())
    return symbols.select(
        "symbol",
        F.lit(kind).alias("kind"),
        F.lit(resolution).cast("string").alias("resolution"),
        F.lit(end - range_seconds).cast("bigint").alias("range_from"),
        F.lit(end).cast("bigint").alias("range_to"),
    )


def fetch_responses(requests: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """Call ``transport(symbol, kind, resolution, range_from, range_to)`` for every request.

    Returns the requests with ``payload`` and ``error``; an exception becomes
    the error text.  ``parallelism`` spreads requests over that many tasks.
    """
    ship_library(requests.sparkSession)
    src = requests.select(*REQUEST_COLS)
    if parallelism:
        src = src.repartition(parallelism)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            payloads, errors = [], []
            for row in pdf.itertuples(index=False):
                try:
                    payloads.append(transport(row.symbol, row.kind, row.resolution, int(row.range_from), int(row.range_to)))
                    errors.append(None)
                except Exception as exc:  # a failed request is a status row, not a failed job
                    payloads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(payload=payloads, error=errors)

    return src.mapInPandas(call, RESPONSE_SCHEMA)


def fetch_from_archive(requests: DataFrame, archive: DataFrame, order_cols=("fetched_at", "request_id")) -> DataFrame:
    """Serve requests from archived responses (the latest per request); a request without one gets an error row."""
    from pyspark.sql import Window

    keys = list(REQUEST_COLS)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_cols])
    latest = archive.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    arch = latest.select(*[F.col(k).alias(f"_a_{k}") for k in keys], "payload",
                         F.col("error").alias("_archived_error"), F.lit(True).alias("_found"))
    wanted = requests.select(*keys).distinct()
    joined = wanted.join(arch, [wanted[k].eqNullSafe(arch[f"_a_{k}"]) for k in keys], "left")
    return joined.select(
        *keys,
        "payload",
        F.when(F.col("_found").isNull(), F.lit("no archived response")).otherwise(F.col("_archived_error")).alias("error"),
    )


def response_status(responses: DataFrame) -> DataFrame:
    """Add ``status``: ``failed`` when the call gave no payload, else ``fetched``."""
    return responses.withColumn("status", F.when(F.col("payload").isNull(), "failed").otherwise("fetched"))
