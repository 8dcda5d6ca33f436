"""Append rows to a remote table as JSON arrays of bounded size, returning receipts.

Rows are encoded as JSON on the JVM side (``to_json``); each task then groups
its rows into arrays of at most ``batch_size`` and hands each array to the
injected transport.  All batches are sent in one action and their receipts are
stored, so using the receipts sends nothing again.  A retried task resends its
batches; they keep their ids, by which the endpoint can discard repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import scratch_path, ship_library

RECEIPT_SCHEMA = "batch_id string, rows int, status string, response string"
DEFAULT_BATCH_SIZE = 1000

Sender = Callable[[str, str], str]


def export_json_batches(df: DataFrame, send: Sender, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Send ``df`` as JSON arrays of at most ``batch_size`` rows; returns one receipt per batch.

    ``send(batch_id, json_array_text)`` returns the endpoint's response text; a
    raised error becomes a ``failed`` receipt.  A batch id names the task, the
    batch within it and a digest of its rows, which each task sends in the order
    of their text, so a retried task reuses the ids.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    ship_library(df.sparkSession)
    encoded = df.select(F.spark_partition_id().alias("_part"), F.to_json(F.struct(*df.columns)).alias("_json"))
    encoded = encoded.sortWithinPartitions("_json")

    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[str] = []
        part = None
        n = 0
        receipts = []

        def flush():
            nonlocal buffer, n
            if not buffer:
                return
            body = "[" + ",".join(buffer) + "]"
            batch_id = f"{part}-{n}-{hashlib.sha256(body.encode()).hexdigest()[:16]}"
            try:
                receipts.append((batch_id, len(buffer), "sent", send(batch_id, body)))
            except Exception as exc:  # reported in the receipt
                receipts.append((batch_id, len(buffer), "failed", f"{type(exc).__name__}: {exc}"))
            buffer = []
            n += 1

        for pdf in batches:
            for p, line in zip(pdf["_part"], pdf["_json"]):
                part = int(p)
                buffer.append(line)
                if len(buffer) == batch_size:
                    flush()
        flush()
        if receipts:
            yield pd.DataFrame(receipts, columns=["batch_id", "rows", "status", "response"])

    path = scratch_path(df.sparkSession, "receipts")
    encoded.mapInPandas(send_batches, RECEIPT_SCHEMA).write.parquet(path)
    return df.sparkSession.read.schema(RECEIPT_SCHEMA).parquet(path)


def count_rows_endpoint(batch_id: str, body: str) -> str:
    """A stand-in endpoint that accepts any batch and answers with the number of rows it parsed."""
    import json

    return str(len(json.loads(body)))
