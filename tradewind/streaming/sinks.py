"""Idempotent keyed table sink for ``foreachBatch``.

Each micro-batch is merged into a Parquet table by key: a batch row replaces
the stored row when its ``order_col`` is at least as large (or always, for
absolute values such as updated aggregates).  A key decides its partition, so a
row never moves, and a batch reads and rewrites only the partitions of its own
keys.  Re-running a batch after a failure gives the same table, so together with
the stream checkpoint every batch takes effect once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.session import ensure_checkpoint_dir

from tradewind.sinks import fs
from tradewind.sinks.tables import overwrite_partitions

BUCKETS = 32


class KeyedTableSink:
    """Upsert micro-batches into the table at ``path``.

    ``keys`` identify a row; ``order_col`` (optional) decides which of two rows
    for a key wins, the larger; without it the batch row wins.

    Keys with a date pass ``partition_col`` and ``partition_expr``, which must
    follow from the keys alone; batches of recent rows then touch few
    partitions.  Other keys are spread over ``buckets`` by their hash.  The
    column's name tells the number of buckets, which is fixed once the table
    exists; choose it so that one bucket is a good size for a file or a few.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        order_col: str | None = None,
        partition_col: str | None = None,
        partition_expr: Column | None = None,
        buckets: int = BUCKETS,
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_col = order_col
        self.partition_col = partition_col or f"bucket_of_{buckets}"
        self.partition_expr = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int") if partition_col is None else partition_expr

    def _stored(self, batch: DataFrame, touched: list) -> DataFrame | None:
        """The table's rows in the ``touched`` partitions, in the columns of ``batch``."""
        spark = batch.sparkSession
        folders = [name for name, is_dir in fs.list_children(spark, self.path) if is_dir and "=" in name]
        if not folders:
            return None
        if not all(name.startswith(f"{self.partition_col}=") for name in folders):
            raise ValueError(f"{self.path} isn't partitioned by {self.partition_col}")
        known = F.col(self.partition_col).isin([value for value in touched if value is not None])
        unknown = F.col(self.partition_col).isNull() & F.lit(None in touched)
        # Read with the batch's schema, so partition values keep their type.
        table = spark.read.schema(batch.schema).parquet(self.path)
        return table.where(F.coalesce(known, F.lit(False)) | unknown).select(*batch.columns)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge ``batch`` into the table; returns its rows as they were read, once, from the source."""
        ensure_checkpoint_dir(batch.sparkSession)
        if self.partition_expr is not None:
            batch = batch.withColumn(self.partition_col, self.partition_expr)
        batch = batch.checkpoint(eager=True)
        touched = [r[0] for r in batch.select(self.partition_col).distinct().collect()]
        if not touched:
            return batch
        rows = batch.withColumn("_from_batch", F.lit(1))
        stored = self._stored(batch, touched)
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("_from_batch", F.lit(0)))
        # An aggregate, not a window: repeats of a busy key are reduced before the shuffle.
        order = F.struct(*([self.order_col] if self.order_col else []), "_from_batch")
        latest = rows.groupBy(*(F.col(k).alias(f"_key_{k}") for k in self.keys)).agg(F.max_by(F.struct(*batch.columns), order).alias("_row"))
        specs = [{self.partition_col: value if value is None else str(value)} for value in touched]
        overwrite_partitions(latest.select("_row.*"), self.path, [self.partition_col], specs)
        return batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch, batch_id)
