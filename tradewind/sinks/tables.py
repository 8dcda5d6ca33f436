"""Partitioned table maintenance: rewrite touched partitions, compact, reload, expire, copy.

Plain Parquet tables have no MERGE or DELETE, so a keyed change is computed as
a DataFrame (see ``tradewind.operators.tables``) and only the partitions it
touches are overwritten.  The new content is checkpointed first: that cuts the
lineage back to the files being replaced, and a lost executor recomputes from
the checkpoint rather than from a half-overwritten table.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import checkpoint_in_shares

from tradewind.operators import bars as bar_ops
from tradewind.operators.tables import replace_slices
from tradewind.sinks import fs

# A task that writes sorts its rows in memory first.
ROWS_PER_WRITE_TASK = 500_000


def _partition_path(root: str, spec: dict[str, str | None]) -> str:
    """Folder of a partition; rows whose partition value is NULL have a folder of their own."""
    values = {k: "__HIVE_DEFAULT_PARTITION__" if v is None else v for k, v in spec.items()}
    return root.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in values.items())


def overwrite_partitions(
    content: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    touched: Sequence[dict[str, str | None]] = (),
    checkpointed: bool = False,
) -> None:
    """Replace exactly the partitions ``touched`` (and those ``content`` has) with ``content``.

    Rows are dealt out by partition first, so that a small partition gets one
    file however many tasks there are, and a large one gets several.  Content
    that is ``checkpointed`` already isn't copied again.

    Dynamic overwrite replaces partitions that receive rows; a touched
    partition that receives none is overwritten with an empty frame by Spark,
    so its old rows disappear as well.
    """
    spark = content.sparkSession
    frozen = content if checkpointed else checkpoint_in_shares(content)
    present = {tuple(str(v) for v in key): rows for *key, rows in frozen.groupBy(*partition_cols).count().collect()}
    # A fixed number of tasks for small tables, which would otherwise be written by one, file after file.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(sum(present.values()) / ROWS_PER_WRITE_TASK))
    order = [*partition_cols, *(c for c in ("symbol", "time") if c in content.columns and c not in partition_cols)]
    (
        frozen.repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    if touched:
        empty_schema = frozen.drop(*partition_cols).schema
        for spec in touched:
            key = tuple(str(spec[c]) for c in partition_cols)
            if key not in present and fs.exists(spark, _partition_path(path, spec)):
                spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(_partition_path(path, spec))


def read_partitioned(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a partitioned table; partition values stay text unless a schema says otherwise."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_daily_table(daily: DataFrame, path: str) -> None:
    """Store daily bars partitioned by year (``part_year``), sorted by symbol and time."""
    staged = daily.withColumn("part_year", F.date_format("time", "yyyy"))
    (
        staged.repartitionByRange("part_year", "symbol", "time")
        .sortWithinPartitions("part_year", "symbol", "time")
        .write.mode("overwrite")
        .partitionBy("part_year")
        .parquet(path)
    )


def compact_daily_table(spark: SparkSession, path: str) -> list[str]:
    """Remove superseded versions from a year-partitioned daily table, rewriting only affected years.

    A year is affected when some ``(symbol, time)`` in it has more than one row.
    The affected-year list is a tiny aggregate; only those partitions are read
    back, de-duplicated and overwritten.  Returns the rewritten years.
    """
    table = spark.read.parquet(path)
    years = [
        r["part_year"]
        for r in table.groupBy("part_year", "symbol", "time").count().where("count > 1")
        .select("part_year").distinct().collect()
    ]
    if not years:
        return []
    affected = table.where(F.col("part_year").isin(years))
    compacted = bar_ops.current_daily_bars(affected)
    overwrite_partitions(compacted, path, ["part_year"])
    return sorted(str(y) for y in years)


def reload_daily_window(
    spark: SparkSession, path: str, new_rows: DataFrame, window: Sequence[dt.date]
) -> None:
    """Repeatable reload of a date window in a year-partitioned daily table.

    Symbols with new rows lose their window rows and gain the new ones; the
    years the window touches are rewritten, and a touched year left without
    rows is emptied.
    """
    years = sorted({str(d.year) for d in window})
    table = spark.read.parquet(path)
    current = table.where(F.col("part_year").isin(years)).drop("part_year")
    updated = replace_slices(current, new_rows.select(*current.columns), window)
    overwrite_partitions(
        updated.withColumn("part_year", F.date_format("time", "yyyy")),
        path,
        ["part_year"],
        touched=[{"part_year": y} for y in years],
    )


def expired_partitions(
    spark: SparkSession, root: str, partition_col: str, current: dt.date, keep_days: int
) -> list[str]:
    """Partition values of ``root`` that name a date before ``current - (keep_days - 1)``.

    Non-date names (such as a manifest partition) never expire; ``keep_days``
    of 0 or less disables expiry.
    """
    if keep_days <= 0:
        return []
    cutoff = current - dt.timedelta(days=keep_days - 1)
    prefix = f"{partition_col}="
    out = []
    for name, is_dir in fs.list_children(spark, root):
        if not is_dir or not name.startswith(prefix):
            continue
        value = name[len(prefix):]
        try:
            day = dt.date.fromisoformat(value)
        except ValueError:
            continue
        if day < cutoff:
            out.append(value)
    return sorted(out)


def expire_partitions(
    spark: SparkSession, root: str, partition_col: str, current: dt.date, keep_days: int
) -> list[str]:
    """Empty the staged partitions older than the retention window; returns the values it emptied.

    Each expired partition is overwritten with no rows, in its own schema, by
    Spark's writer.  Partitions that an earlier run emptied are left alone.
    """
    expired = expired_partitions(spark, root, partition_col, current, keep_days)
    emptied = []
    for value in expired:
        path = _partition_path(root, {partition_col: value})
        stored = spark.read.parquet(path)
        if not stored.isEmpty():
            spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(path)
            emptied.append(value)
    return emptied


def drop_catalog_partitions(spark: SparkSession, table: str, partition_col: str, values: Sequence[str]) -> None:
    """Drop partitions of a catalog table by value (the catalog removes their data)."""
    for v in values:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = '{v}')")


def copy_table(source: DataFrame, target: str) -> None:
    """Copy a whole table into an existing catalog table of the same shape, by column position."""
    source.write.insertInto(target, overwrite=False)
