"""Positions and running sums within groups that may be far too large for one task.

``row_number()`` over ``partitionBy(group)`` puts a whole group in one task.
Here all rows are first cut into slices of about equal size by the group and the
full ordering (Spark's range partitioning), so neither a large group nor many
rows with the same leading value end up in one slice.  Rows are ranked inside
their ``(group, slice)``, and a small per-slice table of counts and sums,
prefix-summed per group, turns local ranks into global positions and local sums
into running totals.  The sliced rows are checkpointed, so every branch of the
plan and every retried task sees the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import ensure_checkpoint_dir


def _join_groups(rows: DataFrame, groups: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Join on group columns where NULL is a group like any other."""
    named = groups.withColumnsRenamed({c: f"_of_{c}" for c in cols})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in cols]
    return rows.join(named, same).drop(*(f"_of_{c}" for c in cols))


def in_slices(df: DataFrame, order: Sequence[Column | str], slices: int) -> DataFrame:
    """Stored rows with the number of their ``_slice``: ranges of ``order`` of about equal size."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    running: Sequence[str] = (),
    slices: int | None = None,
    position_col: str = "position",
) -> DataFrame:
    """Add a 1-based ``position_col`` per group following ``order``, and ``running_<c>`` sums.

    ``order`` should end with a unique tie-breaker.  Also adds ``group_rows``
    (the group's row count) and ``group_<c>`` totals for each running column.
    ``slices`` defaults to the session's number of shuffle partitions.
    """
    gcols = list(group_cols)
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = in_slices(df, [*gcols, *order], slices)

    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_s_{c}") for c in running]
    per_slice = keyed.groupBy(*gcols, "_slice").agg(*aggs)
    before = Window.partitionBy(*gcols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*gcols)
    offsets = per_slice.select(
        *gcols,
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_n").over(whole).alias("group_rows"),
        *[F.sum(f"_s_{c}").over(before).alias(f"_b_{c}") for c in running],
        *[F.sum(f"_s_{c}").over(whole).alias(f"group_{c}") for c in running],
    )

    local = Window.partitionBy(*gcols, "_slice").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = keyed.withColumn("_local", F.row_number().over(local))
    for c in running:
        ranked = ranked.withColumn(f"_r_{c}", F.sum(c).over(upto))
    out = _join_groups(ranked, offsets, [*gcols, "_slice"])
    out = out.withColumn(position_col, (F.col("_n_before") + F.col("_local")).cast("bigint"))
    for c in running:
        prior = F.col(f"_b_{c}")
        out = out.withColumn(f"running_{c}", F.when(prior.isNull(), F.col(f"_r_{c}")).otherwise(prior + F.col(f"_r_{c}")))
    drop = ["_slice", "_local", "_n_before"] + [f"_r_{c}" for c in running] + [f"_b_{c}" for c in running]
    return out.drop(*drop)
