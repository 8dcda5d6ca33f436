"""Slice-based positions equal a plain per-group row_number, also for a hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewind.operators.ranking import in_slices, ordered_positions


def _rows():
    rnd = random.Random(7)
    rows = []
    rid = 0
    # group "hot" holds most rows, with many ties on the lead key and some NULLs
    for g, n in (("hot", 3000), ("a", 40), ("b", 1)):
        for _ in range(n):
            rid += 1
            lead = None if rnd.random() < 0.02 else float(rnd.choice([0, 0, 1, 2, 3]) + rnd.randint(0, 50))
            rows.append((g, rid, lead, rnd.randint(0, 5)))
    return rows


def test_positions_and_running_sums_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, id bigint, lead double, amount int")
    for desc in (False, True):
        lead = F.col("lead").desc() if desc else F.col("lead").asc()
        order = [lead, F.col("amount").asc(), F.col("id").asc()]
        got = ordered_positions(df, ["g"], order, running=["amount"], slices=16)
        w = Window.partitionBy("g").orderBy(*order)
        expected = df.withColumn("position", F.row_number().over(w)).withColumn(
            "running_amount", F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
        a = sorted(got.select("g", "id", "position", "running_amount", "group_rows").collect())
        e = {(r.g, r.id): (r.position, r.running_amount) for r in expected.collect()}
        counts = {r.g: r["count"] for r in df.groupBy("g").count().collect()}
        assert len(a) == len(e)
        for r in a:
            assert (r.position, r.running_amount) == e[(r.g, r.id)]
            assert r.group_rows == counts[r.g]


def test_equal_leading_values_are_ranked_by_many_tasks(spark):
    df = spark.range(4_000).select(F.lit("day").alias("g"), F.lit(0.0).alias("lead"), "id")
    got = ordered_positions(df, ["g"], [F.col("lead").desc(), F.col("id").asc()], slices=8)
    assert got.where("position != id + 1").isEmpty() and got.count() == 4_000
    slices = in_slices(df, ["g", "lead", "id"], 8).groupBy("_slice").count().collect()
    assert len(slices) == 8 and max(r["count"] for r in slices) < 1_500
