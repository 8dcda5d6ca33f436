"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b) that has a link to another node.

    Returns ``node`` and ``root``, the component's smallest node; the root has
    no row of its own.  Every round links each node's larger neighbours, then
    its smaller ones, to the smallest of them, until each node has one link, to
    its root.  A round is stored, so its plan and its losses don't add up.
    """
    down = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    while True:
        both = down.unionByName(down.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node")
        after = stored(
            smaller.select("node", F.col("low").alias("root"))
            .unionByName(smaller.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root")))
            .distinct(),
            "links",
        )
        # Finished when every node has one link and no root hangs on another node.
        many = after.groupBy("node").count().where("count > 1").select("node")
        hanging = after.join(after.select(F.col("node").alias("root")), "root", "left_semi").select("node")
        if many.unionByName(hanging).isEmpty():
            return after
        down = after
