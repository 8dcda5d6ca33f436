"""Exact top-k search by inner product over an impact-ordered index.

Vectors of integers are dealt into blocks.  Each block is indexed by component:
the postings of a component are ordered by the size of their value, its impact,
and cut into segments of one quantised impact each.  A query adds up segments in
descending order of what they can contribute at most.  It stops only when the
rest can't bring more than a few other vectors among its best k, and those few
are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.batches import runs_of
from tradewind.session import ship_library

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 1_024
LEVELS = 6


class ImpactIndex:
    """The vectors (rows of integers) of one block, ordered by impact within each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, levels: int = LEVELS):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        self.unit = max(int(size.max(initial=0)) // levels + 1, 1)
        # Postings by component, largest impact first; ends[c][l] says where level l ends.
        self.order = np.argsort(-size, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        quantised = np.take_along_axis(size, self.order, axis=0) // self.unit
        self.levels = levels
        self.ends = np.stack(
            [np.searchsorted(-quantised[:, c], -np.arange(levels + 1), side="right") for c in range(vectors.shape[1])]
        ) if len(ids) else np.zeros((vectors.shape[1], levels + 1), np.int64)

    def search(self, query: np.ndarray, k: int, but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to the smaller id; the id ``but`` takes no part."""
        taking = self.ids != but if but is not None else np.ones(len(self.ids), bool)
        k = min(k, int(taking.sum()))
        if k == 0:
            return self.ids[:0], self.ids[:0]
        weight = np.abs(query)
        sums = np.zeros(len(self.ids), np.int64)
        done = np.zeros(len(query), np.int64)  # postings read of each component
        # A segment is worth at most weight * (level + 1) * unit; read them in about as many steps as levels.
        top = int(weight.max(initial=0)) * self.levels
        members = np.flatnonzero(taking)
        for step in range(self.levels - 1, -1, -1):
            least = top * step // self.levels
            # The levels of each component whose worth is above ``least`` are due now.
            low = np.where(weight > 0, least // np.maximum(weight, 1), self.levels)
            due = self.ends[np.arange(len(query)), np.minimum(low, self.levels)]
            due = np.where(low >= self.levels, 0, due)
            for c in np.flatnonzero(due > done):
                part = slice(done[c], due[c])
                sums[self.order[part, c]] += query[c] * self.values[part, c]
            done = np.maximum(done, due)
            # What is unread of a component is at most its next posting.
            unread = np.where(done < len(self.ids), np.abs(self.values[np.minimum(done, len(self.ids) - 1), np.arange(len(query))]), 0)
            rest = int((weight * unread).sum())
            kth = np.partition(sums[taking], -k)[-k]
            members = np.flatnonzero(taking & (sums + rest >= kth - rest))
            if rest == 0 or len(members) <= 4 * k:
                break
        scores = self.vectors[members] @ query
        best = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members][best], scores[best]


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when(finite & (F.size(vector) > 0), whole)


def search_top_k(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    scale: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` best other rows for each row that the condition ``queries`` selects.

    Scores are inner products of the components times ``scale``, rounded down.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id.  Rows without an id, and vectors that are null, empty or
    have null or non-finite components, take no part.  Shorter vectors count as
    padded with zeros.  An id that several queries share is asked once.

    Every block of queries meets every block of vectors in a task of its own, so
    neither side has to fit in one place.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    whole = vectors.select(
        F.col(vec_id).cast("long").alias("id"), queries.alias("asks"), quantised(F.col(vector), scale).alias("vector")
    ).where("id IS NOT NULL AND vector IS NOT NULL")
    counts = whole.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q"), F.max(F.size("vector")).alias("width")).first()
    n_blocks = counts["n"] // BLOCK_VECTORS + 1
    q_blocks = counts["q"] // BLOCK_QUERIES + 1
    width = counts["width"] or 0

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)
        return rows.select(block, every, F.lit(asks).alias("asks"), "id", "vector").select("q_block", "v_block", "asks", "id", "vector")

    asked = whole.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    both = dealt(whole, "v_block", n_blocks, "q_block", q_blocks, False).unionByName(
        dealt(asked, "q_block", q_blocks, "v_block", n_blocks, True)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs_of(batches, ["q_block", "v_block"]):
            ids = run.column("id").to_numpy()
            asks = run.column("asks").to_numpy(zero_copy_only=False)
            column = run.column("vector").combine_chunks()
            lengths = np.diff(column.offsets.to_numpy())
            matrix = np.zeros((len(ids), width), np.int64)
            matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
            index = ImpactIndex(ids[~asks], matrix[~asks])
            found: list[list] = [[], [], []]
            for query_id, query in zip(ids[asks], matrix[asks]):
                best, scores = index.search(query, k, query_id)
                found[0] += [query_id] * len(best)
                found[1] += best.tolist()
                found[2] += scores.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    found = (
        both.repartition(n_blocks * q_blocks, "q_block", "v_block")
        .sortWithinPartitions("q_block", "v_block")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
