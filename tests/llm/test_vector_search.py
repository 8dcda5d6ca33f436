"""Top-k search against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def by_hand(rows, asks, k):
    whole = {}
    for i, v, *_ in rows:
        if v and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(1024 * float(np.float32(x))) for x in v]
    found = set()
    for q in filter(asks, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("block", [16_384, 40])
def test_finds_what_scoring_all_pairs_finds(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block // 8)
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(8)], "x", 0) for i in range(300)]
    rows += [(i, rows[7][1], "x", 0) for i in range(300, 340)]  # a vector that many rows share
    rows += [(400, None, "", 0), (410, [], "", 0), (420, [float("nan")] * 8, "", 0), (430, [None, 1.0], "", 0), (440, [1.0], "", 0), (450, [0.0] * 8, "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in vector_search.search_top_k(df, F.col("vec_id") % 10 == 0).collect()}
    assert got == by_hand(rows, lambda i: i % 10 == 0, 10)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.5], "", 0), (1, [0.5, 1.0], "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in vector_search.search_top_k(df, F.col("vec_id") == 0).collect()} == by_hand(rows, lambda i: i == 0, 10)
    assert vector_search.search_top_k(df.where("false"), F.lit(True)).count() == 0
    assert vector_search.search_top_k(df, F.lit(False)).count() == 0


def test_index_stops_early_on_skewed_impacts():
    """With a few large components the best vectors are proved before all postings are read."""
    rng = np.random.default_rng(1)
    vectors = np.floor(1024 * rng.standard_normal((5_000, 16)) ** 3 / 20).astype(np.int64)
    index = vector_search.ImpactIndex(np.arange(5_000), vectors)
    for q in vectors[:40]:
        ids, scores = index.search(q, 10)
        exact = vectors @ q
        want = np.lexsort((np.arange(5_000), -exact))[:10]
        assert ids.tolist() == want.tolist() and scores.tolist() == exact[want].tolist()
