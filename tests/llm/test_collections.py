"""Operators over whole collections of documents against brute force."""

import hashlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tradewind.llm import exact_dedup, mixing

SCHEMA = "doc_id long, text string, source string, digest string"


def test_largest_id_of_equal_texts_stays(spark):
    texts = ["a", "b", "a", None, "", "a ", "a", "c" * 100_000, "c" * 100_000, "A"]
    docs = spark.createDataFrame([(i, t, "s", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in exact_dedup.deduplicate_texts(docs).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        row = got[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), i == max(same))
        assert row.digest == hashlib.sha256((text or "").encode()).hexdigest()


def test_bytes_decide_when_digests_collide(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(i, t, "s", "") for i, t in enumerate(["aa", "ab", "aa", "b", "ab", "ac"])], SCHEMA)
    found = exact_dedup.deduplicate_texts(docs, digest=lambda text: F.substring(text, 1, 1))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()}
    assert got == {0: (2, 2), 1: (4, 2), 2: (2, 2), 3: (3, 1), 4: (4, 2), 5: (5, 1)}


def test_deduplication_of_nothing_and_of_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.deduplicate_texts(empty).count() == 0
    twice = spark.createDataFrame([(1, "a", "s", ""), (1, "a", "s", ""), (None, "b", "s", "")], SCHEMA)
    got = sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate_texts(twice).collect())
    assert got == [("1", 1, 2, True), ("1", 1, 2, True), ("None", None, 1, True)]


def shared_by_hand(sizes, weights=(5, 2, 1), plays=3):
    """Share all words by weight; what is above a limit goes to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > plays * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = plays * sizes[s]
            rest -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("slot_rows", [1_000, 7])
def test_mix_meets_its_targets(spark, monkeypatch, slot_rows):
    monkeypatch.setattr(mixing, "ROWS_PER_SLOT", slot_rows)
    # One source has two thirds of the rows, one a single document, one no name, one no words.
    data = [(i, "w " * (1 + i * 7 % 13), "hot" if i % 3 else f"s{i % 4}", "") for i in range(600)]
    data += [(1000, "w " * 5, "a-one", ""), (1001, "w  x\tw\x0bw", None, ""), (1002, None, "empty", ""), (1003, "", "empty", "")]
    docs = spark.createDataFrame(data, SCHEMA)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in data)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.plays * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    assert {r.doc_id: r.size for r in rows}[1001] == 4
    want = shared_by_hand(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert sum(taken.values()) <= sum(sizes.values())
    for source, target in want.items():
        assert abs(taken[source] - target) <= 13 + 0.02 * target, source
    again = {(r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}


@pytest.mark.parametrize("slot_rows", [1_000, 7])
def test_mixed_documents_are_repeated_as_often_as_the_mix_takes_them(spark, monkeypatch, slot_rows):
    monkeypatch.setattr(mixing, "ROWS_PER_SLOT", slot_rows)
    data = [(i, "w " * (i * 7 % 13), "hot" if i % 3 else f"s{i % 4}", "") for i in range(600)]
    data += [(1000, "w " * 5, None, ""), (1001, None, "empty", ""), (1002, " ", None, "")]
    docs = spark.createDataFrame(data, SCHEMA)
    plays = {r.doc_id: r.plays for r in mixing.mix_sources(docs, seed=3).collect() if r.plays}
    assert len(set(plays.values())) > 1
    repeated = mixing.repeat_documents(docs, seed=3)
    assert repeated.columns == docs.columns
    assert Counter(tuple(r) for r in repeated.collect()) == {d: plays[d[0]] for d in data if d[0] in plays}


def test_texts_are_not_shuffled_to_be_repeated(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'a few words' AS text", "concat('s', id % 3) AS source")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        plan = corpus_pipeline.mix(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    no_words = spark.createDataFrame([(1, None, None, ""), (None, "", "a", "")], SCHEMA)
    assert {r.taken for r in mixing.mix_sources(no_words).collect()} == {0}
