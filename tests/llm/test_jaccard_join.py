"""The similarity join against comparing every pair, and components against a plain search."""

import random

import pytest

from tradewind.llm import jaccard_join
from tradewind.llm.components import connected_components

SCHEMA = "doc_id long, text string, node string, class_id int"


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def by_hand(docs):
    """For each document its class and its number of similar documents."""
    sets = {i: runs(t) for i, t, *_ in docs}
    near = {
        i: {j for j, b in sets.items() if i != j and a and b and 10 * len(a & b) >= 8 * len(a | b)} for i, a in sets.items()
    }
    classes = {}
    for i in sorted(near):
        due = [i]
        while due:
            j = due.pop()
            if j not in classes:
                classes[j] = i
                due += near[j]
    return {i: (classes[i], len(near[i])) for i in near}


@pytest.mark.parametrize("block", [512, 6])
def test_finds_what_comparing_all_pairs_finds(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block)
    draw = random.Random(11)

    def text(n):
        return [f"w{draw.randrange(5_000)}" for _ in range(n)]

    passage = text(60)
    docs = [" ".join(text(draw.randrange(1, 90))) for _ in range(60)]
    docs += [" ".join(text(40) + passage + text(40)) for _ in range(30)]  # a passage that many texts share
    for size in (20, 200, 3_000):
        base = text(size)
        for _ in range(25):  # near copies of one text, some of them equal
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(size)] = "changed"
            docs.append(" ".join(copy))
    docs += ["Two  WORDS", "two words", "two", "", None, " \n", "", docs[0]]
    rows = [(i, t, "clash", 0) for i, t in enumerate(docs)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.join_similar(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == by_hand(rows)


def test_join_of_nothing(spark):
    assert jaccard_join.join_similar(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([(1, "one text only", "", 0), (None, "another text", "", 0)], SCHEMA)
    assert {(r.doc_id, r.class_id, r.n_links) for r in jaccard_join.join_similar(alone).collect()} == {(1, 1, 0), (None, None, 0)}


def test_prefixes_are_shortened_until_recall_is_met():
    for threshold in (0.5, 0.8, 0.95):
        length = jaccard_join.prefix_length(threshold)
        assert length == 1 or 1 - (1 - threshold**length) ** jaccard_join.TREES >= jaccard_join.RECALL
        assert length == jaccard_join.DEPTH or 1 - (1 - threshold ** (length + 1)) ** jaccard_join.TREES < jaccard_join.RECALL


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    draw = random.Random(2)
    draw.shuffle(chain)
    links = chain + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
