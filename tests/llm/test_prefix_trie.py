"""The trie of conversation prefixes against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from tradewind.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, a int, depth string"


def trie_by_hand(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {len(node) + 1: 0} | {len(n): 0 for n in below}
        for n in below:
            children[len(n)] += 1
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), children[len(node) + 1], leaves, saved, digest))
    return sorted(rows, key=str)


def build(spark, conversations, members=None):
    # Made-up turns; the extra columns have names that the operator uses itself.
    rows = [(c, i, role, text, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    if members is not None:
        members = spark.createDataFrame([(m,) for m in members], "conv_id long")
    found = prefix_trie.build_prefix_trie(spark.createDataFrame(rows, SCHEMA), members)
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_trie_matches_one_built_by_hand(spark):
    draw = random.Random(7)
    turns = [("user", "a"), ("user", "é\U0001f600"), ("", "user"), ("us", "era")]
    conversations = {c * 977: [draw.choice(turns) for _ in range(draw.randrange(1, 6))] for c in range(60)}
    shared = [("user", str(i)) for i in range(40)]
    for c, kept in enumerate((40, 40, 16, 17, 15, 8, 7, 9, 24)):  # around the borders of blocks
        conversations[100_000 + c] = shared[:kept] + [("bot", "end")] * (c % 3)
    assert build(spark, conversations) == trie_by_hand(conversations)


def test_conversations_without_turns_are_members_of_the_root(spark):
    conversations = {5: [("user", "x")], 6: [("user", "x")]}
    silent = {3: [], **conversations}
    assert build(spark, conversations, members=[3, 5, 5]) == trie_by_hand(silent)


def test_null_and_repeated_turns(spark):
    rows = [(1, None, None, "late"), (1, 0, "user", None), (1, 0, "user", None), (2, None, "", "late"), (2, 5, "user", "")]
    found = prefix_trie.build_prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    by_hand = trie_by_hand({1: [("", "late"), ("user", ""), ("user", "")], 2: [("", "late"), ("user", "")]})
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand


def test_empty_table(spark):
    assert build(spark, {}) == []


@pytest.mark.parametrize("at_once", [1, 50])
def test_ends_of_a_crowded_node_are_digested_in_order(spark, monkeypatch, at_once):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", at_once)
    conversations = {c: [("user", "hello")] for c in range(95, 300)}
    assert build(spark, conversations) == trie_by_hand(conversations)
