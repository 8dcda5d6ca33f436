"""Phrase mining against a plain count of all phrases."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tradewind.llm import collocations, queries


def mine_by_hand(docs, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    rows = []
    for lang, found in counts.items():
        n, often = totals[lang], {p: a for p, a in found.items() if a >= least}
        inside = {(q[i : i + k], a) for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and (p, a) not in inside:
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(rows)


def mined(spark, docs, **settings):
    data = [(lang, text, 1, "x") for lang, text in docs]
    table = spark.createDataFrame(data, "lang string, text string, n int, phrase string")
    return sorted(tuple(r) for r in collocations.mine_collocations(table, **settings).collect())


def sample(seed, words=3_000):
    """Made-up texts with common and rare words, and phrases that repeat."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "\U0001f600", "x\x00y", "-"]
    fixed = ["Alpha beta gamma", "beta gamma", "one two three four five six", "Of the w1", "of\tthe  w2"]
    out = []
    for lang in ("en", "de", None):
        for _ in range(20):
            picked = [draw.choice(fixed) if draw.random() < 0.1 else vocabulary[int(draw.random() ** 3 * 64)] for _ in range(words // 20)]
            out.append((lang, "".join(w + draw.choice([" "] * 12 + [". ", "\n", " \t", ",", "!"]) for w in picked)))
    return out + [("en", None), ("fr", ""), ("fr", "?!"), ("en", "word")]


@pytest.mark.parametrize("share", [0.002, 0.02, 1.0])
def test_phrases_match_a_plain_count(spark, share):
    docs = sample(3)
    assert mined(spark, docs, top=25, least=5, first_share=share) == mine_by_hand(docs, 25, 5)


def test_long_texts_are_cut_between_pieces_only(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_AT_ONCE", 50)
    docs = [("en", "a b c d e " * 40), ("en", "a b. c d, " * 40)]
    assert mined(spark, docs, top=50, least=3) == mine_by_hand(docs, 50, 3)


def test_empty_table(spark):
    assert mined(spark, []) == []


def test_documents_of_the_sample(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in queries.run_collocations(spark, root).collect()) == mine_by_hand(docs, 2000, 100)
