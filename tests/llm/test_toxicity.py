"""Toxicity scores: held-out accuracy, and texts and labels out of the ordinary."""

import random

from pyspark.sql import functions as F

from tradewind.llm import toxicity


def made_up(n, seed):
    """Texts of invented words; a third hold a word of an invented insult's stem, some an insult in disguise."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"wo{draw.choice('abcdefgh')}{draw.choice('rstuvwxyz')}{draw.randrange(30)}" for _ in range(draw.randrange(8, 60))]
        toxic = i % 3 == 0
        if toxic:
            for _ in range(1 + len(words) // 12):
                words[draw.randrange(len(words))] = draw.choice(["blurgon", "blurgix", "blurgam", "idiot", "m0ron"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    known = spark.createDataFrame(made_up(600, 1), "doc_id long, text string, label int")
    new = spark.createDataFrame(made_up(300, 2), "doc_id long, text string, label int")
    model = toxicity.fit_toxicity_model(known)
    got = toxicity.score_toxicity(new, model).join(new, "doc_id").collect()
    assert len(got) == 300 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == bool(r.label) for r in got) > 0.95 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!? 12"), (4, "a" * 300_000), (None, "you idiot")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert len(scores) == 5 and scores[1] == scores[2] < 0.5 and all(0 <= s <= 1 for s in scores.values())


def test_labels_that_teach_nothing(spark):
    known = spark.createDataFrame([(1, "a b", 0), (2, None, 0), (3, "c", None)], "doc_id long, text string, label int")
    for rows in (known, known.where("false")):
        model = toxicity.fit_toxicity_model(rows)
        assert [r.score for r in toxicity.score_toxicity(known, model).collect()] == [0.0] * 3
    assert toxicity.fit_toxicity_model(known.withColumn("label", F.lit(1))).base == 1.0
