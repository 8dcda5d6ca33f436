"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are the density of insulting words, how often such a word stands
near a second-person pronoun, and the rates of capitals, punctuation and
obfuscated spellings.  Insulting words come from a short list and from the
labelled texts: words, and beginnings of words, that toxic texts hold and others
don't.  Isotonic regression on texts that the trees haven't seen turns their
output into a probability.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.batches import map_texts, stored

# Insults that count as such without any labels.
INSULTS = frozenset("idiot idiots moron morons stupid loser losers scum pathetic disgusting worthless".split())
# "You" and its forms in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus "
    "usted ustedes vosotros".split()
)
WORD = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
OBFUSCATED = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")
SPELLED = str.maketrans("013457@$!", "oieastasi")
NEAR = 5
STEM = 4
FEATURES = ("words", "insults", "learned", "stems", "any", "near_you", "capitals", "punctuation", "obfuscated")


@dataclass(frozen=True)
class Lexicon:
    """Words, and beginnings of words, by how much likelier they make a text toxic (log odds)."""

    words: Mapping[str, float]
    stems: Mapping[str, float]


def features(text: str, lexicon: Lexicon) -> tuple[float, ...]:
    """The text's features, in the order of ``FEATURES``; all are 0 for a text without words."""
    words = WORD.findall(text.lower())
    if not words:
        return (0.0,) * len(FEATURES)
    n = len(words)
    hidden = [w for w in words if not w.isalpha() and OBFUSCATED.search(w)]
    plain = [w.translate(SPELLED) for w in hidden]
    listed = sum(map(INSULTS.__contains__, words)) + sum(map(INSULTS.__contains__, plain))
    known = lexicon.words
    learned = [known[w] for w in words + plain if w in known]
    stems = [lexicon.stems[s] for w in words if (s := w[:STEM]) in lexicon.stems]
    near = 0
    if listed or learned:
        at = [i for i, w in enumerate(words) if w in known or w in INSULTS]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i in at)
    letters = max(len(text) - text.count(" "), 1)
    capitals = len(re.findall("[A-Z]", text))
    marks = text.count("!") + text.count("?")
    return (
        math.log1p(n), 100 * listed / n, 100 * sum(learned) / n, 100 * sum(stems) / n,
        float(listed + len(learned)), 100 * near / n, capitals / letters, marks / letters, 100 * len(hidden) / n,
    )


def learn_lexicon(labelled: DataFrame, max_terms: int = 2_000, least_texts: int = 4, least_share: float = 0.01) -> Lexicon:
    """Words and stems that are far more common in toxic texts (text, label) than in others.

    A term counts if at least ``least_texts`` toxic texts and ``least_share`` of
    them hold it, at ten times the rate of the other texts or more.  At most
    ``max_terms`` terms are kept, the strongest first.
    """
    totals = labelled.groupBy("label").count().collect()
    n = {int(r["label"]): r["count"] for r in totals}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, {})
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    stems = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.lit("^"), F.left(w, F.lit(STEM)))))
    held = labelled.select("label", F.explode(F.concat(words, stems)).alias("term"))
    counts = held.groupBy("term").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    odds = F.log((F.col("t") + 0.5) / toxic) - F.log((F.col("c") + 0.5) / clean)
    found = (
        counts.where(F.col("t") >= max(least_texts, least_share * toxic))
        .select("term", odds.alias("odds"), (odds * F.col("t")).alias("strength"))
        .where(F.col("odds") >= math.log(10))
        .orderBy(F.desc("strength"), "term").limit(max_terms).collect()
    )
    terms = {r["term"]: r["odds"] for r in found}
    return Lexicon(
        {t: o for t, o in terms.items() if t[0] != "^"}, {t[1:]: o for t, o in terms.items() if t[0] == "^"}
    )


@dataclass
class ToxicityModel:
    """A lexicon, trees and their calibration; without trees every text gets the score ``base``."""

    lexicon: Lexicon
    base: float = 0.0
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace column ``text`` by the vector ``features``."""
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def compute(texts: list[str]) -> list[list]:
        return [list(column) for column in zip(*(features(t, shared.value) for t in texts))] or [[] for _ in FEATURES]

    names = [f"_{name}" for name in FEATURES]
    wide = map_texts(df, "text", compute, ", ".join(f"{name} double" for name in names))
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).drop(*names)


def fit_toxicity_model(labelled: DataFrame, max_rows: int = 20_000, seed: int = 0) -> ToxicityModel:
    """Learn from texts with a label (columns ``text`` and ``label``, 1 for toxic).

    About ``max_rows`` rows are used at most, drawn by a hash of the text: three
    of four for the trees, the rest to calibrate them.  Rows without a label
    teach nothing.  If all labels are equal, their value becomes every score.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("text", F.lit(""))), F.lit(1_000_000))
    rows = stored(rows.withColumn("draw", draw), "labelled-texts")
    share = min(1.0, max_rows / max(rows.count(), 1))
    rows = rows.where(F.col("draw") < share * 1_000_000)
    base = rows.agg(F.avg("label")).first()[0] or 0.0
    lexicon = learn_lexicon(rows)
    if base in (0.0, 1.0):
        return ToxicityModel(lexicon, base)
    known = stored(_with_features(rows, lexicon), "labelled-features")
    fold = F.pmod(F.xxhash64("draw"), F.lit(4))
    to_fit, to_calibrate = known.where(fold != 0), known.where(fold == 0)
    if to_fit.select("label").distinct().count() < 2 or to_calibrate.select("label").distinct().count() < 2:
        to_fit = to_calibrate = known  # too few rows to hold any back
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=4, stepSize=0.3, seed=seed).fit(to_fit)
    raw = _raw_scores(trees, to_calibrate)
    calibration = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="calibrated").fit(raw)
    return ToxicityModel(lexicon, base, trees, calibration)


def _raw_scores(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    scored = trees.transform(df)
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is toxic, one row per input row.

    A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if model.trees is None:
        return rows.select("doc_id", F.lit(float(model.base)).alias("score"))
    raw = _raw_scores(model.trees, _with_features(rows, model.lexicon))
    return model.calibration.transform(raw).select("doc_id", F.col("calibrated").alias("score"))
