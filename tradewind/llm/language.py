"""Language identification by word frequencies with back-off to character n-grams.

A known word counts with the logarithm of its frequency in each language.  A
word that the model doesn't know counts with the average over its longest
character n-grams that are known: four characters, else three, two or one.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.batches import map_texts

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
MAX_REMEMBERED = 200_000


@dataclass
class Terms:
    """A row of values for each term, in one array: that takes far less memory than a tuple for each."""

    places: dict[str, int] = field(default_factory=dict)
    values: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.places)

    def get(self, term: str) -> np.ndarray | None:
        place = self.places.get(term)
        return None if place is None else self.values[place]


@dataclass
class LanguageModel:
    """Log frequencies per language of words and, by length, of character n-grams."""

    languages: list[str]
    words: Terms = field(default_factory=Terms)
    grams: Terms = field(default_factory=Terms)

    def of_word(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return known
        marked = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            found = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i : i + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)


def _log_frequencies(counts: list, languages: list[str]) -> Terms:
    """Rows (term, language, count) as each term's log frequency per language, add-half smoothed."""
    column = {name: i for i, name in enumerate(languages)}
    places: dict[str, int] = {}
    for term, _, _ in counts:
        places.setdefault(term, len(places))
    table = np.full((len(places), len(languages)), 0.5)
    for term, language, count in counts:
        table[places[term], column[language]] += count
    return Terms(places, np.log(table / table.sum(axis=0)).astype(np.float32))


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = 5_000,
    max_terms: int = 100_000,
) -> LanguageModel:
    """Learn word and n-gram frequencies from texts with a known language.

    At most about ``rows_per_language`` texts of each language are used, chosen
    by a hash of the text, so that copies count together and reruns agree.  The
    model keeps the ``max_terms`` most frequent pairs of a word and a language,
    and as many of an n-gram and a language; both limits bound its size
    whatever the input.  Rows whose text or language is null teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([])
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    words = (
        rows.where(draw < share[F.col("lang")])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
        .groupBy("lang", "term")
        .count()
        .persist()
    )
    marked = F.concat(F.lit(" "), "term", F.lit(" "))
    grams = F.flatten(
        F.array(
            *(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
                    lambda i, n=n: F.substring(marked, i, F.lit(n)),
                )
                for n in range(1, LONGEST_GRAM + 1)
            )
        )
    )
    of_grams = words.select("lang", "count", F.explode(grams).alias("term")).groupBy("term", "lang").agg(
        F.sum("count").alias("count")
    )

    def most(df: DataFrame) -> list:
        top = df.select("term", "lang", "count").orderBy(F.desc("count"), "term", "lang").limit(max_terms)
        return [tuple(r) for r in top.collect()]

    model = LanguageModel(
        languages, _log_frequencies(most(words), languages), _log_frequencies(most(of_grams), languages)
    )
    words.unpersist()
    return model


class _Scorer:
    """Sums the values of a text's words, which it remembers up to a limit."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.values = np.zeros((1_024, len(model.languages)), np.float32)

    def _learn(self, words: set[str]) -> None:
        if len(self.rows) + len(words) > len(self.values):
            more = np.zeros((len(self.rows) + len(words), self.values.shape[1]), np.float32)
            self.values = np.concatenate([self.values, more])
        for word in words:
            self.values[len(self.rows)] = self.model.of_word(word)
            self.rows[word] = len(self.rows)

    def __call__(self, text: str) -> tuple[str, float]:
        words = WORD.findall(text.lower())
        if not self.model.languages or not any(map(str.isalpha, words)):
            return UNDETERMINED, 0.0
        if len(self.rows) > MAX_REMEMBERED:
            self.rows = {}
        self._learn(set(words).difference(self.rows))
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        total = self.values[at].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


_SCORERS: dict[str, _Scorer] = {}


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``lang_pred`` and ``score`` (the probability of that language).

    A text that is null or has no letter gets ``und`` and the score 0, and so
    does every text if the model knows no language.  Equal scores go to the
    language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = uuid.uuid4().hex

    def compute(texts: list[str]) -> tuple[list[str], list[float]]:
        if key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[key] = _Scorer(shared.value)
        found = [_SCORERS[key](t) for t in texts]
        return [name for name, _ in found], [score for _, score in found]

    return map_texts(docs, text, compute, "lang_pred string, score double")
