"""Phrases whose words stand together far more often than by chance, by language.

Phrases grow word by word from a frontier of first words, those with the best
possible scores first.  A phrase's score can't exceed ``1000 * n / f`` for a
first word that occurs ``f`` times among ``n`` words: what follows it occurs at
least as often as the whole phrase.  So once enough phrases of a language score
higher than that bound for every first word left, its list is settled, and the
commonest words need no expansion.

Texts are read once for each length, to sift out the hashes of phrases that are
frequent enough, and once more to count these by their text.  A filter of fixed
size tells which phrases to look at; it may let others through, but loses none,
and the final counts are exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.batches import pieces, stored
from tradewind.session import ship_library

LONGEST = 5
FILTER_BITS = 1 << 26
TEXT_AT_ONCE = 4 << 20
COUNTS = "lang string, size int, phrase string, hash long, n long, left_lo long, left_hi long, right_lo long, right_hi long"

_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_KIND = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 between pieces
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can serve as a short hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of a text in UTF-8: where they start and end, which piece they are in, and their hashes."""

    def __init__(self, text: bytes, lang: str) -> None:
        data = _LOWER[np.frombuffer(text, np.uint8)]
        kind = _KIND[data]
        inside = np.concatenate(([False], kind == 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.text, self.start, self.end = data.tobytes(), edges[::2], edges[1::2]
        self.count = len(self.start)
        if not self.count:
            return
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.start]
        # Each byte weighs by its place in its word, so that equal words have equal sums.
        length = self.end - self.start
        powers = np.cumprod(np.full(length.max(), _ODD), dtype=np.uint64)
        letters = data[kind == 0].astype(np.uint64) + np.uint64(1)
        first = np.cumsum(length) - length
        letters *= powers[np.arange(len(letters)) - np.repeat(first, length)]
        self.word = np.maximum(_mixed(np.add.reduceat(letters, first)), np.uint64(1))
        seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
        self.hashes = [_mixed(self.word ^ seed)]

    def phrases(self, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words by their first word; those at the end of a piece are void."""
        while len(self.hashes) < size:
            last = self.hashes[-1]
            self.hashes.append(_mixed(last[:-1] * _ODD + self.word[len(self.hashes) :]) if len(last) else last)
        return self.hashes[size - 1]

    def whole(self, size: int) -> np.ndarray:
        """Whether the phrase of ``size`` words from each word on lies in one piece."""
        return self.piece[: self.count - size + 1] == self.piece[size - 1 :]

    def grouped(self, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Equal phrases among those that start at ``wanted``: hash, count, where the groups start, all their places."""
        found = self.phrases(size)[wanted]
        order = np.argsort(found)
        found = found[order]
        new = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        return found[new].view(np.int64), np.diff(np.append(new, len(found))), new, wanted[order]

    def tally(self, size: int, wanted: np.ndarray) -> list[list | np.ndarray]:
        """Text, hash and count of the phrases that start at ``wanted``, with the range of the words beside them."""
        found, counts, new, at = self.grouped(size, wanted)
        texts = [b" ".join(self.text[self.start[i] : self.end[i + size - 1]].split()).decode("utf-8", "replace") for i in at[new]]
        if size == 1:
            return [texts, found, counts, *[np.zeros(len(new), np.int64)] * 4]

        def beside(step: int) -> np.ndarray:
            other = np.clip(at + step, 0, self.count - 1)
            same = (self.piece[other] == self.piece[at]) & (other == at + step)
            return np.where(same, self.word[other], np.uint64(0)).view(np.int64)

        ranges = [f.reduceat(side, new) for side in (beside(-1), beside(size)) for f in (np.minimum, np.maximum)]
        return [texts, found, counts, *ranges]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, a few megabytes of one language at a time; pieces are never cut."""
    for batch in (piece for whole in batches for piece in pieces(whole, "text", TEXT_AT_ONCE)):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            data, start = "\n".join(texts).encode(), 0
            while start < len(data):
                after = _BREAK.search(data, start + TEXT_AT_ONCE)
                end = after.end() if after else len(data)
                words = Words(data[start:end], lang)
                if words.count:
                    yield lang, words
                start = end


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A bit for each of the ``hash`` values, in an array whose size doesn't depend on their number."""
    place = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, found in parts.collect():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return bits


def _sift(docs: DataFrame, size: int, known: np.ndarray, words: np.ndarray, least: int) -> DataFrame:
    """Hashes of phrases of ``size`` words that occur ``least`` times and extend one in ``known`` by one in ``words``.

    With each come the hashes of what it ends in: its last 2, 3 and 4 words.
    """
    ends = range(2, LONGEST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in _texts(batches):
            if text.count < size:
                continue
            wanted = text.whole(size)
            wanted &= _has(known, text.phrases(size - 1)[: len(wanted)]) & _has(words, text.phrases(1)[size - 1 :])
            if not wanted.any():
                continue
            found, counts, new, at = text.grouped(size, np.flatnonzero(wanted))
            last = [text.phrases(e)[at[new] + size - e].view(np.int64) if e < size else None for e in ends]
            columns = [pa.array(found), pa.array(counts), *(pa.nulls(len(new), pa.int64()) if x is None else pa.array(x) for x in last)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "n", *(f"last{e}" for e in ends)])

    found = docs.mapInArrow(run, "hash long, n long, " + ", ".join(f"last{e} long" for e in ends)).groupBy("hash")
    return found.agg(F.sum("n").alias("n"), *(F.max(f"last{e}").alias(f"last{e}") for e in ends)).where(F.col("n") >= least)


def _count(docs: DataFrame, sizes: range, known: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Phrases of ``sizes`` words, of those in ``known`` if given, that occur ``least`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in COUNTS.split(", ")]
        for lang, text in _texts(batches):
            for size in (s for s in sizes if s <= text.count):
                wanted = text.whole(size) if known is None else text.whole(size) & _has(known, text.phrases(size))
                if wanted.any():
                    columns = list(map(pa.array, text.tally(size, np.flatnonzero(wanted))))
                    n = len(columns[0])
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array(np.full(n, size, np.int32)), *columns], names)

    found = docs.mapInArrow(run, COUNTS).groupBy("lang", "size", "phrase", "hash")
    ranges = [f(f"{side}_{end}").alias(f"{side}_{end}") for side in ("left", "right") for f, end in ((F.min, "lo"), (F.max, "hi"))]
    return found.agg(F.sum("n").alias("n"), *ranges).where(F.col("n") >= least)


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase: l, r and score, in exact numbers."""
    words = F.split("phrase", " ")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(15,0)")

    both = cuts.join(totals, "lang").select(
        "lang", "phrase", "a", "n", "k", "l", "r",
        F.floor(F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n"), exact("l") * exact("r"))).alias("score"),
    )
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return both.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")


def _alone() -> Column:
    """Whether a phrase doesn't always stand in the same longer one, which has the same word on one side each time."""
    same = [(F.col(f"{side}_lo") == F.col(f"{side}_hi")) & (F.col(f"{side}_lo") != 0) for side in ("left", "right")]
    return (F.col("size") == LONGEST) | ~(same[0] | same[1])


def _best(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine_collocations(docs: DataFrame, top: int = 2000, least: int = 100, first_share: float = 1 / 256) -> DataFrame:
    """The ``top`` phrases of two to five words in each language, by score.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  Texts are
    taken in lower case (A to Z only) and cut into pieces at ``.,;:!?`` and line
    ends; a phrase lies in one piece.  Only phrases that occur ``least`` times
    count, and none that always stands in the same longer one.  A phrase scores
    ``1000 * a * n / (l * r)``, rounded down, at its lowest-scoring cut into two
    parts: ``a`` is its count, ``l`` and ``r`` are those of the parts, and ``n``
    is the number of words in the language.  Ties go to the phrase with the larger count, then
    to the first by its bytes.  A null text counts as empty, a null language as
    ``und``; repeated rows count each.

    First words with at most ``first_share`` of a language's words are expanded
    first.  Their 2000th score tells which of the others can still matter, and
    these are expanded after them; the share only affects the time.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every = stored(_count(docs, range(1, 2)).select("lang", "phrase", "hash", "n"), "word-counts")
    totals = stored(every.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    words = stored(every.where(F.col("n") >= least), "frequent-words")
    known_words = _filter_of(words)
    counts = words.select("lang", "phrase", "n")
    phrases = None
    limits = totals.select("lang", F.lit(0).alias("low"), F.floor(F.col("n") * first_share).alias("high"))
    while True:
        level = words.join(limits, "lang").where((F.col("n") > F.col("low")) & (F.col("n") <= F.col("high"))).select(words.columns)
        level = stored(level, "first-words")
        unsettled = docs.where(F.col("lang").isin([r.lang for r in level.select("lang").distinct().collect()]))
        sifted = []
        for size in range(2, LONGEST + 1):
            level = stored(_sift(unsettled, size, _filter_of(level), known_words, least), "longer-phrases")
            sifted.append(level)
        grown = reduce(DataFrame.unionByName, sifted)
        # What follows a cut may start with a word that isn't expanded: it is counted, but no candidate.
        hashes = grown.select(F.explode(F.array("hash", *(f"last{e}" for e in range(2, LONGEST)))).alias("hash")).where("hash IS NOT NULL")
        counted = stored(_count(unsettled, range(2, LONGEST + 1), _filter_of(hashes), least), "counted-phrases")
        new = counted.join(grown.select("hash"), "hash", "left_semi")
        phrases = new if phrases is None else phrases.unionByName(new)
        counts = stored(counts.union(counted.select("lang", "phrase", "n")).distinct(), "phrase-counts")
        best = stored(_best(_scored(phrases.where(_alone()), counts, totals), top), "best-phrases")

        # The score to beat only rises, so the words that can still beat it are known now.
        last = best.where(F.col("rank") == top).select("lang", "score")
        reach = F.when(F.col("score") > 0, F.call_function("div", F.col("n") * 1000, F.col("score"))).otherwise(F.col("n"))
        limits = stored(limits.join(totals, "lang").join(last, "lang", "left").select("lang", F.col("high").alias("low"), reach.alias("high")), "limits")
        left = words.join(limits, "lang").where((F.col("n") > F.col("low")) & (F.col("n") <= F.col("high")))
        if left.isEmpty():
            return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
