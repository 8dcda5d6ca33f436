"""Licence notices by an exact set-similarity join of text blocks with templates.

A text is cut into overlapping blocks of words.  A block matches a template
when it contains at least a given share of the template's distinct words.  The
words are ordered by their frequency in the whole corpus, rarest first; a block
that reaches the share must hold one of the template's first few words (prefix
filter), be long enough (length filter), and still be able to reach the share
after the words already found missing (positional filter).  Only such blocks
are compared in full.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.batches import map_texts

# Words are runs of ASCII letters and digits and of any character beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_WORDS = 64

# Short names that count wherever their words stand one after the other.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
# Sentences of licence notices; most of their words in one block are enough.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License",
        "This work is licensed under the GNU General Public License",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "cc": [
        "This work is licensed under a Creative Commons Attribution International License",
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-ND 4.0",
    ],
}


def words_of(text: str) -> list[bytes]:
    """The text's words with A-Z in lower case (other letters as they are)."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower())


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    phrase: bool  # its words must stand one after the other


def templates(phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES) -> list[Template]:
    found = [Template(label, tuple(words_of(p)), True) for label, p in phrases.items()]
    found += [Template(label, tuple(words_of(s)), False) for label, texts in notices.items() for s in texts]
    if any(len(t.words) > BLOCK_WORDS // 2 for t in found):
        raise ValueError(f"a template may have {BLOCK_WORDS // 2} words at most")
    return found


class TemplateIndex:
    """Templates by the words of their prefixes, in the order of corpus frequency."""

    def __init__(self, items: Sequence[Template], frequency: Mapping[bytes, int], containment: float):
        rank = {w: (frequency.get(w, 0), w) for t in items for w in t.words}
        self.entries = []
        self.by_word: dict[bytes, list[int]] = {}
        for number, t in enumerate(items):
            ordered = sorted(set(t.words), key=rank.__getitem__)
            needed = len(ordered) if t.phrase else math.ceil(containment * len(ordered) - 1e-9)
            self.entries.append((t, ordered, needed))
            for word in ordered[: len(ordered) - needed + 1]:
                self.by_word.setdefault(word, []).append(number)

    def matches(self, words: list[bytes]) -> tuple[dict[tuple[int, str], None], dict[str, float]]:
        """Places (start, label) of the phrases, and each label's best containment in a block."""
        step = BLOCK_WORDS // 2
        candidates = {
            (block, number)
            for at, word in enumerate(words)
            if word in self.by_word
            for block in {at // step, max(at // step - 1, 0)}
            for number in self.by_word[word]
        }
        places: dict[tuple[int, str], None] = {}
        labels: dict[str, float] = {}
        blocks: dict[int, set[bytes]] = {}
        for block, number in sorted(candidates):
            template, ordered, needed = self.entries[number]
            start = block * step
            if block not in blocks:
                blocks[block] = set(words[start : start + BLOCK_WORDS])
            held = blocks[block]
            if len(held) < needed:
                continue
            missing = 0
            for word in ordered:
                missing += word not in held
                if len(ordered) - missing < needed:
                    break
            else:
                share = 1 - missing / len(ordered)
                if template.phrase:
                    size, sought = len(template.words), list(template.words)
                    end = min(start + BLOCK_WORDS, len(words)) - size + 1
                    found = [i for i in range(start, end) if words[i] == sought[0] and words[i : i + size] == sought]
                    places.update(dict.fromkeys((i, template.label) for i in found))
                    if not found:
                        continue
                labels[template.label] = max(labels.get(template.label, 0.0), share)
        return places, labels


def word_frequencies(docs: DataFrame, items: Sequence[Template], text: str = "text") -> dict[bytes, int]:
    """How often each word of the templates occurs in all the texts."""
    vocabulary = sorted({w for t in items for w in t.words})
    known = frozenset(vocabulary)

    def compute(texts: list[str]) -> tuple[list]:
        counts: Counter[bytes] = Counter()
        for t in texts:
            counts.update(filter(known.__contains__, words_of(t)))
        totals = [counts[w] for w in vocabulary]
        return ([totals] + [None] * (len(texts) - 1) if texts else [],)

    per_batch = map_texts(docs.select(text), text, compute, "n array<long>").where("n IS NOT NULL")
    total = per_batch.select(F.posexplode("n").alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n"))
    return {vocabulary[r["word"]]: r["n"] for r in total.collect()}


_INDEXES: dict[str, TemplateIndex] = {}


def scan_licenses(
    docs: DataFrame, text: str = "text", items: Sequence[Template] | None = None, containment: float = 0.8
) -> DataFrame:
    """Replace column ``text`` by the licences that it names.

    ``n_words`` counts the text's words; ``places`` lists where phrases start
    (word number from 0, and label); ``labels`` are the labels of all templates
    found, sorted; ``score`` is the largest share of a template's words found
    in one block, 0 if no template matches.  A null text counts as empty.
    The templates are a fixed list, so the index that goes to the workers
    doesn't grow with the input.
    """
    items = templates() if items is None else list(items)
    index = TemplateIndex(items, word_frequencies(docs, items, text), containment)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    key = uuid.uuid4().hex

    def compute(texts: list[str]) -> tuple[list, ...]:
        if key not in _INDEXES:
            _INDEXES.clear()
            _INDEXES[key] = shared.value
        counts, places, labels, scores = [], [], [], []
        for t in texts:
            words = words_of(t)
            at, found = _INDEXES[key].matches(words)
            counts.append(len(words))
            places.append([{"start": i, "label": label} for i, label in sorted(at)])
            labels.append(sorted(found))
            scores.append(max(found.values(), default=0.0))
        return counts, places, labels, scores

    fields = "n_words long, places array<struct<start: long, label: string>>, labels array<string>, score double"
    return map_texts(docs, text, compute, fields)
