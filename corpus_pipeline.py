"""Prepare a corpus for training: language, exact and near duplicates, source mix, tokens.

Every stage takes (spark, docs, root) and returns a DataFrame; ``run`` applies
them one after the other to the ``documents`` table, and stores what each one
returns before the next one reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import byte_tokens, exact_dedup, jaccard_join, language, mixing
from tradewind.llm.batches import numbered, stored
from tradewind.llm.queries import TOKEN_RANKS


def _key_for(docs: DataFrame) -> str:
    """A name for the rows' numbers that no column of ``docs`` has."""
    key = "row_key"
    while key.lower() in (c.lower() for c in docs.columns):
        key += "_"
    return key


def _without(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """Rows whose number isn't in ``rejected``, a stored list that is small next to their texts."""
    return rows.join(stored(rejected.select(key), "rejected"), key, "left_anti").drop(key)


def _all_but_one(rows: DataFrame, key: str, groups: DataFrame, chosen: Column) -> DataFrame:
    """The numbers of all rows in ``groups`` (number, group) but the ``chosen`` one of each group."""
    named = groups.toDF(key, "group")
    members = stored(rows.select(key, F.col("doc_id").alias("id")).join(named, key), "group-members")
    return members.join(members.groupBy("group").agg(chosen.alias("chosen")).select(f"chosen.{key}"), key, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, which have no language, and fill in the language where it is null.

    Languages are learned from the documents that name theirs.  Where none
    does, the others keep their null.
    """
    model = language.fit_language_model(docs)
    found = language.identify_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    known = F.nullif("lang_pred", F.lit(language.UNDETERMINED))
    columns = [F.coalesce("row.lang", known).alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns]
    return found.where(known.isNotNull() | F.regexp_like("row.text", F.lit(r"\p{L}"))).select(*columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of several documents with the same text, that with the largest id."""
    key = _key_for(docs)
    rows = numbered(docs, key)
    copies = exact_dedup.deduplicate_texts(rows, key).where("group_size > 1").select("doc_id", "keep_id")
    return _without(rows, key, _all_but_one(rows, key, copies, F.max(F.struct("id", key))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    key = _key_for(docs)
    rows = numbered(docs, key)
    similar = jaccard_join.join_similar(rows, key).where("n_links > 0").select("doc_id", "class_id")
    smallest = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", key))
    return _without(rows, key, _all_but_one(rows, key, similar, smallest))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    key = _key_for(docs)
    return mixing.repeat_documents(numbered(docs, key), key, draw_by="doc_id").drop(key)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS))
    rows = docs.select("doc_id", "lang", "source", exact_dedup.sha256_of(F.coalesce("text", F.lit(""))).alias("digest"), "text")
    encoded = byte_tokens.encode_texts(rows, ranks)
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("digest") == exact_dedup.sha256_of(F.col("decoded"))).alias("whole"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of the prepared corpus, from the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
