"""The text operators applied to a folder of stored tables: each ``run_*`` takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import (
    byte_tokens,
    collocations,
    exact_dedup,
    jaccard_join,
    language,
    license_scan,
    main_text,
    mixing,
    personal_data,
    secret_scan,
    toxicity,
    vector_search,
)
from tradewind.session import scratch_path

BASE_KINDS = ("email", "ip", "card", "phone")
MAX_LABELS = 20_000
TOKEN_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the checksum of its id, written as text, by the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, the places found and a digest of the basic kinds' places."""
    found = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(of, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("max_score"),
    )


def run_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, the places found and a digest of the basic kinds' places."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, scratch_path(spark, "secret-ledger"), "doc_id", "text")
    kinds = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(of, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language.fit_language_model(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_language(rows, model)


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return vector_search.search_top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    labels = _table(spark, root, "labels").where(~held_out & F.col("toxic").isNotNull())
    # Draw about as many labels as the model may learn from, so that the list has a bound.
    share = min(1.0, MAX_LABELS / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = docs.join(F.broadcast(drawn.select("doc_id", F.col("toxic").alias("label"))), "doc_id")
    model = toxicity.fit_toxicity_model(labelled, MAX_LABELS)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates and its number of similar documents."""
    return jaccard_join.join_similar(_table(spark, root, "documents"))


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one of its equals that stays."""
    return exact_dedup.deduplicate_texts(_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "plays")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.mine_collocations(_table(spark, root, "documents").select("lang", "text"))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    found = license_scan.scan_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    starts = F.transform("places", lambda p: p["start"])
    named = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def run_byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizers`` is the folder of rank files, by default that of the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks = byte_tokens.read_ranks(os.path.join(folder, TOKEN_RANKS))
    return byte_tokens.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks, digests=True)
