"""Exact deduplication of texts with a keyed streaming state.

A stream of digests keeps one state entry per digest, on disk and for ever: how
many documents had it, the largest of their ids (which stays), and the smallest
(where the content can be read again).  A digest seen more than once is only a
hit; the documents' full bytes then decide which of them are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.batches import stored
from tradewind.session import scratch_path

# State that outgrows memory stays on disk; the memory for it is bounded per executor.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
    # Many small stores would each reserve disk for logs that stay short.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # A store is closed when its task ends; else all of them hold memory long after the stream.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256_of(text: Column) -> Column:
    return F.sha2(text, 256)


def track_digests(spark: SparkSession, digests: str, state: str) -> DataFrame:
    """Stream the table at ``digests`` (doc_id, digest) through the state kept at ``state``.

    Returns one row per digest: ``n`` documents, ``last_id`` and ``first_id``.
    The stream ends when all files of the table are read.  Run it again with
    the same ``state`` after files were added, and it reads only those.
    """
    session = spark.newSession()
    for name, value in STATE_SETTINGS.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        session.readStream.schema(spark.read.parquet(digests).schema)
        .parquet(digests)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last_id"), F.min("doc_id").alias("first_id"))
    )

    def save(changed: DataFrame, batch: int) -> None:
        # A batch that is run again overwrites what it wrote before.
        changed.write.mode("overwrite").parquet(f"{state}/entries/batch={batch}")

    query = (
        entries.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(save)
        .start()
    )
    query.awaitTermination()
    schema = "digest string, n long, last_id long, first_id long, batch long"
    changes = spark.read.schema(schema).parquet(f"{state}/entries")
    # Entries only grow, so their latest version has the largest count and id.
    return changes.groupBy("digest").agg(F.max("n").alias("n"), F.max("last_id").alias("last_id"), F.min("first_id").alias("first_id"))


def deduplicate_texts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest=sha256_of
) -> DataFrame:
    """Say for every document which one of its equals stays: that with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``,
    one row per input row.  A null text counts as empty, and empty texts are
    equal.  Rows that repeat both id and text share one decision.  Where all
    ids of a group are null, ``keep_id`` is null and all its rows are kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.withColumn("digest", digest(F.col("text")))
    digests = scratch_path(spark, "digests")
    keyed.select("doc_id", "digest").write.parquet(digests)
    table = spark.read.schema("doc_id long, digest string").parquet(digests)
    if table.isEmpty():
        entries = spark.createDataFrame([], "digest string, n long, last_id long, first_id long")
    else:
        entries = track_digests(spark, digests, scratch_path(spark, "digest-state"))
    hits = stored(entries.where("n > 1").select("digest", "first_id"), "digest-hits")

    # A short key of each hit is small enough to broadcast far longer than the digests are;
    # without it every text would be shuffled.
    short = stored(hits.select(F.xxhash64("digest").alias("short")).distinct(), "digest-keys")
    likely = keyed.join(short, F.xxhash64("digest") == F.col("short"), "left_semi")
    repeats = stored(likely.join(hits, "digest"), "repeated-texts")
    # Stored, so that Spark can split a digest with very many copies in the join that follows.
    original = F.col("doc_id").eqNullSafe(F.col("first_id"))
    first = stored(repeats.where(original).groupBy("digest").agg(F.min("text").alias("content")), "original-texts")
    compared = repeats.join(first, "digest").select(
        "doc_id", "digest", F.when(F.col("text") != F.col("content"), F.col("text")).alias("other")
    )
    # Equal digests of different texts would be told apart by their bytes here.
    compared = stored(compared, "compared-texts")
    groups = compared.groupBy("digest", "other").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    a, b = compared.alias("a"), groups.alias("b")
    same = (F.col("a.digest") == F.col("b.digest")) & F.col("a.other").eqNullSafe(F.col("b.other"))
    copies = a.join(b, same).select("a.doc_id", "b.keep_id", "b.group_size", "a.digest")
    single = table.join(hits, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return single.unionByName(copies).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
