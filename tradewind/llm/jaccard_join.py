"""Join of documents with similar sets of word n-grams, by a MinHash LSH forest.

Every text gets a MinHash signature, cut into one sorted sequence of hashes per
tree of the forest.  Texts meet where they share a prefix of a tree's sequence.
Long prefixes only find near-equal texts, so the matched prefix is shortened
until the trees together find the target share of pairs at the threshold.

Texts that meet are compared by their signatures first.  That only decides
which texts belong to one family, within which every pair is then verified
exactly on its n-grams.  No list of pairs is made: a family is compared in
blocks, and a block returns each text's number of links and one link to the
smallest text that it hangs together with.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.batches import map_texts, runs_of, stored
from tradewind.llm.components import connected_components
from tradewind.session import ship_library

WORDS = 5
THRESHOLD = 0.8
TREES = 20
DEPTH = 8
RECALL = 0.999
BLOCK_TEXTS = 512
# A pair at the threshold has an estimate below threshold - 0.15 about once in a million.
SLACK = 0.15
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix with which the trees find at least ``recall`` of the pairs at the threshold."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


class _Words(dict):
    """Hashes of words, remembered up to a limit."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _Words()


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``words`` words.

    Words are split at white space and compared in lower case.  A shorter text
    is one run; a text without words has none.
    """
    split = text.lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, split), np.uint64, len(split))
    size = max(min(words, len(split)), 1)
    runs = np.zeros(max(len(split) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(31))) * _MIX + hashes[i : len(hashes) - size + 1 + i]
    return np.unique((runs ^ (runs >> np.uint64(29))) * _MIX)


class Forest:
    """Signatures of sets of hashes: a key per tree, and a byte per MinHash for estimates."""

    def __init__(self, trees: int, depth: int, prefix: int):
        self.shape, self.prefix = (trees, depth), prefix
        factors = np.random.default_rng(7).integers(0, 2**63, trees * depth, dtype=np.uint64)
        self.factors = factors * np.uint64(2) + np.uint64(1)

    def sign(self, hashes: np.ndarray) -> tuple[list[int], bytes]:
        least = np.full(self.shape[0] * self.shape[1], np.iinfo(np.uint64).max)
        for start in range(0, len(hashes), 2_048):
            part = hashes[start : start + 2_048, None] * self.factors
            least = np.minimum(least, part.min(axis=0))
        keys = np.arange(self.shape[0], dtype=np.uint64)
        for column in least.reshape(self.shape).T[: self.prefix]:
            keys = (keys ^ (keys >> np.uint64(31))) * _MIX + column
        sketch = ((least * _MIX) >> np.uint64(56)).astype(np.uint8)
        return keys.view(np.int64).tolist(), sketch.tobytes()


def _node(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None


def _in_block_pairs(rows: DataFrame, group: str, sizes: DataFrame, columns: Sequence[str], block: int) -> DataFrame:
    """Deal the rows of each group so that every two of them meet in some task, sorted by group and pair of blocks.

    A group of up to ``block`` rows stays whole; a larger one is cut into
    blocks, and each pair of blocks is a unit of work of its own.
    """
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (
        rows.join(sizes.select(group, blocks.alias("blocks")), group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).alias("second"), "node", *columns,
        )
        .repartition(group, "low", "high")
        .sortWithinPartitions(group, "low", "high")
    )


def _hang_together(similar, size: int) -> np.ndarray:
    """For each of ``size`` items the first item it hangs together with; similar(i, rest) says which of ``rest`` are similar to i."""
    root = np.arange(size)
    rest = np.arange(size)
    while len(rest):
        start, rest = rest[0], rest[1:]
        due = [start]
        while due and len(rest):
            found = similar(due.pop(), rest)
            root[rest[found]] = start
            due += rest[found].tolist()
            rest = rest[~found]
    return root


def _link_lookalikes(batches: Iterator[pa.RecordBatch], group: str, least: float) -> Iterator[pa.RecordBatch]:
    """Links between texts of a group whose sketches agree in a share of at least ``least`` of their bytes."""
    for run in runs_of(batches, [group, "low", "high"]):
        if run.num_rows > 1:
            nodes = sorted(zip(run.column("node").to_pylist(), run.column("sketch").to_pylist()))
            sketch = np.frombuffer(b"".join(s for _, s in nodes), np.uint8).reshape(len(nodes), -1)
            root = _hang_together(lambda i, rest: (sketch[rest] == sketch[i]).mean(axis=1) >= least, len(nodes))
            linked = [(nodes[i][0], nodes[r][0]) for i, r in enumerate(root) if i != r]
            if linked:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*linked)], ["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact links of each text in a unit of work: how many documents it is similar to, and where it hangs."""
    for run in runs_of(batches, ["family", "low", "high"]):
        rows = sorted(zip(*(run.column(c).to_pylist() for c in ("node", "second", "documents", "hashes"))), key=lambda r: r[0])
        sets = [np.frombuffer(r[3], np.uint64) for r in rows]
        second = np.array([r[1] for r in rows])
        documents = np.array([r[2] for r in rows])
        sizes = np.array([len(s) for s in sets])
        # Number the hashes, so that one text can be looked up in all others at once.
        values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        held = np.zeros(len(values), bool)
        apart = bool(second.any())  # two blocks: their inner pairs are compared elsewhere
        similar = np.zeros((len(rows), len(rows)), bool)
        for i in range(len(rows)):
            mine = numbers[starts[i] : starts[i] + sizes[i]]
            held[mine] = True
            shared = np.add.reduceat(held[numbers], starts, dtype=np.int64)
            held[mine] = False
            similar[i] = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
        np.fill_diagonal(similar, False)
        if apart:
            similar &= second[:, None] != second
        root = _hang_together(lambda i, rest: similar[i, rest], len(rows))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in rows], pa.binary()),
                pa.array(similar @ documents, pa.int64()),
                pa.array([rows[r][0] for r in root], pa.binary()),
            ],
            ["a", "links", "b"],
        )


def join_similar(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
    words: int = WORDS,
) -> DataFrame:
    """Link documents whose sets of word runs have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id
    among all documents that hang together by links), ``n_links`` (how many
    other documents this one is similar to) and ``n_copies`` (how many of those
    have exactly the same runs).  A text without words, or null, has no links
    and is a class of its own.  Repeated ids are separate documents.
    """
    spark = docs.sparkSession
    ship_library(spark)
    forest = Forest(TREES, DEPTH, prefix_length(threshold))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def signatures(texts: list[str]) -> tuple[list, ...]:
        nodes, keys, sketches = [], [], []
        for t in texts:
            hashes = shingles(t, words)
            key, sketch = forest.sign(hashes) if len(hashes) else (None, None)
            nodes.append(_node(hashes))
            keys.append(key)
            sketches.append(sketch)
        return nodes, keys, sketches

    signed = stored(map_texts(rows, "text", signatures, "node binary, keys array<long>, sketch binary"), "signatures")
    nodes = stored(
        signed.where("node IS NOT NULL").groupBy("node").agg(
            F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_id"), F.min("sketch").alias("sketch"), F.min("keys").alias("keys")
        ),
        "texts",
    )

    # Texts that share a prefix in some tree; those alone with theirs go early, after one shuffle of all prefixes.
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    meeting = stored(keyed.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("members > 1"), "meetings")
    shared = meeting.groupBy("key").agg(F.max("members").alias("members"))
    sketched = meeting.drop("members").join(nodes.select("node", "sketch"), "node")
    units = _in_block_pairs(sketched, "key", shared, ["sketch"], 4 * BLOCK_TEXTS)
    lookalikes = units.mapInArrow(lambda b: _link_lookalikes(b, "key", threshold - SLACK), "a binary, b binary")
    families = connected_components(lookalikes)
    families = stored(families.unionByName(families.select(F.col("root").alias("node"), "root").distinct()), "families")

    # One document of each text in a family brings its runs, once.
    first = stored(
        families.join(nodes, "node").select("node", F.col("root").alias("family"), "documents", F.col("first_id").alias("doc_id")),
        "family-texts",
    )

    def runs(texts: list[str]) -> tuple[list, list]:
        found = [shingles(t, words) for t in texts]
        return [_node(h) for h in found], [h.tobytes() for h in found]

    chosen = rows.join(first.select("doc_id").distinct(), rows["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")
    hashed = map_texts(chosen.select("text"), "text", runs, "node binary, hashes binary")
    members = first.drop("doc_id").join(hashed.dropDuplicates(["node"]), "node")
    sizes = first.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    units = _in_block_pairs(members, "family", sizes, ["documents", "hashes"], BLOCK_TEXTS)
    verified = stored(units.mapInArrow(lambda b: _verify(b, threshold), "a binary, links long, b binary"), "verified-links")

    classes = connected_components(verified.select("a", "b"))
    linked = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    of_text = (
        nodes.join(linked, "node", "left").join(classes, "node", "left")
        .select("node", "documents", "first_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    )
    of_text = stored(of_text.where("documents > 1 OR links > 0"), "linked-texts")
    smallest = of_text.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = of_text.join(smallest, "root").select("node", "class_id", "links", "documents")
    return signed.select("doc_id", "node").join(known, "node", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("documents", F.lit(1)) - 1).alias("n_links"),
        (F.coalesce("documents", F.lit(1)) - 1).alias("n_copies"),
    )
