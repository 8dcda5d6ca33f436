"""The trie of conversation prefixes: which conversations share how many first turns.

A turn is its role and text.  Conversations are cut into blocks of turns, one
row per block with a column per turn, and one ROLLUP over these columns counts
the prefixes of every length.  A block is keyed by the node that the blocks
before it lead to, so that conversations of any length need the same few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.batches import stored

BLOCK = 8
# Ids are hashed in runs of this many, so that the ids of a crowded node come as few rows.
IDS_AT_ONCE = 4096
NODE = ("depth", "a", "b")
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]


def _xor(first: str, turns: Sequence[str]) -> list[Column]:
    """The id of the node that ``turns`` lead to from node ``first``; null turns don't count."""
    def part(half: str) -> Column:
        steps = [F.coalesce(f"{t}.{half}", F.lit(0)) for t in turns]
        return reduce(lambda x, y: x.bitwiseXOR(y), steps, F.col(f"{first}.{half}")).alias(half)

    return [part("a"), part("b")]


def _blocks(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row per conversation and block of turns: conv_id, block, anchor, t1 to t8, and whether it is the last.

    A turn is a struct of ``a`` and ``b``, 128 bits that depend on its place and
    content, and ``n``, the code points of its text.  A node's id is the
    exclusive or of its turns, which a window can sum up over any length.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    rows = conversations.select("conv_id", "turn", content.alias("content"), F.length(text).alias("n"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")
    placed = rows.withColumn("place", F.row_number().over(order))
    halves = placed.select(
        "conv_id", "place",
        F.struct(F.xxhash64("place", "content").alias("a"), F.xxhash64("content", "place").alias("b"), "n").alias("turn"),
    )
    turns = Window.partitionBy("conv_id").orderBy("place")
    before = turns.rowsBetween(Window.unboundedPreceding, -1)
    anchor = F.struct(*(F.coalesce(F.bit_xor(f"turn.{h}").over(before), F.lit(0)).alias(h) for h in "ab"))
    wide = halves.select(
        "conv_id", "place", anchor.alias("anchor"),
        *(F.lead("turn", i).over(turns).alias(t) for i, t in enumerate(TURNS)),
        F.lead("place", BLOCK).over(turns).isNull().alias("last"),
    )
    blocks = wide.where(F.col("place") % BLOCK == 1).withColumn("place", F.floor(F.col("place") / BLOCK).cast("int"))
    blocks = blocks.withColumnRenamed("place", "block")
    if members is not None:
        silent = members.select("conv_id").distinct().join(conversations.select("conv_id"), "conv_id", "left_anti")
        blocks = blocks.unionByName(
            silent.select("conv_id", F.lit(0).alias("block"), F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("anchor"), F.lit(True).alias("last")),
            allowMissingColumns=True,
        )
    return blocks


def _rollup(blocks: DataFrame, *measures: str) -> DataFrame:
    """``measures`` of the conversations below every node: depth, a, b, ``step`` (its last turn) and the measures."""
    columns = ", ".join(TURNS)
    groups = blocks.sparkSession.sql(
        f"SELECT block, anchor, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, {', '.join(measures)} "
        f"FROM {{blocks}} GROUP BY block, anchor, ROLLUP ({columns})",
        blocks=blocks,
    )
    step = F.coalesce(*reversed(TURNS))
    # A conversation that is over before a level isn't below any node of it; a block's own start was counted before.
    reached = F.size(F.array_compact(F.array(*TURNS))) == F.col("level")
    root = (F.col("level") == 0) & (F.col("block") == 0)
    names = [m.rsplit(" ", 1)[1] for m in measures]
    return groups.where(reached & ((F.col("level") > 0) | root)).select(
        (F.col("block") * BLOCK + F.col("level")).alias("depth"), *_xor("anchor", TURNS), step.alias("step"), *names
    )


def _digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ``ends`` (depth, a, b, conv_id), ascending and joined by commas.

    A digest reads its ids in order, so each node has one reader.  It gets runs
    of ids as text, and keeps nothing but the state of the digest.
    """
    runs = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(nodes: list) -> pa.RecordBatch:
            depth, a, b, texts = zip(*nodes)
            return pa.RecordBatch.from_arrays(
                [pa.array(depth, pa.int32()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(texts, pa.string())],
                [*NODE, "ends_sha256"],
            )

        node, state, done = None, None, []
        for rows in batches:
            for *key, ids in zip(*(rows.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            if done:
                yield batch(done)
                done = []
        if node:
            yield batch([(*node, state.hexdigest())])

    ordered = runs.repartition(*NODE).sortWithinPartitions(*NODE, "run")
    return ordered.select(*NODE, "ids").mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")


def build_prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (a node), from the root without turns.

    ``conversations`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``, one row per turn;
    other columns are ignored.  Turns are ordered by ``turn``, null first, and
    repeated numbers by content; repeated rows are turns of their own.  Null
    roles and texts count as empty.  ``members`` lists conversations that count
    even if they have no turn.  Without any conversation there is no node.

    A node is named by its smallest member and its depth.  Returns ``conv_id``,
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children, in its subtree), ``saved_tokens``
    (code points that needn't be read again when prefixes are cached, summed
    over its subtree) and ``ends_sha256`` (of the members that end there).
    """
    blocks = stored(_blocks(conversations, members), "turn-blocks")
    nodes = _rollup(blocks, "min(conv_id) AS conv_id", "count(*) AS n_convs")
    parent = [(F.col("depth") - 1).alias("depth"), *(F.col(h).bitwiseXOR(F.col(f"step.{h}")).alias(h) for h in "ab")]
    nodes = stored(nodes.withColumn("parent", F.when(F.col("depth") > 0, F.struct(*parent))), "trie-nodes")
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).select("parent.*", "n_children")

    # Every node belongs to its smallest member, which passes through all nodes above it.  So a subtree holds
    # what its members own, but for what the smallest of them owns above it.
    own = nodes.join(children, [*NODE], "left").select(
        *NODE, "conv_id", "parent", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        ((F.col("n_convs") - 1) * F.coalesce("step.n", F.lit(0))).alias("saved"),
    )
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    leaf = (F.col("n_children") == 0).cast("long")
    own = stored(own.select("*", leaf.alias("leaf"), F.coalesce(F.sum("saved").over(above), F.lit(0)).alias("saved_above")), "owned-nodes")
    owned = own.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    below = _rollup(blocks.join(owned, "conv_id", "left"), "coalesce(sum(saved), 0) AS saved_below", "coalesce(sum(leaves), 0) AS n_leaves")

    end = blocks.where("last").select(
        (F.col("block") * BLOCK + F.size(F.array_compact(F.array(*TURNS)))).alias("depth"), *_xor("anchor", TURNS), "conv_id"
    )
    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        own.join(parents, "parent", "left")
        .join(below.drop("step"), [*NODE])
        .join(_digest_ids(end), [*NODE], "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
