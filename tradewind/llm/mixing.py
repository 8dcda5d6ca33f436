"""Mix sources to target weights by weighted fair queueing.

Every source plays its documents in a shuffled order, and again from the start
when it runs out.  A play of a document ends at a virtual time: the source's
words up to and with it, divided by the source's target.  The mix takes plays in
the order of those times until the total budget is spent, so that each source
gets words in proportion to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.batches import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PLAYS = 3
ROWS_PER_SLOT = 1_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_words(sources: DataFrame, weights: Sequence[float], max_plays: int) -> DataFrame:
    """Share all words among the sources (source, source_size) by weight, as ``target``.

    The weights repeat over the sources in the order of their names, null last.
    No source gets more than ``max_plays`` times its size; what it can't take
    goes to the others by weight, until nobody is above.  In the order of size
    by weight the sources that reach their limit come first, so running sums
    tell where that ends.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * max_plays
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    rest = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    # The level rises while sources reach their limit and falls afterwards.
    level = F.max("level").over(everyone)
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", rest / open_weight)
        .withColumn("target", F.least(F.col("limit").cast("double"), level * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _slot(draw: Column, slots: int) -> Column:
    return F.pmod(F.shiftrightunsigned(draw, 20), F.lit(slots))


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_plays: int = MAX_PLAYS,
    seed: int = 0,
    draw_by: str | None = None,
) -> DataFrame:
    """Say for every document how often the mix takes it.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``plays`` (0 to ``max_plays``) and ``taken`` (``size`` times
    ``plays``), one row per input row.  A null text has no words; null is a
    source of its own.  Documents without words are played once, for they use
    none of the budget.  Documents are taken whole, so a source may miss its
    target by about its longest document.  The order depends only on ids (or the
    values of column ``draw_by``) and ``seed``: reruns agree.
    """
    mixed, _ = _mixed(docs, doc_id, text, source, weights, max_plays, seed, draw_by)
    return mixed.drop("draw", "slot")


def repeat_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_plays: int = MAX_PLAYS,
    seed: int = 0,
    draw_by: str | None = None,
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it.

    Every row needs a ``doc_id`` of its own.  A source's documents are played in
    order, so the last one of each round tells who takes part in it.  That is one
    row per source, and the texts stay where they are however many there are.
    """
    mixed, slots = _mixed(docs, doc_id, text, source, weights, max_plays, seed, draw_by)
    rounds = range(1, max_plays + 1)
    place = F.struct("slot", "draw", "doc_id")
    last = mixed.where("size > 0").groupBy(F.col("source").alias("name")).agg(
        F.array(*[F.max(F.when(F.col("plays") >= r, place)) for r in rounds]).alias("last")
    )
    draw = F.xxhash64(F.lit(seed), F.col(draw_by or doc_id))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source).alias("source"),
        F.regexp_like(text, F.lit(WORD)).alias("has_words"),
        F.struct(_slot(draw, slots).alias("slot"), draw.alias("draw"), F.col(doc_id).alias("doc_id")).alias("own"),
    )
    played = F.size(F.filter("last", lambda end: F.col("own") <= end))
    times = F.when(F.col("has_words"), played).otherwise(1)
    joined = rows.join(stored(last, "last-plays"), F.col("source").eqNullSafe(F.col("name")), "left")
    return joined.select(F.explode(F.array_repeat("row", times)).alias("row")).select("row.*")


def _mixed(
    docs: DataFrame, doc_id: str, text: str, source: str, weights: Sequence[float], max_plays: int, seed: int, draw_by: str | None
) -> tuple[DataFrame, int]:
    """The rows of :func:`mix_sources` with their ``draw`` and ``slot``, and the number of slots."""
    sized = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(draw_by or doc_id)).alias("draw"),
        ),
        "document-sizes",
    )
    rows = sized.count()
    slots = rows // ROWS_PER_SLOT + 1

    # Running sums by source: of slots of the shuffled order, then inside each slot.
    targets = target_words(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_plays)
    slotted = sized.withColumn("slot", _slot(F.col("draw"), slots))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    of_slots = (
        slotted.groupBy("source", "slot")
        .agg(F.sum("size").alias("slot_size"))
        .withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("name"), F.col("slot").alias("at"), "before", "source_size", "target")
    )
    inside = Window.partitionBy("source", "slot").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(
        slotted.withColumn("inside", F.sum("size").over(inside))
        .join(of_slots, F.col("source").eqNullSafe(F.col("name")) & (F.col("slot") == F.col("at")))
        .select("doc_id", "source", "size", "draw", "slot", "source_size", "target", (F.col("before") + F.col("inside")).alias("reached")),
        "mixing-order",
    )

    def ends(play: Column) -> Column:
        return (F.col("reached") + (play - 1) * F.col("source_size")) / F.col("target")

    # The time at which the budget is spent: by slots of time, then inside the slot where it happens.
    plays = (
        placed.where("size > 0 AND target > 0")
        .select("size", "source", "doc_id", "reached", "source_size", "target", F.explode(F.sequence(F.lit(1), F.lit(max_plays))).alias("play"))
        .select("size", "source", "doc_id", "play", ends(F.col("play")).alias("ends"))
        .withColumn("slot", F.floor(F.col("ends") * slots))
    )
    budget = placed.agg(F.sum("size")).first()[0] or 0
    in_time = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (
        plays.groupBy("slot").agg(F.sum("size").alias("size"))
        .withColumn("spent", F.sum("size").over(in_time))
        .where(F.col("spent") > budget).orderBy("slot").limit(1).first()
    )
    last = float("inf")
    if crossing:
        in_slot = Window.orderBy("ends", "source", "doc_id", "play").rowsBetween(Window.unboundedPreceding, 0)
        over = (
            plays.where(F.col("slot") == crossing["slot"])
            .withColumn("spent", F.sum("size").over(in_slot) + (crossing["spent"] - crossing["size"]))
            .where(F.col("spent") > budget)
        )
        last = over.agg(F.min("ends")).first()[0]
    taken = sum((ends(F.lit(p)) < last).cast("int") for p in range(1, max_plays + 1))
    mixed = placed.withColumn("plays", F.when(F.col("size") > 0, taken).otherwise(1)).select(
        "doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "plays",
        (F.col("size") * F.col("plays")).alias("taken"), "draw", "slot",
    )
    return mixed, slots
