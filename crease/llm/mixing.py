"""Mixing documents of several sources in fixed proportions by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.text import WORD, known_id, original_id
from crease.session import checkpointed

#: Rows that one task sorts at a time, on average.
BUCKET_ROWS = 10_000


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, max_repeats: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document belongs in a mix that takes words from its sources by weight.

    ``weights`` has one row per source (``source``, ``weight`` above 0).  All sources together get
    ``share`` times the words there are, split by weight; no source gets more than ``max_repeats``
    times its own words, and what it can't use goes to the others by weight.

    Each source's documents queue in a shuffled order, again and again for repeats.  A document's
    virtual finish time is the number of words of its source up to and including it, divided by the
    source's target.  All queues are merged by finish time and cut where the total is reached, so
    every source is near its target.  Reruns with the same seed agree.

    Returns one row per input row whose source has a weight: ``doc_id``, ``content`` (hash of the text),
    ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words).  A NULL
    text has no words, NULL is a source of its own, and rows alike in id and text get the same number
    of copies.
    """
    words = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(docs.select(
        known_id(docs, id_col).alias("doc"), F.xxhash64(docs[text_col]).alias("content"),
        docs[source_col].alias("source"), words.alias("size")))
    targets = checkpointed(source_targets(sized, weights, share, max_repeats))
    queued = checkpointed(_queued(sized, targets, seed))
    finish = [(F.col("reached") + i * F.col("source_size")) / F.nullif(F.col("target"), F.lit(0.0))
              for i in range(max_repeats)]
    cut = _cut(queued.select("size", F.explode(F.array(*finish)).alias("finish")), targets)
    copies = sum((F.coalesce((time <= cut).cast("int"), F.lit(0)) for time in finish), F.lit(0))
    return queued.select(original_id("doc").alias("doc_id"), "content", "source", "size", "source_size", "target",
                         copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """``source`` and ``weight``: the weights dealt in turn to the sources in code point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (docs.select(docs[source_col].alias("source")).distinct()
            .select("source", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight")))


def source_targets(sized: DataFrame, weights: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Per source its size, number of rows and target.

    The targets are ``least(limit, weight * level)`` with one level for all.  With the sources ordered by
    the level at which each meets its limit, every source gives a lower bound of the level by taking those
    before it as full; the largest bound is the level.
    """
    sizes = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
             .join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
             .drop("named").withColumn("limit", (max_repeats * F.col("source_size")).cast("double")))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(share)
    level = F.max("bound").over(everything)
    return (sizes.withColumn("bound", (total - before) / after)
            .withColumn("target", F.least("limit", F.col("weight") * level))
            .select("source", "source_size", "n_rows", "target"))


def _queued(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``reached``: the words of the source's shuffled queue up to and including the document.

    The shuffle key is a uniform hash, so equal ranges of it hold about equally many rows.  Each range is
    summed by itself and then starts where the ranges before it end.
    """
    key = F.xxhash64(F.lit(seed), "doc", "content")
    part = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    rows = (sized.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
            .drop("named").withColumn("key", key)
            .withColumn("range", F.floor(part * F.ceil(F.col("n_rows") / BUCKET_ROWS)))
            .withColumn("key", F.shiftrightunsigned("key", 1)))
    ranges = checkpointed(rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("named"), F.col("range").alias("of"),
                           F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc", "content")
    return (rows.withColumn("inside", F.sum("size").over(inside))
            .join(starts, F.col("source").eqNullSafe(F.col("named")) & (F.col("range") == F.col("of")))
            .withColumn("reached", F.col("start") + F.col("inside"))
            .select("doc", "content", "source", "size", "source_size", "target", "reached"))


def _cut(merged: DataFrame, targets: DataFrame) -> Column:
    """The last finish time at which the merged queues are within the sum of all targets.

    Until then words are spread evenly over time, so equal ranges of time hold about equally many of them.
    """
    total, n_rows = targets.agg(F.sum("target"), F.sum("n_rows")).first()
    total = (total or 0.0) * (1 + 1e-12)
    ranges = max(1, (n_rows or 0) // BUCKET_ROWS)
    slot = F.floor(F.col("finish") * ranges)
    slots = (merged.where(F.col("finish").isNotNull()).groupBy(slot.alias("slot")).agg(F.sum("size").alias("words"))
             .withColumn("end", F.sum("words").over(Window.orderBy("slot"))))
    over = slots.where(F.col("end") > total).orderBy("slot").first()
    if over is None:
        return F.lit(float("inf"))
    start = over["end"] - over["words"]
    last = (merged.where(slot == over["slot"])
            .withColumn("end", F.sum("size").over(Window.orderBy("finish")) + start)
            .where(F.col("end") <= total).agg(F.max("finish")).first()[0])
    return F.lit(over["slot"] / ranges if last is None else last)
