"""Mix sources to target weights along a low-discrepancy schedule.

Each source lays its documents end to end in a shuffled order and is cut into blocks of equally
many words. The schedule has a slot for every block to be taken. Its order is the van der Corput
sequence: the points 0, 1/2, 1/4, 3/4, ... mapped through the sources' cumulative weights, so any
stretch of the mix holds the sources close to their weights. The slots of a source are ranked and
take its blocks in turn, starting over after the last one.

Running totals go over hash ranges first and then over the ranges' sums, so no source meets in one
task. Defined cases: a null text has no words; documents without words are never taken; a null
source is a source, last in order. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import staged
from .documents import text_key, word_count

BLOCK_WORDS = 1_000
# Ranges that each source's documents, and its slots, are dealt into for running totals.
RANGE_BITS = 12
_SLOTS_PER_ROW = 10_000


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    Sources in code point order weigh ``weights`` in turn and divide ``share`` times all words. A
    target stops at ``most`` times its source's words; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit over weight. The level of water that fills the
    # rest follows from the sums before and after a source; the first level under its own limit holds.
    filled = sources.withColumn("weight", weight).withColumn("full_at", F.col("source_size") * most / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, every = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    filled = filled.withColumn("level", level)
    water = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    return filled.withColumn("water", water).select(
        "source", "source_size", F.when(F.col("water") < F.col("full_at"), F.col("water") * F.col("weight")).otherwise(
            F.col("source_size") * most).alias("target"))


def running_total(rows: DataFrame, part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the earlier rows of the same source, as ``name``.

    ``part`` grows with ``order`` and splits a source into pieces that fit a task.
    """
    rows = rows.withColumn("_part", part)
    in_part = Window.partitionBy("source", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "_part").agg(F.sum(value).alias("_sum"))
    sums = sums.select(F.col("source").alias("_source"), F.col("_part").alias("_of"), F.coalesce(F.sum("_sum").over(parts), F.lit(0)).alias("_before"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of"))
    return rows.withColumn("_within", F.coalesce(F.sum(value).over(in_part), F.lit(0))).join(sums, same).withColumn(
        name, F.col("_before") + F.col("_within")).select(*[c for c in rows.columns if c != "_part"], name)


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(source, slot, block, upto): the blocks to take in slot order, each up to ``upto`` of its words."""
    blocks = lambda words: F.ceil(words / block_words)
    first = F.least(F.floor("target"), F.col("source_size"))
    again = F.floor("target") - first
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = targets.where(F.col("target") >= 1).select(
        "source", first.alias("first"), again.alias("again"), blocks(F.col("source_size")).alias("blocks"),
        (blocks(first) + blocks(again)).alias("slots"))
    plan = plan.withColumn("from", F.coalesce(F.sum("slots").over(order), F.lit(0)))
    n_slots = plan.agg(F.sum("slots")).first()[0] or 0
    bits = max(RANGE_BITS, int(n_slots).bit_length())
    points = plan.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(_SLOTS_PER_ROW)))).repartition("source", "start")
    points = points.withColumn("point", F.explode(F.sequence(
        F.col("from") + F.col("start"), F.col("from") + F.least(F.col("start") + _SLOTS_PER_ROW, F.col("slots")) - 1)))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    ranked = running_total(points.withColumn("slot", mirrored), F.shiftright("slot", bits - RANGE_BITS), ["slot"], F.lit(1), "rank")
    block, left = F.col("rank") % F.col("blocks"), F.when(F.col("rank") < F.col("blocks"), F.col("first")).otherwise(F.col("again"))
    return ranked.select("source", "slot", block.alias("block"),
                         F.least(left - block * block_words, F.lit(block_words)).alias("upto"))


def mix_sources(documents: DataFrame, weights: list[int], share: float, most: float = 2.0,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: its size, its source's size and target, and what the mix takes of it.

    ``taken`` counts words, repeats included. ``copies`` is how often the mix holds the document's
    first word, for uses that take whole documents, and ``first_slot`` its first place in the mix.
    """
    sizes = staged(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"), F.col("source").cast("string"),
                                    word_count(F.col("text")).alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, share, most), "targets")
    shuffled = sizes.where("size > 0").withColumn("place", F.xxhash64("doc_id", "size"))
    laid = running_total(shuffled, F.shiftright("place", 64 - RANGE_BITS), ["place", "doc_id"], F.col("size"), "start")
    end = F.col("start") + F.col("size")
    pieces = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
    lo = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    hi = F.least(end - F.col("block") * block_words, F.lit(block_words))
    pieces = pieces.select("row", F.col("source").alias("_source"), F.col("block").alias("_block"), lo.alias("lo"), hi.alias("hi"),
                           (F.col("start") >= F.col("block") * block_words).alias("opens"))
    slots = schedule(targets, block_words)
    words = F.greatest(F.least("hi", "upto") - F.col("lo"), F.lit(0))
    taken = pieces.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))).where(
        words > 0).groupBy("row").agg(F.sum(words).alias("taken"), F.sum(F.col("opens").cast("long")).alias("copies"),
                                      F.min("slot").alias("first_slot"))
    named = targets.withColumnRenamed("source", "_source")
    return sizes.join(taken, "row", "left").join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_key", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"), "first_slot")
