"""Mixing documents of several sources to target weights over a training run.

Each source has a weight that may change while training goes on.  The integral
of its weight is its share of all words; a source too small for its share is
repeated up to ``max_repeats`` times, and the rest of the share goes to the
others.  The words of a source are laid end to end, repeats after the first
pass, and the cumulative demand for the source is inverted to find when each
document is due.  Sorting by that position gives the training order.

All steps are DataFrame operations.  Sums along a source run inside many splits
of it, whose offsets are summed separately, so that one source may hold most of
the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalty.llm.words import SPACE, row_key, spares_columns
from loyalty.session import reliable_checkpoint

#: Splits of each source inside which documents are laid end to end.
SPLITS = 1024

WORD = SPACE.replace("[", "[^", 1) + "+"


def word_count(text: Column) -> Column:
    """Number of words of ``text``, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), tilt: float = 0.5) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn.

    A source's weight changes linearly from ``start_weight`` to ``end_weight``
    and is the listed one on average.  Lighter sources come more at the start,
    heavier ones at the end; ``tilt`` is the largest change against the average.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    middle, span = (min(weights) + max(weights)) / 2, (max(weights) - min(weights)) / 2 or 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_place") % len(weights) + 1).cast("int"))
    change = (weight - middle) / span * tilt
    return sources.withColumn("_place", place).select(
        *sources.columns, (weight * (1 - change)).alias("start_weight"), (weight * (1 + change)).alias("end_weight")
    )


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target``: the words each source gives to the mix.

    ``sources`` has one row per source with ``source_size``, ``start_weight``
    and ``end_weight``; this list of weighted sources passes through one task.
    All sizes together are shared by weight.  A target stops at ``max_repeats``
    times the source's size and the excess is shared again.
    """
    weight, limit = (F.col("start_weight") + F.col("end_weight")) / 2, F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / weights
    # Sources fill up in order of limit per weight; the first that does not sets the level.
    open_level = F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_limit", limit)
        .withColumn("_level", level)
        .withColumn("_level", F.max(open_level).over(everything))
        .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def assign_positions(
    docs: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cycled_weights, max_repeats: int = 3
) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, size, source_size, target, taken, parts`` and the key
    ``_row``.  ``parts`` lists the copies taken as (``position`` from 0 to 1,
    ``words``); the copy at the end of a source's target is cut to the words
    still wanted.  A null source is a source of its own; null texts have size 0
    and are never taken.  Equal rows are separate documents.  ``weigh`` adds
    ``start_weight`` and ``end_weight`` to a table of sources.
    """
    key = row_key(*docs.columns)
    sized = reliable_checkpoint(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("_row"),
            F.pmod(F.xxhash64(key), F.lit(SPLITS)).cast("int").alias("_split"),
        )
    )
    splits = sized.groupBy("source", "_split").agg(F.sum("size").alias("_words"))
    sources = source_targets(weigh(splits.groupBy("source").agg(F.sum("_words").alias("source_size"))), max_repeats)
    along = Window.partitionBy("source").orderBy("_split")
    starts = splits.withColumn("_start", F.sum("_words").over(along) - F.col("_words"))
    starts = starts.alias("a").join(sources.alias("b"), F.expr("a.source <=> b.source")).drop(sources["source"])
    inside = Window.partitionBy("source", "_split").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_end", F.sum("size").over(inside))
    placed = placed.alias("a").join(
        starts.drop("_words").alias("b"), F.expr("a.source <=> b.source and a._split = b._split")
    )
    goal = F.round("target").cast("long")
    begin = F.col("_start") + F.col("_end") - F.col("size")

    def part(repeat: Column) -> Column:
        at = begin + repeat * F.col("source_size")
        start, end, done = F.col("start_weight"), F.col("end_weight"), at / F.greatest(goal, F.lit(1))
        # The time at which the integral of the linear weight reaches ``done``.
        time = done * (start + end) / (start + F.sqrt(start * start + (end * end - start * start) * F.least(done, F.lit(1.0))))
        return F.struct(
            time.alias("position"), F.greatest(F.lit(0), F.least(F.col("size"), goal - at)).alias("words")
        )

    parts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), part), lambda p: p["words"] > 0)
    return placed.select(
        "doc_id", "size", "source_size", "target", parts.alias("parts"), "_row"
    ).withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["words"]))


@spares_columns
def mix_sources(
    docs: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cycled_weights, max_repeats: int = 3
) -> DataFrame:
    """The rows of ``docs`` in training order, repeated or left out to meet the weights.

    All columns stay.  A copy that is cut keeps its first words.
    """
    parts = assign_positions(docs, weigh, max_repeats).select(
        "_row", F.explode("parts").alias("_part"), F.col("size").alias("_size")
    )
    # Equal rows share a key; one of them stands for all, with the parts of all.
    parts = parts.groupBy("_row", "_part", "_size").count().select(
        "_row", "_size", "_part", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("_copy")
    )
    rows = docs.withColumn("_row", row_key(*docs.columns))
    equal = Window.partitionBy("_row").orderBy("_row")
    rows = rows.withColumn("_equal", F.row_number().over(equal)).where("_equal = 1").join(parts, "_row")
    # Cut where a word ends, so that each part but the last is one word and the space before it.
    pieces = F.split("text", f"(?<={WORD[:-1]})(?={SPACE})")
    head = F.array_join(F.slice(pieces, F.lit(1), F.col("_part.words").cast("int")), "")
    text = F.when(F.col("_part.words") < F.col("_size"), head).otherwise(F.col("text"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return rows.orderBy("_part.position", "_row").select(*columns)
