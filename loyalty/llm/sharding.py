"""Split documents into shards of nearly equal size, with equal texts side by side.

A document's place is the hash of its text, followed by a few random bits that
only spread equal texts.  A size-weighted sample of places gives the splitters
between many small ranges, whose rows and bytes are then counted exactly.  Whole
ranges go to shards, in order.  A text whose copies overfill a range gets ranges
of its own, cut by the random bits: they stay in one shard if one has room for
them all, and are shared out otherwise.

All steps are DataFrame operations; only the splitters and one count for each
range reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalty.llm.words import free_name
from loyalty.session import reliable_checkpoint

#: Small ranges that the shards are made of.
RANGES = 4096

#: Sampled places for each range.
SAMPLES = 16

#: Random bits at the end of a place; those before them are the text's.
SPREAD = 16


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one more; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def place_of(text: Column) -> Column:
    """Where a document lies; only equal texts differ in the last bits alone."""
    random = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << SPREAD))
    return F.shiftleft(F.shiftright(F.xxhash64(text), SPREAD), SPREAD).bitwiseOR(random)


def _numbers(values: Sequence[int]) -> Column:
    """A constant array."""
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})") if values else F.expr("array_repeat(0L, 0)")


def range_of(place: Column, splitters: Sequence[int]) -> Column:
    """The number of ascending ``splitters`` up to ``place``, by binary search."""
    bounds, steps = _numbers(splitters), [1 << k for k in range(len(splitters).bit_length() - 1, -1, -1)]
    # A step beyond the last splitter finds null, which is no reason to move.
    return F.aggregate(
        _numbers(steps),
        F.lit(0).cast("long"),
        lambda at, step: F.when(F.get(bounds, (at + step - 1).cast("int")) <= place, at + step).otherwise(at),
    )


def choose_splitters(rows: DataFrame, ranges: int = RANGES) -> list[int]:
    """Ascending places that cut ``rows`` (``_place``, ``_size``) into about ``ranges`` ranges.

    Rows count by size, plus the mean size so that many small ones do not share a
    range.  A text stays within a range unless several quantiles fall on it.
    """
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("_size"), F.lit(0))).first()
    if not n:
        return []
    weight, step = F.col("_size") + total / n, 2 * total / (ranges * SAMPLES)
    chance = F.pmod(F.xxhash64("_place", "_size"), F.lit(1 << 30)) / float(1 << 30)
    # Weights below a step are rounded up to it with the matching chance: 2 * ranges * SAMPLES rows at most are expected.
    sample = rows.where(chance * step < weight).select("_place", F.greatest(weight, F.lit(step)).alias("_weight"))
    per_place = sorted(sample.groupBy("_place").agg(F.sum("_weight").alias("_weight")).collect())
    whole, reached, quantiles = sum(r["_weight"] for r in per_place), 0.0, []
    for row in per_place:
        before, reached = int(reached / whole * ranges), reached + row["_weight"]
        if int(reached / whole * ranges) > before:
            quantiles.append(row["_place"])
    splitters = []
    for text, places in groupby(quantiles, lambda place: place >> SPREAD):
        inner = list(places)
        splitters.append(text << SPREAD)
        if len(inner) > 1:
            splitters.extend(p for p in inner if p != text << SPREAD)
            splitters.append(min((text + 1) << SPREAD, (1 << 63) - 1))
    return sorted(set(splitters))


def share_ranges(sizes: Sequence[int], splitters: Sequence[int], shards: int) -> list[int]:
    """The shard of every range, from the bytes in it.

    Texts that fill several ranges come first, largest first, each whole into the
    emptiest shard if it fits.  All other ranges fill the room left, in order.
    """
    room, shard_of = [sum(sizes) / shards] * shards, [-1] * len(sizes)
    # Range i starts at splitter i - 1; ranges of one text share the bits before the spread.
    texts = groupby(range(1, len(sizes)), lambda i: splitters[i - 1] >> SPREAD)
    large = [inside for inside in (list(i) for _, i in texts) if len(inside) > 1]
    for inside in sorted(large, key=lambda inside: -sum(sizes[i] for i in inside)):
        size, emptiest = sum(sizes[i] for i in inside), max(range(shards), key=lambda s: room[s])
        if size <= room[emptiest]:
            room[emptiest] -= size
            for i in inside:
                shard_of[i] = emptiest
    ends, filled = [], 0.0
    for free in room:
        filled += free
        ends.append(filled)
    reached = 0.0
    for i, size in enumerate(sizes):
        if shard_of[i] < 0:
            shard_of[i] = min(bisect_left(ends, reached + size / 2), shards - 1)
            reached += size
    return shard_of


@dataclass(frozen=True)
class ShardPlan:
    """Splitters, and of each range its shard and the slot of its first row."""

    splitters: list[int]
    shards: list[int]
    starts: list[int]


def plan_shards(rows: DataFrame, shards: int, ranges: int = RANGES) -> ShardPlan:
    """Plan ``shards`` shards for ``rows`` (``_place``, ``_size``)."""
    splitters = choose_splitters(rows, ranges)
    counted = rows.groupBy(range_of(F.col("_place"), splitters).alias("_range")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_bytes")
    )
    found = {r["_range"]: r for r in counted.collect()}
    numbers = range(len(splitters) + 1)
    shard_of = share_ranges([found[i]["_bytes"] if i in found else 0 for i in numbers], splitters, shards)
    starts, filled = [], [0] * shards
    for i in numbers:
        starts.append(filled[shard_of[i]])
        filled[shard_of[i]] += found[i]["_n"] if i in found else 0
    return ShardPlan(splitters, shard_of, starts)


def assign_shards(
    docs: DataFrame, columns: Mapping[str, Column], shards: int = 8, ranges: int = RANGES
) -> DataFrame:
    """``columns`` of every row of ``docs`` with its ``size``, ``shard`` and ``slot``.

    ``docs`` has ``text``.  Shards are numbered from 0 and so are the slots of each
    shard, without gaps.  The sizes of all shards differ by about one range, or by
    the longest texts where those are larger.  Equal texts share a shard unless none
    has room for all of them.  Null texts have size 1, like empty ones, and equal
    each other.  Repeated rows are documents of their own.
    """
    text = F.col("text")
    given = [column.alias(name) for name, column in columns.items()]
    rows = reliable_checkpoint(
        docs.select(F.struct(*given).alias("_row"), text_size(text).alias("_size"), place_of(text).alias("_place"))
    )
    plan = plan_shards(rows, shards, ranges)
    inside = F.row_number().over(Window.partitionBy("_range").orderBy("_place"))
    at = (F.col("_range") + 1).cast("int")
    return (
        rows.withColumn("_range", range_of(F.col("_place"), plan.splitters))
        .withColumn("_inside", inside)
        .select(
            "_row.*", F.col("_size").alias("size"),
            F.element_at(_numbers(plan.shards), at).cast("int").alias("shard"),
            (F.element_at(_numbers(plan.starts), at) + F.col("_inside") - 1).alias("slot"),
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, ranges: int = RANGES) -> str:
    """Write ``docs`` to the new folder ``path`` as Parquet, with one folder for each shard.

    All columns are kept, and shards are as :func:`assign_shards` makes them; how the
    copies of a text are shared out may differ.  Returns the name of the column
    that holds the shard: ``shard``, after underscores if ``docs`` has such a column.
    """
    text, name = F.col("text"), free_name("shard", docs.columns)
    rows = reliable_checkpoint(docs.select(text_size(text).alias("_size"), place_of(text).alias("_place")))
    plan = plan_shards(rows, shards, ranges)
    (
        docs.select(F.struct(*docs.columns).alias("_row"), place_of(text).alias("_place"))
        .withColumn("_range", range_of(F.col("_place"), plan.splitters))
        .repartition("_range")
        .withColumn(name, F.element_at(_numbers(plan.shards), (F.col("_range") + 1).cast("int")).cast("int"))
        .sortWithinPartitions(name, "_place")
        .select("_row.*", name)
        .write.partitionBy(name)
        .parquet(path)
    )
    return name
