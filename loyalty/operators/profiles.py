"""Behaviour profiles of shoppers, merchants and (shopper, merchant) pairs.

The cleaned log is first turned into *events* rows, which count the rows behind them.
Events that agree in all ids can be folded into one, any number of times and in any
order, and every profile can be taken from them before or after.  So a stream adds new
rows to events folded earlier.

A shopper's distinct ids are kept as sets, which the catalogue bounds, so counting them
takes no shuffle of their own.  Those of a merchant are too many: Spark rewrites its
exact distinct counts into one ``Expand`` whose shuffle is keyed by (merchant, value),
so a hot merchant is spread over many tasks instead of landing in one.

Log rows are never deduplicated: repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalty import schemas
from loyalty.functions.ratios import safe_ratio
from loyalty.functions.timeparse import month_day_date


def _action_counts(names: Sequence[str]) -> list[Column]:
    """Rows with action 0, 1, 2, 3 as four bigint columns (0 when absent)."""
    return [
        F.count_if(F.col("action_type") == F.lit(a)).alias(n)
        for a, n in zip(schemas.ACTIONS, names)
    ]


def hours_between(first: Column, last: Column) -> Column:
    """Hours from ``first`` to ``last`` time of day, whole minutes / 60."""
    return (F.timestamp_diff("MINUTE", first, last) / F.lit(60.0)).cast("double")


#: Ids that events are folded by.
EVENT_KEYS = ["user_id", "merchant_id", "item_id", "cat_id", "brand_id"]


def events(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each row of the cleaned log as events: its ids, ``n``, ``a0..a3`` by action, first and last time."""
    return log.select(
        *EVENT_KEYS,
        *keep,
        F.lit(1).cast("bigint").alias("n"),
        *(F.when(F.col("action_type") == a, 1).otherwise(0).cast("bigint").alias(f"a{a}") for a in schemas.ACTIONS),
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
    )


def fold(rows: DataFrame, keys: Sequence[str] = EVENT_KEYS) -> DataFrame:
    """One row of events for all that agree in their ids, or in the ``keys`` given."""
    return rows.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(F.sum(f"a{a}").alias(f"a{a}") for a in schemas.ACTIONS),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _sums(count: str, actions: Sequence[str]) -> list[Column]:
    """Rows behind the events, and those with action 0, 1, 2, 3."""
    return [
        F.sum("n").alias(count),
        *(F.sum(f"a{a}").alias(name) for a, name in zip(schemas.ACTIONS, actions, strict=True)),
    ]


#: Distinct ids counted per pair, and per shopper besides merchants.
CATALOGUE_IDS = ["item_id", "cat_id", "brand_id"]


def _visits(rows: DataFrame) -> DataFrame:
    """Events of each pair: ``um1, um5..um8``, first and last time, and the set of each of its catalogue ids."""
    return rows.groupBy("user_id", "merchant_id").agg(
        *_sums("um1", ["um5", "um6", "um7", "um8"]),
        *(F.collect_set(c).alias(c) for c in CATALOGUE_IDS),
        F.min("first_time").alias("_first"),
        F.max("last_time").alias("_last"),
    )


def _pair_columns() -> list[Column]:
    """``um1..um9, r3`` of a row of :func:`_visits`."""
    return [
        F.col("um1"),
        *(F.size(c).cast("bigint").alias(n) for c, n in zip(CATALOGUE_IDS, ["um2", "um3", "um4"], strict=True)),
        *map(F.col, ["um5", "um6", "um7", "um8"]),
        hours_between(F.col("_first"), F.col("_last")).alias("um9"),
        safe_ratio(F.col("um7"), F.col("um5")).alias("r3"),
    ]


def shopper_profile(rows: DataFrame) -> DataFrame:
    """:func:`user_profile` with ``pairs``, an array of the shopper's :func:`pair_profile` rows.

    Rows that are already partitioned by ``user_id`` are not shuffled again.
    """

    def distinct(name: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(name)))).cast("bigint")

    agg = _visits(rows).groupBy("user_id").agg(
        *(F.sum(f"um{i}").alias(f"u{j}") for i, j in ((1, 1), (5, 7), (6, 8), (7, 9), (8, 10))),
        distinct("item_id").alias("u2"),
        distinct("cat_id").alias("u3"),
        F.count("merchant_id").alias("u4"),
        distinct("brand_id").alias("u5"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.collect_list(F.struct("merchant_id", *_pair_columns())).alias("pairs"),
    )
    return agg.select(
        "user_id",
        "u1", "u2", "u3", "u4", "u5",
        hours_between(F.col("_first"), F.col("_last")).alias("u6"),
        "u7", "u8", "u9", "u10",
        safe_ratio(F.col("u9"), F.col("u7")).alias("r1"),
        "pairs",
    )


def user_profile(rows: DataFrame) -> DataFrame:
    """``user_id, u1..u10, r1`` per shopper of the :func:`events` ``rows``.

    u1 rows; u2-u5 distinct items, categories, merchants, brands; u6 hours
    between the earliest and latest time of day (NULL without a time); u7-u10
    clicks, add-to-carts, purchases, favourites; r1 = u9 / u7 (0 if no click).
    """
    return shopper_profile(rows).drop("pairs")


def negative_samples(pair_samples: DataFrame) -> DataFrame:
    """``merchant_id, m10``: pair_samples rows with label -1 per merchant."""
    return (
        pair_samples.where(F.col("label") == F.lit(-1))
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("m10"))
    )


def merchant_profile(rows: DataFrame, negatives: DataFrame | None = None) -> DataFrame:
    """``merchant_id, m1..m10, r2`` per merchant of the :func:`events` ``rows``.

    m1 rows; m2-m5 distinct users, items, categories, brands; m6-m9 action
    counts; m10 negative-sample pairs (label -1) of the merchant, as counted in
    ``negatives``, 0 if none; r2 = m8 / m6.  Merchants form a catalogue that does
    not grow with the log, so this table is small; adaptive execution broadcasts it
    when its measured size allows.
    """
    prof = rows.groupBy("merchant_id").agg(
        *_sums("m1", ["m6", "m7", "m8", "m9"]),
        F.count_distinct("user_id").alias("m2"),
        F.count_distinct("item_id").alias("m3"),
        F.count_distinct("cat_id").alias("m4"),
        F.count_distinct("brand_id").alias("m5"),
    )
    prof = prof.withColumn("m10", F.lit(None)) if negatives is None else prof.join(negatives, "merchant_id", "left")
    return prof.select(
        "merchant_id",
        "m1", "m2", "m3", "m4", "m5", "m6", "m7", "m8", "m9",
        F.coalesce(F.col("m10"), F.lit(0)).cast("bigint").alias("m10"),
        safe_ratio(F.col("m8"), F.col("m6")).alias("r2"),
    )


def pair_profile(rows: DataFrame) -> DataFrame:
    """``user_id, merchant_id, um1..um9, r3`` per pair of the :func:`events` ``rows``.

    um1 rows; um2-um4 distinct items, categories, brands; um5-um8 action
    counts; um9 hours between earliest and latest time of day; r3 = um7/um5.
    """
    return _visits(rows).select("user_id", "merchant_id", *_pair_columns())


def distinct_ids(log: DataFrame, keys: Sequence[str], counts: dict[str, str]) -> DataFrame:
    """``keys`` with the number of distinct values of columns, given as ``{name: column}``.

    Each group's values are held as sets, so groups must be such as shoppers or pairs,
    which see a part of the catalogue.
    """
    sets = log.repartition(*keys).groupBy(*keys).agg(*(F.collect_set(c).alias(n) for n, c in counts.items()))
    return sets.select(*keys, *(F.size(n).cast("bigint").alias(n) for n in counts))


def time_span(log: DataFrame, keys: Sequence[str], hours_name: str) -> DataFrame:
    """Earliest and latest time of day per group and the hours between them."""
    agg = log.groupBy(*keys).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    return agg.select(
        *keys,
        "first_time",
        "last_time",
        hours_between(F.col("first_time"), F.col("last_time")).alias(hours_name),
    )


def elapsed_days(typed_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calendar span per group, reading ``time_stamp`` as month-day text.

    ``first_day``/``last_day`` are the earliest and latest dates as ``MMDD``
    and ``span_days`` the days between them; NULL when the group has no
    time_stamp.  Text that is not a real date fails the job.
    """
    dated = typed_log.select(*keys, month_day_date(F.col("time_stamp")).alias("_day"))
    agg = dated.groupBy(*keys).agg(F.min("_day").alias("_a"), F.max("_day").alias("_b"))
    return agg.select(
        *keys,
        F.date_format("_a", "MMdd").alias("first_day"),
        F.date_format("_b", "MMdd").alias("last_day"),
        F.datediff("_b", "_a").cast("int").alias("span_days"),
    )
