"""Train/validation splits of the labelled rows."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty.operators.ordering import global_rank


def _fraction(value: float) -> Fraction:
    return Fraction(str(value))


def tail_holdout(rows: DataFrame, validation_fraction: float = 0.2, order: str = "row_id") -> DataFrame:
    """``order, subset``: the first ``floor((1 - f) n)`` rows in ``order`` train.

    The last fraction of the rows (by ``order``) validates, as a sequential
    validation split does.  Rows numbered contiguously (the train candidates
    are 0..n-1) need no ranking job; otherwise a distributed rank is taken.
    """
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")
    ).first()
    n = int(stats["n"])
    n_train = math.floor(n * (1 - _fraction(validation_fraction)))
    if n and stats["hi"] - stats["lo"] + 1 == n:
        position = F.col(order) - F.lit(stats["lo"])
        ranked = rows.withColumn("_pos", position)
    else:
        ranked = global_rank(rows, [order], name="_pos")
    return ranked.withColumn(
        "subset", F.when(F.col("_pos") < n_train, "train").otherwise("validation")
    ).drop("_pos")


def random_holdout(
    rows: DataFrame,
    validation_fraction: float = 0.2,
    seed: int = 42,
    content: tuple[str, ...] = ("user_id", "merchant_id", "label"),
    order: str = "row_id",
) -> DataFrame:
    """Seeded random split: exactly ``ceil(f n)`` rows validate.

    Each row is keyed by a seeded 64-bit hash of its content, so the chosen
    rows do not depend on partitioning or on storage order; identical copies
    are told apart by ``order``.  The rows with the smallest keys validate,
    found with a distributed rank (no single-partition sort).
    """
    n = rows.count()
    n_valid = math.ceil(n * _fraction(validation_fraction))
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in content]))
    ranked = global_rank(keyed, ["_key", order], name="_pos")
    return ranked.withColumn(
        "subset", F.when(F.col("_pos") < n_valid, "validation").otherwise("train")
    ).drop("_pos", "_key")
