"""Fixed-length behaviour histories: a user's first N actions in log order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: History length of the sequence model.
HISTORY_LENGTH = 500


def shift_actions(action: Column) -> Column:
    """Actions 0-3 become 1-4, freeing 0 for padding; other values NULL."""
    return F.when(action.between(0, 3), action + 1).otherwise(F.lit(None).cast("int"))


def pad(arr: Column, length: int) -> Column:
    """Right-pad an int array with 0 to ``length`` entries, cutting longer ones."""
    return F.slice(F.concat(arr, F.array_repeat(F.lit(0), length)), 1, length)


def first_actions(
    log: DataFrame,
    values: dict[str, Column],
    length: int = HISTORY_LENGTH,
    key: str = "user_id",
    order: str = "log_seq",
) -> DataFrame:
    """Per ``key``: aligned arrays of the first ``length`` rows in ``order``.

    ``values`` maps output array names to int expressions over ``log``.
    Arrays are right-padded with 0 to ``length``.  The row-number filter
    lets Spark cut each user to ``length`` rows before and after the
    shuffle (a group limit), so a crawler-like user never ships more than
    ``length`` rows per task and no group grows beyond ``length``.
    """
    w = Window.partitionBy(key).orderBy(order)
    picked = log.select(key, order, *[c.alias(n) for n, c in values.items()]).withColumn(
        "_rn", F.row_number().over(w)
    ).where(F.col("_rn") <= length)
    entry = F.struct(F.col(order).alias("o"), *[F.col(n).alias(n) for n in values])
    grouped = picked.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("_h"))
    return grouped.select(
        key,
        *[pad(F.col("_h").getField(n).cast("array<int>"), length).alias(n) for n in values],
    )
