"""Global ranks without funnelling the data through one partition.

Spark has no distributed ``row_number()`` over a whole table: a window
without ``partitionBy`` moves every row into a single task.  Here rows are
range-partitioned on the order keys, sorted inside each partition and
numbered locally; a table with one row per (group, partition) then supplies
each partition's offset.  Range bounds come from sampling, so the numbered
rows are written to the reliable checkpoint folder before the offsets are
taken: every consumer sees the same numbering, and a lost executor cannot
renumber half of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalty.session import reliable_checkpoint


def global_rank(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "rank",
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    With ``group_by`` the numbering restarts at 0 in every group.  Rows with
    equal keys get distinct, consecutive positions; make the order keys unique
    (as for a dictionary of distinct values) when a deterministic result is
    needed.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_by, *order_by]
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = reliable_checkpoint(numbered)
    # One row per (group, partition): bounded by groups x partitions.
    seg = numbered.groupBy(*group_by, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = (
        Window.partitionBy(*group_by).orderBy("_pid")
        if group_by
        else Window.orderBy("_pid")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = seg.select(
        *group_by, "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    out = numbered.join(F.broadcast(offsets), [*group_by, "_pid"])
    return out.select(
        *df.columns,
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias(name),
    )
