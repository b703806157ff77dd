"""Evaluation metrics computed as distributed aggregations.

ROC AUC needs, for every positive, the number of negatives with a lower
score.  Rows are first reduced to one row per distinct (score column,
score) with positive and negative counts.  Those rows are range-partitioned
by score; inside each partition a window gives the running negative count,
and a table with one row per partition supplies the negatives of all earlier
partitions.  No partition ever holds more than its share of distinct scores,
however large the scored set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalty.functions.ratios import safe_ratio

#: Probabilities are clipped to this distance from 0 and 1 in log loss.
EPSILON = 1e-7

#: Quantiles of each class that an approximate AUC compares, and the accuracy of their sketches.
STEPS, ACCURACY = 1000, 20_000


def _long_scores(df: DataFrame, score_cols: Sequence[str], label: str) -> DataFrame:
    """``score, s, label`` rows: one per input row and score column."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("score"), F.col(c).cast("double").alias("s")) for c in score_cols]
    )
    return df.select(F.col(label).alias("_y"), F.explode(pairs).alias("_p")).select(
        F.col("_p.score").alias("score"), F.col("_p.s").alias("s"), "_y"
    )


def auc_from_counts(counts: DataFrame, group: str, order: str, num_partitions: int) -> DataFrame:
    """AUC per ``group`` from rows ``group, order, pos, neg`` (``order`` unique per group)."""
    ranged = counts.repartitionByRange(num_partitions, group, order).withColumn(
        "_pid", F.spark_partition_id()
    )
    w = Window.partitionBy(group, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    per_part = local.groupBy(group, "_pid").agg(
        F.sum(F.col("pos") * (F.col("_neg_before") + F.col("neg") * 0.5)).alias("_within"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    # One row per (group, partition): small, ordered by partition = by score.
    wp = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = per_part.withColumn("_n_before", F.coalesce(F.sum("_n").over(wp), F.lit(0)))
    out = parts.groupBy(group).agg(
        F.sum(F.col("_within") + F.col("_p") * F.col("_n_before")).alias("_pairs"),
        F.sum("_p").cast("bigint").alias("n_pos"),
        F.sum("_n").cast("bigint").alias("n_neg"),
    )
    return out.select(
        group,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_pairs") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def _every_score(out: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """``out`` with a row for each score column, also where no row was scored."""
    names = out.sparkSession.createDataFrame([(c,) for c in score_cols], "score string")
    zero = F.lit(0).cast("bigint")
    return names.join(out, "score", "left").select(
        "score", F.coalesce("n_pos", zero).alias("n_pos"), F.coalesce("n_neg", zero).alias("n_neg"), "auc"
    )


def roc_auc(
    df: DataFrame,
    score_cols: Sequence[str],
    label: str = "label",
    num_partitions: int | None = None,
) -> DataFrame:
    """``score, n_pos, n_neg, auc`` per score column, ties counting one half.

    Labels 1 are positives and 0 negatives.  AUC is NULL when a class is
    absent.  Exact, with a distributed rank on distinct scores.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _long_scores(df, score_cols, label).groupBy("score", "s").agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
    )
    return _every_score(auc_from_counts(counts, "score", "s", n), score_cols)


def approx_roc_auc(
    df: DataFrame, score_cols: Sequence[str], label: str = "label", steps: int = STEPS, accuracy: int = ACCURACY
) -> DataFrame:
    """:func:`roc_auc` from quantiles, for very large scored sets; counts are exact.

    One aggregation sketches each score of positives and of negatives.  ``steps`` evenly
    spaced quantiles of either class then stand for all its rows, ties included, so no row
    is shuffled.  The error is at most ``1 / steps + 2 / accuracy``.
    """
    long = _long_scores(df, score_cols, label).where(F.col("s").isNotNull() & F.col("_y").isin(0, 1))
    middles = [(i + 0.5) / steps for i in range(steps)]
    classes = {"pos": F.col("_y") == 1, "neg": F.col("_y") == 0}
    sketched = long.groupBy("score").agg(
        *(F.count_if(chosen).alias(f"n_{name}") for name, chosen in classes.items()),
        *(F.percentile_approx(F.when(chosen, F.col("s")), middles, accuracy).alias(name) for name, chosen in classes.items()),
    )

    def as_rows(name: str) -> Column:
        values = F.coalesce(F.col(name), F.array().cast("array<double>"))
        sides = [F.lit(int(name == side)).alias(side) for side in classes]
        return F.transform(values, lambda v: F.struct(v.alias("s"), *sides))

    group = F.struct("score", "n_pos", "n_neg").alias("_group")
    rows = sketched.select(group, F.inline(F.concat(*map(as_rows, classes))))
    counts = rows.groupBy("_group", "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    found = auc_from_counts(counts, "_group", "s", 1).select("_group.*", "auc")
    return _every_score(found, score_cols)


def classification_report(df: DataFrame, score_cols: Sequence[str], label: str = "label") -> DataFrame:
    """``model, label, support, predicted, precision, recall, f1, auc`` of each score column and label.

    Scores above 0.5 predict label 1, others 0.  Shares of nothing are 0.
    """
    says = (F.col("s") > 0.5).cast("int")
    counts = _long_scores(df, score_cols, label).groupBy("score").agg(*(
        F.count_if(chosen).alias(f"{name}{y}")
        for y in (0, 1)
        for name, chosen in (
            ("support", F.col("_y") == y), ("predicted", says == y), ("correct", (F.col("_y") == y) & (says == y)),
        )
    ))
    names = ("support", "predicted", "correct")
    sides = (F.struct(F.lit(y).alias("label"), *(F.coalesce(f"{n}{y}", F.lit(0)).alias(n) for n in names)) for y in (0, 1))
    rows = roc_auc(df, score_cols, label).join(counts, "score", "left").select("score", "auc", F.inline(F.array(*sides)))
    precision, recall = (safe_ratio(F.col("correct"), F.col(n)) for n in ("predicted", "support"))
    return rows.select(
        F.col("score").alias("model"), "label", "support", "predicted",
        precision.alias("precision"), recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"), "auc",
    )


def clipped(p: Column) -> Column:
    """Probability clipped to [1e-7, 1 - 1e-7]."""
    return F.least(F.greatest(p.cast("double"), F.lit(EPSILON)), F.lit(1.0 - EPSILON))


def binary_cross_entropy(p: Column, y: Column) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with ``p`` clipped."""
    q = clipped(p)
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def log_loss(df: DataFrame, p: str, y: str = "label", by: str = "subset") -> DataFrame:
    """``by, n, log_loss``: mean binary cross-entropy per group."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(binary_cross_entropy(F.col(p), F.col(y).cast("double"))).alias("log_loss"),
    )
