"""Importance of tree inputs on made-up rows with a planted label."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalty.operators import importance

INPUTS = ["strong", "weak", "constant", "noise"]


@pytest.fixture(scope="module")
def rows(spark):
    made = spark.range(3000).select(
        F.col("id").alias("row_id"),
        (F.xxhash64("id") % 100).alias("strong"),
        (F.xxhash64(F.col("id") + 7) % 10).alias("weak"),
        F.lit(4).alias("constant"),
        (F.xxhash64(F.col("id") + 99) % 50).alias("noise"),
    )
    return made.withColumn("label", (F.col("strong") + 3 * F.col("weak") > 20).cast("int")).repartition(4).persist()


def plain_auc(label, score):
    pos, neg = score[label == 1], score[label == 0]
    return ((pos[:, None] > neg).mean() + (pos[:, None] >= neg).mean()) / 2


def test_each_row_gets_another_rows_values_and_all_are_used_once(rows):
    paired = importance.with_partners(rows, ["row_id", "strong"]).select("row_id", "_partner.row_id").collect()
    own, other = zip(*paired)
    assert sorted(own) == sorted(other) == list(range(3000))
    assert all(a != b for a, b in paired)
    assert len({b - a for a, b in paired}) > 1000
