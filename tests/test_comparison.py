"""Mixing and comparing models, with made-up scores in place of the attention model's."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalty.operators import metrics
from loyalty.plans import  features
from loyalty.sources import TableSet
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return TableSet.from_dir(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def sequence_scores(tables):
    """Scores that know a little about the label and nothing else."""
    noise = F.pmod(F.xxhash64("row_id"), F.lit(100)) / 100
    return features.stored_matrix(tables).select("row_id", (noise * 0.8 + F.coalesce("label", F.lit(0)) * 0.1).alias("prob"))


def plain_auc(label, score):
    pos, neg = score[label == 1], score[label == 0]
    return ((pos[:, None] > neg).mean() + (pos[:, None] >= neg).mean()) / 2


def test_report_figures(spark):
    rows = spark.createDataFrame([(1, 0.9, 0.1), (1, 0.2, 0.1), (0, 0.7, 0.1), (0, 0.5, 0.1)], "label int, some double, none double")
    found = {(r["model"], r["label"]): tuple(r)[2:] for r in metrics.classification_report(rows, ["some", "none"]).collect()}
    assert found["some", 1] == (2, 2, 0.5, 0.5, 0.5, 0.5)
    assert found["none", 1] == (2, 0, 0.0, 0.0, 0.0, 0.5)
    assert found["none", 0] == (2, 4, 0.5, 1.0, pytest.approx(2 / 3), 0.5)


def test_approximate_auc_stays_within_its_error(spark):
    rows = spark.range(30_000).select(
        (F.xxhash64("id") % 5 == 0).cast("int").alias("label"), F.pmod(F.xxhash64(F.col("id") + 3), F.lit(7)).alias("tied"), F.rand(1).alias("u")
    ).withColumn("smooth", F.col("u") + F.col("label") * 0.1)
    exact, rough = ({r["score"]: r for r in f(rows, ["tied", "smooth"]).collect()} for f in (metrics.roc_auc, metrics.approx_roc_auc))
    for name, r in exact.items():
        assert rough[name]["n_pos"] == r["n_pos"] and rough[name]["n_neg"] == r["n_neg"]
        assert abs(rough[name]["auc"] - r["auc"]) <= 0.0011
