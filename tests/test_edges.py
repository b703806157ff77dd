"""Edge cases with hand-worked results.  All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loyalty import schemas
from loyalty.functions.timeparse import hour_of, month_day_date
from loyalty.operators import metrics
from loyalty.sources.tables import read_table
from loyalty.streaming import FeatureStream


@pytest.mark.parametrize("reading", [hour_of, month_day_date])
def test_a_time_stamp_that_ends_in_a_line_feed_fails(spark, reading):
    made = spark.createDataFrame([("0511\n",)], "t string")
    with pytest.raises(Exception, match="time_stamp"):
        made.select(reading(F.col("t"))).collect()


def test_csv_keeps_missing_codes_and_leading_zeros(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log.csv")
    with open(path, "w") as f:
        f.write("user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type\n1,2,3,4,,0511,0\n1,2,3,4,5.0,511,2\n")
    rows = read_table(spark, path, schemas.USER_LOG, "csv").orderBy("action_type").collect()
    assert [(r["brand_id"], r["time_stamp"]) for r in rows] == [(None, "0511"), (5, "511")]


def test_a_missing_column_is_an_error_but_the_placeholder_is_not(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pairs.parquet")
    spark.createDataFrame([(1, 2)], "user_id long, merchant_id int").write.parquet(path)
    assert read_table(spark, path, schemas.TEST_PAIRS).first()["prob"] is None
    with pytest.raises(ValueError, match="label"):
        read_table(spark, path, schemas.TRAIN_PAIRS)


def test_approximate_auc_with_rare_positives_just_above_a_tie(spark):
    ties = spark.range(50_000).select(F.lit(0).alias("label"), F.lit(1.0).alias("a"), (F.col("id") % 7).alias("b"))
    above = spark.range(60).select(F.lit(1).alias("label"), (F.lit(1.0) + F.col("id") / 1e6 + 1e-6).alias("a"), F.lit(3))
    made = ties.union(above)
    exact = {r["score"]: r["auc"] for r in metrics.roc_auc(made, ["a", "b"]).collect()}
    near = {r["score"]: r["auc"] for r in metrics.approx_roc_auc(made, ["a", "b"]).collect()}
    assert exact["a"] == 1.0
    assert near == pytest.approx(exact, abs=0.005)


def test_auc_without_rows_reports_every_score(spark):
    empty = spark.createDataFrame([], "label int, a double, b double")
    for auc in (metrics.roc_auc, metrics.approx_roc_auc):
        assert {tuple(r) for r in auc(empty, ["a", "b"]).collect()} == {("a", 0, 0, None), ("b", 0, 0, None)}


def test_merchant_stream_needs_neither_samples_nor_times(spark, scratch_dir):
    log = spark.createDataFrame([(1, 2, 3, 4, None, "unreadable", 0)], schemas.USER_LOG)
    stream = FeatureStream(spark, os.path.join(scratch_dir, "state"), outputs=("merchant",))
    stream.process(log.withColumn("_order", F.struct(F.lit("a").alias("path"), F.lit(0).cast("long").alias("row"))), 0)
    row = stream.table("merchant").first()
    assert (row["merchant_id"], row["m1"], row["m10"]) == (4, 1, 0)
