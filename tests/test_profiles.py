"""Profiles of shoppers and pairs count distinct ids without shuffling the log for each of them."""

from __future__ import annotations

import datetime

import pytest

from loyalty.operators import profiles
from loyalty.plans import features
from loyalty.sources import TableSet
from loyalty.streaming.features import FeatureStream, grain_features
from tests.conftest import data_dir

KEYS = {"user": ["user_id"], "pair": ["user_id", "merchant_id"]}


def _log(spark):
    """Two shoppers; items, categories and brands that recur across merchants, and a row that occurs twice."""
    noon = datetime.datetime(1900, 1, 1, 12)
    rows = [(1, 10, 5, 7, 0), (1, 10, 5, 7, 0), (1, 11, 5, 7, 2), (1, 10, 6, 7, 3), (2, 12, 5, 8, 0)]
    return spark.createDataFrame(
        [(u, i, c, m, i % 2, noon, a) for u, i, c, m, a in rows] + [(1, 10, 6, 9, 0, None, 0)],
        "user_id long, item_id int, cat_id int, merchant_id int, brand_id int, event_time timestamp, action_type int",
    )


def _shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan
    return plan.count("Exchange ")


@pytest.mark.parametrize("grain", KEYS)
def test_profile_takes_one_shuffle(spark, capsys, grain):
    rows = profiles.events(_log(spark).repartition(*KEYS[grain]))
    profile = profiles.user_profile(rows) if grain == "user" else profiles.pair_profile(rows)
    assert _shuffles(profile, capsys) == 1


@pytest.mark.parametrize("grain", KEYS)
def test_streamed_profile_takes_one_shuffle(spark, capsys, grain):
    assert _shuffles(grain_features(profiles.events(_log(spark)), grain), capsys) == 1


@pytest.mark.parametrize("grain", KEYS)
def test_distinct_ids_take_one_shuffle(spark, capsys, grain):
    found = profiles.distinct_ids(_log(spark), KEYS[grain], {"items": "item_id", "brands": "brand_id"})
    assert _shuffles(found, capsys) == 1
    first = found.where("user_id = 1").orderBy(*KEYS[grain]).first()
    assert (first["items"], first["brands"]) == (2, 2)


def test_ids_seen_at_several_merchants_count_once_for_the_shopper(spark):
    first, second = profiles.shopper_profile(profiles.events(_log(spark))).orderBy("user_id").collect()
    assert [first[f"u{i}"] for i in range(1, 6)] == [5, 2, 2, 2, 2]
    assert [second[f"u{i}"] for i in range(1, 6)] == [1, 1, 1, 1, 1]
    pairs = {p["merchant_id"]: [p[f"um{i}"] for i in range(1, 5)] for p in first["pairs"]}
    assert pairs == {7: [4, 2, 2, 2], 9: [1, 1, 1, 1]}


def test_matrix_brings_the_log_together_by_shopper_once(spark):
    tables = TableSet.from_dir(spark, data_dir("sf0.001"))
    features.feature_matrix(tables)
    shoppers = features.logged_shoppers(tables)
    assert shoppers is features.logged_shoppers(tables)
    assert shoppers.count() == tables.raw("user_log").select("user_id").distinct().count()


def test_streamed_histories_keep_one_row_for_each_shopper(spark, scratch_dir):
    stream = FeatureStream(spark, scratch_dir, ("history",), history_length=3)
    batches = [[(1, 7, 0, 0), (1, 8, 2, 1), (2, 7, 1, 2)], [(1, 9, 3, 3), (1, 7, 0, 4), (3, 9, 2, 5)]]
    for number, rows in enumerate(batches):
        log = "user_id long, seller_id int, action_type int, _order struct<path: string, row: long>"
        stream.process(spark.createDataFrame([(u, s, a, ("log", i)) for u, s, a, i in rows], log), number)
    found = {r["user_id"]: (r["hist_seller_id"], r["hist_action_type"]) for r in stream.table("history").collect()}
    assert found == {1: ([7, 8, 9], [1, 3, 4]), 2: ([7, 0, 0], [2, 0, 0]), 3: ([9, 0, 0], [3, 0, 0])}
    assert stream.table("history_state").count() == 3
