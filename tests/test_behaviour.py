"""Behaviour that reference SQL cannot state: hand-worked rows, failures,
randomised splits, approximations, streaming, and the two models."""

from __future__ import annotations

import math
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from loyalty.plans import queries
from loyalty.streaming import FeatureStream
from tests.conftest import data_dir


def _write_tables(folder: str, log_rows, info_rows, train_rows, test_rows, samples_rows):
    """Write a tiny table set; every value here is made up for the test."""
    os.makedirs(folder, exist_ok=True)
    log = pa.table(
        {
            "user_id": pa.array([r[0] for r in log_rows], pa.int64()),
            "item_id": pa.array([r[1] for r in log_rows], pa.int32()),
            "cat_id": pa.array([r[2] for r in log_rows], pa.int32()),
            "seller_id": pa.array([r[3] for r in log_rows], pa.int32()),
            "brand_id": pa.array([r[4] for r in log_rows], pa.int32()),
            "time_stamp": pa.array([r[5] for r in log_rows], pa.string()),
            "action_type": pa.array([r[6] for r in log_rows], pa.int32()),
        }
    )
    pq.write_table(log, f"{folder}/user_log.parquet")
    pq.write_table(
        pa.table({"user_id": pa.array([r[0] for r in info_rows], pa.int64()),
                  "age_range": pa.array([r[1] for r in info_rows], pa.int8()),
                  "gender": pa.array([r[2] for r in info_rows], pa.int8())}),
        f"{folder}/user_info.parquet",
    )
    for name, rows, third, typ in [
        ("train_pairs", train_rows, "label", pa.int32()),
        ("test_pairs", test_rows, "prob", pa.float64()),
        ("pair_samples", samples_rows, "label", pa.int32()),
    ]:
        pq.write_table(
            pa.table({"user_id": pa.array([r[0] for r in rows], pa.int64()),
                      "merchant_id": pa.array([r[1] for r in rows], pa.int32()),
                      third: pa.array([r[2] for r in rows], typ)}),
            f"{folder}/{name}.parquet",
        )


# A hand-worked log: NULL brand, a time stamp without its leading zero,
# a user without a profile and a user whose profile codes are NULL.
LOG = [
    (10, 100, 1, 7, 5, "1111", 2),
    (10, 101, 1, 7, None, "0511", 0),
    (10, 100, 1, 7, 5, "1110", 0),
    (10, 200, 2, 30, 6, "820", 3),
    (2, 200, 2, 30, 6, "1111", 2),
    (2, 201, 3, 30, 6, "1041", 1),
    (33, 100, 1, 7, 5, "0601", 0),
]
INFO = [(10, 3, 1), (2, None, None)]
TRAIN = [(10, 7, 1), (2, 30, 0), (2, 30, 0)]
TEST = [(33, 30, None), (10, 30, None)]
SAMPLES = [(10, 7, 1), (2, 30, 0), (33, 7, -1), (10, 30, None), (33, 30, -1)]


@pytest.fixture()
def small(scratch_dir):
    folder = os.path.join(scratch_dir, "small")
    _write_tables(folder, LOG, INFO, TRAIN, TEST, SAMPLES)
    return folder


def test_hand_worked_features(spark, small):
    m = {r["row_id"]: r for r in queries.repeat_buyer_features(spark, small).collect()}
    assert sorted(m) == [0, 1, 2, 3, 4]
    r = m[0]  # user 10, merchant 7
    assert (r["u1"], r["u2"], r["u3"], r["u4"], r["u5"]) == (4, 3, 2, 2, 3)
    assert r["u6"] == pytest.approx(6.0)  # 05:11 .. 11:11
    assert (r["u7"], r["u8"], r["u9"], r["u10"], r["r1"]) == (2, 0, 1, 1, 0.5)
    assert (r["m1"], r["m2"], r["m10"]) == (4, 2, 1)
    assert (r["um1"], r["um4"], r["um5"], r["um7"]) == (3, 2, 2, 1)
    assert r["age_3"] == 1 and r["g_1"] == 1
    # Duplicate train rows stay, told apart by row_id.
    assert m[1]["user_id"] == m[2]["user_id"] == 2
    assert m[1]["age_0"] == 1 and m[1]["g_2"] == 1
    # User 33 has no profile; the pair (10, 30) has rows, the pair (33, 30) none.
    assert m[3]["age_0"] == 1 and m[3]["g_2"] == 1 and m[3]["um1"] == 0
    assert m[3]["label"] is None and m[3]["origin"] == "test"
    assert m[4]["um1"] == 1 and m[4]["r3"] == 0.0


def test_calendar_spans_count_days(spark, scratch_dir):
    # "1041" is a time of day but no day of the year.
    log = [(*r[:5], "1004" if r[5] == "1041" else r[5], r[6]) for r in LOG]
    _write_tables(scratch_dir, log, INFO, TRAIN, TEST, SAMPLES)
    rows = queries.calendar_span_features(spark, scratch_dir).collect()
    found = {(r["user_id"], r["merchant_id"]): (r["u11"], r["um10"]) for r in rows}
    # May 11 to November 11, August 20 alone, October 4 to November 11, and one day at another merchant.
    assert found == {(10, 7): (184, 184), (10, 30): (184, 0), (2, 30): (38, 38), (33, 30): (0, 0)}


def test_time_stamp_without_leading_zero(spark, small):
    parsed = {r["time_stamp"]: (r["hour"], r["minute"]) for r in queries.parse_time_stamps(spark, small).collect()}
    assert parsed["820"] == (8, 20) and parsed["0511"] == (5, 11) and parsed["1041"] == (10, 41)


def test_unreadable_time_stamp_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad_ts")
    _write_tables(folder, LOG + [(2, 5, 5, 30, 1, "2460", 0)], INFO, TRAIN, TEST, SAMPLES)
    with pytest.raises(Exception, match="unreadable time_stamp"):
        queries.user_features(spark, folder).collect()


def test_repeated_profile_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "dup_info")
    _write_tables(folder, LOG, INFO + [(10, 4, 0)], TRAIN, TEST, SAMPLES)
    with pytest.raises(Exception, match="occurs twice"):
        queries.candidate_pairs(spark, folder).collect()


def test_candidate_without_log_rows_fails_encoding(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "unlogged")
    _write_tables(folder, LOG, INFO, TRAIN + [(99, 7, 0)], TEST, SAMPLES)
    with pytest.raises(Exception, match="has no code"):
        queries.encoded_candidates(spark, folder).collect()


def test_history_cut_and_padding(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "long")
    rows = [(1, i, 1, 7 + (i % 3), 1, "0511", i % 4) for i in range(501)]
    rows += [(2, i, 1, 7, 1, "0511", 0) for i in range(499)]
    _write_tables(folder, rows, [], [(1, 7, 0)], [], [])
    hist = {r["user_id"]: r for r in queries.user_behaviour_history(spark, folder).collect()}
    assert len(hist[1]["hist_merchant_id"]) == 500 and 0 not in hist[1]["hist_merchant_id"]
    assert hist[1]["hist_action_type"][:4] == [1, 2, 3, 4]
    assert hist[2]["hist_merchant_id"][-1] == 0 and hist[2]["hist_merchant_id"][-2] != 0


def test_tree_holdout_is_exact_and_stable(spark):
    folder = data_dir("sf0.01")
    a = queries.tree_holdout_split(spark, folder).toPandas().sort_values("row_id")
    b = queries.tree_holdout_split(spark, folder).toPandas().sort_values("row_id")
    n = len(a)
    assert (a["subset"] == "validation").sum() == math.ceil(0.2 * n)
    assert list(a["subset"]) == list(b["subset"])


def test_approximate_distinct_counts_are_close(spark):
    folder = data_dir("sf0.01")
    exact = queries.user_distinct_counts(spark, folder).toPandas().set_index("user_id")
    approx = queries.approx_user_distinct_counts(spark, folder).toPandas().set_index("user_id")
    joined = exact.join(approx, rsuffix="_a")
    for c in ["u2", "u3", "u4", "u5"]:
        err = (joined[f"{c}_a"] - joined[c]).abs() / joined[c]
        assert (err <= 0.05).mean() >= 0.99 and err.max() <= 0.15
        assert (joined[f"{c}_a"] >= 1).all()


@pytest.mark.parametrize(
    ("grain", "keys"), [("merchant", ["merchant_id"]), ("pair", ["user_id", "merchant_id"])]
)
def test_approximate_merchant_and_pair_counts_are_close(spark, grain, keys):
    folder = data_dir("sf0.01")
    exact = getattr(queries, f"{grain}_distinct_counts")(spark, folder).toPandas().set_index(keys)
    approx = getattr(queries, f"approx_{grain}_distinct_counts")(spark, folder).toPandas().set_index(keys)
    assert len(exact) == len(approx)
    joined = exact.join(approx, rsuffix="_a")
    for c in exact.columns:
        err = (joined[f"{c}_a"] - joined[c]).abs() / joined[c]
        assert (err <= 0.05).mean() >= 0.99 and err.max() <= 0.15


def test_approximate_auc_is_close(spark):
    folder = data_dir("sf0.01")
    exact = {r["score"]: r["auc"] for r in queries.roc_auc(spark, folder).collect()}
    approx = {r["score"]: r["auc"] for r in queries.approx_roc_auc(spark, folder).collect()}
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.005


def test_auc_ties_and_single_class(spark):
    from loyalty.operators.metrics import roc_auc

    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.5), (0, 0.5)], "label int, s double")
    assert roc_auc(df, ["s"]).first()["auc"] == 0.5
    one = spark.createDataFrame([(1, 0.1), (1, 0.7)], "label int, s double")
    assert roc_auc(one, ["s"]).first()["auc"] is None


def _split_log(src: str, dest: str, parts: int) -> None:
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def test_streaming_matches_batch_across_batches_and_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    stream_dir = os.path.join(scratch_dir, "stream")
    all_parts = os.path.join(scratch_dir, "all")
    _split_log(f"{folder}/user_log.parquet", all_parts, 4)
    os.makedirs(stream_dir)
    files = sorted(os.listdir(all_parts))
    for f in files[:2]:
        os.link(os.path.join(all_parts, f), os.path.join(stream_dir, f))
    work = os.path.join(scratch_dir, "work")
    samples = spark.read.parquet(f"{folder}/pair_samples.parquet")
    FeatureStream(spark, work, ("user", "merchant", "history"), samples).run(stream_dir, 1)
    # Restart on the same work folder after more files arrived.
    for f in files[2:]:
        os.link(os.path.join(all_parts, f), os.path.join(stream_dir, f))
    stream = FeatureStream(spark, work, ("user", "merchant", "history"), samples)
    stream.run(stream_dir, 1)
    got = stream.table("user").toPandas().sort_values("user_id").reset_index(drop=True)
    want = queries.user_features(spark, folder).toPandas().sort_values("user_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)
    gm = stream.table("merchant").toPandas().sort_values("merchant_id").reset_index(drop=True)
    wm = queries.merchant_features(spark, folder).toPandas().sort_values("merchant_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(gm[wm.columns], wm, check_dtype=False)
    gh = {r["user_id"]: r["hist_seller_id"] for r in stream.table("history").collect()}
    log = pd.read_parquet(f"{folder}/user_log.parquet")
    for uid, grp in list(log.groupby("user_id", sort=False))[:20]:
        expect = list(grp["seller_id"][:500]) + [0] * max(0, 500 - len(grp))
        assert gh[uid] == expect
