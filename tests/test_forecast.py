"""Merchant forecasts over hand-worked pairs."""

from __future__ import annotations

from loyalty.operators.forecast import merchant_returns


def test_known_pairs_win_and_copies_count_once(spark):
    known = spark.createDataFrame(
        [(1, 10, 1), (1, 10, 1), (2, 10, 0), (3, 20, 0)], "user_id bigint, merchant_id int, label int"
    )
    scored = spark.createDataFrame(
        [(2, 10, 0.9), (4, 10, 0.5), (4, 10, 0.5), (5, 30, 0.25)], "user_id bigint, merchant_id int, prob double"
    )
    rows = {r["merchant_id"]: tuple(r)[1:] for r in merchant_returns(known, scored).collect()}
    assert rows == {10: (2, 1, 1, 0.5, 0.5), 20: (1, 0, 0, 0.0, 0.0), 30: (0, 0, 1, 0.25, 0.25)}
