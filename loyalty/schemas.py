"""Declared schemas of the input tables.

Inputs are always read with these types and bound by column name, never by
position, so a reordered file still lands in the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("cat_id", T.IntegerType()),
        T.StructField("seller_id", T.IntegerType()),
        T.StructField("brand_id", T.IntegerType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_range", T.ByteType()),
        T.StructField("gender", T.ByteType()),
    ]
)

TRAIN_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
    ]
)

TEST_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

PAIR_SAMPLES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
    ]
)

#: Table name -> declared schema.
TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "pair_samples": PAIR_SAMPLES,
}

#: Columns without which a row means nothing; text files must give them a value.
REQUIRED = {"user_id", "item_id", "cat_id", "seller_id", "merchant_id", "action_type"}

#: Action codes of the log.
CLICK, ADD_TO_CART, PURCHASE, FAVOURITE = 0, 1, 2, 3
ACTIONS = (CLICK, ADD_TO_CART, PURCHASE, FAVOURITE)

#: Documented profile levels: age_range 0-8 (0 unknown), gender 0-2 (2 unknown).
AGE_LEVELS = tuple(range(9))
GENDER_LEVELS = tuple(range(3))
AGE_UNKNOWN = 0
GENDER_UNKNOWN = 2

USER_FEATURES = ["u1", "u2", "u3", "u4", "u5", "u6", "u7", "u8", "u9", "u10"]
MERCHANT_FEATURES = ["m1", "m2", "m3", "m4", "m5", "m6", "m7", "m8", "m9", "m10"]
PAIR_FEATURES = ["um1", "um2", "um3", "um4", "um5", "um6", "um7", "um8", "um9"]
RATIO_FEATURES = ["r1", "r2", "r3"]
AGE_INDICATORS = [f"age_{k}" for k in AGE_LEVELS]
GENDER_INDICATORS = [f"g_{k}" for k in GENDER_LEVELS]

#: The 44 dense features of the candidate matrix, in matrix order.
DENSE_FEATURES = (
    USER_FEATURES
    + MERCHANT_FEATURES
    + PAIR_FEATURES
    + RATIO_FEATURES
    + AGE_INDICATORS
    + GENDER_INDICATORS
)

#: Features holding doubles; the other count features are bigints.
DOUBLE_FEATURES = {"u6", "um9", "r1", "r2", "r3"}
