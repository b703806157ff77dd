"""The per-candidate feature matrix.

The cleaned log is brought together by shopper once, which gives the profiles of
shoppers and of their pairs; those of merchants are counted where the log lies.  The
candidates get their profile codes, and three left joins attach the profiles.
Candidates without log rows keep zeros.
Adaptive execution broadcasts the merchant profile (a bounded catalogue) once its
measured size is known and splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty import schemas
from loyalty.operators import cleaning, indicators, profiles
from loyalty.session import stored
from loyalty.sources import TableSet

MATRIX_KEYS = ["row_id", "user_id", "merchant_id", "label", "origin"]


def attach_profiles(
    candidates: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    pairs: DataFrame,
    keys: Sequence[str] = MATRIX_KEYS,
    as_of: Sequence[str] = (),
) -> DataFrame:
    """The feature matrix of ``candidates`` (see :func:`cleaning.candidate_pairs`) from the three profiles.

    Columns: the ``keys``, u1-u10, m1-m10, um1-um9, r1-r3, age_0-age_8, g_0-g_2.
    Shoppers and merchants that have a profile for each day are joined by the day's
    column too, named in ``as_of``.
    """
    joined = (
        candidates.join(users, ["user_id", *as_of], "left")
        .join(merchants, ["merchant_id", *as_of], "left")
        .join(pairs, ["user_id", "merchant_id"], "left")
    )

    def filled(name: str):
        zero = F.lit(0.0) if name in schemas.DOUBLE_FEATURES else F.lit(0).cast("bigint")
        return F.coalesce(F.col(name), zero).alias(name)

    counts = schemas.USER_FEATURES + schemas.MERCHANT_FEATURES + schemas.PAIR_FEATURES
    return joined.select(
        *keys,
        *[filled(c) for c in counts + schemas.RATIO_FEATURES],
        *indicators.profile_indicators(),
    )


def logged_shoppers(tables: TableSet) -> DataFrame:
    """The profile of every shopper in the log with those of its pairs, stored once for ``tables``."""
    if "shoppers" not in tables._cache:
        log = cleaning.clean_log(tables.raw("user_log")).repartition("user_id")
        tables._cache["shoppers"] = stored(profiles.shopper_profile(profiles.events(log)))
    return tables._cache["shoppers"]


def feature_matrix(tables: TableSet, few: bool = False) -> DataFrame:
    """Feature matrix of the train and test candidates of ``tables``.

    With ``few``, each profile is taken from the log itself, which is faster for a query
    that needs only counts: Spark then leaves out all other measures.
    """
    candidates = cleaning.candidate_pairs(tables.candidates_raw(), tables.raw("user_info"))
    log = cleaning.clean_log(tables.raw("user_log"))
    merchants = profiles.merchant_profile(profiles.events(log), profiles.negative_samples(tables.raw("pair_samples")))
    # Only candidate pairs need pair features.
    wanted = candidates.select("user_id", "merchant_id").distinct()
    if few:
        rows = profiles.events(log)
        pairs = profiles.pair_profile(rows.join(wanted, ["user_id", "merchant_id"], "left_semi"))
        return attach_profiles(candidates, profiles.user_profile(rows), merchants, pairs)
    shoppers = logged_shoppers(tables)
    pairs = shoppers.select("user_id", F.inline("pairs"))
    return attach_profiles(candidates, shoppers.drop("pairs"), merchants, pairs)


def stored_matrix(tables: TableSet) -> DataFrame:
    """:func:`feature_matrix`, computed and stored once for ``tables``."""
    if "matrix" not in tables._cache:
        tables._cache["matrix"] = stored(feature_matrix(tables))
    return tables._cache["matrix"]
