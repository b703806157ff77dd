"""Cleaning of the log and assembly of the candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty import schemas
from loyalty.functions.timeparse import event_time, hour_of, minute_of, minute_of_day

CLEAN_LOG_COLUMNS = [
    "log_seq",
    "user_id",
    "item_id",
    "cat_id",
    "merchant_id",
    "brand_id",
    "event_time",
    "action_type",
]


def clean_log(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed log -> cleaned log (``log_seq`` is kept when present, and so are the columns in ``keep``).

    ``seller_id`` becomes ``merchant_id``; a missing brand becomes brand 0 (so
    "unknown" counts as one distinct brand); ``time_stamp`` becomes
    ``event_time``, the time of day on 1900-01-01 (unreadable text fails the
    job).  Rows are never deduplicated.
    """
    order = ["log_seq"] if "log_seq" in log.columns else []
    return log.select(
        *order,
        *keep,
        "user_id",
        "item_id",
        "cat_id",
        F.col("seller_id").alias("merchant_id"),
        F.coalesce(F.col("brand_id"), F.lit(0)).alias("brand_id"),
        event_time(minute_of_day(F.col("time_stamp"))).alias("event_time"),
        "action_type",
    )


def parse_time_stamps(log: DataFrame) -> DataFrame:
    """One row per distinct ``time_stamp`` text with its parsed time of day."""
    ts = F.col("time_stamp")
    return (
        log.select("time_stamp")
        .distinct()
        .select(
            "time_stamp",
            hour_of(ts).alias("hour"),
            minute_of(ts).alias("minute"),
            event_time(minute_of_day(ts)).alias("event_time"),
        )
    )


def unique_profiles(user_info: DataFrame) -> DataFrame:
    """Profiles keyed by ``user_id``; a user_id present twice fails the job.

    The check is an aggregation on the key, so it runs distributed and its
    output is already partitioned for the join to the candidates.
    """
    grouped = user_info.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("age_range").alias("_age"),
        F.max("gender").alias("_gender"),
    )
    dup = F.col("_rows") > 1
    message = F.concat(F.lit("user_id occurs twice in user_info: "), F.col("user_id").cast("string"))
    return grouped.select(
        "user_id",
        F.when(dup, F.raise_error(message)).otherwise(F.col("_age")).cast("tinyint").alias("age_range"),
        F.when(dup, F.raise_error(message)).otherwise(F.col("_gender")).cast("tinyint").alias("gender"),
    )


def with_profile_codes(rows: DataFrame, user_info: DataFrame) -> DataFrame:
    """``rows`` with the ``age_range`` and ``gender`` of their ``user_id``.

    A NULL code or a user without a profile gives age_range 0 and gender 2.
    """
    return rows.join(unique_profiles(user_info), "user_id", "left").select(
        *rows.columns,
        F.coalesce("age_range", F.lit(schemas.AGE_UNKNOWN)).cast("tinyint").alias("age_range"),
        F.coalesce("gender", F.lit(schemas.GENDER_UNKNOWN)).cast("tinyint").alias("gender"),
    )


def candidate_pairs(candidates: DataFrame, user_info: DataFrame) -> DataFrame:
    """Numbered candidates + profile codes with the unknown defaults filled.

    Duplicate candidate rows stay, told apart by ``row_id``.
    """
    return with_profile_codes(candidates.select("row_id", "user_id", "merchant_id", "label", "origin"), user_info)
