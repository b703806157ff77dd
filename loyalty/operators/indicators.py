"""One-hot encoding of the profile codes over their documented levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loyalty import schemas


def one_hot(col: str, prefix: str, levels: Sequence[int]) -> list[Column]:
    """One 0/1 int column ``<prefix>_<level>`` per level; every level exists."""
    return [(F.col(col) == F.lit(v)).cast("int").alias(f"{prefix}_{v}") for v in levels]


def profile_indicators() -> list[Column]:
    """``age_0..age_8`` and ``g_0..g_2`` from filled ``age_range`` and ``gender``."""
    return one_hot("age_range", "age", schemas.AGE_LEVELS) + one_hot(
        "gender", "g", schemas.GENDER_LEVELS
    )
