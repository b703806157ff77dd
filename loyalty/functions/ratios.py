"""Guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the divisor is 0 or NULL.

    Purchase-to-click ratios must never be infinite or missing: a shopper
    with purchases but no clicks gets 0.
    """
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )
