"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from loyalty.functions.timeparse import (
    event_time,
    hour_of,
    minute_of,
    minute_of_day,
    month_day_date,
)
from loyalty.functions.ratios import safe_ratio

__all__ = [
    "event_time",
    "hour_of",
    "minute_of",
    "minute_of_day",
    "month_day_date",
    "safe_ratio",
]
