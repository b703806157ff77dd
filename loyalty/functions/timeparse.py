"""Parsing of the log's ``time_stamp`` text.

The log stores the day of an event as month-day text (``0511``); about 1% of
values lost their leading zero (``511``).  Two readings are offered:

* time of day: the text read as hour then minute, each one or two digits,
  the hour preferring two digits, as the ``%H%M`` format of ``strptime``
  does.  ``0511`` and ``511`` are 05:11, ``111`` is 11:01.  All events land on
  1900-01-01, so spans stay below 24 hours.
* calendar date: the text read as month then day of a non-leap year, the
  month preferring two digits (``%m%d``).

Text that does not parse fails the job; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hour (0-23, two digits preferred) then minute (0-59), one or two digits each.
HOUR_MINUTE_PATTERN = r"^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])\z"

#: Month (1-12, two digits preferred) then day (1-31).
MONTH_DAY_PATTERN = r"^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])\z"

#: Non-leap year on which month-day text is placed.
CALENDAR_YEAR = 2001


def _fail(message: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(text, F.lit("NULL"))))


def _hour_minute(ts: Column) -> tuple[Column, Column]:
    """Hour and minute of text already known to match the pattern.

    One validating regex per row; the split itself is substring arithmetic.
    Four characters are HHMM; three are HHM when HH is a valid hour, else HMM;
    two are HM -- the split the pattern's preference for a two-digit hour
    picks.
    """
    n = F.length(ts)
    two = F.substring(ts, 1, 2).cast("int")
    hour = (
        F.when(n == 4, two)
        .when((n == 3) & (two <= 23), two)
        .otherwise(F.substring(ts, 1, 1).cast("int"))
    )
    minute = (
        F.when(n == 4, F.substring(ts, 3, 2).cast("int"))
        .when((n == 3) & (two <= 23), F.substring(ts, 3, 1).cast("int"))
        .when(n == 3, F.substring(ts, 2, 2).cast("int"))
        .otherwise(F.substring(ts, 2, 1).cast("int"))
    )
    return hour, minute


def _parsed(ts: Column, value: Column) -> Column:
    return F.when(ts.isNull(), F.lit(None).cast("int")).when(
        ts.rlike(HOUR_MINUTE_PATTERN), value
    ).otherwise(_fail("unreadable time_stamp: ", ts))


def hour_of(ts: Column) -> Column:
    """Hour of ``ts`` read as ``%H%M``; NULL for NULL, error for bad text."""
    return _parsed(ts, _hour_minute(ts)[0])


def minute_of(ts: Column) -> Column:
    """Minute of ``ts`` read as ``%H%M``; NULL for NULL, error for bad text."""
    return _parsed(ts, _hour_minute(ts)[1])


def minute_of_day(ts: Column) -> Column:
    """Minutes since midnight of ``ts`` read as ``%H%M``."""
    hour, minute = _hour_minute(ts)
    return _parsed(ts, hour * 60 + minute)


def event_time(minutes: Column) -> Column:
    """``timestamp_ntz`` on 1900-01-01 at ``minutes`` after midnight."""
    return F.make_timestamp_ntz(
        F.lit(1900),
        F.lit(1),
        F.lit(1),
        F.floor(minutes / 60).cast("int"),
        (minutes % 60).cast("int"),
        F.lit(0),
    )


def month_day_date(ts: Column) -> Column:
    """``ts`` read as ``%m%d`` of :data:`CALENDAR_YEAR`; error if not a real date."""
    month = F.regexp_extract(ts, MONTH_DAY_PATTERN, 1).cast("int")
    day = F.regexp_extract(ts, MONTH_DAY_PATTERN, 2).cast("int")
    first_of_month = F.make_date(F.lit(CALENDAR_YEAR), month, F.lit(1))
    return F.when(ts.isNull(), F.lit(None).cast("date")).when(
        ts.rlike(MONTH_DAY_PATTERN) & (day <= F.dayofmonth(F.last_day(first_of_month))),
        F.make_date(F.lit(CALENDAR_YEAR), month, day),
    ).otherwise(_fail("time_stamp is not a month-day date: ", ts))
