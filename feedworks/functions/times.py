"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import trim_ctl

# Day-first meter time: day/month/year hour:minute on a 24-hour clock; one or
# two digits for day, month and hour, four for the year, two for the minute.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
# A redundant 12-hour marker that may follow the time.
AM_PM_SUFFIX = r" (AM|PM)$"


def reading_time(c: Column) -> Column:
    """Parse a day-first meter time as a UTC timestamp; NULL when it is not a
    real date and time.  A trailing `` AM``/`` PM`` is ignored (the clock is
    24-hour), and the month is never read as minutes.

    The calendar date is validated by a cast; the instant is computed
    from the day number and the clock, so no time zone is consulted.
    """
    s = F.regexp_replace(trim_ctl(c), AM_PM_SUFFIX, "")
    parts = F.split(s, "[/ :]")
    # A cast reads such a date faster than a date pattern does; the form is checked below.
    day = F.concat_ws("-", F.get(parts, 2), F.get(parts, 1), F.get(parts, 0)).try_cast("date")
    hour, minute = F.get(parts, 3).try_cast("int"), F.get(parts, 4).try_cast("int")
    seconds = F.unix_date(day).cast("bigint") * 86400 + hour * 3600 + minute * 60
    return F.when(s.rlike(DAY_FIRST) & (hour < 24) & (minute < 60), F.timestamp_seconds(seconds))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def interval_seconds(interval: str) -> int:
    """The length of an interval such as ``40 seconds``, ``15 minutes`` or ``1 hour``."""
    number, unit = interval.split()
    return int(number) * {"second": 1, "minute": 60, "hour": 3600}[unit.removesuffix("s")]


def slot_number(ts: str, slide: str) -> Column:
    """Which multiple of ``slide`` since the epoch a timestamp last passed."""
    return F.floor(F.unix_seconds(ts) / F.lit(interval_seconds(slide))).cast("bigint")
