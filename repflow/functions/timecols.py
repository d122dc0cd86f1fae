"""Time helpers: integer microseconds and leaderboard window cutoffs.

Signal times are compared in whole microseconds so that grid points, window
edges and gaps do not depend on floating-point noise in seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(seconds: Column) -> Column:
    """Seconds (double) to whole microseconds (bigint), rounded half up."""
    return F.round(seconds * F.lit(1_000_000.0)).cast("bigint")


def from_micros(micros: Column) -> Column:
    return micros.cast("double") / F.lit(1_000_000.0)


def as_utc(moment: dt.datetime) -> dt.datetime:
    """The same moment with time zone UTC; a time without a zone is read as UTC.

    Calendar days and months are then those of UTC, wherever the driver runs.
    """
    if moment.tzinfo is None:
        return moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def month_cutoff(as_of: dt.datetime) -> dt.datetime:
    """One calendar month back with day overflow carried forward.

    The day number is kept and counted from the first of the previous month,
    so 31 March gives 3 March (28 days in February) rather than 28 February.
    The time of day is kept.
    """
    year, month = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    first = as_of.replace(year=year, month=month, day=1)
    return first + dt.timedelta(days=as_of.day - 1)


def window_cutoff(as_of: dt.datetime, window: str | None) -> dt.datetime:
    """Inclusive lower bound of a leaderboard window ending at ``as_of``.

    ``30s`` and ``minute`` step back 30 and 60 seconds; every other key,
    ``month`` included, means one calendar month (``month_cutoff``).
    """
    if window == "30s":
        return as_of - dt.timedelta(seconds=30)
    if window == "minute":
        return as_of - dt.timedelta(minutes=1)
    return month_cutoff(as_of)
