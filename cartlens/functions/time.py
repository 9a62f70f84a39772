"""Event time parsing and calendar parts.

All times are ``timestamp_ntz``: the log's UTC text is shifted by a fixed offset
to the shop's local wall clock, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of ``event_time`` in the log, e.g. ``2025-10-07 12:03:44 UTC``.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"


def parse_event_time(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss UTC`` text into a zone-less timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp_ntz(c, F.lit(EVENT_TIME_FORMAT))


def shift_to_local(ts: Column, hours: int = 4) -> Column:
    """Add a fixed offset in whole hours; there is no daylight saving."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Local calendar date and hour of day (0-23) of a zone-less timestamp."""
    return {"date": F.to_date(ts), "hour": F.hour(ts)}


def week_start(date: Column) -> Column:
    """The Sunday on or before ``date`` (weeks start on Sunday)."""
    return F.date_sub(date, F.dayofweek(date) - 1)
