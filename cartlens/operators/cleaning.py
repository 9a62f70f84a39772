"""The cleaned event log every analysis starts from, and row slicing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.time import calendar_parts, parse_event_time, shift_to_local
from cartlens.schema import CLEAN_EVENT_COLUMNS, RAW_EVENT_TYPES, require_columns

# Local-time cutoff of the month analysed: rows at or after it are dropped.
DEFAULT_END = dt.datetime(2025, 11, 1, 0, 0, 0)
DEFAULT_OFFSET_HOURS = 4


def clean_events(
    events: DataFrame,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
    end: dt.datetime = DEFAULT_END,
) -> DataFrame:
    """Parse ``event_time``, shift it to local time and keep rows before ``end``.

    The cutoff applies after the shift and there is no lower bound.  ``date`` and
    ``hour`` are the local calendar date and hour.  Other columns are copied as
    stored, repeated rows included.
    """
    require_columns(events, RAW_EVENT_TYPES, "event log")
    local = shift_to_local(parse_event_time("event_time"), offset_hours)
    parts = calendar_parts(F.col("event_time"))
    return (
        events.withColumn("event_time", local)
        .where(F.col("event_time") < F.lit(end).cast("timestamp_ntz"))
        .withColumns(parts)
        .select(*CLEAN_EVENT_COLUMNS)
    )


def filter_events(
    ev: DataFrame,
    types: Iterable[str] | None = None,
    users: Iterable[int] | DataFrame | None = None,
    products: Iterable[int] | None = None,
    dates: tuple[dt.date, dt.date] | Iterable[dt.date] | None = None,
    hours: Iterable[int] | None = None,
) -> DataFrame:
    """Slice the cleaned log; every condition is optional and omitted ones keep all rows.

    ``dates`` is either an inclusive ``(first, last)`` range or a collection of
    dates.  ``users`` may be a DataFrame with a ``user_id`` column, applied as a
    semi join so no id list passes through the driver.
    """
    cond: Column = F.lit(True)
    if types is not None:
        cond = cond & F.col("event_type").isin(list(types))
    if products is not None:
        cond = cond & F.col("product_id").isin(list(products))
    if hours is not None:
        cond = cond & F.col("hour").isin(list(hours))
    if dates is not None:
        if isinstance(dates, tuple) and len(dates) == 2:
            cond = cond & F.col("date").between(F.lit(dates[0]), F.lit(dates[1]))
        else:
            cond = cond & F.col("date").isin([F.lit(d) for d in dates])
    out = ev.where(cond)
    if users is not None:
        if isinstance(users, DataFrame):
            out = out.join(users.select("user_id").distinct(), "user_id", "left_semi")
        else:
            out = out.where(F.col("user_id").isin(list(users)))
    return out
