"""Date arithmetic for run dates and sales weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pricing window: 35 days ending 57 weeks before the run date (half-open).
LAG_WEEKS = 57
SPAN_WEEKS = 5


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``yyyy-MM-dd`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def window_bounds(as_of: str | dt.date, lag_weeks: int = LAG_WEEKS,
                  span_weeks: int = SPAN_WEEKS) -> tuple[dt.date, dt.date]:
    """``(lo, hi)`` of the half-open window ``lo <= date < hi`` for a run date."""
    day = as_date(as_of)
    hi = day - dt.timedelta(weeks=lag_weeks)
    lo = hi - dt.timedelta(weeks=span_weeks)
    return lo, hi


def weekly_dates(start: str | dt.date, end: str | dt.date, step_days: int = 7) -> list[dt.date]:
    """``start, start + step, ...`` up to and including ``end``."""
    first, last = as_date(start), as_date(end)
    out = []
    day = first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=step_days)
    return out


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_trunc("week", c).cast("date")
