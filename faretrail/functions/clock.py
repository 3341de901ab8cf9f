"""Time literals that stay wall-clock (no session time zone) and keep pushdown working."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal. Casting text keeps it free of the session zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


def hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def days(n: int) -> Column:
    return F.make_dt_interval(days=F.lit(n))


def epoch_seconds(col: str | Column) -> Column:
    """Whole epoch seconds of a wall-clock timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_timestamp(c)
