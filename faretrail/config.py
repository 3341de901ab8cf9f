"""Build settings shared by the cleansing filter, the calendar and the incremental load.

One period feeds the staging filter, the quarantine and the calendar, so the
fact's inner join to the calendar can never silently drop a staged trip.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class BuildConfig:
    """Period of valid pickups ``[period_start, period_end)``, trip limits and look-back."""

    period_start: dt.date = dt.date(2024, 1, 1)
    period_end: dt.date = dt.date(2025, 1, 1)
    max_duration_hours: int = 3
    lookback_days: int = 3

    @property
    def period_days(self) -> int:
        return (self.period_end - self.period_start).days


DEFAULT_CONFIG = BuildConfig()
