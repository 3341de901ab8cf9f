"""Join helpers: broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups (zones, payment codes, a calendar) are far below this; anything above
# it is joined by shuffle instead of being copied to every executor.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the side. A larger side is
    returned unmarked, so the planner falls back to a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_bounded(df: DataFrame, known_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count is known from its definition (a generated calendar)."""
    return F.broadcast(df) if known_rows <= max_rows else df
