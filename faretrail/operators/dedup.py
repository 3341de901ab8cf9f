"""Keep one row per key: the latest copy under a total, deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.schema import BRONZE_COLUMNS

FIRST_TIE_BREAKS = ["_ingested_at", "_source_file", "total_amount"]


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order_by``.

    Planned as a ``row_number() == 1`` window. Rows dealt by some of the ``keys`` stay
    where they are. Others are shuffled, and Catalyst then inserts a group limit on both
    sides of the shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_over_time(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], known_from: str, compared: Sequence[str]) -> DataFrame:
    """Every row that was the first of its ``keys`` under ``order_by`` from its ``known_from`` on.

    The added column ``known_to`` says when the next such row took its place; NULL if none did.
    Successive rows that agree in the ``compared`` columns count as one, the earliest. All
    steps use one window, so rows are sorted once.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    better = F.min(known_from).over(w.rowsBetween(Window.unboundedPreceding, -1))
    was_first = df.withColumn("known_to", better).where(F.col("known_to").isNull() | (F.col(known_from) < F.col("known_to")))
    # What is first later comes before what was first earlier.
    values = F.struct(*compared)
    changed = was_first.withColumn("_changed", ~values.eqNullSafe(F.lead(values).over(w))).where("_changed").drop("_changed")
    return changed.withColumn("known_to", F.lag(known_from).over(w))


def latest_copy_order(columns: Sequence[str] = BRONZE_COLUMNS) -> list[Column]:
    """Newest load first; ties by source file, then total, then every other bronze column.

    All descending with NULL lowest, so repeated copies of a trip resolve the same
    way whatever the row order of the input.
    """
    rest = [c for c in columns if c not in FIRST_TIE_BREAKS]
    return [F.col(c).desc_nulls_last() for c in FIRST_TIE_BREAKS + rest]
