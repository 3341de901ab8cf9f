"""What a later delivery changes in figures that were already published."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.clock import ntz
from faretrail.functions.money import as_cents, finish_sum


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per pickup month, the steps from the revenue of fact ``before`` to that of fact ``after``.

    Trips match by ``trip_id``, which fixes the month, and no trip of ``before`` may be
    missing from ``after``. Late trips are only in ``after``; corrected trips have another
    total. Totals count in whole cents, NULL as 0, so before + late + change = after exactly.
    """
    total = F.coalesce(as_cents("total_amount"), F.lit(0).cast("decimal(20,2)"))
    old = before.select("trip_id", total.alias("_old"))
    new = after.select("trip_id", F.date_format("pickup_date_id", "yyyy-MM").alias("year_month"), total.alias("_new"))
    late = F.col("_old").isNull()

    def amount(value: Column) -> Column:
        return finish_sum(F.coalesce(F.sum(value), F.lit(0)))

    return (
        new.join(old, "trip_id", "left")
        .groupBy("year_month")
        .agg(
            F.count_if(~late).alias("trips_before"),
            F.count_if(late).alias("late_trips"),
            F.count_if(F.col("_old") != F.col("_new")).alias("corrected_trips"),
            F.count(F.lit(1)).alias("trips_after"),
            amount(F.col("_old")).alias("revenue_before"),
            amount(F.when(late, F.col("_new"))).alias("late_revenue"),
            amount(F.col("_new") - F.col("_old")).alias("correction_change"),
            amount(F.col("_new")).alias("revenue_after"),
        )
        .orderBy("year_month")
    )


def misses_by_day(misses: DataFrame) -> DataFrame:
    """Missing and stale trips per pickup date, in date order; dates without either are left out."""
    return (
        misses.where(F.col("miss_kind").isin("missing", "stale"))
        .groupBy(F.to_date("pickup_at").alias("pickup_date"))
        .agg(
            F.count_if(F.col("miss_kind") == "missing").alias("missing_trips"),
            F.count_if(F.col("miss_kind") == "stale").alias("stale_trips"),
        )
        .orderBy("pickup_date")
    )


def revenue_as_known(history: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """Per instant and pickup month, the trips and revenue that the type-2 ``history`` held at that instant.

    A version counts from the first instant at or after its ``valid_from`` up to the last one
    before its ``valid_to``. Both ends are summed per month before the running totals, so the
    history is read once, whatever the number of instants. Months not yet known are left out.
    """
    at = F.array(*[ntz(i) for i in sorted(instants)])

    def first_from(col: str) -> Column:
        return F.array_min(F.filter(at, lambda i: i >= F.col(col)))

    ends = F.array(
        F.struct(first_from("valid_from").alias("known_at"), F.lit(1).alias("sign")),
        F.struct(first_from("valid_to").alias("known_at"), F.lit(-1).alias("sign")),
    )
    changes = (
        history.select(F.date_format("pickup_at", "yyyy-MM").alias("year_month"), as_cents("total_amount").alias("_total"), F.inline(ends))
        .where(F.col("known_at").isNotNull())
        .groupBy("year_month", "known_at")
        .agg(
            F.sum("sign").alias("trips"),
            F.sum(F.when(F.col("_total").isNotNull(), F.col("sign"))).alias("priced"),
            F.sum(F.col("_total") * F.col("sign")).alias("revenue"),
        )
    )
    every = changes.select("year_month").distinct().select("year_month", F.explode(at).alias("known_at"))
    so_far = Window.partitionBy("year_month").orderBy("known_at")
    running = every.join(changes, ["year_month", "known_at"], "left").select(
        "known_at", "year_month",
        F.sum("trips").over(so_far).alias("trip_count"),
        F.sum("priced").over(so_far).alias("_priced"),
        F.sum("revenue").over(so_far).alias("_revenue"),
    )
    return running.where(F.col("trip_count") > 0).select(
        "known_at", "year_month", "trip_count", finish_sum(F.when(F.col("_priced") > 0, F.col("_revenue"))).alias("total_revenue")
    )
