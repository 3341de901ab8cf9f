"""Derived trip metrics and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.clock import epoch_seconds
from faretrail.functions.joins import broadcast_bounded
from faretrail.functions.money import rounded_quotient
from faretrail.schema import FACT_COLUMNS


def metric_columns() -> dict:
    """Duration in minutes, amount per mile and tip percentage, rounded half up to 2 places.

    Duration is exact: whole epoch seconds apart, divided by 60. The two ratios
    are double quotients rounded on their shortest decimal text (1.005 -> 1.01),
    and NULL unless the divisor is positive.
    """
    seconds = epoch_seconds("dropoff_at") - epoch_seconds("pickup_at")
    return {
        "trip_duration_minutes": rounded_quotient(seconds, F.lit(60), 2),
        "amount_per_mile": F.when(
            F.col("trip_distance_miles") > 0,
            F.round(F.col("total_amount") / F.col("trip_distance_miles"), 2),
        ),
        "tip_percentage": F.when(
            F.col("fare_amount") > 0,
            F.round(F.col("tip_amount") / F.col("fare_amount") * 100, 2),
        ),
    }


def trip_metrics(staged: DataFrame) -> DataFrame:
    """``trip_id`` and the three derived metrics of each staged trip."""
    return staged.select("trip_id", *[c.alias(n) for n, c in metric_columns().items()])


def trip_fact(staged: DataFrame, calendar: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per staged trip whose pickup date is a calendar day; no lineage, no descriptions.

    The calendar is generated from the period, so its size is known and it is
    broadcast: the join is a map-side lookup with no shuffle of the trips.
    Extra staged columns (a newly delivered fee) follow the 23 fact columns.
    """
    cal = broadcast_bounded(calendar.select("date_id"), cfg.period_days)
    joined = staged.join(cal, F.to_date("pickup_at") == F.col("date_id"), "inner")
    extra = [c for c in staged.columns if c not in FACT_COLUMNS and c not in ("_ingested_at", "_source_file")]
    out = joined.withColumns(metric_columns()).select(
        *[
            F.col("date_id").alias("pickup_date_id")
            if c == "pickup_date_id"
            else F.col("payment_type_id").cast("int").alias("payment_type_id")
            if c == "payment_type_id"
            else F.col(c)
            for c in FACT_COLUMNS
        ],
        *extra,
    )
    return out
