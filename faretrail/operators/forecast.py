"""Trips to expect per pickup zone and hour, learnt from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.clock import ntz
from faretrail.functions.joins import broadcast_if_small

HOURS_OF_WEEK = 168
# Trips by which a zone's own weekly pattern is held to that of all zones, and that of all zones to an even one.
ZONE_PRIOR = 300.0
CITY_PRIOR = 1000.0


def demand_forecast(fact: DataFrame, zone_ids: DataFrame, learn_from: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Actual and expected trips per zone and hour of ``[start, end)``, learnt from ``[learn_from, start)``.

    A zone's trips per week are spread over the 168 hours of the week by its own past share of
    each hour, drawn towards the share of all zones the fewer trips it had. ``naive_trips`` is
    its plain mean per hour. Every zone of ``zone_ids`` (one column) has a row for every hour;
    zones without past trips are expected to have none. Trips of the forecast hours only
    count as actual.
    """
    past_hours = (start - learn_from).days * 24
    day, hour = F.to_date("pickup_at"), F.hour("pickup_at")
    slot = (F.dayofweek(day) - 1) * 24 + hour
    hour_start = day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    is_past = F.col("pickup_at") < ntz(start)
    # One pass: past trips by hour of the week, later ones by hour.
    counts = (
        fact.where(F.col("pickup_location_id").isNotNull() & (F.col("pickup_at") >= ntz(learn_from)) & (F.col("pickup_at") < ntz(end)))
        .groupBy(
            F.col("pickup_location_id").alias("zone_id"),
            F.when(is_past, slot).alias("slot"),
            F.when(~is_past, hour_start).alias("hour_start"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    past = counts.where(F.col("slot").isNotNull())
    by_zone = past.groupBy("zone_id").agg(F.sum("trips").alias("zone_trips"))
    total = past.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    by_slot = past.groupBy("slot").agg(F.sum("trips").alias("slot_trips"))

    one_hour = F.expr("interval 1 hour")
    hours = F.explode(F.sequence(ntz(start), ntz(end) - one_hour, one_hour)).alias("hour_start")
    zones = zone_ids.select(F.col(zone_ids.columns[0]).cast("int").alias("zone_id")).where("zone_id IS NOT NULL").distinct()
    grid = zones.join(by_zone, "zone_id", "left").select("zone_id", "zone_trips", hours)
    grid = grid.withColumn("slot", (F.dayofweek("hour_start") - 1) * 24 + F.hour("hour_start"))
    known = (
        grid.join(F.broadcast(by_slot), "slot", "left")  # at most 168 rows
        .join(broadcast_if_small(past.select("zone_id", "slot", F.col("trips").alias("own_trips"))), ["zone_id", "slot"], "left")
        .join(counts.where(F.col("slot").isNull()).select("zone_id", "hour_start", F.col("trips").alias("actual_trips")), ["zone_id", "hour_start"], "left")
        .fillna(0, ["zone_trips", "slot_trips", "own_trips", "actual_trips"])
    )
    city_share = (F.col("slot_trips") + CITY_PRIOR / HOURS_OF_WEEK) / (total + CITY_PRIOR)
    share = (F.col("own_trips") + ZONE_PRIOR * city_share) / (F.col("zone_trips") + ZONE_PRIOR)
    per_hour = F.col("zone_trips") / F.lit(float(past_hours))
    return known.select(
        "zone_id", "hour_start", "actual_trips",
        (per_hour * HOURS_OF_WEEK * share).alias("forecast_trips"), per_hour.alias("naive_trips"),
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: actual, expected and naive trips in total, and the squared errors of both forecasts."""
    def squared(col: str):
        return F.sum(F.pow(F.col(col) - F.col("actual_trips"), 2))

    return forecast.agg(
        F.sum("actual_trips").alias("actual_trips"),
        F.sum("forecast_trips").alias("forecast_trips"),
        F.sum("naive_trips").alias("naive_trips"),
        squared("forecast_trips").alias("squared_error"),
        squared("naive_trips").alias("naive_squared_error"),
    )
