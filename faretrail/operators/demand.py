"""Demand over time: trips under way at once, and trips per hour with a weekly mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.clock import ntz
from faretrail.functions.joins import broadcast_if_small

HOURS_OF_WEEK = 168


def trips_under_way(fact: DataFrame) -> DataFrame:
    """Per pickup zone and day, the most trips under way at one instant and the earliest such instant.

    A trip is under way from pickup to just before dropoff. Each trip is cut at midnight,
    so every day is counted on its own. Starts and ends of one instant are summed up
    before the running count, which leaves a busy zone's day at most one row per instant.
    """
    zoned = fact.where(F.col("pickup_location_id").isNotNull() & (F.col("dropoff_at") > F.col("pickup_at")))
    last_day = F.to_date(F.col("dropoff_at") - F.expr("interval 1 microsecond"))
    pieces = zoned.select(
        "pickup_location_id", "pickup_at", "dropoff_at", F.explode(F.sequence(F.to_date("pickup_at"), last_day)).alias("day")
    )
    midnight = F.col("day").cast("timestamp_ntz")
    changes = F.array(
        F.struct(F.greatest("pickup_at", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_at").alias("at"), F.lit(-1).alias("change")),
    )
    events = pieces.select("pickup_location_id", "day", F.inline(changes)).where(F.to_date("at") == F.col("day"))
    instants = events.groupBy("pickup_location_id", "day", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("pickup_location_id", "day").orderBy("at")
    running = instants.withColumn("under_way", F.sum("change").over(so_far))
    peak = F.min(F.struct((-F.col("under_way")).alias("fewest"), "at")).alias("peak")
    return running.groupBy("pickup_location_id", "day").agg(peak).select(
        "pickup_location_id", "day", (-F.col("peak.fewest")).alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def hourly_demand_trend(fact: DataFrame, dim_zone: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per borough and hour of the period, the trips picked up and their mean over the week that ends with the hour.

    Hours without trips have rows too and count as 0. During the first week the mean is
    over the hours since the period began. Trips of unknown zones are left out.
    """
    hour = (F.to_date("pickup_at").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("pickup_at"))).alias("hour_start")
    by_zone = fact.groupBy("pickup_location_id", hour).count()
    zones = broadcast_if_small(dim_zone.select("zone_id", "borough"))
    counts = (
        by_zone.join(zones, by_zone.pickup_location_id == zones.zone_id)
        .groupBy("borough", "hour_start")
        .agg(F.sum("count").alias("trip_count"))
    )
    one_hour = F.expr("interval 1 hour")
    hours = F.explode(F.sequence(ntz(cfg.period_start), ntz(cfg.period_end) - one_hour, one_hour)).alias("hour_start")
    grid = dim_zone.select("borough").distinct().select("borough", hours)
    filled = grid.join(counts, ["borough", "hour_start"], "left").withColumn("trip_count", F.coalesce("trip_count", F.lit(0).cast("long")))
    week = Window.partitionBy("borough").orderBy("hour_start").rowsBetween(1 - HOURS_OF_WEEK, 0)
    return filled.select("borough", "hour_start", "trip_count", F.avg("trip_count").over(week).alias("weekly_mean"))
