"""Hourly demand per pickup zone, kept current while bronze arrives as a stream.

The stream keeps the distinct valid trips of each pickup date. A batch adds its trips to the
dates it touches and counts those dates anew, so a trip that arrives weeks late corrects its
hour, and repeated rows, reloads and replayed batches change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.operators.cleanse import PICKUP, filter_valid_trips
from faretrail.operators.incremental import SHARE, deal, stored_once, touched_partitions, write_partitions
from faretrail.operators.trips import with_trip_id
from faretrail.sources.tables import path_exists

PART = "pickup_date"
TRIPS = f"trip_id string, pickup_location_id int, hour_start timestamp_ntz, {PART} date"
DEMAND = f"pickup_location_id int, hour_start timestamp_ntz, trip_count bigint, {PART} date"


def hourly_trips(bronze: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The distinct valid trips of ``bronze`` that have a pickup zone, with the hour of their pickup."""
    day = F.to_date(PICKUP)
    return _distinct(
        with_trip_id(filter_valid_trips(bronze, cfg).where(F.col("PULocationID").isNotNull())).select(
            "trip_id",
            F.col("PULocationID").alias("pickup_location_id"),
            (day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(PICKUP))).alias("hour_start"),
            day.alias(PART),
        )
    )


def add_demand(spark: SparkSession, batch: DataFrame, trips_path: str, demand_path: str, cfg: BuildConfig = DEFAULT_CONFIG) -> None:
    """Add one batch of bronze rows to the stored trips and publish the counts of the dates it touches."""
    new = hourly_trips(batch, cfg)
    if not path_exists(spark, trips_path):
        write_partitions(new, trips_path, PART, clustered=True)
        _publish(spark.read.schema(TRIPS).parquet(trips_path), demand_path)
        return
    with stored_once(new, f"{trips_path.rstrip('/')}-batch-{uuid.uuid4().hex}") as new:
        dates = touched_partitions(new, PART)
        if not dates:
            return
        touched = F.col(PART).isin(dates)
        known = spark.read.schema(TRIPS).parquet(trips_path).where(touched)
        write_partitions(_distinct(known.unionByName(new)), trips_path, PART, clustered=True)
    _publish(spark.read.schema(TRIPS).parquet(trips_path).where(touched), demand_path)


def _distinct(trips: DataFrame) -> DataFrame:
    """Each trip once, dealt by pickup date."""
    return deal(trips, PART, ["trip_id"]).distinct().drop(SHARE)


def _publish(trips: DataFrame, demand_path: str) -> None:
    demand = trips.groupBy("pickup_location_id", "hour_start", PART).agg(F.count(F.lit(1)).alias("trip_count"))
    write_partitions(demand, demand_path, PART)


def start_zone_demand(
    spark: SparkSession,
    bronze_stream: DataFrame,
    trips_path: str,
    demand_path: str,
    checkpoint: str,
    cfg: BuildConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start counting ``bronze_stream``; progress is kept in ``checkpoint``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        add_demand(spark, batch, trips_path, demand_path, cfg)

    return (
        bronze_stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_zone_demand(spark: SparkSession, demand_path: str) -> DataFrame:
    """The published counts; none before the first batch with valid trips."""
    if not path_exists(spark, demand_path):
        return spark.createDataFrame([], DEMAND).drop(PART)
    return spark.read.schema(DEMAND).parquet(demand_path).drop(PART)
