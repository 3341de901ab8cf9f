"""Jobs on deliveries and on bronze read as a stream; see ``faretrail.plans.jobs`` for their arguments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG
from faretrail.functions.clock import ntz
from faretrail.functions.joins import broadcast_if_small
from faretrail.operators.history import write_history
from faretrail.operators.overlap import delivery_overlap, file_sketches
from faretrail.operators.restatement import revenue_as_known
from faretrail.operators.trips import with_trip_id
from faretrail.plans.build import fact_from_bronze, write_dimensions, write_fact
from faretrail.plans.jobs import (
    FINANCIAL_COLUMNS,
    FIRST_CAPTURE_AT,
    STREAM_BATCHES,
    bronze_after_delivery,
    delivery,
    input_path,
    payments,
    stamped_delivery,
    trips,
    zones,
)
from faretrail.plans.withdrawal import withdraw_delivery
from faretrail.schema import BRONZE_COLUMNS
from faretrail.sources.bronze import BronzeTable, stamp_delivery
from faretrail.sources.tables import read_input
from faretrail.sources.warehouse import Warehouse
from faretrail.streaming.demand import read_zone_demand, start_zone_demand
from faretrail.streaming.reloads import read_kept, start_reload_filter

# Every midnight of the three weeks after the first figures were published.
KNOWN_AT = [FIRST_CAPTURE_AT + dt.timedelta(days=n) for n in range(22)]
# Deliveries found faulty after their load have this in their file key.
FAULTY_DELIVERY = "/backfill/"


def delivery_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sketches are stored, so that every pair is estimated from them and not from the trips."""
    wh = Warehouse.for_run(spark, "delivery_overlap")
    sketches = file_sketches(with_trip_id(bronze_after_delivery(spark, folder)))
    return delivery_overlap(wh.write_table(sketches, "silver", "delivery_sketches"))


def delivery_withdrawal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze trips and the delivery, build the fact, then withdraw the faulty files."""
    wh = Warehouse.for_run(spark, "delivery_withdrawal")
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"))
    bronze.append(trips(spark, folder))
    write_dimensions(wh, zones(spark, folder), payments(spark, folder), DEFAULT_CONFIG)
    write_fact(wh, fact_from_bronze(spark, bronze.append(stamped_delivery(spark, folder))))
    return withdraw_delivery(spark, wh, bronze, F.col("_source_file").contains(FAULTY_DELIVERY))


def revenue_as_known_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery as its log has it, keep fare history of the fact after each load, and report from the history.

    The facts after all loads are built together, as copies of a trip differ only in when they
    were loaded: bronze is shuffled once and the history written once, whatever the number of loads.
    """
    wh = Warehouse.for_run(spark, "revenue_as_known")
    raw = delivery(spark, folder)
    loads = read_input(spark, folder, "delivery_loads").select("delivery_file", "loaded_at").distinct()
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))

    def known(rows: DataFrame, run: int, at: dt.datetime) -> DataFrame:
        return rows.select(*BRONZE_COLUMNS, F.struct(F.lit(run).alias("run"), ntz(at).alias("at")).alias("known_from"))

    loaded = known(trips(spark, folder), 0, FIRST_CAPTURE_AT)
    times = [at for (at,) in loads.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for run, at in enumerate(times, start=1):
        files = broadcast_if_small(loads.where(F.col("loaded_at") == ntz(at)).select("delivery_file"))
        bronze.append(stamp_delivery(raw.join(files, "delivery_file", "left_semi"), at), f"{run}")
        loaded = loaded.unionByName(known(bronze.read_load(f"{run}"), run, at))
    facts = fact_from_bronze(spark, loaded, compared=["fare_amount", "total_amount", "payment_type"])
    valid = F.col("known_from.at").alias("valid_from"), F.col("known_to.at").alias("valid_to")
    history = write_history(facts.select("trip_id", *FINANCIAL_COLUMNS, "pickup_at", *valid), wh.path("silver", "fare_history"))
    return revenue_as_known(history, KNOWN_AT)


def zone_demand_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips streamed into hourly demand; run, then started again."""
    wh = Warehouse.for_run(spark, "zone_demand_stream")
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))
    known, demand, checkpoint = wh.path("silver", "zone_trips"), wh.path("gold", "zone_demand"), f"{wh.root}/_checkpoints/demand"
    for _ in range(2):
        start_zone_demand(spark, bronze.read_stream(batches=STREAM_BATCHES), known, demand, checkpoint).awaitTermination()
    return read_zone_demand(spark, demand)


def reload_filter_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips streamed through the reload filter; run, then started again."""
    wh = Warehouse.for_run(spark, "reload_filter_stream")
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))
    kept, checkpoint = wh.path("silver", "first_copies"), f"{wh.root}/_checkpoints/first_copies"
    for _ in range(2):
        start_reload_filter(spark, bronze.read_stream(), kept, checkpoint).awaitTermination()
    return read_kept(spark, kept)
