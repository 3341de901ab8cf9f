"""Take a faulty delivery back out of a built warehouse."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.operators.cleanse import PICKUP, filter_valid_trips, quarantine_trips
from faretrail.operators.incremental import stored_once, touched_partitions, write_partitions
from faretrail.plans.build import FACT, build_marts, fact_from_bronze
from faretrail.schema import FACT_COLUMNS, LINEAGE_COLUMNS
from faretrail.sources.bronze import BronzeTable
from faretrail.sources.warehouse import Warehouse


def changed_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips of fact ``before`` that are absent from ``after`` ('removed') or differ there ('restored')."""
    new = after.select("trip_id", *[F.col(c).alias(f"_new_{c}") for c in FACT_COLUMNS[1:]], F.lit(True).alias("_stays"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in FACT_COLUMNS[1:]])
    removed = F.col("_stays").isNull()
    return before.join(new, "trip_id", "left").where(removed | ~same).select(
        "trip_id",
        "pickup_at",
        F.when(removed, "removed").otherwise("restored").alias("change"),
        F.col("total_amount").alias("total_before"),
        F.col("_new_total_amount").alias("total_after"),
    )


def withdraw_delivery(
    spark: SparkSession, wh: Warehouse, bronze: BronzeTable, faulty: Column, cfg: BuildConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bring fact and marts to their state without the ``faulty`` bronze rows, then remove those rows.

    The stored fact holds all of bronze. Only the pickup dates of the faulty rows are built anew,
    with and without those rows in one pass: just the trips for which the two differ are compared.
    Bronze comes last: a run that fails before can be repeated, and one that finds no faulty rows
    changes nothing. Returns the trips that the withdrawal removed or restored to another file's copy.
    """
    loaded = bronze.read()
    dates = touched_partitions(filter_valid_trips(loaded.where(faulty), cfg).select(F.to_date(PICKUP).alias("day")), "day")
    withdrawn = F.coalesce(faulty, F.lit(False))
    remaining = loaded.where(~withdrawn)
    # As if the faulty rows had been loaded last: what was known before them is the fact without them.
    loads = loaded.where(F.to_date(PICKUP).isin(dates)).withColumn("known_from", withdrawn.cast("int"))
    versions = fact_from_bronze(spark, loads, cfg, compared=[c for c in loaded.columns if c not in LINEAGE_COLUMNS])
    with stored_once(versions, f"{wh.root}/_versions-{uuid.uuid4().hex}") as stored:
        after = stored.where("known_from = 0").drop("known_from", "known_to")
        changes = changed_trips(stored.where("known_from = 1"), stored.where("known_to = 1"))
        changes = wh.write_table(changes, "silver", "withdrawn_trips")
        if dates:
            write_partitions(after, wh.path(*FACT), "pickup_date_id", clustered=True)
            # A partition overwrite leaves dates alone that have no rows left.
            for day in set(dates) - set(touched_partitions(after, "pickup_date_id")):
                nothing = after.where(F.lit(False)).drop("pickup_date_id")
                nothing.write.mode("overwrite").parquet(f"{wh.path(*FACT)}/pickup_date_id={day}")
            wh.refresh(*FACT)
    if not loaded.where(faulty).isEmpty():
        rejected = wh.write_table(quarantine_trips(remaining, cfg), "silver", "rejected_trips")
        build_marts(wh, wh.table(*FACT), rejected)
        bronze.remove_rows(faulty)
    return changes
