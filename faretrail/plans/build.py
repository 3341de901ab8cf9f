"""The silver and gold build, full and incremental, composed from the operators.

Tables are written once and read back by name: marts and checks read the
written fact, so every downstream job starts from stored files instead of
recomputing the staging shuffle, and lineage stays short.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.clock import date_lit
from faretrail.operators import marts, quality
from faretrail.operators.cleanse import pickup_out_of_period, quarantine_trips
from faretrail.operators.dimensions import dim_date, dim_payment_type, dim_zone
from faretrail.operators.facts import trip_fact
from faretrail.operators.incremental import lookback_cutoff, shuffle_partitions, stored_once, upsert_partitioned
from faretrail.operators.trips import staged_trips, staged_trips_statement
from faretrail.schema import FACT_COLUMNS, FACT_SCHEMA
from faretrail.sources.bronze import widen_schema
from faretrail.sources.warehouse import Warehouse

FACT = ("silver", "trip_fact")
MART_NAMES = ["trips_by_month", "trips_by_vendor", "revenue_by_zone", "revenue_by_payment", "rejection_rate"]


def fact_from_bronze(
    spark: SparkSession,
    bronze: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
    since: dt.datetime | None = None,
    compared: Sequence[str] = (),
) -> DataFrame:
    """Staged trips of ``bronze`` (pickups from ``since`` on, if given) modelled into fact rows.

    Given ``compared`` bronze columns, also the fact rows of earlier loads that differed in them,
    with ``known_from`` and ``known_to``.
    """
    return trip_fact(staged_trips(bronze, cfg, since, compared), dim_date(spark, cfg), cfg)


@dataclass
class BuildResult:
    fact: DataFrame
    report: DataFrame
    failed: bool


def write_dimensions(wh: Warehouse, zone_seed: DataFrame, payment_seed: DataFrame, cfg: BuildConfig) -> None:
    wh.write_table(dim_date(wh.spark, cfg), "silver", "dim_date")
    wh.write_table(dim_zone(zone_seed), "silver", "dim_zone")
    wh.write_table(dim_payment_type(payment_seed), "silver", "dim_payment_type")


def write_fact(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Replace the whole fact, partitioned by pickup date (one folder per day); staging has dealt its rows by that date."""
    return wh.write_table(fact, *FACT, partition_by=["pickup_date_id"])


def build_marts(wh: Warehouse, fact: DataFrame, rejected: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the five gold marts in full; the amounts of the stored fact are read once."""
    zones = wh.table("silver", "dim_zone")
    payments = wh.table("silver", "dim_payment_type")
    with stored_once(marts.trip_totals(fact), f"{wh.root}/_totals-{uuid.uuid4().hex}") as totals:
        built = {
            "trips_by_month": marts.trips_by_month(totals),
            "trips_by_vendor": marts.trips_by_vendor(totals),
            "revenue_by_zone": marts.revenue_by_zone(totals, zones),
            "revenue_by_payment": marts.revenue_by_payment(totals, payments),
            "rejection_rate": marts.rejection_rate(rejected, fact),
        }
        return wh.write_tables("gold", built)


def build_checks(
    wh: Warehouse, fact: DataFrame, gold: dict[str, DataFrame], rewritten: list | None = None
) -> list[quality.Check]:
    """The build's data checks: keys, required fields, relationships, business rules, reconciliation.

    A trip never changes its pickup date, so after an incremental run its id can only
    repeat on the ``rewritten`` dates, and only those are searched.
    """
    keyed = fact if rewritten is None else fact.where(F.col("pickup_date_id").isin(rewritten))
    E, W = quality.ERROR, quality.WARN
    dates = wh.table("silver", "dim_date")
    zones = wh.table("silver", "dim_zone")
    payments = wh.table("silver", "dim_payment_type")
    checks = [
        quality.not_null_rule(
            fact,
            ["trip_id", "pickup_date_id", "pickup_location_id", "dropoff_location_id",
             "payment_type_id", "pickup_at", "dropoff_at", "total_amount"],
            "trip_id",
            "fact_not_null",
        ),
        quality.Check("fact_unique_trip_id", E, quality.check_unique(keyed, "trip_id")),
        quality.relationship_rule(fact, "pickup_date_id", dates, "date_id", "trip_id", "fact_date_relationship"),
        quality.relationship_rule(fact, "pickup_location_id", zones, "zone_id", "trip_id", "fact_pickup_zone_relationship"),
        quality.relationship_rule(fact, "dropoff_location_id", zones, "zone_id", "trip_id", "fact_dropoff_zone_relationship"),
        quality.relationship_rule(fact, "payment_type_id", payments, "payment_type_id", "trip_id", "fact_payment_relationship"),
        quality.Check("dim_date_key", E, quality.check_unique(dates, "date_id")),
        quality.Check("dim_zone_key", E, quality.check_unique(zones, "zone_id")),
        quality.Check("dim_payment_type_key", E, quality.check_unique(payments, "payment_type_id")),
        quality.row_rule(
            fact,
            quality.dropoff_not_after_pickup("pickup_at", "dropoff_at"),
            quality.check_dropoff_after_pickup(fact, "pickup_at", "dropoff_at"),
            "check_dropoff_after_pickup",
            E,
        ),
        quality.row_rule(fact, quality.negative_total(fact), quality.check_non_negative_total(fact),
                         "check_non_negative_total", W),
        quality.row_rule(fact, quality.tip_not_on_card(fact), quality.check_tip_only_on_card(fact),
                         "check_tip_only_on_card", W),
        quality.Check(
            "check_reconciliation",
            E,
            quality.check_reconciliation(fact, {k: gold[k] for k in MART_NAMES if k != "rejection_rate"}),
        ),
    ]
    for name, key in [("trips_by_month", "year_month"), ("trips_by_vendor", "vendor_id"),
                      ("revenue_by_payment", "payment_type_description"), ("rejection_rate", "reject_reason")]:
        checks.append(quality.Check(f"{name}_key", E, quality.check_unique(gold[name], key)))
    checks.append(
        quality.Check("revenue_by_zone_key", E, quality.check_unique_combination(gold["revenue_by_zone"], ["borough", "zone_name"]))
    )
    return checks


def run_checks(wh: Warehouse, checks: list[quality.Check]) -> tuple[DataFrame, bool]:
    """Store the check report and the run's status; say whether an error-severity check failed.

    ``silver.run_status`` has one row, ``failed``, for whoever decides on publishing.
    """
    report = wh.write_table(quality.quality_report(checks), "silver", "quality_report")
    failed = quality.failed(report.collect())
    wh.write_table(wh.spark.createDataFrame([(failed,)], "failed boolean"), "silver", "run_status")
    return report, failed


def publish_staged(wh: Warehouse, bronze: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG, relation: str | None = None) -> DataFrame:
    """The staged trips as a catalog view: over ``relation`` if bronze is one table, else over their stored rows."""
    if relation:
        return wh.publish_statement(staged_trips_statement(relation, shuffle_partitions(wh.spark), cfg), "silver", "staged_trips")
    return wh.publish_view(staged_trips(bronze, cfg), "silver", "staged_trips")


def build_tables(
    spark: SparkSession,
    wh: Warehouse,
    bronze: DataFrame,
    zone_seed: DataFrame,
    payment_seed: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
    relation: str | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Seeds, dimensions, staged view, quarantine, full fact and five marts: (fact, marts by name)."""
    wh.write_table(zone_seed, "bronze", "zone_lookup")
    wh.write_table(payment_seed, "bronze", "payment_codes")
    write_dimensions(wh, zone_seed, payment_seed, cfg)
    staged = publish_staged(wh, bronze, cfg, relation)
    rejected = wh.write_table(quarantine_trips(bronze, cfg), "silver", "rejected_trips")
    fact = write_fact(wh, trip_fact(staged, dim_date(spark, cfg), cfg))
    return fact, build_marts(wh, fact, rejected)


def full_build(
    spark: SparkSession,
    wh: Warehouse,
    bronze: DataFrame,
    zone_seed: DataFrame,
    payment_seed: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
    relation: str | None = None,
) -> BuildResult:
    """All tables of ``build_tables`` and the check report.

    Every table is replaced in full; on the same input a rerun writes identical
    tables. An error-severity violation marks the result failed; warnings only report.
    ``relation`` names ``bronze`` in SQL, for a staged view that stores no rows.
    """
    fact, gold = build_tables(spark, wh, bronze, zone_seed, payment_seed, cfg, relation)
    report, failed = run_checks(wh, build_checks(wh, fact, gold))
    return BuildResult(fact, report, failed)


def read_fact(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(FACT_SCHEMA).parquet(wh.path(*FACT)).select(*FACT_COLUMNS)


def merge_into_fact(wh: Warehouse, updates: DataFrame) -> list:
    """Upsert fact rows by trip id; returns the pickup dates rewritten.

    The table keeps its own columns and gains those that only the updates have.
    """
    stored = wh.table(*FACT).schema if wh.has(*FACT) else FACT_SCHEMA
    touched = upsert_partitioned(wh.spark, wh.path(*FACT), updates, ["trip_id"], "pickup_date_id", FACT_COLUMNS, stored)
    wh.register_table(*FACT, widen_schema(stored, updates.schema), ["pickup_date_id"])
    return touched


@dataclass
class Refresh:
    fact: DataFrame
    touched_dates: list


def incremental_refresh(
    spark: SparkSession,
    wh: Warehouse,
    bronze: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
) -> Refresh:
    """Merge the look-back slice of staged ``bronze`` into the stored fact by trip id.

    The cutoff is the newest stored pickup minus the look-back: the newest date
    comes from the catalog's partition list and only that partition is scanned.
    The cutoff becomes a literal filter that reaches the bronze scan. Only the
    pickup dates present in the slice are rewritten.
    """
    stored = read_fact(wh)
    partitions = None
    if wh.has(*FACT):
        wh.refresh(*FACT)
        partitions = wh.partition_values(*FACT)
    cutoff = lookback_cutoff(stored, "pickup_at", cfg.lookback_days, "pickup_date_id", partitions)
    updates = fact_from_bronze(spark, bronze, cfg, since=cutoff)
    touched = merge_into_fact(wh, updates)
    return Refresh(wh.table(*FACT), touched)


def extend_period(spark: SparkSession, wh: Warehouse, bronze: DataFrame, old: BuildConfig, new: BuildConfig) -> DataFrame:
    """Widen the period of valid pickups from ``old`` to ``new`` and return the trips this adds to the stored fact.

    Calendar, fact and quarantine change together: quarantined trips of the added
    dates that pass the other rules join the fact, and all rows of those dates leave the
    quarantine. Trips of the old period are neither read nor rewritten. A rerun
    changes nothing.
    """
    wh.write_table(dim_date(spark, new), "silver", "dim_date")
    merge_into_fact(wh, fact_from_bronze(spark, bronze.where(pickup_out_of_period(old)), new))
    wh.write_table(quarantine_trips(bronze, new), "silver", "rejected_trips")
    day = F.col("pickup_date_id")
    return wh.table(*FACT).where((day < date_lit(old.period_start)) | (day >= date_lit(old.period_end)))
