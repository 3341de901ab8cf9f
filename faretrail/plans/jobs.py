"""Runnable jobs: each takes a Spark session and the folder holding the delivered tables.

The folder holds ``trip_records`` (bronze trips), ``trip_redelivery`` (a
republished delivery not yet in bronze), ``zone_lookup`` and ``payment_codes``
as Parquet. Jobs that store results write them into a fresh warehouse run
folder under the shared ``spark.checkpoint.dir`` and return what they stored,
read back by name.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG
from faretrail.functions.clock import date_lit, ntz
from faretrail.functions.joins import broadcast_if_small
from faretrail.operators import marts, profile, quality
from faretrail.operators.cleanse import (
    PICKUP,
    conform_trips,
    filter_valid_trips,
    quarantine_all_rules,
    quarantine_trips,
)
from faretrail.operators.dimensions import dim_date, dim_payment_type, dim_zone
from faretrail.operators.facts import trip_metrics
from faretrail.operators.history import HISTORY_PARTITION, capture_dates, history_as_of, version_history
from faretrail.operators.incremental import stored_once, touched_partitions, update_where, write_partitions
from faretrail.operators.restatement import misses_by_day, revenue_restatement
from faretrail.operators.trips import latest_valid_copies, staged_trips, with_trip_id
from faretrail.plans import build
from faretrail.plans.build import FACT, fact_from_bronze
from faretrail.plans.gated import run_gated, trip_objects
from faretrail.schema import BRONZE_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, HISTORY_COLUMNS
from faretrail.sources.bronze import BronzeTable, stamp_delivery
from faretrail.sources.raw import land_deliveries
from faretrail.sources.tables import read_input
from faretrail.sources.warehouse import Warehouse

# When the republished delivery is loaded into bronze.
DELIVERY_LOADED_AT = dt.datetime(2025, 1, 20)
# The two history captures: before and after the delivery is built into the fact.
FIRST_CAPTURE_AT = dt.datetime(2025, 1, 11)
SECOND_CAPTURE_AT = dt.datetime(2025, 1, 21)
# The day the fare-history run and the preview look at.
SAMPLE_DAY = dt.date(2024, 1, 15)
# A point in time between the two captures.
AS_OF = dt.datetime(2025, 1, 15)

# Batches in which the stream jobs take the stored bronze: the first builds, the second adds to it and corrects it.
STREAM_BATCHES = 2

FINANCIAL_COLUMNS = ["fare_amount", "total_amount", "payment_type_id"]
DESCRIBED_COLUMNS = [
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]
REQUIRED_BRONZE = ["VendorID", "PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"]


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "trip_records")


def trips_relation(folder: str) -> str:
    """The bronze trips by their name in SQL."""
    return f"parquet.`{input_path(folder, 'trip_records')}`"


def delivery(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "trip_redelivery")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "zone_lookup")


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "payment_codes")


def stamped_delivery(spark: SparkSession, folder: str, keep_new_columns: bool = False) -> DataFrame:
    return stamp_delivery(delivery(spark, folder), DELIVERY_LOADED_AT, keep_new_columns=keep_new_columns)


def bronze_after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips followed by the delivery loaded at ``DELIVERY_LOADED_AT``."""
    return trips(spark, folder).unionByName(stamped_delivery(spark, folder))


def loaded_fact(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """The fact built in full from bronze trips and stored: the state before the delivery."""
    return build.write_fact(wh, fact_from_bronze(spark, trips(spark, folder)))


def _fact_table(wh: Warehouse) -> DataFrame:
    wh.register_table(*FACT, FACT_SCHEMA, ["pickup_date_id"])
    return wh.table(*FACT)


# ---------------------------------------------------------------- staging


def surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return with_trip_id(trips(spark, folder))


def conform_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_trips(trips(spark, folder))


def filter_valid_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_trips(trips(spark, folder))


def quarantine_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "quarantine_trips")
    return wh.write_table(quarantine_trips(trips(spark, folder)), "silver", "rejected_trips")


def quarantine_all_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "quarantine_all_rules")
    return wh.write_table(quarantine_all_rules(trips(spark, folder)), "silver", "rejected_trips")


def dedup_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_valid_copies(trips(spark, folder)).select(*BRONZE_COLUMNS, "trip_id")


def staged_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "staged_trips")
    return build.publish_staged(wh, trips(spark, folder), relation=trips_relation(folder))


def trip_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_metrics(staged_trips(trips(spark, folder)))


def trip_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "trip_fact")
    return loaded_fact(spark, wh, folder)


def dim_zone_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "dim_zone")
    return wh.write_table(dim_zone(zones(spark, folder)), "silver", "dim_zone")


def dim_payment_type_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "dim_payment_type")
    return wh.write_table(dim_payment_type(payments(spark, folder)), "silver", "dim_payment_type")


# ---------------------------------------------------------------- marts


def _mart(spark: SparkSession, name: str, df: DataFrame, order) -> DataFrame:
    wh = Warehouse.for_run(spark, name)
    return wh.write_table(df, "gold", name).orderBy(*order)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact_from_bronze(spark, trips(spark, folder))


def trips_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, "trips_by_month", marts.trips_by_month(_fact(spark, folder)), ["month_start"])


def trips_by_vendor_job(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, "trips_by_vendor", marts.trips_by_vendor(_fact(spark, folder)),
                 [F.col("vendor_id").asc_nulls_first()])


def revenue_by_zone_job(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.revenue_by_zone(_fact(spark, folder), dim_zone(zones(spark, folder)))
    return _mart(spark, "revenue_by_zone", df, [F.col("total_revenue").desc_nulls_last(), "borough", "zone_name"])


def revenue_by_dropoff_zone_job(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.revenue_by_dropoff_zone(_fact(spark, folder), dim_zone(zones(spark, folder)))
    return _mart(spark, "revenue_by_dropoff_zone", df,
                 [F.col("total_revenue").desc_nulls_last(), "borough", "zone_name"])


def revenue_by_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.revenue_by_payment(_fact(spark, folder), dim_payment_type(payments(spark, folder)))
    return _mart(spark, "revenue_by_payment", df,
                 [F.col("total_revenue").desc_nulls_last(), "payment_type_description"])


def rejection_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder)
    df = marts.rejection_rate(quarantine_trips(t), fact_from_bronze(spark, t))
    return _mart(spark, "rejection_rate", df, [F.col("rejected_rows").desc(), "reject_reason"])


def rejection_rate_by_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rejection_rate_by_load(trips(spark, folder))


def trips_by_pickup_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.trips_by_pickup_hour(_fact(spark, folder))


def trips_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.trips_by_weekday(_fact(spark, folder), dim_date(spark))


def typical_trip_by_route_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.typical_trip_by_route(_fact(spark, folder))


def card_tip_percentage_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.card_tip_percentage_by_month(_fact(spark, folder))


# ---------------------------------------------------------------- builds


def full_build_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "full_build")
    tables = trips(spark, folder), zones(spark, folder), payments(spark, folder)
    return build.full_build(spark, wh, *tables, relation=trips_relation(folder)).fact


def publish_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Objects published by a full build, with their row counts read back by name."""
    wh = Warehouse.for_run(spark, "publish_layers")
    t = trips(spark, folder)
    build.full_build(spark, wh, t, zones(spark, folder), payments(spark, folder), relation=trips_relation(folder))
    wh.register_external(input_path(folder, "trip_records"), "bronze", "trip_records")
    counts = None
    for p in wh.published:
        if p.layer not in ("bronze", "silver", "gold") or p.name in ("quality_report", "run_status"):
            continue
        one = wh.table(p.layer, p.name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(p.layer).alias("layer"), F.lit(p.name).alias("name"), F.lit(p.kind).alias("kind"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def lookback_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    from faretrail.operators.incremental import lookback_cutoff

    wh = Warehouse.for_run(spark, "lookback_slice")
    stored = loaded_fact(spark, wh, folder)
    cutoff = lookback_cutoff(
        stored, "pickup_at", DEFAULT_CONFIG.lookback_days, "pickup_date_id", wh.partition_values(*FACT)
    )
    return staged_trips(bronze_after_delivery(spark, folder), since=cutoff)


def merge_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "merge_upsert")
    loaded_fact(spark, wh, folder)
    updates = fact_from_bronze(spark, stamped_delivery(spark, folder))
    build.merge_into_fact(wh, updates)
    return wh.table(*FACT)


def merge_new_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "merge_new_columns")
    loaded_fact(spark, wh, folder)
    updates = fact_from_bronze(spark, stamped_delivery(spark, folder, keep_new_columns=True))
    build.merge_into_fact(wh, updates)
    return wh.table(*FACT)


def incremental_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery into bronze, merge its look-back slice into the fact, rebuild marts, check."""
    wh = Warehouse.for_run(spark, "incremental_build")
    t = trips(spark, folder)
    zone_seed, payment_seed = zones(spark, folder), payments(spark, folder)
    build.write_dimensions(wh, zone_seed, payment_seed, DEFAULT_CONFIG)
    loaded_fact(spark, wh, folder)
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))
    loaded = bronze.append(stamped_delivery(spark, folder))
    refresh = build.incremental_refresh(spark, wh, loaded)
    fact = refresh.fact
    rejected = wh.write_table(quarantine_trips(loaded), "silver", "rejected_trips")
    gold = build.build_marts(wh, fact, rejected)
    build.run_checks(wh, build.build_checks(wh, fact, gold, refresh.touched_dates))
    return fact


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def full_refresh_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "full_refresh_fact")
    loaded_fact(spark, wh, folder)
    return build.write_fact(wh, fact_from_bronze(spark, bronze_after_delivery(spark, folder)))


def update_where_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add 5.00 to fare and total of trips picked up on the sample day in zone 132."""
    wh = Warehouse.for_run(spark, "update_where")
    loaded_fact(spark, wh, folder)
    stored = build.read_fact(wh)
    predicate = (F.col("pickup_date_id") == date_lit(SAMPLE_DAY)) & (F.col("pickup_location_id") == 132)
    # Only the sample day's partition can match, so only it is rewritten.
    day = stored.where(F.col("pickup_date_id") == date_lit(SAMPLE_DAY))
    fixed = update_where(
        day, predicate, {"fare_amount": F.col("fare_amount") + 5.0, "total_amount": F.col("total_amount") + 5.0}
    )
    write_partitions(fixed, wh.path(*FACT), "pickup_date_id")
    return _fact_table(wh)


# ---------------------------------------------------------------- history


def _history(spark: SparkSession, folder: str, job: str, day: dt.date | None = None) -> tuple[Warehouse, DataFrame]:
    """Two captures of the fact: over bronze trips, then with the delivery (full refresh).

    Both states of the fact come from one pass over bronze and the delivery. The second
    capture takes only the trips that the delivery changed or added, as all others stay open
    as they are, and rewrites only their dates. With ``day``, both captures take only trips
    picked up on that day.
    """
    wh = Warehouse.for_run(spark, job)
    path = wh.path("silver", "fare_history")
    cols = dict(key="trip_id", check_cols=FINANCIAL_COLUMNS, carry_cols=["pickup_at"])
    loads = trips(spark, folder).withColumn("known_from", F.lit(0)).unionByName(
        stamped_delivery(spark, folder).withColumn("known_from", F.lit(1))
    )
    facts = fact_from_bronze(spark, loads, compared=["fare_amount", "total_amount", "payment_type"])
    if day:
        facts = facts.where(F.to_date("pickup_at") == date_lit(day))
    kept = facts.select("trip_id", *FINANCIAL_COLUMNS, "pickup_at", "known_from")
    with stored_once(kept, f"{wh.root}/_facts-{uuid.uuid4().hex}") as stored:
        first = capture_dates(path, stored.where("known_from = 0"), FIRST_CAPTURE_AT, None, **cols)
        arrived = stored.where("known_from = 1")
        changed = touched_partitions(arrived.select(F.to_date("pickup_at").alias("day")), "day")
        if changed:
            capture_dates(path, arrived, SECOND_CAPTURE_AT, changed, **cols)
    schema = first.schema.add(HISTORY_PARTITION, "date")
    return wh, wh.register_table("silver", "fare_history", schema, [HISTORY_PARTITION]).select(*HISTORY_COLUMNS)


def scd2_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder, "scd2_snapshot")[1]


def fare_history_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder, "fare_history_day", SAMPLE_DAY)[1]


def version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every trip id the delivery mentions (ids never built into the fact give none)."""
    _, history = _history(spark, folder, "version_history")
    ids = with_trip_id(stamped_delivery(spark, folder)).select("trip_id")
    return version_history(history, ids)


def history_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    _, history = _history(spark, folder, "history_as_of")
    return history_as_of(history, AS_OF)


def check_one_current_version_job(spark: SparkSession, folder: str) -> DataFrame:
    _, history = _history(spark, folder, "check_one_current_version")
    return quality.check_one_current_version(history)


def lookback_misses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips the incremental run got wrong against a full refresh: missing, stale or extra."""
    incremental = incremental_build_job(spark, folder)
    full = fact_from_bronze(spark, bronze_after_delivery(spark, folder))
    return compare_facts(incremental, full)


def with_digest(fact: DataFrame) -> DataFrame:
    """Add ``digest``, 128 bits that stand for a row's values, so that whole rows need not be shuffled to compare them.

    A hash skips NULLs, so it also takes which columns are NULL.
    """
    values = [F.col(c) for c in FACT_COLUMNS[1:]]
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return fact.withColumn("digest", F.struct(F.xxhash64(nulls, *values), F.xxhash64(*reversed(values), nulls)))


def compare_facts(candidate: DataFrame, truth: DataFrame) -> DataFrame:
    """Per trip id: 'missing' from candidate, 'stale' (a differing column) or 'extra' in candidate."""
    c, t = [
        with_digest(df).select(*[F.col(x).alias(f"_{side}_{x}") for x in ("trip_id", "pickup_at", "digest")])
        for side, df in (("c", candidate), ("t", truth))
    ]
    j = t.join(c, F.col("_t_trip_id") == F.col("_c_trip_id"), "full_outer")
    kind = (
        F.when(F.col("_c_trip_id").isNull(), F.lit("missing"))
        .when(F.col("_t_trip_id").isNull(), F.lit("extra"))
        .when(F.col("_t_digest") != F.col("_c_digest"), F.lit("stale"))
    )
    return j.select(
        F.coalesce("_t_trip_id", "_c_trip_id").alias("trip_id"),
        F.when(F.col("_t_trip_id").isNull(), F.col("_c_pickup_at")).otherwise(F.col("_t_pickup_at")).alias("pickup_at"),
        kind.alias("miss_kind"),
    ).where(F.col("miss_kind").isNotNull())


def lookback_misses_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return misses_by_day(lookback_misses_job(spark, folder))


def revenue_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_restatement(_fact(spark, folder), fact_from_bronze(spark, bronze_after_delivery(spark, folder)))


def merge_older_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trips of reloaded files, which lack the fee, into a fact that has gained it."""
    wh = Warehouse.for_run(spark, "merge_older_schema")
    t = trips(spark, folder)
    build.write_fact(wh, fact_from_bronze(spark, t))
    build.merge_into_fact(wh, fact_from_bronze(spark, stamped_delivery(spark, folder, keep_new_columns=True)))
    reloaded = broadcast_if_small(profile.reloaded_files(t).select("_source_file"))
    build.merge_into_fact(wh, fact_from_bronze(spark, t.join(reloaded, "_source_file", "left_semi")))
    return wh.table(*FACT)


def quarantine_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open the year 2025 after the delivery is built into the fact; the trips this adds."""
    wh = Warehouse.for_run(spark, "quarantine_release")
    bronze = bronze_after_delivery(spark, folder)
    build.write_fact(wh, fact_from_bronze(spark, bronze))
    wh.write_table(quarantine_trips(bronze), "silver", "rejected_trips")
    return build.extend_period(spark, wh, bronze, DEFAULT_CONFIG, replace(DEFAULT_CONFIG, period_end=dt.date(2026, 1, 1)))


def gated_build_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "gated_build")
    tables = trips(spark, folder), zones(spark, folder), payments(spark, folder)
    return run_gated(wh, trip_objects(spark, wh, *tables, relation=trips_relation(folder)))


def delivery_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery replayed file by file, in key order and a minute apart; run 0 is the state before it."""
    files = delivery(spark, folder).select("delivery_file").distinct()
    minute = F.row_number().over(Window.orderBy("delivery_file")) - 1  # a row per file
    loads = files.withColumn("loaded_at", ntz(DELIVERY_LOADED_AT) + F.make_dt_interval(mins=minute))
    return _replay(spark, folder, "delivery_replay", loads).orderBy("run")


def delivery_replay_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery replayed as the load log has it: files with one load time form a run."""
    loads = read_input(spark, folder, "delivery_loads").select("delivery_file", "loaded_at")
    return _replay(spark, folder, "delivery_replay_summary", loads).where("run > 0").orderBy("run", "delivery_file")


def _replay(spark: SparkSession, folder: str, job: str, loads: DataFrame) -> DataFrame:
    """Load the delivery in successive incremental runs, each followed by a history capture.

    ``loads`` has (delivery_file, loaded_at); each distinct load time is one run, in time
    order. A run appends its files to bronze, merges the look-back slice into the fact and
    captures fare history. Returns a row per run and file with the state after the run,
    and one for run 0, the full build from bronze trips.
    """
    wh = Warehouse.for_run(spark, job)
    raw = delivery(spark, folder)
    loads = wh.write_table(loads.distinct(), "bronze", "delivery_loads")
    times = [r[0] for r in loads.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))
    cols = dict(key="trip_id", check_cols=FINANCIAL_COLUMNS, carry_cols=["pickup_at"])
    fact = loaded_fact(spark, wh, folder)
    history_path = wh.path("silver", "fare_history")
    history = capture_dates(history_path, fact, FIRST_CAPTURE_AT, None, **cols)
    # Each run's state is taken right away: later runs replace the files it reads.
    states = [(0, None, *_replay_state(fact, history).first())]
    for run, at in enumerate(times, start=1):
        files = broadcast_if_small(loads.where(F.col("loaded_at") == ntz(at)).select("delivery_file"))
        rows = stamp_delivery(raw.join(files, "delivery_file", "left_semi"), at)
        refresh = build.incremental_refresh(spark, wh, bronze.append(rows))
        # Only the pickup dates the run rewrote can hold changes, so only they are captured.
        history = capture_dates(history_path, refresh.fact, at, refresh.touched_dates, **cols)
        states.append((run, at, *_replay_state(refresh.fact, history).first()))
    counts = ["fact_rows", "fact_days", "history_versions", "open_versions", "closed_versions"]
    schema = "run int, loaded_at timestamp_ntz, " + ", ".join(f"{c} bigint" for c in counts)
    summary = spark.createDataFrame(states, schema).join(loads, "loaded_at", "left")
    return wh.write_table(summary.select("run", "delivery_file", *counts), "gold", "replay_summary")


def _replay_state(fact: DataFrame, history: DataFrame) -> DataFrame:
    """One row: fact rows and days, then all, open and closed history versions (as scalar subqueries)."""
    h = history.agg(
        F.count(F.lit(1)).alias("history_versions"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.count_if(F.col("valid_to").isNotNull()).alias("closed_versions"),
    )
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("pickup_date_id").alias("fact_days")
    ).select("fact_rows", "fact_days", *[h.select(c).scalar().alias(c) for c in h.columns])


# ---------------------------------------------------------------- raw zone and bronze


def raw_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "raw_landing")
    return land_deliveries(delivery(spark, folder), f"{wh.root}/raw")


def schema_drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.schema_drift(trips(spark, folder).schema, profile.file_column_types(delivery(spark, folder)))


def reloaded_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.reloaded_files(trips(spark, folder))


# ---------------------------------------------------------------- profiling


def load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.load_audit(trips(spark, folder))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_profile(trips(spark, folder))


def describe_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_table(trips(spark, folder), DESCRIBED_COLUMNS)


def lossy_cast_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.lossy_cast_audit(trips(spark, folder), ["passenger_count", "RatecodeID"])


def dates_outside_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    last = DEFAULT_CONFIG.period_end - dt.timedelta(days=1)
    return profile.dates_outside_calendar(trips(spark, folder), PICKUP, DEFAULT_CONFIG.period_start, last)


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder)
    return profile.preview(t, 20, F.to_date(PICKUP) == date_lit(SAMPLE_DAY), [PICKUP])


def crowded_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.crowded_trips(trips(spark, folder))


def long_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.long_trips(trips(spark, folder))


def late_delivery_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.late_delivery_profile(trips(spark, folder))


def refund_key_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.refund_key_collisions(with_trip_id(filter_valid_trips(trips(spark, folder))))


def trip_measure_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.measure_quantiles(_fact(spark, folder), ["trip_duration_minutes", "trip_distance_miles", "total_amount"])


def distinct_trip_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_estimate_by_month(with_trip_id(trips(spark, folder)))


# ---------------------------------------------------------------- checks


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(with_trip_id(trips(spark, folder)), REQUIRED_BRONZE, "trip_id")


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(with_trip_id(filter_valid_trips(trips(spark, folder))), "trip_id")


def check_unique_combination_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_combination(zones(spark, folder), ["Borough", "Zone"])


def check_relationship_job(spark: SparkSession, folder: str) -> DataFrame:
    zone_ids, codes = zones(spark, folder), payments(spark, folder)
    parents = [
        ("pickup_zone", "pickup_location_id", zone_ids, "LocationID"),
        ("dropoff_zone", "dropoff_location_id", zone_ids, "LocationID"),
        ("payment_type", "payment_type_id", codes, "payment_type_id"),
    ]
    return quality.check_relationships(_fact(spark, folder), parents, "trip_id")


def check_dropoff_after_pickup_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_dropoff_after_pickup(
        with_trip_id(trips(spark, folder)), "tpep_pickup_datetime", "tpep_dropoff_datetime"
    )


def check_non_negative_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative_total(_fact(spark, folder))


def check_tip_only_on_card_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_tip_only_on_card(_fact(spark, folder))


def _four_marts(spark: SparkSession, folder: str, fact: DataFrame) -> dict[str, DataFrame]:
    return {
        "trips_by_month": marts.trips_by_month(fact),
        "trips_by_vendor": marts.trips_by_vendor(fact),
        "revenue_by_zone": marts.revenue_by_zone(fact, dim_zone(zones(spark, folder))),
        "revenue_by_payment": marts.revenue_by_payment(fact, dim_payment_type(payments(spark, folder))),
    }


def check_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "check_reconciliation")
    fact = loaded_fact(spark, wh, folder)
    return quality.check_reconciliation(fact, _four_marts(spark, folder, fact))


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every check of the build plus the staging, bronze and history checks, one report."""
    wh, history = _history(spark, folder, "quality_report")
    t = trips(spark, folder)
    result_wh = Warehouse.for_run(spark, "quality_report_build")
    seeds = zones(spark, folder), payments(spark, folder)
    fact, gold = build.build_tables(spark, result_wh, t, *seeds, relation=trips_relation(folder))
    keyed = with_trip_id(t)
    staged = result_wh.table("silver", "staged_trips")
    E = quality.ERROR
    extra = [
        quality.not_null_rule(keyed, REQUIRED_BRONZE, "trip_id", "bronze_not_null"),
        quality.row_rule(
            keyed,
            quality.dropoff_not_after_pickup("tpep_pickup_datetime", "tpep_dropoff_datetime"),
            quality.check_dropoff_after_pickup(keyed, "tpep_pickup_datetime", "tpep_dropoff_datetime"),
            "bronze_dropoff_after_pickup",
            E,
        ),
        quality.not_null_rule(
            staged, ["trip_id", "pickup_location_id", "dropoff_location_id", "pickup_at", "dropoff_at", "total_amount"],
            "trip_id", "staged_not_null",
        ),
        quality.Check("staged_unique_trip_id", E, quality.check_unique(staged, "trip_id")),
        quality.Check("zone_name_pairs_unique", E, quality.check_unique_combination(zones(spark, folder), ["Borough", "Zone"])),
        quality.Check("check_one_current_version", E, quality.check_one_current_version(history)),
    ]
    checks = build.build_checks(result_wh, fact, gold) + extra
    return wh.write_table(quality.quality_report(checks), "silver", "quality_report")


# ---------------------------------------------------------------- streaming


def streaming_fact_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips, then the loaded delivery, streamed into the fact; run, then started again."""
    from faretrail.streaming.fact_upsert import read_fact, start_fact_upsert

    wh = Warehouse.for_run(spark, "streaming_fact_upsert")
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))
    bronze.append(stamped_delivery(spark, folder))
    latest, fact, checkpoint = wh.path("silver", "trip_latest_copy"), wh.path(*FACT), f"{wh.root}/_checkpoints/fact"
    for _ in range(2):
        start_fact_upsert(spark, bronze.read_stream(batches=STREAM_BATCHES), latest, fact, checkpoint).awaitTermination()
    return read_fact(spark, fact)


def streaming_rejection_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips streamed through the running health counts; run, then started again."""
    from faretrail.streaming.monitor import read_health, start_rejection_monitor

    wh = Warehouse.for_run(spark, "streaming_rejection_monitor")
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))
    result, checkpoint = f"{wh.root}/gold/ingestion_health", f"{wh.root}/_checkpoints/health"
    for _ in range(2):
        start_rejection_monitor(bronze.read_stream(batches=STREAM_BATCHES), result, checkpoint).awaitTermination()
    return read_health(spark, result)


def append_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivery, stamped at its load time, to bronze; the schema widens for it."""
    from faretrail.sources.bronze import with_delivery_lineage

    wh = Warehouse.for_run(spark, "append_bronze")
    bronze = BronzeTable(spark, wh.path("bronze", "trip_records"), base_paths=(input_path(folder, "trip_records"),))
    return bronze.append(with_delivery_lineage(delivery(spark, folder), DELIVERY_LOADED_AT))
