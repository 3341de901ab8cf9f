"""Properties: order independence, idempotence, history intervals, approximate aggregates against brute force."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from faretrail.operators.incremental import merge_rows, upsert_partitioned
from faretrail.operators.profile import distinct_estimate_by_month, measure_quantiles
from faretrail.operators.trips import staged_trips, with_trip_id
from faretrail.plans import jobs
from faretrail.plans.build import fact_from_bronze
from faretrail.schema import FACT_COLUMNS, FACT_SCHEMA
from tests.helpers import rows

KEY = dict(key="trip_id", check_cols=["fare_amount", "total_amount", "payment_type_id"], carry_cols=["pickup_at"])
KEY_SCHEMA = (
    "trip_id string, fare_amount double, total_amount double, payment_type_id int, pickup_at timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def test_dedup_ignores_row_order(spark, data_dir):
    bronze = jobs.trips(spark, os.path.join(data_dir, "odd"))
    a = staged_trips(bronze).collect()
    b = staged_trips(bronze.repartition(7).orderBy(F.rand(11))).collect()
    assert rows(a) == rows(b)


def test_upsert_is_idempotent(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    fact = fact_from_bronze(spark, jobs.trips(spark, folder))
    path = f"{scratch}/fact"
    fact.write.partitionBy("pickup_date_id").parquet(path)
    updates = fact_from_bronze(spark, jobs.stamped_delivery(spark, folder))
    expected = rows(merge_rows(fact, updates, ["trip_id"]).select(*FACT_COLUMNS).collect())
    for _ in range(2):
        upsert_partitioned(spark, path, updates, ["trip_id"], "pickup_date_id", FACT_COLUMNS, FACT_SCHEMA)
        got = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
        assert rows(got.collect()) == expected
        assert got.count() == got.select("trip_id").distinct().count()


def test_quantiles_within_rank_bound(spark, data_dir):
    fact = fact_from_bronze(spark, jobs.trips(spark, os.path.join(data_dir, "sf0.01")))
    cols = ["trip_duration_minutes", "trip_distance_miles", "total_amount"]
    got = {r["measure"]: r for r in measure_quantiles(fact, cols).collect()}
    for c in cols:
        values = sorted(v[0] for v in fact.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        assert got[c]["non_null"] == n
        for q, name in zip((0.01, 0.25, 0.5, 0.75, 0.99), ("p01", "p25", "p50", "p75", "p99")):
            exact_rank = math.ceil(q * n)
            v = got[c][name]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.001 * n <= exact_rank <= hi + 0.001 * n, (c, name)


def test_distinct_estimate_within_five_percent(spark, data_dir):
    keyed = with_trip_id(jobs.trips(spark, os.path.join(data_dir, "sf0.01")))
    est = {r["year_month"]: r for r in distinct_estimate_by_month(keyed).collect()}
    exact = (
        keyed.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("m"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("d"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        assert est[r["m"]]["bronze_rows"] == r["rows"]
        assert abs(est[r["m"]]["distinct_trips"] - r["d"]) <= 0.05 * r["d"]


def test_incremental_equals_full_refresh_inside_lookback(spark, data_dir, scratch):
    """When every change falls inside the look-back, the merged fact equals a full rebuild."""
    from faretrail.operators.incremental import lookback_cutoff

    folder = os.path.join(data_dir, "sf0.001")
    trips = jobs.trips(spark, folder)
    path = f"{scratch}/fact"
    fact_from_bronze(spark, trips).write.partitionBy("pickup_date_id").parquet(path)
    stored = spark.read.schema(FACT_SCHEMA).parquet(path)
    cutoff = lookback_cutoff(stored, "pickup_at", 3, "pickup_date_id")
    late = jobs.stamped_delivery(spark, folder).where(F.col("tpep_pickup_datetime") >= F.lit(cutoff))
    updates = fact_from_bronze(spark, trips.unionByName(late), since=cutoff)
    upsert_partitioned(spark, path, updates, ["trip_id"], "pickup_date_id", FACT_COLUMNS, FACT_SCHEMA)
    got = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS).collect()
    full = fact_from_bronze(spark, trips.unionByName(late)).select(*FACT_COLUMNS).collect()
    assert rows(got) == rows(full)


def test_upsert_names_the_partitions_it_rewrites(spark, data_dir, scratch):
    import faretrail.operators.incremental as incremental

    folder = os.path.join(data_dir, "sf0.001")
    fact = fact_from_bronze(spark, jobs.trips(spark, folder))
    path = f"{scratch}/fact"
    fact.write.partitionBy("pickup_date_id").parquet(path)
    updates = fact_from_bronze(spark, jobs.stamped_delivery(spark, folder))
    expected = rows(merge_rows(fact, updates, ["trip_id"]).select(*FACT_COLUMNS).collect())
    touched = incremental.upsert_partitioned(spark, path, updates, ["trip_id"], "pickup_date_id", FACT_COLUMNS, FACT_SCHEMA)
    assert set(touched) == {r[0] for r in updates.select("pickup_date_id").collect()}
    assert rows(spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS).collect()) == expected


def test_valid_and_quarantined_rows_partition_bronze(spark, data_dir):
    from faretrail.operators.cleanse import filter_valid_trips, quarantine_all_rules
    from faretrail.operators.marts import rejection_rate_by_load
    from faretrail.schema import BRONZE_COLUMNS

    bronze = jobs.trips(spark, os.path.join(data_dir, "odd"))
    valid = filter_valid_trips(bronze)
    rejected = quarantine_all_rules(bronze).select(*BRONZE_COLUMNS)
    assert rows(valid.unionByName(rejected).collect()) == rows(bronze.collect())
    per_load = rejection_rate_by_load(bronze).agg(F.sum("bronze_rows"), F.sum("rejected_rows")).first()
    assert per_load[0] == bronze.count()
    # Every pickup outside the period is invalid, whatever rule it breaks first.
    out_of_period = (F.col("tpep_pickup_datetime") < F.lit("2024-01-01").cast("timestamp_ntz")) | (
        F.col("tpep_pickup_datetime") >= F.lit("2025-01-01").cast("timestamp_ntz")
    )
    assert per_load[1] == rejected.where(out_of_period).count()
