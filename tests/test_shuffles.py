"""Work that must not grow faster than the trips: one shuffle per build, merge and capture, and few stream batches."""

import datetime as dt
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.config import DEFAULT_CONFIG
from faretrail.operators.incremental import merge_rows
from faretrail.operators.trips import latest_valid_copies
from faretrail.plans import jobs, withdrawal
from faretrail.plans.build import FACT, fact_from_bronze, write_dimensions, write_fact
from faretrail.schema import BRONZE_SCHEMA, FACT_SCHEMA
from faretrail.sources.bronze import BronzeTable
from faretrail.sources.warehouse import Warehouse

# A trip made up for these tests.
PICKED_UP = dt.datetime(2024, 3, 5, 8, 30)
TRIP = {
    "VendorID": 1, "tpep_pickup_datetime": PICKED_UP, "tpep_dropoff_datetime": PICKED_UP + dt.timedelta(minutes=9),
    "passenger_count": 1.0, "trip_distance": 2.5, "PULocationID": 4, "DOLocationID": 7, "payment_type": 1,
    "total_amount": 12.5, "_ingested_at": dt.datetime(2025, 1, 10), "_source_file": "made-up.parquet",
}


def bronze(spark, n=1):
    rows = [tuple((TRIP | {"PULocationID": i}).get(c) for c in BRONZE_SCHEMA.fieldNames()) for i in range(n)]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def shuffles(df) -> list[str]:
    """What the rows are dealt by in each shuffle of the plan."""
    return re.findall(r"Exchange hashpartitioning\(([^)]*)", df._jdf.queryExecution().executedPlan().toString())


def test_staging_deals_trips_once_by_date(spark):
    (by,) = shuffles(latest_valid_copies(bronze(spark)))
    assert by.startswith("_day") and "trip_id" not in by


def test_trips_are_dealt_to_all_shuffle_partitions(spark):
    """Merged partitions would put ever more trips into the memory of one task."""
    assert latest_valid_copies(bronze(spark, 50)).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_merge_shuffles_hashes_as_bytes(spark):
    """Keys that only look like hashes, or differ in case, stay what they are."""
    schema, day = "trip_id string, day date, fare double", dt.date(2024, 3, 5)
    keys = ["0a" * 16, "0A" * 16, "0a", "a", "", "zz", None]
    fact = spark.createDataFrame([(k, day, 1.0) for k in keys], schema)
    news = spark.createDataFrame([("0a" * 16, day, 2.0), ("a", day, 2.0), (None, day, 2.0)], schema)
    merged = merge_rows(fact, news, ["trip_id"], "day")
    assert ["_bytes_trip_id" in by or "unhex" in by for by in re.findall(r"Exchange[^\n]*\n[^\n]*\n?[^\n]*", merged._jdf.queryExecution().executedPlan().toString())] == [True]
    assert {r.trip_id: r.fare for r in merged.collect()} == {k: 2.0 if k in ("0a" * 16, "a", None) else 1.0 for k in keys}
    assert merged.count() == len(keys) and merged.columns == fact.columns


def test_batches_do_not_grow_with_files(spark, scratch):
    bronze(spark, 7).repartition(7).write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/base")
    table, seen = BronzeTable(spark, f"{scratch}/bronze", base_paths=(f"{scratch}/base",)), []
    stream = table.read_stream(batches=2).writeStream.foreachBatch(lambda rows, _: seen.append(rows.count()))
    stream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 2 and sum(seen) == 7


def test_withdrawal_compares_only_trips_that_it_changes(spark, data_dir, monkeypatch):
    folder, wh, compared = f"{data_dir}/odd", Warehouse.for_run(spark, "tests"), []
    table = BronzeTable(spark, wh.path("bronze", "trip_records"))
    table.append(bronze(spark, 9))
    faulty = {"_source_file": F.lit("faulty.parquet"), "_ingested_at": F.lit(dt.datetime(2025, 2, 1)).cast("timestamp_ntz")}
    table.append(bronze(spark, 2).withColumns({**faulty, "total_amount": F.lit(99.0)}))
    write_dimensions(wh, jobs.zones(spark, folder), jobs.payments(spark, folder), DEFAULT_CONFIG)
    write_fact(wh, fact_from_bronze(spark, table.read()))
    compare = withdrawal.changed_trips
    monkeypatch.setattr(withdrawal, "changed_trips", lambda old, new: compared.append((old.count(), new.count())) or compare(old, new))
    changes = withdrawal.withdraw_delivery(spark, wh, table, F.col("_source_file") == "faulty.parquet")
    assert compared == [(2, 2)] and changes.count() == 2 and wh.table(*FACT).count() == 9


def test_second_capture_takes_only_trips_that_the_delivery_changed(spark, data_dir, monkeypatch):
    taken, capture = [], jobs.capture_dates
    monkeypatch.setattr(jobs, "capture_dates", lambda path, rows, *a, **k: taken.append(rows.count()) or capture(path, rows, *a, **k))
    history = jobs.scd2_snapshot_job(spark, f"{data_dir}/sf0.001")
    second = history.where(F.col("valid_from") == F.lit(jobs.SECOND_CAPTURE_AT).cast("timestamp_ntz")).count()
    assert taken == [history.count() - second, second] and second > 0


def test_facts_are_compared_by_digests(spark):
    """Made-up trips that differ only in which of two columns is NULL, or in the sign of zero."""
    def fact(**values):
        return tuple(({"trip_id": "a", "pickup_at": PICKED_UP} | values).get(c) for c in FACT_SCHEMA.fieldNames())

    rows = [fact(fare_amount=1.0), fact(extra_amount=1.0), fact(tip_amount=0.0), fact(tip_amount=-0.0)]
    digests = [r.digest for r in jobs.with_digest(spark.createDataFrame(rows, FACT_SCHEMA)).collect()]
    assert digests[2] == digests[3] and len(set(digests)) == 3
