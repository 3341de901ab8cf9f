"""Checks fire on dirty rows, and the one-pass report counts what the checks list."""

import os

from pyspark.sql import functions as F

from faretrail.operators import quality
from faretrail.operators.dimensions import dim_date
from faretrail.operators.facts import trip_fact
from faretrail.operators.trips import staged_trips, with_trip_id
from faretrail.plans import jobs
from tests.helpers import bronze, ts


def test_report_counts_equal_listed_violations(spark, data_dir):
    keyed = with_trip_id(jobs.trips(spark, os.path.join(data_dir, "odd")))
    cols = ["VendorID", "PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"]
    pred = quality.dropoff_not_after_pickup("tpep_pickup_datetime", "tpep_dropoff_datetime")
    listed_dropoff = quality.check_dropoff_after_pickup(keyed, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    checks = [
        quality.not_null_rule(keyed, cols, "trip_id", "not_null"),
        quality.row_rule(keyed, pred, listed_dropoff, "dropoff", quality.ERROR),
        quality.Check("unique", quality.ERROR, quality.check_unique(keyed, "trip_id")),
        quality.row_rule(keyed, F.col("total_amount") < 0, keyed.where(F.col("total_amount") < 0), "neg", quality.WARN),
    ]
    report = {r["check_name"]: r for r in quality.quality_report(checks).collect()}
    for chk in checks:
        assert report[chk.name]["violations"] == chk.violations.count()
    assert report["neg"]["status"] == "warn"
    assert report["not_null"]["status"] == "error"
    assert quality.failed(list(report.values()))


def test_checks_fire_on_dirty_rows(spark):
    rows = bronze(
        spark,
        [
            {"VendorID": None, "PULocationID": None},
            {"VendorID": 1, "total_amount": -4.0, "payment_type": 2, "tip_amount": 1.0},
            {"VendorID": 6, "payment_type": 9, "tip_amount": 0.0},
        ],
    )
    fact = trip_fact(staged_trips(rows), dim_date(spark))
    payments = spark.createDataFrame([(1,), (2,)], "payment_type_id int")
    assert quality.check_not_null(fact, ["vendor_id", "pickup_location_id"], "trip_id").count() == 2
    assert quality.check_non_negative_total(fact).count() == 1
    assert quality.check_tip_only_on_card(fact).count() == 1
    orphans = quality.check_relationship(fact, "payment_type_id", payments, "payment_type_id", "trip_id").collect()
    assert [r["payment_type_id"] for r in orphans] == [9]
    empty_mart = spark.createDataFrame([], "trip_count bigint")
    recon = quality.check_reconciliation(fact, {"empty": empty_mart}).collect()
    assert recon[0]["mart_trip_count"] == 0 and recon[0]["fact_rows"] == 3


def test_one_current_version(spark):
    history = spark.createDataFrame(
        [("a", ts("2025-01-11 00:00:00"), None), ("a", ts("2025-01-21 00:00:00"), None), ("b", ts("2025-01-11 00:00:00"), None)],
        "trip_id string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    assert [(r["trip_id"], r["open_versions"]) for r in quality.check_one_current_version(history).collect()] == [("a", 2)]


def test_relationship_rule_counts_like_anti_join(spark, data_dir):
    from faretrail.plans import jobs
    from faretrail.plans.build import fact_from_bronze

    folder = os.path.join(data_dir, "odd")
    fact = fact_from_bronze(spark, jobs.trips(spark, folder))
    zones = jobs.zones(spark, folder).withColumnRenamed("LocationID", "zone_id")
    payments = jobs.payments(spark, folder)
    checks = [
        quality.relationship_rule(fact, "pickup_location_id", zones, "zone_id", "trip_id", "pickup"),
        quality.relationship_rule(fact, "payment_type_id", payments, "payment_type_id", "trip_id", "payment"),
    ]
    report = {r["check_name"]: r["violations"] for r in quality.quality_report(checks).collect()}
    assert report == {c.name: c.violations.count() for c in checks}
    assert report["payment"] > 0
