"""Hand-built boundary rows for the staging rules, keys, metrics, marts and calendar."""

import datetime as dt

from pyspark.sql import functions as F

from faretrail.operators import marts
from faretrail.operators.cleanse import filter_valid_trips, quarantine_all_rules, quarantine_trips
from faretrail.operators.dimensions import dim_date
from faretrail.operators.facts import trip_fact
from faretrail.operators.incremental import lookback_cutoff, lookback_slice
from faretrail.operators.trips import staged_trips, with_trip_id
from tests.helpers import bronze, ts


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_duration_bounds(spark):
    start = ts("2024-05-01 12:00:00")
    rows = bronze(
        spark,
        [
            {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start, "VendorID": 1},
            {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(hours=3), "VendorID": 2},
            {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(hours=3, seconds=1), "VendorID": 6},
            {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start - dt.timedelta(minutes=2), "VendorID": 7},
        ],
    ).withColumn("id", F.col("VendorID"))
    assert _ids(filter_valid_trips(rows)) == [2]
    assert quarantine_trips(rows).count() == 0
    reasons = {r["id"]: r["reject_reason"] for r in quarantine_all_rules(rows).collect()}
    assert reasons == {1: "dropoff_not_after_pickup", 6: "duration_over_max", 7: "dropoff_not_after_pickup"}


def test_period_bounds(spark):
    rows = bronze(
        spark,
        [
            {"VendorID": 1, "tpep_pickup_datetime": ts("2024-01-01 00:00:00"), "tpep_dropoff_datetime": ts("2024-01-01 00:10:00")},
            {"VendorID": 2, "tpep_pickup_datetime": ts("2025-01-01 00:00:00"), "tpep_dropoff_datetime": ts("2025-01-01 00:10:00")},
            {"VendorID": 6, "tpep_pickup_datetime": None},
            {"VendorID": 7, "tpep_pickup_datetime": ts("2024-12-31 23:50:00"), "tpep_dropoff_datetime": ts("2025-01-01 00:20:00")},
        ],
    ).withColumn("id", F.col("VendorID"))
    assert _ids(filter_valid_trips(rows)) == [1, 7]
    assert _ids(quarantine_trips(rows)) == [2]
    by_month = marts.trips_by_month(trip_fact(staged_trips(rows), dim_date(spark))).collect()
    assert [(r["year_month"], r["trip_count"]) for r in by_month] == [("2024-01", 1), ("2024-12", 1)]


def test_null_required_fields(spark):
    rows = bronze(
        spark,
        [
            {"VendorID": 1, "passenger_count": 0.0},
            {"VendorID": 2, "passenger_count": None},
            {"VendorID": None, "PULocationID": None, "tpep_pickup_datetime": ts("2024-03-11 09:00:00"),
             "tpep_dropoff_datetime": ts("2024-03-11 09:30:00")},
            {"VendorID": 6, "trip_distance": -1.0, "fare_amount": -5.0, "total_amount": -5.0},
        ],
    )
    staged = staged_trips(rows).collect()
    assert len(staged) == 3
    assert all(r["trip_id"] is not None and len(r["trip_id"]) == 32 for r in staged)


def test_latest_copy_and_tie_break(spark):
    later = ts("2025-01-12 09:30:00")
    rows = bronze(
        spark,
        [
            {"fare_amount": 10.0, "total_amount": 18.0},
            {"fare_amount": 12.0, "total_amount": 20.0, "_ingested_at": later},
            {"VendorID": 1, "total_amount": 10.0},
            {"VendorID": 1, "total_amount": -10.0},
        ],
    )
    staged = {r["vendor_id"]: r for r in staged_trips(rows).collect()}
    assert staged[2]["fare_amount"] == 12.0
    assert staged[1]["total_amount"] == 10.0


def test_newer_invalid_copy_does_not_hide_valid_one(spark):
    rows = bronze(
        spark,
        [
            {"total_amount": 23.0},
            {"total_amount": 30.0, "passenger_count": None, "_ingested_at": ts("2025-02-01 00:00:00")},
        ],
    )
    assert [r["total_amount"] for r in staged_trips(rows).collect()] == [23.0]


def test_trip_id_is_integer_width_free(spark):
    rows = bronze(spark, [{}])
    wide = rows.withColumn("VendorID", F.col("VendorID").cast("bigint"))
    assert with_trip_id(rows).first()["trip_id"] == with_trip_id(wide).first()["trip_id"]


def test_metrics_rounding_and_guards(spark):
    rows = bronze(
        spark,
        [
            {"VendorID": 1, "trip_distance": 0.0, "fare_amount": 0.0},
            {"VendorID": 2, "trip_distance": 1.0, "total_amount": 1.005, "fare_amount": 100.0, "tip_amount": 1.005,
             "tpep_dropoff_datetime": ts("2024-03-10 10:00:59")},
        ],
    )
    fact = {r["vendor_id"]: r for r in trip_fact(staged_trips(rows), dim_date(spark)).collect()}
    assert fact[1]["amount_per_mile"] is None and fact[1]["tip_percentage"] is None
    assert fact[2]["amount_per_mile"] == 1.01
    assert fact[2]["tip_percentage"] == 1.01
    assert fact[2]["trip_duration_minutes"] == 0.98


def test_mart_means_are_exact_half_up(spark):
    totals = [0.01, 0.02]
    rows = bronze(spark, [{"total_amount": t, "VendorID": 1, "PULocationID": i + 1} for i, t in enumerate(totals)])
    mart = marts.trips_by_vendor(trip_fact(staged_trips(rows), dim_date(spark))).first()
    assert mart["total_revenue"] == 0.03
    assert mart["avg_ticket"] == 0.02
    negative = bronze(spark, [{"total_amount": -t, "VendorID": 1, "PULocationID": i + 1} for i, t in enumerate(totals)])
    assert marts.trips_by_vendor(trip_fact(staged_trips(negative), dim_date(spark))).first()["avg_ticket"] == -0.02


def test_all_null_totals_give_null_measures(spark):
    rows = bronze(spark, [{"total_amount": None}])
    mart = marts.trips_by_vendor(trip_fact(staged_trips(rows), dim_date(spark))).first()
    assert mart["trip_count"] == 1 and mart["total_revenue"] is None and mart["avg_ticket"] is None


def test_unknown_payment_code_drops_out_of_payment_mart(spark):
    payments = spark.createDataFrame([(1, "Card")], "payment_type_id int, payment_type_description string")
    rows = bronze(spark, [{"payment_type": 9}, {"payment_type": 1, "VendorID": 1}])
    fact = trip_fact(staged_trips(rows), dim_date(spark))
    assert fact.count() == 2
    assert [r["trip_count"] for r in marts.revenue_by_payment(fact, payments).collect()] == [1]


def test_calendar(spark):
    cal = {r["date_id"]: r for r in dim_date(spark).collect()}
    assert len(cal) == 366
    assert dt.date(2024, 2, 29) in cal
    jan7 = cal[dt.date(2024, 1, 7)]
    assert jan7["day_of_week"] == 1 and jan7["is_weekend"]


def test_lookback_boundaries(spark):
    newest = ts("2024-06-10 12:00:00")
    target = spark.createDataFrame([(newest,)], "pickup_at timestamp_ntz")
    cutoff = lookback_cutoff(target, "pickup_at", 3)
    assert cutoff == ts("2024-06-07 12:00:00")
    src = spark.createDataFrame([(cutoff,), (cutoff - dt.timedelta(seconds=1),)], "pickup_at timestamp_ntz")
    assert [r[0] for r in lookback_slice(src, "pickup_at", cutoff).collect()] == [cutoff]
    empty = target.where(F.lit(False))
    assert lookback_cutoff(empty, "pickup_at", 3) == dt.datetime(1899, 12, 29)
    assert lookback_cutoff(None, "pickup_at", 3) is None


def test_results_do_not_depend_on_session_time_zone(spark):
    start = ts("2024-03-10 01:30:00")  # a US daylight-saving change falls inside this trip
    rows = bronze(spark, [{"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(hours=1)}])
    before = trip_fact(staged_trips(rows), dim_date(spark)).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = trip_fact(staged_trips(rows), dim_date(spark)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert after[0]["trip_duration_minutes"] == 60.0
