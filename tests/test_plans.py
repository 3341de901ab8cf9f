"""Physical plans: filters reach the scan, lookups are broadcast, no Python runs in the hot path."""

import datetime as dt
import os

from faretrail.operators import marts
from faretrail.operators.dimensions import dim_payment_type, dim_zone
from faretrail.plans import build, jobs
from faretrail.plans.build import fact_from_bronze
from faretrail.sources.warehouse import Warehouse
from tests.helpers import rows


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_fact_plan_shape(spark, data_dir):
    fact = fact_from_bronze(spark, jobs.trips(spark, os.path.join(data_dir, "sf0.001")))
    text = plan(fact)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in text
    assert "BroadcastHashJoin" in text
    assert "WindowGroupLimit" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    # One shuffle: the trip-id exchange of the deduplication.
    assert text.count("hashpartitioning(") == 1


def test_lookback_filter_reaches_the_scan(spark, data_dir):
    since = dt.datetime(2024, 12, 20)
    fact = fact_from_bronze(spark, jobs.trips(spark, os.path.join(data_dir, "sf0.001")), since=since)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-12-20T00:00)" in plan(fact)


def test_zone_mart_joins_aggregates_not_trips(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    fact = fact_from_bronze(spark, jobs.trips(spark, folder))
    mart = marts.revenue_by_zone(fact, dim_zone(jobs.zones(spark, folder)))
    text = mart._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    assert "Aggregate [pickup_location_id" in text[join_at:]


def test_mart_scan_reads_only_needed_columns(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    fact = fact_from_bronze(spark, jobs.trips(spark, folder))
    fact.write.partitionBy("pickup_date_id").parquet(f"{scratch}/fact")
    stored = spark.read.parquet(f"{scratch}/fact")
    text = plan(marts.trips_by_month(stored))
    assert "ReadSchema: struct<total_amount:double>" in text


def test_one_pass_over_the_fact_serves_four_marts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse.for_run(spark, "tests")
    build.write_dimensions(wh, jobs.zones(spark, folder), jobs.payments(spark, folder), build.DEFAULT_CONFIG)
    fact = build.write_fact(wh, fact_from_bronze(spark, jobs.trips(spark, folder)))
    zones, payments = dim_zone(jobs.zones(spark, folder)), dim_payment_type(jobs.payments(spark, folder))
    totals = marts.trip_totals(fact)
    assert plan(totals).count("Scan parquet") == 2  # one node, named in the tree and in the details
    for mart, *dims in [(marts.trips_by_month,), (marts.trips_by_vendor,), (marts.revenue_by_zone, zones), (marts.revenue_by_payment, payments)]:
        assert rows(mart(totals, *dims).collect()) == rows(mart(fact, *dims).collect())
    gold = build.build_marts(wh, fact, wh.write_table(jobs.quarantine_trips(jobs.trips(spark, folder)), "silver", "rejected_trips"))
    checks = build.build_checks(wh, fact, gold, rewritten=[dt.date(2024, 12, 30)])
    unique = next(c for c in checks if c.name == "fact_unique_trip_id")
    assert "PartitionFilters: [isnotnull(pickup_date_id" in plan(unique.violations)
