"""Deliveries as they come: folders of part files, differing columns, several streams, repeated merges."""

import os

import pytest
from pyspark.sql import functions as F

from faretrail.operators.trips import staged_trips
from faretrail.plans import build, jobs
from faretrail.sources.bronze import BronzeTable
from faretrail.sources.raw import scan_raw, stamp_lineage
from faretrail.sources.warehouse import Warehouse
from faretrail.streaming.ingest import stream_files_into_bronze
from tests.helpers import rows


@pytest.fixture()
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_streams_read_folders_and_single_files_alike(spark, small, scratch):
    single = jobs.trips(spark, small)
    single.repartition(3).write.parquet(f"{scratch}/in/trip_records.parquet")
    for name in ("trip_redelivery", "zone_lookup", "payment_codes"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    for job in (jobs.streaming_rejection_monitor_job, jobs.streaming_fact_upsert_job):
        assert rows(job(spark, f"{scratch}/in").collect()) == rows(job(spark, small).collect())


@pytest.fixture()
def mixed(spark, scratch):
    """Made-up deliveries: the vendor as int, then as bigint, then with a new fee column."""
    root = f"{scratch}/store"
    for name, columns in [("a", "cast(id as int) v"), ("b", "id + 5000000000 v"), ("c", "id v, 0.75D fee")]:
        spark.range(3).selectExpr(*columns.split(",")).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


EXPECTED = {(0, None), (1, None), (2, None), (5000000000, None), (5000000001, None), (5000000002, None), (0, 0.75), (1, 0.75), (2, 0.75)}


def test_files_with_different_schemas_keep_every_value(spark, mixed, scratch):
    scanned = scan_raw(spark, mixed)
    assert {(r.v, r.fee) for r in scanned.collect()} == EXPECTED and scanned.count() == 9
    assert stamp_lineage(scanned, mixed).select("_source_file").distinct().count() == 3
    table = BronzeTable(spark, f"{scratch}/bronze")
    for stream in ("one", "one", "two"):
        stream_files_into_bronze(spark, mixed, table, f"{scratch}/{stream}", 1).awaitTermination()
    # The restarted stream adds nothing, the second stream all files again.
    assert {(r.v, r.fee) for r in table.read().collect()} == EXPECTED and table.read().count() == 18


def test_bronze_refuses_types_that_would_lose_values(spark, scratch):
    table = BronzeTable(spark, f"{scratch}/bronze")
    table.append(spark.range(2))
    with pytest.raises(ValueError, match="id"):
        table.append(spark.range(2).selectExpr("id + 0.5D AS id"))
    assert table.read().count() == 2


def test_added_fact_columns_survive_later_merges(spark, small):
    wh = Warehouse.for_run(spark, "tests")
    jobs.loaded_fact(spark, wh, small)
    with_fee = build.fact_from_bronze(spark, jobs.stamped_delivery(spark, small, keep_new_columns=True))
    build.merge_into_fact(wh, with_fee)
    before = {r.trip_id: r.cbd_congestion_fee for r in wh.table(*build.FACT).collect()}
    one = with_fee.orderBy("trip_id").drop("cbd_congestion_fee").limit(1)
    (changed,) = [r.trip_id for r in one.collect()]
    build.merge_into_fact(wh, one)
    after = {r.trip_id: r.cbd_congestion_fee for r in wh.table(*build.FACT).collect()}
    assert after == before | {changed: None} and any(v is not None for v in after.values())


def test_tied_copies_give_one_fee_in_any_row_order(spark, small):
    bronze = jobs.stamped_delivery(spark, small, keep_new_columns=True)
    both = bronze.unionByName(bronze.withColumn("cbd_congestion_fee", F.lit(0.5)))
    fees = [{r.trip_id: r.cbd_congestion_fee for r in staged_trips(df).collect()} for df in (both, both.orderBy(F.rand(1)), both.orderBy(F.rand(2)))]
    assert fees[0] == fees[1] == fees[2]


def test_results_stay_with_their_own_run(spark, small):
    fact = jobs.trip_fact_job(spark, small)
    before = rows(fact.collect())
    jobs.merge_upsert_job(spark, small).count()
    assert rows(fact.collect()) == before


def test_full_writes_replace_everything_in_dynamic_mode(spark, small):
    wh = Warehouse.for_run(spark, "tests")
    fact = jobs.loaded_fact(spark, wh, small)
    few = spark.createDataFrame(fact.limit(13).collect(), fact.schema)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert build.write_fact(wh, few).count() == 13
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_other_sessions_see_the_staged_view_and_the_run_status(spark, small):
    wh = Warehouse.for_run(spark, "tests")
    trips, zones, payments = jobs.trips(spark, small), jobs.zones(spark, small), jobs.payments(spark, small)
    result = build.full_build(spark, wh, trips, zones, payments)
    other = spark.newSession()
    assert other.table(f"{wh.database('silver')}.staged_trips").count() == result.fact.count()
    assert other.table(f"{wh.database('silver')}.run_status").first().failed == result.failed
    report = {r.check_name: r for r in result.report.collect()}
    errors = [r for r in report.values() if r.severity == "error" and r.violations]
    assert result.failed == bool(errors)


def test_landing_job_keeps_every_row(spark, small):
    landed = jobs.raw_landing_job(spark, small)
    assert landed.count() == jobs.delivery(spark, small).count()
    assert {"year", "month"} < set(landed.columns)


def test_report_job_counts_a_planted_violation(spark, small, scratch):
    clean = {r.check_name: r.violations for r in jobs.quality_report_job(spark, small).collect()}
    for name in ("trip_redelivery", "trip_records", "payment_codes", "zone_lookup"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "zone_lookup":  # a made-up second zone of an existing borough and name
            table = table.unionByName(table.where("LocationID = 1").withColumn("LocationID", F.lit(999)))
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    planted = {r.check_name: r.violations for r in jobs.quality_report_job(spark, f"{scratch}/in").collect()}
    assert planted["zone_name_pairs_unique"] == clean["zone_name_pairs_unique"] + 1
    assert {k for k in clean if clean[k] != planted[k]} <= {"zone_name_pairs_unique", "revenue_by_zone_key", "check_reconciliation"}
