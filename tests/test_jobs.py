"""Jobs without a SQL statement of their result, checked against brute force or exact round trips."""

import os

import pytest
from pyspark.sql import functions as F

from faretrail.plans import build, jobs
from faretrail.schema import BRONZE_COLUMNS, FACT_COLUMNS
from faretrail.sources.warehouse import Warehouse
from tests.helpers import duck, rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_describe_table_against_duckdb(spark, odd):
    got = {r["column_name"]: r for r in jobs.describe_table_job(spark, odd).collect()}
    con = duck(odd)
    for c in jobs.DESCRIBED_COLUMNS:
        n, mean, sd, lo, hi = con.sql(
            f"SELECT count({c}), avg({c}), stddev_samp({c}), min({c}), max({c}) FROM trip_records"
        ).fetchall()[0]
        r = got[c]
        assert r["non_null"] == n and r["min_value"] == lo and r["max_value"] == hi
        assert r["mean"] == pytest.approx(mean, rel=1e-12)
        assert r["stddev"] == pytest.approx(sd, rel=1e-9)


def test_schema_drift_report(spark, odd):
    got = {(r["column_name"], r["change_kind"], r["bronze_type"], r["file_type"])
           for r in jobs.schema_drift_report_job(spark, odd).collect()}
    assert got == {
        ("VendorID", "type_change", "int", "bigint"),
        ("airport_fee", "case_change", "double", "double"),
        ("cbd_congestion_fee", "new_column", None, "double"),
    }
    files = jobs.delivery(spark, odd).select("delivery_file").distinct().count()
    assert jobs.schema_drift_report_job(spark, odd).count() == 3 * files


def test_append_bronze(spark, odd):
    out = jobs.append_bronze_job(spark, odd)
    assert out.columns == BRONZE_COLUMNS + ["cbd_congestion_fee"]
    assert out.schema["VendorID"].dataType.simpleString() == "bigint"
    base, delivery = jobs.trips(spark, odd), jobs.delivery(spark, odd)
    assert out.count() == base.count() + delivery.count()
    stamped = out.where(F.col("_ingested_at") == F.lit("2025-01-20 00:00:00").cast("timestamp_ntz"))
    assert stamped.count() == delivery.count()
    assert stamped.where(F.col("Airport_fee").isNull()).count() == delivery.where(F.col("airport_fee").isNull()).count()


def test_merge_new_columns(spark, odd):
    out = jobs.merge_new_columns_job(spark, odd)
    assert out.columns == FACT_COLUMNS + ["cbd_congestion_fee"]
    merged = jobs.merge_upsert_job(spark, odd)
    assert rows(out.drop("cbd_congestion_fee").collect()) == rows(merged.collect())
    updated_ids = jobs.fact_from_bronze(spark, jobs.stamped_delivery(spark, odd)).select("trip_id")
    untouched = out.join(updated_ids, "trip_id", "left_anti")
    assert untouched.where(F.col("cbd_congestion_fee").isNotNull()).count() == 0


def test_lookback_misses_against_brute_force(spark, odd):
    misses = {r["trip_id"]: r["miss_kind"] for r in jobs.lookback_misses_job(spark, odd).collect()}
    incremental = {r["trip_id"]: r for r in jobs.incremental_build_job(spark, odd).collect()}
    full = {r["trip_id"]: r for r in jobs.full_refresh_fact_job(spark, odd).collect()}
    expected = {}
    for k, r in full.items():
        if k not in incremental:
            expected[k] = "missing"
        elif incremental[k] != r:
            expected[k] = "stale"
    for k in incremental:
        if k not in full:
            expected[k] = "extra"
    assert misses == expected
    assert set(misses.values()) <= {"missing", "stale"}


def test_version_history_numbers_versions(spark, odd):
    out = jobs.version_history_job(spark, odd)
    assert out.columns[-1] == "version_number"
    per_key = out.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"), F.max("version_number").alias("top"))
    assert per_key.where(F.col("n") != F.col("top")).count() == 0
    captures = [F.lit(t).cast("timestamp_ntz") for t in ("2025-01-11 00:00:00", "2025-01-21 00:00:00")]
    assert out.where(~F.col("valid_from").isin(*captures)).count() == 0
    second = out.where(F.col("version_number") == 2)
    assert second.where(F.col("valid_from") != captures[1]).count() == 0


def test_full_build_rerun_writes_identical_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse.for_run(spark, "rerun")
    args = (jobs.trips(spark, folder), jobs.zones(spark, folder), jobs.payments(spark, folder))
    first = build.full_build(spark, wh, *args)
    before = {(p.layer, p.name): rows(wh.table(p.layer, p.name).collect()) for p in wh.published}
    second = build.full_build(spark, wh, *args)
    after = {(p.layer, p.name): rows(wh.table(p.layer, p.name).collect()) for p in wh.published}
    assert before == after
    assert first.failed == second.failed
    names = {(p.layer, p.name, p.kind) for p in wh.published}
    assert ("silver", "staged_trips", "view") in names and ("silver", "trip_fact", "table") in names
    assert {n for layer, n, _ in names if layer == "gold"} == set(build.MART_NAMES)


def test_publish_layers_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r["layer"], r["name"]): r["row_count"] for r in jobs.publish_layers_job(spark, folder).collect()}
    assert got[("bronze", "trip_records")] == jobs.trips(spark, folder).count()
    assert got[("silver", "trip_fact")] == got[("silver", "staged_trips")]
    assert got[("silver", "dim_date")] == 366 and got[("silver", "dim_zone")] == 265
    assert len([k for k in got if k[0] == "gold"]) == 5


def test_delivery_replay_ends_at_incremental_state(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = jobs.delivery_replay_job(spark, folder).collect()
    files = jobs.delivery(spark, folder).select("delivery_file").distinct().count()
    assert [r["run"] for r in out] == list(range(files + 1))
    assert all(a["fact_rows"] <= b["fact_rows"] for a, b in zip(out, out[1:]))
    assert all(r["open_versions"] == r["fact_rows"] for r in out)
