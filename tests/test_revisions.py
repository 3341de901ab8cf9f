"""Jobs on redelivered trips: replays by load log, older schemas, a longer period, and the gated build."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG
from faretrail.operators import quality
from faretrail.operators.facts_sql import trip_fact_sql
from faretrail.operators.incremental_sql import STAMPED_DELIVERY
from faretrail.operators.trips_sql import BRONZE_COLUMN_LIST
from faretrail.plans import build, jobs
from faretrail.plans.gated import BuildObject, run_gated
from faretrail.schema import FACT_COLUMNS
from faretrail.sources.warehouse import Warehouse
from tests.helpers import duck, rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_replay_summary_against_successive_merges(spark, odd):
    con = duck(odd)
    con.execute(f"CREATE VIEW delivery_loads AS FROM read_parquet('{odd}/delivery_loads.parquet')")
    con.execute(f"CREATE TABLE bronze AS SELECT {BRONZE_COLUMN_LIST} FROM trip_records")
    con.execute(f"CREATE TABLE fact AS {trip_fact_sql('bronze')}")
    con.execute("CREATE TABLE versions AS SELECT trip_id, fare_amount, total_amount, payment_type_id, TRUE AS is_open FROM fact")
    times = [r[0] for r in con.sql("SELECT DISTINCT loaded_at FROM delivery_loads ORDER BY 1").fetchall()]
    expected = []
    for run, at in enumerate(times, start=1):
        files = f"(SELECT delivery_file FROM delivery_loads WHERE loaded_at = TIMESTAMP '{at}')"
        con.execute(f"""INSERT INTO bronze SELECT {BRONZE_COLUMN_LIST.replace('_ingested_at', f"TIMESTAMP '{at}'")}
                    FROM {STAMPED_DELIVERY} WHERE _source_file IN {files}""")
        con.execute(f"""CREATE OR REPLACE TABLE new_rows AS SELECT * FROM ({trip_fact_sql('bronze')})
                    WHERE pickup_at >= (SELECT max(pickup_at) - INTERVAL 3 DAY FROM fact)""")
        con.execute("DELETE FROM fact WHERE trip_id IN (SELECT trip_id FROM new_rows)")
        con.execute("INSERT INTO fact FROM new_rows")
        con.execute("""CREATE OR REPLACE TABLE fresh AS SELECT trip_id, fare_amount, total_amount, payment_type_id, TRUE AS is_open
                   FROM fact EXCEPT FROM versions""")
        con.execute("UPDATE versions SET is_open = FALSE WHERE is_open AND trip_id IN (SELECT trip_id FROM fresh)")
        con.execute("INSERT INTO versions FROM fresh")
        state = con.sql("""SELECT (SELECT count(*) FROM fact), (SELECT count(DISTINCT pickup_date_id) FROM fact),
                           count(*), count(*) FILTER (WHERE is_open), count(*) FILTER (WHERE NOT is_open) FROM versions""").fetchall()[0]
        keys = [r[0] for r in con.sql(f"SELECT DISTINCT delivery_file FROM {files} ORDER BY 1").fetchall()]
        expected += [(run, key, *state) for key in keys]
    assert [tuple(r) for r in jobs.delivery_replay_summary_job(spark, odd).collect()] == expected


def test_merge_of_older_schema_keeps_other_fees(spark, odd):
    out = jobs.merge_older_schema_job(spark, odd)
    assert out.columns == [*FACT_COLUMNS, "cbd_congestion_fee"]
    reloaded = """(SELECT * FROM trip_records WHERE _source_file IN (
        SELECT _source_file FROM trip_records GROUP BY 1 HAVING count(DISTINCT _ingested_at) > 1))"""
    updates = {r[0]: (*r, None) for r in duck(odd).sql(trip_fact_sql(reloaded)).fetchall()}
    kept = [tuple(r) for r in jobs.merge_new_columns_job(spark, odd).collect() if r.trip_id not in updates]
    assert updates and any(r[-1] is not None for r in kept)
    assert rows(out.collect()) == rows([*kept, *updates.values()])


def test_longer_period_moves_trips_out_of_quarantine(spark, odd):
    wh = Warehouse.for_run(spark, "tests")
    bronze = jobs.bronze_after_delivery(spark, odd)
    before = build.write_fact(wh, jobs.fact_from_bronze(spark, bronze)).collect()
    longer = replace(DEFAULT_CONFIG, period_end=dt.date(2026, 1, 1))
    states = []
    for _ in range(2):
        added = build.extend_period(spark, wh, bronze, DEFAULT_CONFIG, longer).collect()
        states.append((rows(wh.table("silver", "trip_fact").collect()), rows(wh.table("silver", "rejected_trips").collect())))
    assert added and states[0] == states[1]
    assert states[0][0] == rows([*before, *added])
    waiting = wh.table("silver", "rejected_trips")
    assert waiting.count() > 0 and waiting.where(F.year("tpep_pickup_datetime") == 2025).count() == 0
    assert wh.table("silver", "dim_date").count() == 366 + 365


def test_gated_build_outcome(spark, odd):
    got = {r.object_name: (r.status, r.violations) for r in jobs.gated_build_job(spark, odd).collect()}
    con = duck(odd)
    con.execute(f"CREATE TABLE fact AS {trip_fact_sql('trip_records')}")
    required = ["pickup_location_id", "dropoff_location_id", "pickup_at", "dropoff_at", "total_amount"]

    def nulls(columns):
        return con.sql(f"SELECT {' + '.join(f'count(*) - count({c})' for c in columns)} FROM fact").fetchall()[0][0]

    orphans = con.sql("""SELECT count(*) FILTER (WHERE pickup_location_id NOT IN (SELECT LocationID FROM zone_lookup))
        + count(*) FILTER (WHERE dropoff_location_id NOT IN (SELECT LocationID FROM zone_lookup))
        + count(*) FILTER (WHERE payment_type_id NOT IN (SELECT payment_type_id FROM payment_codes)) FROM fact""").fetchall()[0][0]
    staged, fact = nulls(required), nulls([*required, "payment_type_id"]) + orphans
    expected = {"dim_zone": ("passed", 0), "dim_payment_type": ("passed", 0), "quarantine_trips": ("passed", 0)}
    expected["staged_trips"] = ("failed", staged) if staged else ("passed", 0)
    expected["trip_fact"] = ("skipped", None) if staged else ("failed", fact) if fact else ("passed", 0)
    assert {k: got[k] for k in expected} == expected
    if staged or fact:
        assert {s for k, s in got.items() if k not in expected} == {("skipped", None)}
    assert len(got) == 10


def test_gate_keeps_stored_versions_and_warnings_pass(spark):
    """Made-up tables: ``a`` fails on the second run, so ``b`` keeps its first version."""
    wh = Warehouse.for_run(spark, "tests")

    def objects(values):
        a = spark.createDataFrame([(v,) for v in values], "k int")
        warn = lambda built: [quality.Check("odd_rows", quality.WARN, built["a"])]
        return [
            BuildObject("a", (), lambda built: wh.write_table(a, "silver", "a"), ("k",), warn),
            BuildObject("b", ("a",), lambda built: wh.write_table(built["a"], "gold", "b")),
        ]

    first = {tuple(r) for r in run_gated(wh, objects([1, 2])).collect()}
    assert first == {("a", "passed", 0), ("b", "passed", 0)}
    second = {tuple(r) for r in run_gated(wh, objects([3, 3, None])).collect()}
    assert second == {("a", "failed", 2), ("b", "skipped", None)}
    assert {r.k for r in wh.table("gold", "b").collect()} == {1, 2}
    assert wh.table("silver", "build_findings").where("severity = 'warn'").first().violations == 3
