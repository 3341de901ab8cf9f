"""Revenue as known against one read of the history per instant; streams and withdrawals against plain computations."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG
from faretrail.operators.marts import trips_by_month
from faretrail.plans import delivery_jobs, jobs
from faretrail.plans.build import FACT, fact_from_bronze, write_dimensions, write_fact
from faretrail.plans.withdrawal import withdraw_delivery
from faretrail.schema import BRONZE_COLUMNS
from faretrail.sources.bronze import BronzeTable
from faretrail.sources.warehouse import Warehouse
from faretrail.streaming.demand import add_demand, read_zone_demand
from faretrail.streaming.reloads import keep_batch, read_kept
from tests.helpers import bronze, rows, ts

DAY = dt.timedelta(days=1)


def test_first_known_figures_are_the_published_ones(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    known = delivery_jobs.revenue_as_known_job(spark, folder)
    first = known.where(F.col("known_at") == F.lit("2025-01-11 00:00:00").cast("timestamp_ntz"))
    published = trips_by_month(fact_from_bronze(spark, jobs.trips(spark, folder)))
    columns = ["year_month", "trip_count", "total_revenue"]
    assert rows(first.select(*columns).collect()) == rows(published.select(*columns).collect())


def _keep_plainly(records, window=7 * DAY):
    """The rule record by record, in order of arrival."""
    last, kept = {}, []
    for r in sorted(records, key=lambda r: (r["_ingested_at"], r["_source_file"])):
        key = tuple(r[c] for c in BRONZE_COLUMNS[:-2])
        if key not in last or r["_ingested_at"] > last[key] + window:
            last[key] = r["_ingested_at"]
            kept.append(tuple(r))
    return Counter(kept)


def test_reloads_inside_the_window_add_nothing(spark, scratch):
    t0 = ts("2025-01-10 02:00:00")
    loads = [0, 0, 3, 7, 7.5, 8, 14.5, 14.6, 30]
    data = [
        {"_ingested_at": t0 + n * DAY, "_source_file": f"file-{i % 3}", **extra}
        for i, n in enumerate(loads)
        for extra in ({}, {"VendorID": None}, {"total_amount": -23.0}, {"VendorID": None})
    ]
    records = bronze(spark, data)
    expected = _keep_plainly(records.collect())
    for name, cuts in (("one", [99]), ("many", [1, 5, 7.2, 8.5, 20, 99])):
        path, since = f"{scratch}/{name}", -1
        for batch_id, until in enumerate(cuts):
            at = F.col("_ingested_at")
            batch = records.where((at > F.lit(t0 + since * DAY).cast("timestamp_ntz")) & (at <= F.lit(t0 + until * DAY).cast("timestamp_ntz")))
            for _ in range(2):  # a batch that is run again replaces itself
                keep_batch(spark, batch, batch_id, path)
            since = until
        assert Counter(map(tuple, read_kept(spark, path).collect())) == expected, name


def test_late_trips_correct_published_hours(spark, scratch):
    trips, demand = f"{scratch}/trips", f"{scratch}/demand"
    hour = ts("2024-03-10 10:00:00")
    early = bronze(spark, [{}, {}, {"total_amount": -23.0}, {"PULocationID": None}, {"PULocationID": 999}])
    add_demand(spark, early, trips, demand)
    assert rows(read_zone_demand(spark, demand).collect()) == Counter({(132, hour, 1): 1, (999, hour, 1): 1})
    late = bronze(spark, [{}, {"VendorID": 1, "_ingested_at": ts("2025-03-01 00:00:00")}])
    for _ in range(2):
        add_demand(spark, late, trips, demand)
    assert rows(read_zone_demand(spark, demand).collect()) == Counter({(132, hour, 2): 1, (999, hour, 1): 1})
    assert read_zone_demand(spark, f"{scratch}/none").collect() == []


def test_withdrawal_restores_tables_and_runs_again_without_effect(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    wh = Warehouse.for_run(spark, "tests")
    table = BronzeTable(spark, wh.path("bronze", "trip_records"))
    good = {"_source_file": "landing/march.parquet"}
    faulty = {"_source_file": "landing/backfill/march.parquet", "_ingested_at": ts("2025-02-01 00:00:00")}
    alone = {**faulty, "tpep_pickup_datetime": ts("2024-05-05 08:00:00"), "tpep_dropoff_datetime": ts("2024-05-05 08:10:00")}
    table.append(bronze(spark, [good, {**good, "VendorID": 1}]))
    table.append(bronze(spark, [{**faulty, "total_amount": 99.0}, alone, {**good, "VendorID": 6}]))
    write_dimensions(wh, jobs.zones(spark, folder), jobs.payments(spark, folder), DEFAULT_CONFIG)
    write_fact(wh, fact_from_bronze(spark, table.read()))
    rule = F.col("_source_file").contains("/backfill/")

    changes = withdraw_delivery(spark, wh, table, rule).collect()
    assert sorted((r.change, r.total_before, r.total_after) for r in changes) == [("removed", 23.0, None), ("restored", 99.0, 23.0)]
    assert table.read().count() == 3 and table.read().where(rule).count() == 0
    expected = rows(fact_from_bronze(spark, table.read()).collect())
    assert rows(wh.table(*FACT).collect()) == expected
    assert [tuple(r)[2:4] for r in wh.table("gold", "trips_by_month").collect()] == [(3, 69.0)]

    assert withdraw_delivery(spark, wh, table, rule).collect() == []
    assert rows(wh.table(*FACT).collect()) == expected and table.read().count() == 3
