"""Hub scores against a plain solution, forecasts against the naive one, file overlaps against exact counts."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from faretrail.operators.forecast import demand_forecast, forecast_error
from faretrail.operators.hubs import hub_zones
from faretrail.operators.overlap import delivery_overlap, file_sketches

LEARN_FROM, START, END = dt.date(2024, 1, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1)


def _solve(pairs):
    zones = sorted({z for p in pairs for z in p})
    n, at = len(zones), {z: i for i, z in enumerate(zones)}
    moves = np.zeros((n, n))
    for a, b in pairs:
        moves[at[a], at[b]] += 1
    left = moves.sum(axis=1, keepdims=True)
    shares = np.where(left > 0, moves / np.maximum(left, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * shares.T, np.full(n, 0.15 / n))
    return dict(zip(zones, scores))


@pytest.mark.parametrize("repeat", [1, 2])
def test_hub_scores_solve_the_equations(spark, repeat):
    # Zone 4 is only arrived at, zone 9 is missing from the lookup, zone 1 also has trips within itself.
    pairs = [(1, 1), (1, 2), (2, 3), (3, 1), (3, 9), (9, 4), (2, 4), (1, 2)]
    fact = spark.createDataFrame([*pairs * repeat, (None, 2)], "pickup_location_id int, dropoff_location_id int")
    names = spark.createDataFrame([(i, f"Zone {i}") for i in (1, 2, 3, 4, 5)], "zone_id int, zone_name string")
    got = {r.zone_id: (r.zone_name, r.score) for r in hub_zones(fact, names).collect()}
    expected = _solve(pairs)
    assert got.keys() == expected.keys()
    assert got[9][0] is None and got[1][0] == "Zone 1"
    for zone, score in expected.items():
        assert got[zone][1] == pytest.approx(score, rel=1e-6)


def test_no_trips_no_hubs(spark):
    fact = spark.createDataFrame([], "pickup_location_id int, dropoff_location_id int")
    assert hub_zones(fact, spark.createDataFrame([], "zone_id int, zone_name string")).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_naive_one(spark, data_dir, dataset):
    from faretrail.plans.build import fact_from_bronze
    from faretrail.plans.jobs import trips, zones

    folder = os.path.join(data_dir, dataset)
    fact = fact_from_bronze(spark, trips(spark, folder))
    forecast = demand_forecast(fact, zones(spark, folder).select("LocationID"), LEARN_FROM, START, END)
    error = forecast_error(forecast).first()
    print(dataset, error)
    assert abs(error.forecast_trips - error.actual_trips) <= 0.25 * error.actual_trips
    assert error.squared_error < error.naive_squared_error


def test_forecast_covers_every_hour_and_ignores_the_forecast_month(spark):
    past = [(7, dt.datetime(2024, 11, d, 8, 30)) for d in range(1, 29)]
    december = [(7, dt.datetime(2024, 12, 31, 23, 59)), (8, dt.datetime(2024, 12, 1)), (None, dt.datetime(2024, 12, 2))]
    schema = "pickup_location_id int, pickup_at timestamp_ntz"
    zone_ids = spark.createDataFrame([(7,), (7,), (8,), (None,)], "LocationID int")
    got = demand_forecast(spark.createDataFrame(past + december, schema), zone_ids, LEARN_FROM, START, END).collect()
    without = demand_forecast(spark.createDataFrame(past, schema), zone_ids, LEARN_FROM, START, END).collect()
    assert len(got) == 2 * 744
    assert {(r.zone_id, r.hour_start): r.forecast_trips for r in got} == {(r.zone_id, r.hour_start): r.forecast_trips for r in without}
    assert {(r.zone_id, r.hour_start) for r in got if r.actual_trips} == {(7, dt.datetime(2024, 12, 31, 23)), (8, dt.datetime(2024, 12, 1))}
    busiest = max(got, key=lambda r: r.forecast_trips)
    assert (busiest.zone_id, busiest.hour_start.hour) == (7, 8)
    assert min(r.forecast_trips for r in got) == 0


def test_overlap_is_near_the_exact_count(spark):
    ids = spark.range(60_000).select(F.col("id").cast("string").alias("trip_id"))
    a = ids.where("CAST(trip_id AS INT) < 40000").withColumn("_source_file", F.lit("a"))
    b = ids.where("CAST(trip_id AS INT) >= 30000").withColumn("_source_file", F.lit("b"))
    c = spark.createDataFrame([("x", "c"), ("x", "c"), ("7", None)], "trip_id string, _source_file string")
    rows = delivery_overlap(file_sketches(a.union(a).union(b).union(c))).collect()
    got = {(r.file_a, r.file_b): r for r in rows}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got["a", "b"].trips_a == pytest.approx(40_000, rel=0.05)
    assert got["a", "b"].trips_b == pytest.approx(30_000, rel=0.05)
    assert abs(got["a", "b"].shared_trips - 10_000) <= 0.05 * 60_000
    assert (got["a", "c"].trips_b, got["a", "c"].shared_trips) == (1, 0)
