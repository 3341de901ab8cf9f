"""Shared helpers: multiset comparison of Spark and DuckDB results, bronze rows built by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from faretrail.schema import BRONZE_SCHEMA

TABLES = ["trip_records", "trip_redelivery", "zone_lookup", "payment_codes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def rows(df_rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df_rows)


def assert_same(sdf: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    res = con.sql(sql)
    assert sdf.columns == res.columns
    spark_rows, duck_rows = rows(sdf.collect()), rows(res.fetchall())
    assert spark_rows == duck_rows, (
        f"spark only: {list((spark_rows - duck_rows).elements())[:3]}; "
        f"duckdb only: {list((duck_rows - spark_rows).elements())[:3]}"
    )


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def bronze(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Bronze rows from partial dicts; unspecified columns take ordinary trip values."""
    base = {
        "VendorID": 2,
        "tpep_pickup_datetime": ts("2024-03-10 10:00:00"),
        "tpep_dropoff_datetime": ts("2024-03-10 10:20:00"),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 132,
        "DOLocationID": 48,
        "payment_type": 1,
        "fare_amount": 15.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 23.0,
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
        "_ingested_at": ts("2025-01-10 02:00:00"),
        "_source_file": "landing/yellow/year=2024/month=03/trips_2024-03_0000.parquet",
    }
    data = []
    for r in records:
        full = dict(base)
        full.update(r)
        data.append(tuple(full[f.name] for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(data, BRONZE_SCHEMA)
