"""Raw zone, bronze appends with schema widening, CSV seeds."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.plans import jobs
from faretrail.sources.bronze import BronzeTable, widen_schema, with_delivery_lineage
from faretrail.sources.raw import land_deliveries, land_month, scan_raw, stamp_lineage
from faretrail.sources.seeds import ZONE_SEED_SCHEMA, load_seed


def test_widen_schema():
    current = T.StructType([T.StructField("VendorID", T.IntegerType()), T.StructField("Airport_fee", T.DoubleType())])
    incoming = T.StructType(
        [T.StructField("VendorID", T.LongType()), T.StructField("airport_fee", T.DoubleType()),
         T.StructField("cbd_congestion_fee", T.DoubleType())]
    )
    out = widen_schema(current, incoming)
    assert out.simpleString() == "struct<VendorID:bigint,Airport_fee:double,cbd_congestion_fee:double>"


def test_bronze_append_widens_and_duplicates(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    base = f"{folder}/trip_records.parquet"
    table = BronzeTable(spark, f"{scratch}/bronze", base_paths=(base,))
    delivery = jobs.delivery(spark, folder)
    rows = with_delivery_lineage(delivery, dt.datetime(2025, 1, 20))
    once = table.append(rows)
    assert once.schema["VendorID"].dataType == T.LongType()
    assert once.columns[-1] == "cbd_congestion_fee"
    n_base, n_delivery = spark.read.parquet(base).count(), delivery.count()
    assert once.count() == n_base + n_delivery
    assert once.where(F.col("_source_file").startswith("landing/yellow/year=2024")).where(
        F.col("cbd_congestion_fee").isNotNull()).count() == 0
    assert once.where(F.col("Airport_fee").isNotNull()).count() > n_base * 0.5
    twice = table.append(rows)
    assert twice.count() == n_base + 2 * n_delivery


def test_landing_replaces_only_landed_months(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    delivery = jobs.delivery(spark, folder)
    root = f"{scratch}/raw"
    first = land_deliveries(delivery, root)
    assert first.count() == delivery.count()
    assert {(r["year"], r["month"]) for r in first.select("year", "month").distinct().collect()} == {("2025", "01")}
    other = delivery.drop("delivery_file").limit(5)
    land_month(other, root, 2024, 3)
    again = land_deliveries(delivery, root)
    assert again.where("month = '01'").count() == delivery.count()
    assert again.where("month = '03'").count() == 5


def test_scan_and_stamp_skip_other_files(spark, scratch):
    root = f"{scratch}/store"
    spark.range(4).write.parquet(f"{root}/landing/year=2025/month=01/a.parquet")
    spark.range(3).write.parquet(f"{root}/landing/year=2025/month=02/deep/b.parquet")
    spark.createDataFrame([("x",)], "value string").write.text(f"{root}/landing/notes")
    scanned = scan_raw(spark, root)
    assert scanned.columns == ["id"] and scanned.count() == 7
    keys = {r[0] for r in stamp_lineage(scan_raw(spark, root), root, dt.datetime(2025, 1, 20)).select("_source_file").distinct().collect()}
    assert all(k.startswith("landing/year=2025/month=0") and ".parquet/part-" in k for k in keys)


def test_seed_keeps_text_values(spark, scratch):
    path = f"{scratch}/zones.csv"
    # Made-up zone rows for the test: a literal N/A, a comma, a slash and an accent.
    text = '"LocationID","Borough","Zone","service_zone"\n1,"N/A","Zoné, North/South","N/A"\n2,"Bronx","","Boro Zone"'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    rows = {r["LocationID"]: r for r in load_seed(spark, path, ZONE_SEED_SCHEMA).collect()}
    assert rows[1]["Borough"] == "N/A" and rows[1]["Zone"] == "Zoné, North/South"
    assert rows[2]["Zone"] == ""


def test_many_files_of_alternating_number_widths(spark, scratch):
    for i in range(12):
        kind = "int" if i % 2 else "bigint"
        spark.range(i, i + 1).selectExpr(f"cast(id as {kind}) as n", f"id as c{i % 3}").write.parquet(f"{scratch}/f{i}")
    scanned = scan_raw(spark, scratch)
    assert dict(scanned.dtypes)["n"] == "bigint" and {"c0", "c1", "c2"} < set(scanned.columns)
    assert sorted(r.n for r in scanned.collect()) == list(range(12))


def test_files_of_a_load_hold_separate_ranges(spark, scratch):
    """However the rows arrive, no task sorts whole scanned files, and each written file covers its own pickup times."""
    rows = spark.range(0, 1000, 1, 4).select(F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id * 37 % 1000)").alias("tpep_pickup_datetime"))
    load = BronzeTable(spark, f"{scratch}/bronze").append(rows)
    at = F.col("tpep_pickup_datetime")
    ranges = sorted(tuple(r)[1:] for r in load.groupBy(F.input_file_name()).agg(F.min(at), F.max(at)).collect())
    assert load.distinct().count() == 1000
    assert all(before[1] < after[0] for before, after in zip(ranges, ranges[1:]))
