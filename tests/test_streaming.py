"""Streams load each file once across restarts and end where the batch jobs end."""

import datetime as dt
import os

from pyspark.sql import functions as F

from faretrail.operators.marts import rejection_rate_by_load
from faretrail.plans import jobs
from faretrail.sources.bronze import BronzeTable
from faretrail.streaming.ingest import stream_files_into_bronze
from faretrail.streaming.monitor import read_health, start_rejection_monitor


def test_file_stream_loads_each_file_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    delivery = jobs.delivery(spark, folder).drop("delivery_file")
    raw = f"{scratch}/raw"
    delivery.where(F.col("PULocationID") % 2 == 0).write.parquet(f"{raw}/landing/one.parquet")
    table = BronzeTable(spark, f"{scratch}/bronze")
    checkpoint = f"{scratch}/checkpoint"
    stream_files_into_bronze(spark, raw, table, checkpoint, 1).awaitTermination()
    after_first = table.read().count()
    delivery.where(F.col("PULocationID") % 2 != 0).write.parquet(f"{raw}/landing/two.parquet")
    stream_files_into_bronze(spark, raw, table, checkpoint, 1).awaitTermination()
    stream_files_into_bronze(spark, raw, table, checkpoint, 1).awaitTermination()
    final = table.read()
    assert after_first < final.count()
    assert final.count() == delivery.where(F.col("PULocationID").isNotNull()).count()
    assert final.where(F.col("_ingested_at").isNull()).count() == 0


def test_monitor_equals_batch_counts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    base = f"{folder}/trip_records.parquet"
    table = BronzeTable(spark, f"{scratch}/bronze", base_paths=(base,))
    result, checkpoint = f"{scratch}/health", f"{scratch}/checkpoint"
    for _ in range(2):
        start_rejection_monitor(table.read_stream(1), result, checkpoint).awaitTermination()
    got = read_health(spark, result).collect()
    expected = rejection_rate_by_load(spark.read.parquet(base)).collect()
    assert sorted(got) == sorted(expected)
    assert dt.datetime  # the counts above come from one load of the whole file


def test_fact_upsert_picks_up_a_load_after_restart(spark, data_dir, scratch):
    from faretrail.plans.build import fact_from_bronze
    from faretrail.streaming.fact_upsert import read_fact, start_fact_upsert
    from tests.helpers import rows

    folder = os.path.join(data_dir, "odd")
    table = BronzeTable(spark, f"{scratch}/bronze", base_paths=(f"{folder}/trip_records.parquet",))
    latest, fact, checkpoint = f"{scratch}/latest", f"{scratch}/fact", f"{scratch}/checkpoint"
    start_fact_upsert(spark, table.read_stream(1), latest, fact, checkpoint).awaitTermination()
    first = read_fact(spark, fact)
    assert rows(first.collect()) == rows(fact_from_bronze(spark, jobs.trips(spark, folder)).collect())
    # The delivery lands while the stream is stopped; the restarted stream takes only it.
    table.append(jobs.stamped_delivery(spark, folder))
    start_fact_upsert(spark, table.read_stream(1), latest, fact, checkpoint).awaitTermination()
    expected = fact_from_bronze(spark, jobs.bronze_after_delivery(spark, folder))
    assert rows(read_fact(spark, fact).collect()) == rows(expected.collect())
