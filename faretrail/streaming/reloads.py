"""Keep reloaded and repeated trip records out of a stream of bronze rows.

The kept rows are the stream's only memory: a batch reads back those loaded within the
window before it, by their load date, and never opens older ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.functions.clock import date_lit, days
from faretrail.operators.incremental import cluster_for_write
from faretrail.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, PROVIDER_COLUMNS
from faretrail.sources.tables import path_exists

LOAD_DATE = "load_date"
KEPT_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("batch", T.LongType()), T.StructField(LOAD_DATE, T.DateType())])


def first_copies(rows: DataFrame, kept: DataFrame | None = None, window_days: int = 7) -> DataFrame:
    """Rows that are no copy of one kept in the ``window_days`` before them.

    Rows are copies if all provider columns agree, NULL equal to NULL. They arrive by load
    time, then source file. The first copy is kept, later ones are dropped until one is loaded
    more than ``window_days`` after the last kept one. ``kept`` are rows kept earlier. Copies of
    one load time are reduced first, so a group holds one entry per load of its record. Rows
    without a load time arrive first and open no window.
    """
    arrivals = rows.select(*BRONZE_COLUMNS, F.lit(False).alias("_kept"))
    if kept is not None:
        arrivals = arrivals.unionByName(kept.select(*BRONZE_COLUMNS, F.lit(True).alias("_kept")))
    loads = arrivals.groupBy(*PROVIDER_COLUMNS, "_ingested_at").agg(
        F.min("_source_file").alias("_source_file"), F.max("_kept").alias("_kept")
    )
    entry = F.struct("_ingested_at", "_source_file", "_kept")
    records = loads.groupBy(*PROVIDER_COLUMNS).agg(F.sort_array(F.collect_list(entry)).alias("_loads"))

    none = F.lit(None).cast("timestamp_ntz")
    entries = "array<struct<_ingested_at:timestamp_ntz,_source_file:string,_kept:boolean>>"

    def arrive(state, load):
        repeated = load["_ingested_at"] <= state["last"] + days(window_days)
        taken = load["_kept"] | ~F.coalesce(repeated, F.lit(False))
        return F.struct(
            F.when(taken, load["_ingested_at"]).otherwise(state["last"]).alias("last"),
            F.when(taken & ~load["_kept"], F.concat(state["new"], F.array(load))).otherwise(state["new"]).alias("new"),
        )

    start = F.struct(none.alias("last"), F.array().cast(entries).alias("new"))
    new = F.aggregate("_loads", start, arrive, lambda state: state["new"])
    return records.select(*PROVIDER_COLUMNS, F.inline(new)).select(*BRONZE_COLUMNS)


def keep_batch(spark: SparkSession, batch: DataFrame, batch_id: int, kept_path: str, window_days: int = 7) -> None:
    """Store the rows of one batch that are no reload. A replayed batch replaces its own rows."""
    kept = None
    oldest = batch.agg(F.min("_ingested_at")).first()[0]
    if oldest is not None and path_exists(spark, kept_path):
        since = date_lit(oldest.date() - dt.timedelta(days=window_days))
        kept = read_all(spark, kept_path).where((F.col("batch") < batch_id) & (F.col(LOAD_DATE) >= since))
    out = first_copies(batch, kept, window_days).withColumn(LOAD_DATE, F.to_date("_ingested_at"))
    cluster_for_write(out, LOAD_DATE).write.mode("overwrite").partitionBy(LOAD_DATE).parquet(f"{kept_path}/batch={batch_id}")


def start_reload_filter(
    spark: SparkSession, bronze_stream: DataFrame, kept_path: str, checkpoint: str, window_days: int = 7
) -> StreamingQuery:
    """Start filtering ``bronze_stream``; progress is kept in ``checkpoint``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        keep_batch(spark, batch, batch_id, kept_path, window_days)

    return (
        bronze_stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_all(spark: SparkSession, kept_path: str) -> DataFrame:
    return spark.read.schema(KEPT_SCHEMA).parquet(kept_path)


def read_kept(spark: SparkSession, kept_path: str) -> DataFrame:
    """All rows kept so far, with the bronze columns."""
    return read_all(spark, kept_path).select(*BRONZE_COLUMNS)
