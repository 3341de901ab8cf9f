"""Keep the trip fact current from bronze read as a stream.

The stream keeps, per pickup date partition, the winning bronze copy of each
trip (the ``latest`` table). Each micro-batch is validated, keyed and reduced
to one copy per trip; the batch copies are merged with the stored winners of
the pickup dates they touch, the winner is chosen again under the same total
order, and only those dates of the winners and of the fact are rewritten. A
replayed batch picks the same winners, so replays change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.operators.cleanse import PICKUP, conform_trips
from faretrail.operators.dedup import dedup_latest, latest_copy_order
from faretrail.operators.dimensions import dim_date
from faretrail.operators.facts import trip_fact
from faretrail.operators.incremental import SHARE, deal, stored_once, touched_partitions, write_partitions
from faretrail.operators.trips import latest_valid_copies
from faretrail.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, FACT_COLUMNS, FACT_SCHEMA
from faretrail.sources.tables import path_exists

PART = "pickup_date"


def upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    latest_path: str,
    fact_path: str,
    cfg: BuildConfig = DEFAULT_CONFIG,
) -> None:
    """Merge one batch of bronze rows into the stored winners and the fact."""
    winners = latest_valid_copies(batch.select(*BRONZE_COLUMNS), cfg).withColumn(PART, F.to_date(PICKUP))
    if not path_exists(spark, latest_path):
        write_partitions(winners, latest_path, PART, clustered=True)
        _write_facts(spark, latest_path, fact_path, cfg)
        return
    with stored_once(winners, f"{latest_path.rstrip('/')}-batch-{uuid.uuid4().hex}") as stored_winners:
        _merge_winners(spark, stored_winners, latest_path, fact_path, cfg)


def _read_latest(spark: SparkSession, latest_path: str, dates: list | None) -> DataFrame:
    """The stored winners of ``dates``, or of all dates."""
    own = [T.StructField("trip_id", T.StringType()), T.StructField(PART, T.DateType())]
    latest = spark.read.schema(T.StructType(BRONZE_SCHEMA.fields + own)).parquet(latest_path)
    return latest if dates is None else latest.where(F.col(PART).isin(dates))


def _write_facts(spark: SparkSession, latest_path: str, fact_path: str, cfg: BuildConfig, dates: list | None = None) -> None:
    """Rewrite the fact on ``dates`` from the stored winners, whose files lie by date already."""
    staged = conform_trips(_read_latest(spark, latest_path, dates).drop(PART))
    fact = trip_fact(staged, dim_date(spark, cfg), cfg)
    write_partitions(fact.select(*FACT_COLUMNS), fact_path, "pickup_date_id", clustered=True)


def _merge_winners(spark: SparkSession, winners: DataFrame, latest_path: str, fact_path: str, cfg: BuildConfig) -> None:
    dates = touched_partitions(winners, PART)
    if not dates:
        return
    candidates = deal(_read_latest(spark, latest_path, dates).unionByName(winners), PART, ["trip_id"])
    merged = dedup_latest(candidates, ["trip_id", PART, SHARE], latest_copy_order(BRONZE_COLUMNS))
    write_partitions(merged.drop(SHARE), latest_path, PART, clustered=True)
    _write_facts(spark, latest_path, fact_path, cfg, dates)


def start_fact_upsert(
    spark: SparkSession,
    bronze_stream: DataFrame,
    latest_path: str,
    fact_path: str,
    checkpoint: str,
    cfg: BuildConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start the upsert over ``bronze_stream``; progress is kept in ``checkpoint``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, latest_path, fact_path, cfg)

    return (
        bronze_stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).select(*FACT_COLUMNS)
