"""Running ingestion health per loaded file: bronze rows and quarantined rows, from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.money import rounded_quotient
from faretrail.operators.cleanse import pickup_out_of_period


def start_rejection_monitor(
    bronze_stream: DataFrame,
    result_path: str,
    checkpoint: str,
    cfg: BuildConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Keep per (file, load time) counts in streaming state and publish the full table each batch.

    The state holds one row per file load, so it grows with the number of loads,
    not rows. Counts live in the checkpointed state store: a restart neither
    loses nor double-counts rows.
    """
    counts = bronze_stream.groupBy("_source_file", "_ingested_at").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(pickup_out_of_period(cfg)).alias("rejected_rows"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_health(spark: SparkSession, result_path: str) -> DataFrame:
    """The published counts with the rejection percentage."""
    counts = spark.read.parquet(result_path)
    return counts.select(
        "_source_file",
        "_ingested_at",
        F.col("bronze_rows").cast("long").alias("bronze_rows"),
        F.col("rejected_rows").cast("long").alias("rejected_rows"),
        rounded_quotient(F.col("rejected_rows") * 100, F.col("bronze_rows"), 4).alias("reject_pct"),
    )
