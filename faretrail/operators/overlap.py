"""Trips that delivered files share, estimated from one small sketch per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^13 hashes a file: estimates are off by about 1.1% (one standard error), at 64 KB a file.
SKETCH_SIZE_LOG2 = 13


def file_sketches(keyed: DataFrame) -> DataFrame:
    """One theta sketch of the trip ids of each source file; repeated rows and loads add nothing.

    Sketches merge, so a busy file is summed up in parts and later deliveries only add their own.
    """
    return (
        keyed.where(F.col("_source_file").isNotNull())
        .groupBy("_source_file")
        .agg(F.theta_sketch_agg("trip_id", SKETCH_SIZE_LOG2).alias("sketch"))
    )


def delivery_overlap(sketches: DataFrame) -> DataFrame:
    """Every two files once, with the estimated trips of each and of both."""
    sized = sketches.withColumn("trips", F.theta_sketch_estimate("sketch"))
    a = sized.select(F.col("_source_file").alias("file_a"), F.col("sketch").alias("_a"), F.col("trips").alias("trips_a"))
    b = sized.select(F.col("_source_file").alias("file_b"), F.col("sketch").alias("_b"), F.col("trips").alias("trips_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared_trips")
    return a.join(b, F.col("file_a") < F.col("file_b")).select("file_a", "file_b", "trips_a", "trips_b", shared)
