"""Revenue net of refunds, which staging drops because a refund shares its trip's id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.money import as_cents, finish_sum
from faretrail.operators.cleanse import PICKUP, filter_valid_trips
from faretrail.operators.trips import with_trip_id


def net_revenue_by_month(bronze: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pickup month: trips and their revenue, refunded trips and amount, and what remains.

    Staging keeps the row with the greatest total of a trip's latest load and file. The
    trip's refunds are the other rows of that load and file with a negative total; rows
    equal in every column count once, so loading a file again changes nothing. Every step
    sums up before its shuffle, so repeated rows do not gather in one task.
    """
    row = F.xxhash64(*bronze.columns).alias("row")
    month = F.date_format(F.to_date(PICKUP), "yyyy-MM").alias("year_month")
    load = ["trip_id", "year_month", "_ingested_at", "_source_file"]
    rows = with_trip_id(filter_valid_trips(bronze, cfg)).select(
        "trip_id", month, "_ingested_at", "_source_file", as_cents("total_amount").alias("total"), row
    )
    negative = F.col("total") < 0
    by_load = rows.distinct().groupBy(*load).agg(
        F.max("total").alias("kept"),
        F.count_if(negative).alias("negatives"),
        F.coalesce(F.sum(F.when(negative, F.col("total"))), F.lit(0)).alias("negative_total"),
    )
    latest = by_load.groupBy("trip_id", "year_month").agg(
        F.max(F.struct("_ingested_at", "_source_file", "kept", "negatives", "negative_total")).alias("l")
    )
    # A trip whose kept row is itself negative has that row among the negative ones.
    kept_negative = F.coalesce(F.col("l.kept") < 0, F.lit(False))
    trips = latest.select(
        "year_month",
        F.coalesce("l.kept", F.lit(0)).alias("kept"),
        (F.col("l.negatives") - kept_negative.cast("long")).alias("refunds"),
        (F.col("l.negative_total") - F.when(kept_negative, F.col("l.kept")).otherwise(0)).alias("refunded"),
    )
    sums = trips.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("kept").alias("gross"),
        F.count_if(F.col("refunds") > 0).alias("refunded_trips"),
        F.sum("refunded").alias("refunded"),
    )
    return sums.select(
        "year_month",
        "trip_count",
        finish_sum(F.col("gross")).alias("gross_revenue"),
        "refunded_trips",
        finish_sum(F.col("refunded")).alias("refunded_amount"),
        finish_sum(F.col("gross") + F.col("refunded")).alias("net_revenue"),
    )
