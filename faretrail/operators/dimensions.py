"""Calendar, zone and payment-type dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.clock import date_lit


def dim_date(spark: SparkSession, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day of ``[period_start, period_end)``, independent of any fact.

    ``day_of_week`` runs 1 (Sunday) to 7 (Saturday); weekends are 1 and 7. The row
    count is the period length, known before anything runs.
    """
    last = cfg.period_end - dt.timedelta(days=1)
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(cfg.period_start), date_lit(last))).alias("date_id")
    )
    dow = F.dayofweek("date_id")
    return days.select(
        "date_id",
        F.year("date_id").alias("year"),
        F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"),
        dow.alias("day_of_week"),
        F.quarter("date_id").alias("quarter"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_zone(zone_lookup: DataFrame) -> DataFrame:
    """Zone dimension: conformed names, text unchanged (the literal 'N/A' stays text)."""
    return zone_lookup.select(
        F.col("LocationID").cast("int").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )


def dim_payment_type(payment_codes: DataFrame) -> DataFrame:
    """Payment-type dimension: code and description unchanged."""
    return payment_codes.select(
        F.col("payment_type_id").cast("int").alias("payment_type_id"),
        F.col("payment_type_description"),
    )
