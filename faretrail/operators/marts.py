"""Gold marts over the trip fact, and ingestion-health aggregates.

Every money measure is exact: amounts are summed as decimals and means are
rounded half up from the exact sum and count. Marts that group by a
dimension attribute first aggregate the fact by the dimension key (partial
aggregation on the map side), then join the few hundred key groups to the
dimension and re-aggregate by attribute, so the join never sees fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.joins import broadcast_if_small
from faretrail.functions.money import as_cents, finish_mean, finish_sum, rounded_quotient
from faretrail.operators.cleanse import pickup_out_of_period


def _partial_measures(amounts: list[str]) -> list[Column]:
    """Re-aggregable pieces: row count, and exact sum and non-NULL count per amount."""
    cols = [F.count(F.lit(1)).alias("_rows")]
    for a in amounts:
        cols += [F.sum(as_cents(a)).alias(f"_sum_{a}"), F.count(a).alias(f"_n_{a}")]
    return cols


def _merge_measures(amounts: list[str]) -> list[Column]:
    cols = [F.sum("_rows").alias("_rows")]
    for a in amounts:
        cols += [F.sum(f"_sum_{a}").alias(f"_sum_{a}"), F.sum(f"_n_{a}").alias(f"_n_{a}")]
    return cols


def _final_measures(amounts: dict[str, tuple[str, str]]) -> list[Column]:
    cols = [F.col("_rows").cast("long").alias("trip_count")]
    for a, (total_name, mean_name) in amounts.items():
        cols += [
            finish_sum(F.col(f"_sum_{a}")).alias(total_name),
            finish_mean(F.col(f"_sum_{a}"), F.col(f"_n_{a}")).alias(mean_name),
        ]
    return cols


def _measured(df: DataFrame, keys: list[Column | str], amounts: list[str]) -> DataFrame:
    """Re-aggregable measures per group of fact rows or of ``trip_totals``."""
    measures = _merge_measures if "_rows" in df.columns else _partial_measures
    return df.groupBy(*keys).agg(*measures(amounts))


def trip_totals(fact: DataFrame) -> DataFrame:
    """The fact summed up by month, vendor, pickup zone and payment type.

    The marts by month, vendor, zone and payment take it in place of the fact, so one pass
    over the fact serves all four. ``pickup_date_id`` is the first day of the month.
    """
    month = F.trunc("pickup_date_id", "month").alias("pickup_date_id")
    return _measured(fact, [month, "vendor_id", "pickup_location_id", "payment_type_id"], ["total_amount", "tip_amount"])


REVENUE = {"total_amount": ("total_revenue", "avg_ticket")}


def money_summary(
    df: DataFrame,
    keys: list[Column | str],
    amounts: dict[str, tuple[str, str]] = REVENUE,
) -> DataFrame:
    """Per group: ``trip_count`` and, per amount, its exact total and rounded mean."""
    parts = _measured(df, keys, list(amounts))
    key_names = [k if isinstance(k, str) else parts.columns[i] for i, k in enumerate(keys)]
    return parts.select(*key_names, *_final_measures(amounts))


def _summary_through_dimension(
    fact: DataFrame,
    fact_key: str,
    dim: DataFrame,
    dim_key: str,
    attributes: list[str],
    amounts: dict[str, tuple[str, str]],
) -> DataFrame:
    by_key = _measured(fact.where(F.col(fact_key).isNotNull()), [fact_key], list(amounts))
    small_dim = broadcast_if_small(dim.select(dim_key, *attributes))
    joined = by_key.join(small_dim, by_key[fact_key] == small_dim[dim_key], "inner")
    merged = joined.groupBy(*attributes).agg(*_merge_measures(list(amounts)))
    return merged.select(*attributes, *_final_measures(amounts))


def trips_by_month(fact: DataFrame) -> DataFrame:
    """Trips, revenue and average ticket per pickup month, in month order."""
    month = F.trunc("pickup_date_id", "month")
    out = money_summary(fact.withColumn("_month", month), ["_month"])
    return out.select(
        F.date_format("_month", "yyyy-MM").alias("year_month"),
        F.col("_month").cast("timestamp_ntz").alias("month_start"),
        "trip_count",
        "total_revenue",
        "avg_ticket",
    ).orderBy("month_start")


def trips_by_vendor(fact: DataFrame) -> DataFrame:
    """Trips, revenue and average ticket per vendor; NULL vendor is its own row. Vendor order."""
    return money_summary(fact, ["vendor_id"]).select(
        "vendor_id", "trip_count", "total_revenue", "avg_ticket"
    ).orderBy(F.col("vendor_id").asc_nulls_first())


def revenue_by_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup (borough, zone name): ids sharing a name merge; unknown ids drop out.

    Highest revenue first.
    """
    out = _summary_through_dimension(
        fact, "pickup_location_id", zones, "zone_id", ["borough", "zone_name"], REVENUE
    )
    return out.select("borough", "zone_name", "trip_count", "total_revenue", "avg_ticket").orderBy(
        F.col("total_revenue").desc_nulls_last(), "borough", "zone_name"
    )


def revenue_by_dropoff_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per dropoff (borough, zone name), like ``revenue_by_zone`` for where trips end.

    Highest revenue first.
    """
    out = _summary_through_dimension(
        fact, "dropoff_location_id", zones, "zone_id", ["borough", "zone_name"], REVENUE
    )
    return out.select("borough", "zone_name", "trip_count", "total_revenue", "avg_ticket").orderBy(
        F.col("total_revenue").desc_nulls_last(), "borough", "zone_name"
    )


def revenue_by_payment(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment description: trips, revenue, ticket, total and mean tip. Highest revenue first.

    Codes absent from the dimension (0, 9) and NULL codes drop out.
    """
    amounts = {"total_amount": ("total_revenue", "avg_ticket"), "tip_amount": ("total_tips", "avg_tip")}
    out = _summary_through_dimension(
        fact, "payment_type_id", payments, "payment_type_id", ["payment_type_description"], amounts
    )
    return out.select(
        "payment_type_description", "trip_count", "total_revenue", "avg_ticket", "total_tips", "avg_tip"
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "payment_type_description")


def rejection_rate(rejected: DataFrame, fact: DataFrame) -> DataFrame:
    """Per reject reason: rejected rows, accepted fact rows, percentage to 4 places.

    The fact count enters as an uncorrelated scalar subquery, not a join.
    """
    accepted = fact.select(F.count(F.lit(1))).scalar()
    per_reason = rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return per_reason.select(
        "reject_reason",
        "rejected_rows",
        accepted.cast("long").alias("accepted_rows"),
        rounded_quotient(
            F.col("rejected_rows") * 100, F.col("rejected_rows") + accepted, 4
        ).alias("reject_pct"),
    ).orderBy(F.col("rejected_rows").desc(), "reject_reason")


def rejection_rate_by_load(bronze: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per loaded file and load time: bronze rows, quarantined rows and their percentage.

    Quarantine is a filter of bronze, so both counts come from one aggregate pass.
    """
    agg = bronze.groupBy("_source_file", "_ingested_at").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(pickup_out_of_period(cfg)).alias("rejected_rows"),
    )
    return agg.select(
        "_source_file",
        "_ingested_at",
        "bronze_rows",
        "rejected_rows",
        rounded_quotient(F.col("rejected_rows") * 100, F.col("bronze_rows"), 4).alias("reject_pct"),
    )


def trips_by_pickup_hour(fact: DataFrame) -> DataFrame:
    """Trips, revenue and average ticket per hour of day of the wall-clock pickup."""
    return money_summary(fact.withColumn("pickup_hour", F.hour("pickup_at")), ["pickup_hour"]).orderBy(
        "pickup_hour"
    )


def trips_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips, revenue and average ticket per day of week (1 = Sunday), with the weekend flag."""
    return _summary_through_dimension(
        fact, "pickup_date_id", calendar, "date_id", ["day_of_week", "is_weekend"], REVENUE
    ).orderBy("day_of_week")


def card_tip_percentage_by_month(fact: DataFrame) -> DataFrame:
    """Mean tip percentage of card trips per pickup month; tips are only recorded for cards."""
    card = fact.where((F.col("payment_type_id") == 1) & F.col("tip_percentage").isNotNull())
    agg = card.groupBy(F.trunc("pickup_date_id", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.sum(as_cents("tip_percentage")).alias("_sum"),
    )
    return agg.select(
        F.date_format("_month", "yyyy-MM").alias("year_month"),
        "card_trips",
        finish_mean(F.col("_sum"), F.col("card_trips")).alias("avg_tip_percentage"),
    ).orderBy("year_month")


def typical_trip_by_route(fact: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone: trips, median and 90th percentile of minutes, median total.

    Percentiles are values of real trips, without interpolation. They are merged from
    counts per distinct value, so a busy route is summed up before the shuffle. Trips
    without a pickup zone are left out; NULL totals don't count.
    """
    return (
        fact.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_minutes)").alias("median_minutes"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY trip_duration_minutes)").alias("p90_minutes"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total_amount)").alias("median_total"),
        )
    )


def revenue_cube(fact: DataFrame, dim_zone: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Trips, revenue and average ticket by month, pickup borough and payment type, with all subtotals.

    ``all_months``, ``all_boroughs`` and ``all_payments`` mark the columns that a row sums
    over; a NULL without its mark is an unknown value, so no trip is lost at any level.
    The fact is summed up by id before it meets the dimensions.
    """
    totals = trip_totals(fact)
    zones = broadcast_if_small(dim_zone.select("zone_id", "borough"))
    payments = broadcast_if_small(dim_payment.select(F.col("payment_type_id").alias("code"), "payment_type_description"))
    named = (
        totals.join(zones, totals.pickup_location_id == zones.zone_id, "left")
        .join(payments, totals.payment_type_id == payments.code, "left")
        .withColumn("year_month", F.date_format("pickup_date_id", "yyyy-MM"))
    )
    keys = {"year_month": "all_months", "borough": "all_boroughs", "payment_type_description": "all_payments"}
    marks = [(F.grouping(key) == 1).alias(mark) for key, mark in keys.items()]
    summed = named.cube(*keys).agg(*marks, *_merge_measures(["total_amount"]))
    return summed.select(*keys, *keys.values(), *_final_measures(REVENUE))
