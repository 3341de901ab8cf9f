"""Validity rules for bronze trips, the staging filter, quarantine and conforming renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.clock import hours, ntz
from faretrail.schema import BRONZE_COLUMNS, CONFORMED_COLUMNS, STAGED_RENAMES

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

OUT_OF_RANGE = "pickup_out_of_range"


def pickup_in_period(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """Pickup inside ``[period_start, period_end)``; literal bounds so the scan can prune."""
    p = F.col(PICKUP)
    return (p >= ntz(cfg.period_start)) & (p < ntz(cfg.period_end))


def pickup_out_of_period(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """Non-NULL pickup outside the period: the one rule the staging quarantine records."""
    p = F.col(PICKUP)
    return p.isNotNull() & ((p < ntz(cfg.period_start)) | (p >= ntz(cfg.period_end)))


def validity_rules(cfg: BuildConfig = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """Ordered ``(reason, broken)`` pairs; a row is valid when no rule is broken.

    The order decides which reason a row that breaks several rules is given.
    """
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return [
        ("missing_pickup", pickup.isNull()),
        ("missing_dropoff", dropoff.isNull()),
        ("missing_dropoff_zone", F.col("DOLocationID").isNull()),
        ("missing_payment_type", F.col("payment_type").isNull()),
        ("missing_passenger_count", F.col("passenger_count").isNull()),
        ("missing_distance", F.col("trip_distance").isNull()),
        ("dropoff_not_after_pickup", dropoff <= pickup),
        ("duration_over_max", dropoff > pickup + hours(cfg.max_duration_hours)),
        (OUT_OF_RANGE, ~pickup_in_period(cfg)),
    ]


def is_valid(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """All staging rules hold. Simple null and literal tests come first so they push down."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return (
        pickup.isNotNull()
        & dropoff.isNotNull()
        & F.col("DOLocationID").isNotNull()
        & F.col("payment_type").isNotNull()
        & F.col("passenger_count").isNotNull()
        & F.col("trip_distance").isNotNull()
        & pickup_in_period(cfg)
        & (dropoff > pickup)
        & (dropoff <= pickup + hours(cfg.max_duration_hours))
    )


def filter_valid_trips(bronze: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze rows passing every staging rule, columns unchanged, repeats kept.

    Zero or negative measures pass; NULL vendor, pickup zone or total pass.
    """
    return bronze.where(is_valid(cfg))


def quarantine_trips(
    bronze: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
    reason: str = OUT_OF_RANGE,
) -> DataFrame:
    """Bronze rows whose non-NULL pickup is outside the period, plus ``reject_reason``.

    Rows failing only other rules are not recorded here (see ``quarantine_all_rules``).
    """
    return bronze.where(pickup_out_of_period(cfg)).withColumn("reject_reason", F.lit(reason))


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first broken rule, NULL when the row is valid."""
    expr = None
    for reason, broken in rules:
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def quarantine_all_rules(bronze: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every invalid bronze row with the first rule it breaks, so valid + rejected = bronze."""
    reason = first_broken_rule(validity_rules(cfg))
    return bronze.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def conform_trips(bronze: DataFrame) -> DataFrame:
    """Rename to the staging schema, truncate tariff code and passengers to int, drop the airport fee.

    Truncation is toward zero; a value beyond the int range becomes NULL rather
    than failing the load. Lineage columns are kept; any extra column is kept after them.
    """
    truncated = {"RatecodeID", "passenger_count"}
    by_target = {}
    for name in BRONZE_COLUMNS:
        if name == "Airport_fee":
            continue
        col = F.col(name)
        if name in truncated:
            col = col.try_cast("int")
        by_target[STAGED_RENAMES.get(name, name)] = col
    cols = [by_target[c].alias(c) for c in CONFORMED_COLUMNS]
    lead = ["trip_id"] if "trip_id" in bronze.columns else []
    known = {c.lower() for c in BRONZE_COLUMNS} | {"trip_id"}
    extra = [c for c in bronze.columns if c.lower() not in known]
    return bronze.select(*lead, *cols, *extra)
