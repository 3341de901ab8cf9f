"""A build that checks each object before others read it.

Objects are built in dependency order. One with an error stops everything that
reads it, directly or not; those objects keep the version stored before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.operators import marts, quality
from faretrail.operators.cleanse import quarantine_trips
from faretrail.operators.dimensions import dim_date, dim_payment_type, dim_zone
from faretrail.operators.facts import trip_fact
from faretrail.plans.build import publish_staged, write_fact
from faretrail.sources.warehouse import Warehouse

PASSED, FAILED, SKIPPED = "passed", "failed", "skipped"
REQUIRED = ["pickup_location_id", "dropoff_location_id", "pickup_at", "dropoff_at", "total_amount"]


@dataclass(frozen=True)
class BuildObject:
    """One table or view: the objects it reads, how to store it, and its checks.

    ``store`` and ``checks`` receive the stored objects by name; ``checks`` may list
    warnings too, which are reported and stop nothing.
    """

    name: str
    reads: tuple[str, ...]
    store: Callable[[dict[str, DataFrame]], DataFrame]
    keys: tuple[str, ...] = ()
    checks: Callable[[dict[str, DataFrame]], list[quality.Check]] = lambda built: []


def key_checks(df: DataFrame, keys: Sequence[str]) -> list[quality.Check]:
    """Each NULL in a key column, and each complete key that several rows hold."""
    if not keys:
        return []
    complete = df.dropna(subset=list(keys))
    return [
        quality.not_null_rule(df, keys, keys[0], "key_not_null"),
        quality.Check("key_unique", quality.ERROR, quality.check_unique_combination(complete, keys)),
    ]


def run_gated(wh: Warehouse, objects: Sequence[BuildObject]) -> DataFrame:
    """Build ``objects`` in the given order and store the outcome as ``silver.build_outcome``.

    Returns (object_name, status, violations): 'passed', 'failed' if a check of severity
    error found something, or 'skipped' (violations NULL) if it reads an object that did
    not pass. Findings of each check, warnings included, are in ``silver.build_findings``.
    """
    spark = wh.spark
    built: dict[str, DataFrame] = {}
    passed, outcome, findings = set(), [], []
    for o in objects:
        if not passed.issuperset(o.reads):
            outcome.append((o.name, SKIPPED, None))
            continue
        built[o.name] = o.store(built)
        checks = key_checks(built[o.name], o.keys) + o.checks(built)
        found = quality.quality_report(checks).collect() if checks else []  # one row per check
        findings += [(o.name, r.check_name, r.severity, r.violations) for r in found]
        errors = sum(r.violations for r in found if r.severity == quality.ERROR)
        outcome.append((o.name, FAILED if errors else PASSED, errors))
        if not errors:
            passed.add(o.name)
    columns = "object_name string, check_name string, severity string, violations bigint"
    wh.write_table(spark.createDataFrame(findings, columns), "silver", "build_findings")
    columns = "object_name string, status string, violations bigint"
    return wh.write_table(spark.createDataFrame(outcome, columns), "silver", "build_outcome")


def trip_objects(
    spark: SparkSession,
    wh: Warehouse,
    bronze: DataFrame,
    zone_seed: DataFrame,
    payment_seed: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
    relation: str | None = None,
) -> list[BuildObject]:
    """The silver and gold objects of the trip build, in dependency order; ``relation`` names ``bronze`` in SQL."""

    def staged_checks(built: dict[str, DataFrame]) -> list[quality.Check]:
        return [quality.not_null_rule(built["staged_trips"], REQUIRED, "trip_id", "required_fields")]

    def fact_checks(built: dict[str, DataFrame]) -> list[quality.Check]:
        fact = built["trip_fact"]
        parents = [
            ("pickup_zone", "pickup_location_id", zone_seed, "LocationID"),
            ("dropoff_zone", "dropoff_location_id", zone_seed, "LocationID"),
            ("payment_type", "payment_type_id", payment_seed, "payment_type_id"),
        ]
        late = quality.check_dropoff_after_pickup(fact, "pickup_at", "dropoff_at")
        is_late = quality.dropoff_not_after_pickup("pickup_at", "dropoff_at")
        return [
            quality.not_null_rule(fact, [*REQUIRED, "payment_type_id"], "trip_id", "required_fields"),
            quality.Check("relationships", quality.ERROR, quality.check_relationships(fact, parents, "trip_id")),
            quality.row_rule(fact, is_late, late, "dropoff_after_pickup", quality.ERROR),
            quality.row_rule(fact, quality.negative_total(fact), quality.check_non_negative_total(fact),
                             "non_negative_total", quality.WARN),
            quality.row_rule(fact, quality.tip_not_on_card(fact), quality.check_tip_only_on_card(fact),
                             "tip_only_on_card", quality.WARN),
        ]

    def sums_to_fact(name: str) -> Callable[[dict[str, DataFrame]], list[quality.Check]]:
        return lambda built: [
            quality.Check("reconciliation", quality.ERROR,
                          quality.check_reconciliation(built["trip_fact"], {name: built[name]}))
        ]

    def silver(name: str, df: DataFrame) -> Callable[[dict[str, DataFrame]], DataFrame]:
        return lambda built: wh.write_table(df, "silver", name)

    def gold(name: str, make: Callable[..., DataFrame], *reads: str) -> Callable[[dict[str, DataFrame]], DataFrame]:
        return lambda built: wh.write_table(make(*[built[r] for r in reads]), "gold", name)

    def mart(name: str, make: Callable[..., DataFrame], reads: tuple[str, ...], keys: tuple[str, ...], **more) -> BuildObject:
        return BuildObject(name, reads, gold(name, make, *reads), keys, **more)

    return [
        BuildObject("dim_zone", (), silver("dim_zone", dim_zone(zone_seed)), ("zone_id",)),
        BuildObject("dim_payment_type", (), silver("dim_payment_type", dim_payment_type(payment_seed)), ("payment_type_id",)),
        BuildObject("quarantine_trips", (), silver("rejected_trips", quarantine_trips(bronze, cfg))),
        BuildObject("staged_trips", (), lambda built: publish_staged(wh, bronze, cfg, relation),
                    ("trip_id",), staged_checks),
        BuildObject("trip_fact", ("staged_trips",),
                    lambda built: write_fact(wh, trip_fact(built["staged_trips"], dim_date(spark, cfg), cfg)),
                    ("trip_id",), fact_checks),
        mart("trips_by_month", marts.trips_by_month, ("trip_fact",), ("year_month",), checks=sums_to_fact("trips_by_month")),
        mart("trips_by_vendor", marts.trips_by_vendor, ("trip_fact",), ("vendor_id",), checks=sums_to_fact("trips_by_vendor")),
        mart("revenue_by_zone", marts.revenue_by_zone, ("trip_fact", "dim_zone"), ("borough", "zone_name")),
        mart("revenue_by_payment", marts.revenue_by_payment, ("trip_fact", "dim_payment_type"), ("payment_type_description",)),
        mart("rejection_rate", marts.rejection_rate, ("quarantine_trips", "trip_fact"), ("reject_reason",)),
    ]
