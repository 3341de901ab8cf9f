"""Data-quality checks. Each check returns its violating rows; no rows means pass.

Checks carry a severity: an ``error`` fails the build, a ``warn`` only reports.
``quality_report`` counts every check's violations in one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.joins import broadcast_if_small

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    """A named check. ``violations`` lists the offending rows.

    Checks that judge single rows may also give ``source`` (the checked table)
    and ``per_row`` (a column counting each row's violations); the report then
    counts all such checks of one table in a single aggregate pass.
    """

    name: str
    severity: str
    violations: DataFrame
    source: DataFrame | None = None
    per_row: Column | None = None


def not_null_rule(df: DataFrame, columns: Sequence[str], id_col: str, name: str, severity: str = ERROR) -> Check:
    """``check_not_null`` as a row rule: each row counts one violation per NULL column."""
    per_row = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return Check(name, severity, check_not_null(df, columns, id_col), df, per_row)


def row_rule(df: DataFrame, predicate: Column, violations: DataFrame, name: str, severity: str) -> Check:
    """A check whose violations are the rows of ``df`` matching ``predicate``."""
    return Check(name, severity, violations, df, F.coalesce(predicate, F.lit(False)).cast("int"))


def check_not_null(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """One row per (column, row) where the column is NULL: ``column_name`` and the row's id.

    All columns are checked in a single pass: each row emits the names of its NULL columns.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    flagged = df.select(F.col(id_col), F.filter(names, lambda x: x.isNotNull()).alias("_nulls"))
    return flagged.where(F.size("_nulls") > 0).select(
        F.explode("_nulls").alias("column_name"), F.col(id_col)
    )


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` occurring more than once, with ``row_count``; NULLs are ignored."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tuples of ``cols`` occurring more than once, with ``row_count``; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_relationship(
    child: DataFrame, col: str, parent: DataFrame, field: str, id_col: str | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``parent.field``. The parent is broadcast when small."""
    keys = broadcast_if_small(parent.select(F.col(field).alias("_parent_key")).distinct())
    orphans = child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
    cols = ([id_col] if id_col else []) + [col]
    return orphans.select(*cols)


def dropoff_not_after_pickup(pickup: str, dropoff: str) -> Column:
    return F.col(pickup).isNotNull() & F.col(dropoff).isNotNull() & (F.col(dropoff) <= F.col(pickup))


def check_relationships(child: DataFrame, parents: Sequence[tuple[str, str, DataFrame, str]], id_col: str) -> DataFrame:
    """Orphans of several relationships in one pass over ``child``: (check_name, id, missing_id).

    ``parents`` lists (check name, child column, parent, parent field). Each small parent
    is broadcast. A child row gives one result row for every parent it lacks.
    """
    missing = []
    for i, (name, col, parent, field) in enumerate(parents):
        key = f"_parent_{i}"
        keys = parent.select(F.col(field).alias(key)).where(F.col(key).isNotNull()).distinct()
        child = child.join(broadcast_if_small(keys), F.col(col) == F.col(key), "left")
        orphan = F.struct(F.lit(name).alias("check_name"), F.col(col).cast("int").alias("missing_id"))
        missing.append(F.when(F.col(col).isNotNull() & F.col(key).isNull(), orphan))
    found = child.select(id_col, F.explode(F.array_compact(F.array(*missing))).alias("m"))
    return found.select("m.check_name", id_col, "m.missing_id")


def relationship_rule(
    child: DataFrame, col: str, parent: DataFrame, field: str, id_col: str, name: str, severity: str = ERROR
) -> Check:
    """``check_relationship`` for the report."""
    return Check(name, severity, check_relationship(child, col, parent, field, id_col))


def check_dropoff_after_pickup(df: DataFrame, pickup: str, dropoff: str, id_col: str = "trip_id") -> DataFrame:
    """Rows with both times set and dropoff not after pickup (error)."""
    return df.where(dropoff_not_after_pickup(pickup, dropoff)).select(
        F.col(id_col).alias("trip_id"), F.col(pickup).alias("pickup_at"), F.col(dropoff).alias("dropoff_at")
    )


def negative_total(fact: DataFrame) -> Column:
    return F.col("total_amount") < 0


def tip_not_on_card(fact: DataFrame) -> Column:
    return (F.col("tip_amount") > 0) & F.col("payment_type_id").isNotNull() & (F.col("payment_type_id") != 1)


def check_non_negative_total(fact: DataFrame) -> DataFrame:
    """Fact trips with a negative total (warn: refunds are legitimate)."""
    return fact.where(negative_total(fact)).select("trip_id", "payment_type_id", "total_amount")


def check_tip_only_on_card(fact: DataFrame) -> DataFrame:
    """Fact trips with a tip and a known payment type other than card (warn)."""
    return fact.where(tip_not_on_card(fact)).select("trip_id", "payment_type_id", "tip_amount")


def check_reconciliation(fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Marts whose summed ``trip_count`` differs from the fact row count (error).

    An empty mart sums to 0, so a mart that lost all rows fails. The fact count is
    a scalar subquery shared by every mart's comparison.
    """
    fact_rows = fact.select(F.count(F.lit(1))).scalar()
    rows = None
    for name, mart in marts.items():
        one = mart.agg(F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("mart_trip_count")).select(
            F.lit(name).alias("mart_name"), fact_rows.cast("long").alias("fact_rows"), "mart_trip_count"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows.where(F.col("fact_rows") != F.col("mart_trip_count"))


def check_one_current_version(history: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keys with more than one open version (``valid_to`` NULL), with ``open_versions``."""
    return (
        history.where(F.col("valid_to").isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("open_versions"))
        .where(F.col("open_versions") > 1)
    )


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """Per check: violation count and status ``pass``, ``warn`` or ``error``.

    Row rules on the same table are counted together in one aggregate pass over
    it; the other checks count their violation rows. All counts are unioned into
    one plan, so Spark runs the whole report as one job.
    """
    parts = []
    by_source: dict[int, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        if chk.source is not None and chk.per_row is not None:
            by_source.setdefault(id(chk.source), []).append((i, chk))
        else:
            parts.append(
                chk.violations.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                    F.lit(i).alias("_order"),
                    F.lit(chk.name).alias("check_name"),
                    F.lit(chk.severity).alias("severity"),
                    "violations",
                )
            )
    for group in by_source.values():
        source = group[0][1].source
        wide = source.agg(
            *[F.coalesce(F.sum(chk.per_row), F.lit(0)).cast("long").alias(f"_v{i}") for i, chk in group]
        )
        entries = [
            F.struct(
                F.lit(i).alias("_order"),
                F.lit(chk.name).alias("check_name"),
                F.lit(chk.severity).alias("severity"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, chk in group
        ]
        parts.append(wide.select(F.inline(F.array(*entries))))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    status = F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return rows.select("_order", "check_name", "severity", "violations", status.alias("status")).orderBy(
        "_order"
    ).drop("_order")


def failed(report_rows: list) -> bool:
    """True when any error-severity check has violations (rows of a collected report)."""
    return any(r["status"] == ERROR for r in report_rows)
