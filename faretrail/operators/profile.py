"""Profiling and exploration of trip tables: audits, NULL counts, statistics, outliers.

Each profile is one aggregate pass (partial aggregation on the map side), so
the result size depends on the number of columns or groups, not on rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.clock import date_lit
from faretrail.operators.cleanse import PICKUP
from faretrail.sources.raw import MONTH_IN_KEY, YEAR_IN_KEY

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def load_audit(df: DataFrame) -> DataFrame:
    """Total rows, earliest load time and exact number of distinct source files."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.count_distinct("_source_file").alias("source_files"),
    )


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column, computed in one pass and unpivoted to one row per column."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*pairs)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def describe_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column, typed.

    Timestamp and text columns are skipped. One aggregate pass; the standard
    deviation is NULL with fewer than two values.
    """
    cols = list(cols or numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("non_null"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def lossy_cast_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column differs from its truncation toward zero; NULLs never count."""
    differs = None
    for c in cols:
        d = F.coalesce(F.col(c) != _truncate(c), F.lit(False))
        differs = d if differs is None else differs | d
    return df.agg(F.count_if(differs).alias("lossy_rows"))


def _truncate(c: str):
    x = F.col(c)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def dates_outside_calendar(df: DataFrame, col: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows per date of ``col`` outside the inclusive range ``[first, last]``, in date order."""
    d = F.to_date(col)
    return (
        df.where(F.col(col).isNotNull() & ~d.between(date_lit(first), date_lit(last)))
        .groupBy(d.alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("pickup_date")
    )


def preview(df: DataFrame, n: int, where=None, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, optionally filtered, in a stated order (all columns, NULLs first).

    Ordered previews plan as a top-n per partition followed by one merge of at most
    ``n`` rows per partition, never a full sort.
    """
    out = df.where(where) if where is not None else df
    order = list(order_by or out.columns)
    rest = [c for c in out.columns if c not in order]
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in order + rest]).limit(n)


def crowded_trips(df: DataFrame, above: int = 4) -> DataFrame:
    """Rows carrying more than ``above`` passengers; NULL counts excluded."""
    return df.where(F.col("passenger_count") > above)


KM_PER_MILE = 1.60934


def long_trips(df: DataFrame, km: float = 10) -> DataFrame:
    """Rows longer than ``km`` kilometres, with ``trip_km`` (rounded to 2 places) first."""
    trip_km = F.round(F.col("trip_distance") * F.lit(KM_PER_MILE), 2)
    return df.select(trip_km.alias("trip_km"), *df.columns).where(F.col("trip_km") > km)


def file_month(key_col: str = "_source_file"):
    """'yyyy-MM' of the delivery month named in a file key (year=YYYY/month=MM)."""
    year = F.regexp_extract(F.col(key_col), YEAR_IN_KEY, 1)
    month = F.lpad(F.regexp_extract(F.col(key_col), MONTH_IN_KEY, 1), 2, "0")
    return F.concat_ws("-", year, month)


def late_delivery_profile(df: DataFrame) -> DataFrame:
    """Rows per (file, pickup month) where the pickup month differs from the file's month."""
    pickup_month = F.date_format(PICKUP, "yyyy-MM")
    return (
        df.where(F.col(PICKUP).isNotNull())
        .groupBy("_source_file", pickup_month.alias("pickup_year_month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("pickup_year_month") != file_month("_source_file"))
    )


def refund_key_collisions(keyed: DataFrame) -> DataFrame:
    """Trip ids holding both a charge (total > 0) and a refund (total < 0)."""
    return (
        keyed.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
        )
        .where((F.col("min_total") < 0) & (F.col("max_total") > 0))
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def measure_quantiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per column from mergeable sketches, with the exact non-NULL count.

    With the default accuracy the rank error is at most n / 10000.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.percentile_approx(F.col(c).cast("double"), list(QUANTILES), accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"n{i}").alias("non_null"),
            *[F.col(f"q{i}")[j].alias(name) for j, name in enumerate(["p01", "p25", "p50", "p75", "p99"])],
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def distinct_estimate_by_month(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup month: exact rows and a HyperLogLog estimate of distinct trip ids."""
    return (
        keyed.where(F.col(PICKUP).isNotNull())
        .groupBy(F.date_format(PICKUP, "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.approx_count_distinct("trip_id", rsd).alias("distinct_trips"),
        )
        .orderBy("year_month")
    )


def reloaded_files(df: DataFrame) -> DataFrame:
    """Source files loaded more than once: loads, rows over all loads, first and last load."""
    per_load = df.groupBy("_source_file", "_ingested_at").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_load.groupBy("_source_file")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("_rows").alias("bronze_rows"),
            F.min("_ingested_at").alias("first_loaded_at"),
            F.max("_ingested_at").alias("last_loaded_at"),
        )
        .where(F.col("loads") >= 2)
    )


def schema_drift(table_schema: T.StructType, file_schemas: DataFrame) -> DataFrame:
    """Per (file, column) differing from the table: new column, type change or case-only rename.

    ``file_schemas`` has one row per (file, column_name, file_type); it is joined
    to the table's columns (a small, fixed list) by lower-cased name.
    """
    spark = file_schemas.sparkSession
    table_cols = spark.createDataFrame(
        [(f.name, f.name.lower(), f.dataType.simpleString()) for f in table_schema.fields],
        "bronze_name string, _lname string, bronze_type string",
    )
    joined = file_schemas.join(
        F.broadcast(table_cols), F.lower(F.col("column_name")) == F.col("_lname"), "left"
    )
    kind = (
        F.when(F.col("bronze_name").isNull(), F.lit("new_column"))
        .when(F.col("bronze_type") != F.col("file_type"), F.lit("type_change"))
        .when(F.col("bronze_name") != F.col("column_name"), F.lit("case_change"))
    )
    return joined.select(
        F.col("delivery_file"),
        F.col("column_name"),
        kind.alias("change_kind"),
        F.col("bronze_type"),
        F.col("file_type"),
    ).where(F.col("change_kind").isNotNull())


def file_column_types(df: DataFrame, key_col: str = "delivery_file") -> DataFrame:
    """Per delivered file, its columns and their types, as rows.

    Files arriving in one delivery table share its schema, so each file key is
    paired with the delivery's column list: a distinct over the keys, then a
    fixed-size explode.
    """
    cols = [f for f in df.schema.fields if f.name != key_col]
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("file_type")) for f in cols]
    )
    return df.select(key_col).distinct().select(key_col, F.inline(pairs))
