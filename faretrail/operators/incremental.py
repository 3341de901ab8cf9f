"""Incremental maintenance of keyed, date-partitioned tables: look-back, upsert, in-place fixes.

Parquet has no row-level writes, so an upsert computes the new content of the
partitions it touches and replaces exactly those partitions with a dynamic
partition overwrite. Untouched partitions are never read or rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.functions.clock import ntz

EMPTY_TARGET_START = dt.datetime(1900, 1, 1)

# Shares into which ``deal`` splits each partition value, so that a busy day is spread over several tasks.
SHARES = 4
SHARE = "_share"


def latest_value(df: DataFrame, col: str, partition_col: str | None = None, partitions: list | None = None):
    """``max(col)`` of a table, reading only its newest partition when ``col`` lies in it.

    With a date partition derived from ``col``, the maximum lies in the greatest
    partition, so one partition is scanned instead of the whole table. Given the
    table's partition values (catalog metadata), no file is opened to find it.
    """
    if partition_col is not None:
        if partitions is not None:
            newest = max(partitions) if partitions else None
        else:
            newest = df.agg(F.max(partition_col)).first()[0]
        if newest is None:
            return None
        df = df.where(F.col(partition_col) == F.lit(newest).cast(df.schema[partition_col].dataType))
    return df.agg(F.max(col)).first()[0]


def lookback_cutoff(
    target: DataFrame | None,
    ts_col: str,
    days: int,
    partition_col: str | None = None,
    partitions: list | None = None,
) -> dt.datetime | None:
    """Start of the look-back window: newest loaded ``ts_col`` minus ``days``.

    ``None`` when there is no target at all (everything is processed); an existing
    but empty target counts from 1900-01-01.
    """
    if target is None:
        return None
    newest = latest_value(target, ts_col, partition_col, partitions)
    if newest is None:
        newest = EMPTY_TARGET_START
    return newest - dt.timedelta(days=days)


def lookback_slice(source: DataFrame, ts_col: str, cutoff: dt.datetime | None) -> DataFrame:
    """Rows with ``ts_col >= cutoff`` (all rows when there is no cutoff). Event time decides."""
    if cutoff is None:
        return source
    return source.where(F.col(ts_col) >= ntz(cutoff))


def deal(df: DataFrame, partition_col: str, keys: Sequence[str]) -> DataFrame:
    """Shuffle rows by ``partition_col`` and a share of ``keys``, added as column ``SHARE``.

    Rows of one key meet in one task if its partition value is fixed. A window or grouping
    by ``partition_col``, ``SHARE`` and the keys then needs no shuffle of its own, and a
    write partitioned by ``partition_col`` gets few files: one shuffle serves both.

    All of the session's shuffle partitions are used. Without a number, Spark merges them up
    to a size on disk whose rows take many times that in the memory of the task that sorts them.
    """
    return df.withColumn(SHARE, F.pmod(F.hash(*keys), F.lit(SHARES))).repartition(shuffle_partitions(df.sparkSession), partition_col, SHARE)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with keys of hexadecimal digits as bytes, half their size in a shuffle, and the columns that now hold the keys.

    Other values stay as they are. ``unpack_keys`` restores the keys exactly.
    """
    texts = [k for k in keys if df.schema[k].dataType.typeName() == "string"]
    as_bytes = {f"_bytes_{k}": F.when(F.lower(F.hex(F.unhex(k))) == F.col(k), F.unhex(k)) for k in texts}
    rest = {k: F.when(F.col(f"_bytes_{k}").isNull(), F.col(k)) for k in texts}
    return df.withColumns(as_bytes).withColumns(rest), [*keys, *as_bytes]


def unpack_keys(df: DataFrame, packed: Sequence[str]) -> DataFrame:
    """Undo ``pack_keys``, given the columns it named."""
    as_bytes = [c for c in packed if c.startswith("_bytes_")]
    texts = {c.removeprefix("_bytes_"): F.lower(F.hex(c)) for c in as_bytes}
    return df.withColumns({k: F.coalesce(text, k) for k, text in texts.items()}).drop(*as_bytes)


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str], partition_col: str | None = None) -> DataFrame:
    """Target rows whose key is not updated, plus every update row.

    Replaced rows come whole from the update; nothing is deleted. Columns the
    update adds are NULL on untouched rows. Applying the same updates again
    gives the same rows. With ``partition_col``, fixed for a key, the result is dealt by it.
    """
    both = target.withColumn("_new", F.lit(False)).unionByName(updates.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    both, packed = pack_keys(both, keys)
    by = packed
    if partition_col is not None:
        both, by = deal(both, partition_col, packed), [*packed, partition_col, SHARE]
    merged = both.withColumn("_updated", F.max("_new").over(Window.partitionBy(*by)))
    return unpack_keys(merged.where(F.col("_new") | ~F.col("_updated")), packed).drop("_new", "_updated", SHARE)


def touched_partitions(updates: DataFrame, partition_col: str) -> list:
    """Distinct partition values of ``updates``: at most as many as the table has partitions."""
    return [r[0] for r in updates.select(partition_col).distinct().collect()]


@contextmanager
def stored_once(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``df`` written to the new folder ``folder`` and read back, for use by several steps; removed at the end."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
    finally:
        _remove_own_folder(df.sparkSession, folder)


def cluster_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Group rows by output partition before a partitioned write, without hot-partition tasks.

    A rebalance lets adaptive execution split a large partition value (a busy
    day) across several tasks and merge small ones, so files stay few and
    sized near the advisory partition size, and no single task writes a whole day.
    """
    return df.hint("rebalance", partition_col)


def write_partitions(df: DataFrame, path: str, partition_col: str, clustered: bool = False) -> None:
    """Replace the partitions present in ``df`` under ``path``; others stay as they are.

    ``clustered`` rows lie together by ``partition_col`` already and are written as they lie.
    """
    (
        (df if clustered else cluster_for_write(df, partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(partition_col)
        .parquet(path)
    )


def upsert_partitioned(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    columns: Sequence[str],
    read_schema=None,
) -> list:
    """Upsert ``updates`` into the table at ``path``, rewriting only the touched partitions.

    Returns the touched partition values. Columns of ``read_schema``, the table's own
    schema, stay even if the updates lack them.

    A key never changes partition (the partition derives from the key), so each
    touched partition is rebuilt from its own old rows and the updates that fall
    in it. The old rows of a touched partition are read before the dynamic
    overwrite commits, and the commit swaps whole partitions at the end of the job.
    """
    # The updates feed both the list of touched partitions and the merge. They are
    # written once to a hidden folder inside the table (Parquet scans skip names
    # starting with '_'), so the upstream staging shuffle runs once and both steps
    # see the same rows. The folder is removed after the merge commits.
    with stored_once(updates, f"{path.rstrip('/')}/_updates-{uuid.uuid4().hex}") as staged:
        return _merge_staged(spark, path, staged, keys, partition_col, columns, read_schema)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _merge_staged(spark, path, updates, keys, partition_col, columns, read_schema) -> list:
    dates = touched_partitions(updates, partition_col)
    if not dates:
        return dates
    reader = spark.read
    if read_schema is not None:
        reader = reader.schema(read_schema)
    current = reader.parquet(path).where(F.col(partition_col).isin(dates))
    merged = merge_rows(current, updates, keys, partition_col)
    ordered = [c for c in columns if c in merged.columns] + [c for c in merged.columns if c not in columns]
    write_partitions(merged.select(*ordered), path, partition_col, clustered=True)
    return dates


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows matching ``predicate`` get ``assignments``; right-hand sides see the old values.

    Everything happens in one projection, so no assignment sees another's result.
    Other columns, derived ones included, keep their values.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )
