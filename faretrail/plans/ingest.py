"""Raw files to bronze: scan every delivered Parquet file, stamp lineage, append, audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from faretrail.functions.joins import broadcast_if_small
from faretrail.operators.profile import load_audit
from faretrail.sources.bronze import BronzeTable
from faretrail.sources.raw import file_keys, scan_raw, stamp_lineage


def ingest_raw_files(
    spark: SparkSession,
    raw_root: str,
    bronze: BronzeTable,
    loaded_at: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append all Parquet files under ``raw_root`` to ``bronze`` as one load.

    One distributed scan reads every file; each row is stamped with the load
    time and its file's key under the root. Returns the bronze table after the
    load and its audit (rows, first load time, distinct files).
    """
    stamped = stamp_lineage(scan_raw(spark, raw_root), raw_root, loaded_at)
    table = bronze.append(stamped)
    return table, load_audit(table)


def rebuild_bronze(
    spark: SparkSession, raw_root: str, existing: DataFrame, bronze: BronzeTable, loaded_at: dt.datetime
) -> DataFrame:
    """Write ``bronze`` anew from all files under ``raw_root`` and the rows of ``existing`` from other files.

    A file's new load replaces all its earlier rows, also if the file is now empty. Both
    parts are loads with fixed names, so a rerun replaces them with the same rows.
    ``existing`` must not be read from ``bronze`` itself.
    """
    loaded = broadcast_if_small(file_keys(spark, raw_root))
    bronze.append(existing.join(loaded, existing["_source_file"] == loaded["file_key"], "left_anti"), "kept")
    return bronze.append(stamp_lineage(scan_raw(spark, raw_root), raw_root, loaded_at), "raw")
