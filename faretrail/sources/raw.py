"""Raw zone: landing monthly deliveries, scanning delivered files, stamping lineage."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.clock import ntz
from faretrail.sources.bronze import widen_schema

YEAR_IN_KEY = r"year=(\d{4})"
MONTH_IN_KEY = r"month=(\d{1,2})"
FOOTERS_AT_ONCE = 32


def qualified_path(spark: SparkSession, path: str) -> str:
    """The file system's fully qualified form of ``path`` (scheme included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def land_deliveries(df: DataFrame, root: str, key_col: str = "delivery_file") -> DataFrame:
    """Land delivered rows under ``<root>/year=YYYY/month=MM/`` by the delivery month in their key.

    The partition is the delivery month named in the key, not the pickup month.
    Landing replaces only the month partitions present in ``df``; landing the same
    rows again gives the same raw zone. Returns the landed rows read back.
    """
    year = F.regexp_extract(F.col(key_col), YEAR_IN_KEY, 1)
    month = F.lpad(F.regexp_extract(F.col(key_col), MONTH_IN_KEY, 1), 2, "0")
    staged = df.withColumns({"year": year, "month": month}).drop(key_col)
    return land(staged, root)


def land_month(df: DataFrame, root: str, year: int, month: int) -> DataFrame:
    """Land one month's delivery under ``year=YYYY/month=MM``, replacing that month only."""
    staged = df.withColumns({"year": F.lit(f"{year:04d}"), "month": F.lit(f"{month:02d}")})
    return land(staged, root)


def land(df_with_partition: DataFrame, root: str) -> DataFrame:
    """Write rows carrying text ``year`` and ``month`` columns into the raw zone.

    Rows are rebalanced by month before the write: each month goes to few tasks,
    and adaptive execution splits a month that holds a large share of the rows.
    Dynamic overwrite replaces exactly the months written.
    """
    (
        df_with_partition.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )
    data_fields = [f for f in df_with_partition.schema.fields if f.name not in ("year", "month")]
    schema = T.StructType(
        data_fields + [T.StructField("year", T.StringType()), T.StructField("month", T.StringType())]
    )
    spark = df_with_partition.sparkSession
    return spark.read.schema(schema).parquet(root)


def _listed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.parquet`` file under ``root`` as a row; contents are read only if selected."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(root)


def parquet_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of every ``*.parquet`` file under ``root``, sorted."""
    return sorted(r.path for r in _listed_files(spark, root).select("path").collect())


def file_keys(spark: SparkSession, root: str) -> DataFrame:
    """``file_key`` of every ``*.parquet`` file under ``root``, as ``stamp_lineage`` writes it; empty files too."""
    return _listed_files(spark, root).select(source_key(spark, root).alias("file_key"))


def files_schema(spark: SparkSession, paths: list[str]) -> T.StructType:
    """The narrowest schema that holds every column and value of the given Parquet files.

    Spark merges the footers of all files in one job but refuses columns of different
    number widths. Only then is each file's schema read by itself, many at a time.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema
    except (PySparkException, Py4JJavaError) as e:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(e):
            raise
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return reduce(widen_schema, pool.map(lambda path: spark.read.parquet(path).schema, paths))


def scan_raw(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every ``*.parquet`` file under ``root`` at any depth; files of other kinds are skipped.

    Files may differ in their columns and number widths: rows carry all columns, NULL
    where their file has none. Folder names are not turned into columns.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is None and (files := parquet_files(spark, root)):
        schema = files_schema(spark, files)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def source_key(spark: SparkSession, root: str) -> Column:
    """The scanned file's key relative to ``root`` (decoded, no scheme, no leading slash)."""
    prefix = qualified_path(spark, root) + "/"
    # File paths come URI-encoded; protect '+' so decoding keeps it literal.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.when(
        decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)
    ).otherwise(decoded)


def stamp_lineage(
    scanned: DataFrame,
    root: str,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Add ``_ingested_at`` (the given load time, else now) and ``_source_file`` (key under root).

    ``scanned`` must come straight from a file scan so each row knows its file.
    Rows of one file share both values.
    """
    spark = scanned.sparkSession
    at = ntz(loaded_at) if loaded_at is not None else F.localtimestamp()
    return scanned.withColumns({"_ingested_at": at, "_source_file": source_key(spark, root)})
