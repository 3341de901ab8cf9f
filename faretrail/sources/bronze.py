"""The bronze trip table: append-only Parquet with an evolving, widening schema.

Each append writes one new ``load-<id>`` folder and never rewrites earlier
ones (only a withdrawal of faulty rows does); replaying an append with the same id replaces only its own folder, so a
retried load cannot double its rows. The
table's schema is kept in a small ``_schema`` file inside the table folder
(names starting with ``_`` are invisible to Parquet scans). Reads apply that
schema, so old files read new columns as NULL and narrower integer columns
widen on read; no historical file is ever rewritten for a schema change.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.clock import ntz
from faretrail.operators.incremental import stored_once
from faretrail.schema import BRONZE_SCHEMA
from faretrail.sources.tables import is_file

SCHEMA_DIR = "_schema"

# Type changes a Parquet reader applies on the fly to older files.
_READ_WIDENINGS = {
    ("int", "bigint"),
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("tinyint", "smallint"),
    ("tinyint", "int"),
    ("tinyint", "bigint"),
    ("float", "double"),
    ("int", "double"),
    ("smallint", "double"),
    ("tinyint", "double"),
}


def widen_schema(current: T.StructType, incoming: T.StructType) -> T.StructType:
    """The table schema after appending rows of ``incoming``.

    Names match case-insensitively and keep the table's spelling. A column whose
    incoming type is a read-compatible widening of the stored one takes the wider
    type; new columns are appended at the end. Nothing is dropped or narrowed: a
    column whose two types have no common one that keeps every value is refused.
    """
    fields = list(current.fields)
    index = {f.name.lower(): i for i, f in enumerate(fields)}
    for f in incoming.fields:
        i = index.get(f.name.lower())
        if i is None:
            index[f.name.lower()] = len(fields)
            fields.append(T.StructField(f.name, f.dataType, True))
            continue
        old = fields[i]
        types = (old.dataType.simpleString(), f.dataType.simpleString())
        if types in _READ_WIDENINGS:
            fields[i] = T.StructField(old.name, f.dataType, True)
        elif types[0] != types[1] and types[::-1] not in _READ_WIDENINGS:
            raise ValueError(f"column {old.name}: no type holds all values of {types[0]} and {types[1]}")
    return T.StructType(fields)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df`` in ``schema``'s names (matched case-insensitively) and types.

    Columns of the schema that ``df`` lacks become NULL.
    """
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


class BronzeTable:
    """An append-only table folder whose schema only ever widens.

    ``base_paths`` name earlier, read-only parts of the same table (an existing
    bronze load kept where it is); new loads are written to ``path`` only, and
    reads cover both. Rows of each load are dealt to files by ranges of ``sort_by``
    and sorted inside each, so Parquet row-group ranges on that column stay narrow and
    filters on it (the incremental look-back on pickup time) skip old row groups
    even when a few rows carry far-off values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base_paths: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = ("tpep_pickup_datetime",),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_paths = tuple(base_paths)
        self.sort_by = tuple(sort_by)

    def _fs_path(self, sub: str = ""):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path + sub)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        hpath, fs = self._fs_path("/" + SCHEMA_DIR)
        return fs.exists(hpath)

    def schema(self) -> T.StructType:
        text = self.spark.read.text(f"{self.path}/{SCHEMA_DIR}").first()[0]
        return T.StructType.fromJson(json.loads(text))

    def _write_schema(self, schema: T.StructType) -> None:
        (
            self.spark.createDataFrame([(schema.json(),)], "value string")
            .coalesce(1)
            .write.mode("overwrite")
            .text(f"{self.path}/{SCHEMA_DIR}")
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``rows`` as one load, creating the table if absent and widening its schema.

        The widened schema is stored before the data files, so a failed append
        leaves at worst a wider schema that reads as NULL, never unreadable files.
        Appending the same rows twice under new load ids stores them twice;
        repeating a load id replaces that load (used for retried stream batches).
        """
        if self.exists():
            current = self.schema()
        elif self.base_paths:
            current = self.spark.read.parquet(*self.base_paths).schema
        else:
            current = T.StructType([])
        target = widen_schema(current, rows.schema)
        if not self.exists() or target != current:
            self._write_schema(target)
        # Files are written in the incoming columns' widest stored type and table spelling.
        incoming_names = {c.lower() for c in rows.columns}
        written = T.StructType([f for f in target.fields if f.name.lower() in incoming_names])
        load = load_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        out = conform_to(rows, written)
        keys = [c for c in written.fieldNames() if c.lower() in {k.lower() for k in self.sort_by}]
        if keys:
            # Dealt by ranges first: rows as they were scanned may be too many for the memory of the task that sorts them.
            out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        out.write.mode("overwrite").parquet(f"{self.path}/load-{load}")
        return self.read()

    def remove_rows(self, faulty: Column) -> None:
        """Remove the rows for which ``faulty`` holds; only loads that have such rows are written anew.

        Rows of the read-only base parts stay. Each load's other rows are stored beside it
        before it is replaced.
        """
        load = F.regexp_extract(F.input_file_name(), "/(load-[^/]+)/[^/]+$", 1).alias("load")
        own = self.spark.read.schema(self.schema()).option("recursiveFileLookup", "true").parquet(self.path)
        for (name,) in own.where(faulty).select(load).distinct().collect():
            folder = f"{self.path}/{name}"
            rest = self.spark.read.parquet(folder).where(~F.coalesce(faulty, F.lit(False)))
            with stored_once(rest, f"{self.path}/_rest-{uuid.uuid4().hex}") as kept:
                kept.write.mode("overwrite").parquet(folder)

    def read(self) -> DataFrame:
        """All rows of the table under its current (widest) schema, base parts first."""
        if not self.exists():
            return self.spark.read.parquet(*self.base_paths)
        return (
            self.spark.read.schema(self.schema())
            .option("recursiveFileLookup", "true")
            .parquet(*self.base_paths, self.path)
        )

    def read_load(self, load_id: str) -> DataFrame:
        """The rows appended under ``load_id``."""
        return self.spark.read.schema(self.schema()).parquet(f"{self.path}/load-{load_id}")

    def read_stream(self, max_files_per_trigger: int | None = None, batches: int | None = None) -> DataFrame:
        """The whole table as a stream of files: base parts first, then every load as it lands.

        The table is created (its schema stored) if absent, so the stream always
        has the same sources and its checkpoint stays valid across restarts,
        whether or not any load existed when it first started.

        ``batches`` spreads the files present now over at most so many batches. Every batch has
        fixed costs and may rewrite what earlier ones wrote, so over a large table their number
        must not grow with that of its files.
        """
        if not self.exists():
            self._write_schema(self.spark.read.parquet(*self.base_paths).schema)
        schema = self.schema()
        streams = []
        for path in (*self.base_paths, self.path):
            most = max_files_per_trigger
            if batches:
                present = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
                most = max(1, math.ceil(len(present.inputFiles()) / batches))
            streams.append(file_stream(self.spark, path, schema, most))
        out = streams[0]
        for s in streams[1:]:
            out = out.unionByName(s)
        return out


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under the folder ``path`` (or the single file ``path``) as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def with_delivery_lineage(delivery: DataFrame, loaded_at: dt.datetime, key_col: str = "delivery_file") -> DataFrame:
    """Delivered rows with lineage: ``_source_file`` from the delivered file key, ``_ingested_at`` the load time.

    Provider columns keep their delivered names and types; the bronze table
    widens its schema for them on append.
    """
    return delivery.withColumns({"_ingested_at": ntz(loaded_at), "_source_file": F.col(key_col)}).drop(key_col)


def stamp_delivery(
    delivery: DataFrame,
    loaded_at: dt.datetime,
    key_col: str = "delivery_file",
    keep_new_columns: bool = False,
) -> DataFrame:
    """Rows of a delivery in bronze form: lineage from the delivered file key and a load time.

    Provider columns are matched to the bronze layout case-insensitively
    (``airport_fee`` fills ``Airport_fee``) and cast to bronze types. Columns
    bronze does not know are dropped unless ``keep_new_columns``.
    """
    stamped = delivery.withColumns(
        {"_source_file": F.col(key_col), "_ingested_at": ntz(loaded_at)}
    ).drop(key_col)
    out = conform_to(stamped, BRONZE_SCHEMA)
    if keep_new_columns:
        known = {f.name.lower() for f in BRONZE_SCHEMA.fields}
        extra = [c for c in stamped.columns if c.lower() not in known]
        out = conform_to(stamped, T.StructType(BRONZE_SCHEMA.fields + [stamped.schema[c] for c in extra]))
    return out
