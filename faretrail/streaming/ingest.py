"""Load delivered files into bronze as a file stream: each file exactly once across restarts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.sources.bronze import BronzeTable
from faretrail.sources.raw import files_schema, source_key

FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def stream_files_into_bronze(
    spark: SparkSession,
    raw_root: str,
    bronze: BronzeTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends every ``*.parquet`` under ``raw_root`` to ``bronze``.

    The stream carries file names only. Each batch reads its files with their own
    columns, so files delivered later may add columns or widen numbers. The
    checkpoint remembers which files were read, so each file is taken once across
    stops and restarts. A batch is stamped with its own load time and written as a
    load named after the stream's id and the batch number: a batch replayed after a
    failure rewrites its load, and streams never touch each other's.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_COLUMNS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(raw_root).select("path")

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())
        if not paths:
            return
        rows = spark.read.schema(files_schema(spark, paths)).parquet(*paths)
        stamped = rows.withColumns({"_source_file": source_key(spark, raw_root), "_ingested_at": F.localtimestamp()})
        stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        bronze.append(stamped, load_id=f"stream-{stream_id}-{batch_id:08d}")

    return (
        files.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
