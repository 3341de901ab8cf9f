"""Intermediate tables in the shared folder, so that later steps neither recompute nor lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faretrail.sources.warehouse import new_run_root


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of its own under ``spark.checkpoint.dir`` and read back.

    The files replicate with the shared storage, so losing an executor costs no
    recomputation. They are needed for as long as a result built on them is read.
    """
    path = new_run_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
