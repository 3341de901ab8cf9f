"""CSV seeds: small lookups delivered as headed, quoted UTF-8 text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONE_SEED_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

PAYMENT_SEED_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("payment_type_description", T.StringType()),
    ]
)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed, optionally quoted UTF-8 CSV with a declared schema.

    Only an empty unquoted field is NULL; text such as 'N/A' stays text. A
    malformed row fails the load instead of turning into NULLs.
    """
    return (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\0")  # else a quoted empty text is NULL too
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
