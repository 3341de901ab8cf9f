"""Column layouts of the trip tables at each layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Provider columns of a delivered trip file, in delivery order.
PROVIDER_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]

LINEAGE_COLUMNS = ["_ingested_at", "_source_file"]

BRONZE_COLUMNS = PROVIDER_COLUMNS + LINEAGE_COLUMNS

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("_ingested_at", T.TimestampNTZType()),
        T.StructField("_source_file", T.StringType()),
    ]
)

# Columns hashed into the trip id, in hashing order. Money is deliberately absent.
TRIP_KEY_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
]

# Bronze name -> staged name. Columns not listed keep their bronze name.
STAGED_RENAMES = {
    "VendorID": "vendor_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "payment_type": "payment_type_id",
    "RatecodeID": "rate_code_id",
    "tpep_pickup_datetime": "pickup_at",
    "tpep_dropoff_datetime": "dropoff_at",
    "trip_distance": "trip_distance_miles",
    "extra": "extra_amount",
    "mta_tax": "mta_tax_amount",
    "improvement_surcharge": "improvement_surcharge_amount",
    "congestion_surcharge": "congestion_surcharge_amount",
}

CONFORMED_COLUMNS = [
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_at",
    "dropoff_at",
    "passenger_count",
    "trip_distance_miles",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "total_amount",
    "_ingested_at",
    "_source_file",
]

STAGED_COLUMNS = ["trip_id"] + CONFORMED_COLUMNS

METRIC_COLUMNS = ["trip_duration_minutes", "amount_per_mile", "tip_percentage"]

FACT_COLUMNS = [
    "trip_id",
    "pickup_date_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "vendor_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_at",
    "dropoff_at",
    "passenger_count",
    "trip_distance_miles",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "total_amount",
] + METRIC_COLUMNS

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("pickup_date_id", T.DateType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_at", T.TimestampNTZType()),
        T.StructField("dropoff_at", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance_miles", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra_amount", T.DoubleType()),
        T.StructField("mta_tax_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge_amount", T.DoubleType()),
        T.StructField("congestion_surcharge_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("amount_per_mile", T.DoubleType()),
        T.StructField("tip_percentage", T.DoubleType()),
    ]
)

# Columns a type-2 history keeps per version.
HISTORY_COLUMNS = [
    "trip_id",
    "fare_amount",
    "total_amount",
    "payment_type_id",
    "pickup_at",
    "valid_from",
    "valid_to",
]
