"""DuckDB statements of the staging results, over the delivered ``trip_records`` table.

They restate in plain SQL what the staging operators compute, and serve as an
independent check of them.
"""

NULL_PART = "'_dbt_utils_surrogate_key_null_'"

TRIP_ID_EXPR = "md5(concat_ws('-', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), {NULL_PART})"
    for c in ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
) + "))"

BRONZE_COLUMN_LIST = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, _ingested_at, _source_file"
)

VALID_CONDITION = """
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
    AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 3 HOUR
    AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
"""

SURROGATE_KEY_SQL = f"SELECT {BRONZE_COLUMN_LIST}, {TRIP_ID_EXPR} AS trip_id FROM trip_records"

VALID_TRIPS_SQL = f"SELECT {BRONZE_COLUMN_LIST} FROM trip_records WHERE {VALID_CONDITION}"

OUT_OF_RANGE_CONDITION = (
    "tpep_pickup_datetime IS NOT NULL AND (tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' "
    "OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00')"
)

QUARANTINED_TRIPS_SQL = (
    f"SELECT {BRONZE_COLUMN_LIST}, 'pickup_out_of_range' AS reject_reason "
    f"FROM trip_records WHERE {OUT_OF_RANGE_CONDITION}"
)

FIRST_BROKEN_RULE_SQL = f"""
SELECT * FROM (
  SELECT {BRONZE_COLUMN_LIST},
    CASE
      WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
      WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
      WHEN DOLocationID IS NULL THEN 'missing_dropoff_zone'
      WHEN payment_type IS NULL THEN 'missing_payment_type'
      WHEN passenger_count IS NULL THEN 'missing_passenger_count'
      WHEN trip_distance IS NULL THEN 'missing_distance'
      WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'dropoff_not_after_pickup'
      WHEN tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 3 HOUR THEN 'duration_over_max'
      WHEN tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
        OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' THEN 'pickup_out_of_range'
    END AS reject_reason
  FROM trip_records
) WHERE reject_reason IS NOT NULL
"""

CONFORM_SELECT = """
    VendorID AS vendor_id, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
    payment_type AS payment_type_id, CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id,
    store_and_fwd_flag, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
    CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance AS trip_distance_miles,
    fare_amount, extra AS extra_amount, mta_tax AS mta_tax_amount, tip_amount, tolls_amount,
    improvement_surcharge AS improvement_surcharge_amount,
    congestion_surcharge AS congestion_surcharge_amount, total_amount, _ingested_at, _source_file
"""

CONFORMED_TRIPS_SQL = f"SELECT {CONFORM_SELECT} FROM trip_records"

LATEST_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["_ingested_at", "_source_file", "total_amount", "VendorID", "tpep_pickup_datetime",
              "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
              "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
              "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee"]
)


def latest_valid_copies_sql(bronze: str = "trip_records") -> str:
    """Valid rows of ``bronze`` keyed and reduced to the latest copy per trip id."""
    return f"""
SELECT {BRONZE_COLUMN_LIST}, trip_id FROM (
  SELECT *, {TRIP_ID_EXPR} AS trip_id FROM {bronze} WHERE {VALID_CONDITION}
) QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {LATEST_ORDER}) = 1
"""


LATEST_VALID_COPIES_SQL = latest_valid_copies_sql()


def staged_trips_sql(bronze: str = "trip_records") -> str:
    return f"SELECT trip_id, {CONFORM_SELECT} FROM ({latest_valid_copies_sql(bronze)})"


STAGED_TRIPS_SQL = staged_trips_sql()
