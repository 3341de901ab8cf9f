"""DuckDB statements of the bronze profiles and explorations."""

from faretrail.operators.trips_sql import BRONZE_COLUMN_LIST, TRIP_ID_EXPR, VALID_CONDITION

LOAD_AUDIT_SQL = """
SELECT count(*) AS total_rows, min(_ingested_at) AS first_ingested_at,
  count(DISTINCT _source_file) AS source_files
FROM trip_records
"""

NULL_PROFILE_SQL = "SELECT * FROM (UNPIVOT (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in BRONZE_COLUMN_LIST.split(", ")
) + " FROM trip_records) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"

LOSSY_CAST_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE coalesce(passenger_count <> trunc(passenger_count), false)
                            OR coalesce(RatecodeID <> trunc(RatecodeID), false)) AS lossy_rows
FROM trip_records
"""

DATES_OUTSIDE_CALENDAR_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS row_count
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND CAST(tpep_pickup_datetime AS DATE) NOT BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1 ORDER BY 1
"""

_PREVIEW_ORDER = ["tpep_pickup_datetime"] + [c for c in BRONZE_COLUMN_LIST.split(", ") if c != "tpep_pickup_datetime"]

PREVIEW_SQL = f"""
SELECT {BRONZE_COLUMN_LIST} FROM trip_records
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-01-15'
ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _PREVIEW_ORDER)}
LIMIT 20
"""

CROWDED_TRIPS_SQL = f"SELECT {BRONZE_COLUMN_LIST} FROM trip_records WHERE passenger_count > 4"

LONG_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT CAST(round(CAST(CAST(trip_distance * 1.60934 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS trip_km,
    {BRONZE_COLUMN_LIST}
  FROM trip_records
) WHERE trip_km > 10
"""

LATE_DELIVERY_PROFILE_SQL = """
SELECT _source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_year_month, count(*) AS row_count
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m') <>
      regexp_extract(_source_file, 'year=(\\d{4})', 1) || '-' || lpad(regexp_extract(_source_file, 'month=(\\d{1,2})', 1), 2, '0')
GROUP BY 1, 2
"""

REFUND_KEY_COLLISIONS_SQL = f"""
SELECT trip_id, count(*) AS row_count, min(total_amount) AS min_total, max(total_amount) AS max_total
FROM (SELECT *, {TRIP_ID_EXPR} AS trip_id FROM trip_records WHERE {VALID_CONDITION})
GROUP BY 1 HAVING min(total_amount) < 0 AND max(total_amount) > 0
"""

RELOADED_FILES_SQL = """
SELECT _source_file, count(DISTINCT _ingested_at) AS loads, count(*) AS bronze_rows,
  min(_ingested_at) AS first_loaded_at, max(_ingested_at) AS last_loaded_at
FROM trip_records GROUP BY 1 HAVING count(DISTINCT _ingested_at) >= 2
"""

DIM_ZONE_SQL = "SELECT LocationID AS zone_id, Borough AS borough, Zone AS zone_name, service_zone FROM zone_lookup"

DIM_PAYMENT_TYPE_SQL = "SELECT payment_type_id, payment_type_description FROM payment_codes"
