"""DuckDB statements of the incremental results: the delivery stamped into bronze, look-back, merges."""

from faretrail.operators.facts_sql import trip_fact_sql
from faretrail.operators.trips_sql import BRONZE_COLUMN_LIST, staged_trips_sql

_PROVIDER = [c for c in BRONZE_COLUMN_LIST.split(", ") if c not in ("_ingested_at", "_source_file", "Airport_fee", "VendorID")]

STAMPED_DELIVERY = (
    "(SELECT CAST(VendorID AS INTEGER) AS VendorID, "
    + ", ".join(c for c in _PROVIDER if c != "VendorID")
    + ", airport_fee AS Airport_fee, TIMESTAMP '2025-01-20 00:00:00' AS _ingested_at, delivery_file AS _source_file"
    " FROM trip_redelivery)"
)

NEW_BRONZE = f"(SELECT {BRONZE_COLUMN_LIST} FROM trip_records UNION ALL SELECT {BRONZE_COLUMN_LIST} FROM {STAMPED_DELIVERY})"

LOADED_FACT = f"({trip_fact_sql('trip_records')})"
DELIVERY_FACT = f"({trip_fact_sql(STAMPED_DELIVERY)})"
REFRESHED_FACT = f"({trip_fact_sql(NEW_BRONZE)})"

CUTOFF = f"(SELECT coalesce(max(pickup_at), TIMESTAMP '1900-01-01 00:00:00') - INTERVAL 3 DAY FROM {LOADED_FACT})"

LOOKBACK_SLICE_SQL = f"SELECT * FROM ({staged_trips_sql(NEW_BRONZE)}) WHERE pickup_at >= {CUTOFF}"

FULL_REFRESH_FACT_SQL = f"SELECT * FROM {REFRESHED_FACT}"

MERGE_UPSERT_SQL = f"""
SELECT * FROM {LOADED_FACT} WHERE trip_id NOT IN (SELECT trip_id FROM {DELIVERY_FACT})
UNION ALL SELECT * FROM {DELIVERY_FACT}
"""

INCREMENTAL_FACT_SQL = f"""
WITH u AS (SELECT * FROM {REFRESHED_FACT} WHERE pickup_at >= {CUTOFF})
SELECT * FROM {LOADED_FACT} WHERE trip_id NOT IN (SELECT trip_id FROM u)
UNION ALL SELECT * FROM u
"""

UPDATE_WHERE_SQL = f"""
SELECT * REPLACE (
  CASE WHEN pickup_date_id = DATE '2024-01-15' AND pickup_location_id = 132 THEN fare_amount + 5.0 ELSE fare_amount END AS fare_amount,
  CASE WHEN pickup_date_id = DATE '2024-01-15' AND pickup_location_id = 132 THEN total_amount + 5.0 ELSE total_amount END AS total_amount
) FROM {LOADED_FACT}
"""
