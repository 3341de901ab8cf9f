"""DuckDB statements of the data checks."""

from faretrail.operators.facts_sql import TRIP_FACT_SQL
from faretrail.operators.marts_sql import (
    REVENUE_BY_PAYMENT_SQL,
    REVENUE_BY_ZONE_SQL,
    TRIPS_BY_MONTH_SQL,
    TRIPS_BY_VENDOR_SQL,
)
from faretrail.operators.trips_sql import TRIP_ID_EXPR, VALID_CONDITION

FACT = f"({TRIP_FACT_SQL})"

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {TRIP_ID_EXPR} AS trip_id FROM trip_records WHERE {c} IS NULL"
    for c in ["VendorID", "PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"]
)

CHECK_UNIQUE_SQL = f"""
SELECT trip_id, count(*) AS row_count
FROM (SELECT {TRIP_ID_EXPR} AS trip_id FROM trip_records WHERE {VALID_CONDITION})
WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT Borough, Zone, count(*) AS row_count FROM zone_lookup GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_RELATIONSHIP_SQL = f"""
SELECT 'pickup_zone' AS check_name, trip_id, pickup_location_id AS missing_id FROM {FACT}
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT LocationID FROM zone_lookup)
UNION ALL
SELECT 'dropoff_zone', trip_id, dropoff_location_id FROM {FACT}
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT LocationID FROM zone_lookup)
UNION ALL
SELECT 'payment_type', trip_id, payment_type_id FROM {FACT}
WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_codes)
"""

CHECK_DROPOFF_AFTER_PICKUP_SQL = f"""
SELECT {TRIP_ID_EXPR} AS trip_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_dropoff_datetime <= tpep_pickup_datetime
"""

CHECK_NON_NEGATIVE_TOTAL_SQL = f"SELECT trip_id, payment_type_id, total_amount FROM {FACT} WHERE total_amount < 0"

CHECK_TIP_ONLY_ON_CARD_SQL = f"""
SELECT trip_id, payment_type_id, tip_amount FROM {FACT}
WHERE tip_amount > 0 AND payment_type_id IS NOT NULL AND payment_type_id <> 1
"""

CHECK_RECONCILIATION_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, (SELECT count(*) FROM {FACT}) AS fact_rows, "
    f"CAST(coalesce((SELECT sum(trip_count) FROM ({sql})), 0) AS BIGINT) AS mart_trip_count"
    for name, sql in [
        ("trips_by_month", TRIPS_BY_MONTH_SQL),
        ("trips_by_vendor", TRIPS_BY_VENDOR_SQL),
        ("revenue_by_zone", REVENUE_BY_ZONE_SQL),
        ("revenue_by_payment", REVENUE_BY_PAYMENT_SQL),
    ]
) + "\n) WHERE fact_rows <> mart_trip_count"
