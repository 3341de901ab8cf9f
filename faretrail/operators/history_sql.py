"""DuckDB statements of the fare history: two captures, before and after the delivery is built."""

from faretrail.operators.incremental_sql import LOADED_FACT, REFRESHED_FACT


def two_capture_history_sql(day_filter: str = "TRUE") -> str:
    """History after capture 1 (2025-01-11, loaded fact) and capture 2 (2025-01-21, refreshed fact)."""
    return f"""
WITH h AS (SELECT trip_id, fare_amount, total_amount, payment_type_id, pickup_at FROM {LOADED_FACT} WHERE {day_filter}),
     c AS (SELECT trip_id, fare_amount, total_amount, payment_type_id, pickup_at FROM {REFRESHED_FACT} WHERE {day_filter}),
     j AS (
       SELECT h.trip_id AS h_id, c.trip_id AS c_id,
         h.fare_amount IS NOT DISTINCT FROM c.fare_amount
           AND h.total_amount IS NOT DISTINCT FROM c.total_amount
           AND h.payment_type_id IS NOT DISTINCT FROM c.payment_type_id AS same
       FROM h FULL OUTER JOIN c ON h.trip_id = c.trip_id)
SELECT h.*, TIMESTAMP '2025-01-11 00:00:00' AS valid_from,
  CASE WHEN j.c_id IS NOT NULL AND NOT j.same THEN TIMESTAMP '2025-01-21 00:00:00' END AS valid_to
FROM h JOIN j ON h.trip_id = j.h_id
UNION ALL
SELECT c.*, TIMESTAMP '2025-01-21 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM c JOIN j ON c.trip_id = j.c_id
WHERE j.h_id IS NULL OR NOT j.same
"""


SCD2_HISTORY_SQL = two_capture_history_sql()

FARE_HISTORY_DAY_SQL = two_capture_history_sql("CAST(pickup_at AS DATE) = DATE '2024-01-15'")

HISTORY_AS_OF_SQL = f"""
SELECT * FROM ({SCD2_HISTORY_SQL})
WHERE valid_from <= TIMESTAMP '2025-01-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-01-15 00:00:00' < valid_to)
"""

ONE_CURRENT_VERSION_SQL = f"""
SELECT trip_id, count(*) AS open_versions FROM ({SCD2_HISTORY_SQL})
WHERE valid_to IS NULL GROUP BY 1 HAVING count(*) > 1
"""
