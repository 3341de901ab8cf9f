"""DuckDB statements of the gold marts and ingestion-health aggregates.

Money is summed as integer cents and means are rounded half away from zero
with integer division, matching the exact decimal arithmetic of the marts.
"""

from faretrail.operators.facts_sql import TRIP_FACT_SQL
from faretrail.operators.trips_sql import OUT_OF_RANGE_CONDITION, QUARANTINED_TRIPS_SQL

FACT = f"({TRIP_FACT_SQL})"


def cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def total(col: str) -> str:
    return f"CAST(sum({cents(col)}) AS DOUBLE) / 100"


def mean(col: str) -> str:
    s = f"sum({cents(col)})"
    n = f"count({col})"
    return f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((abs({s}) * 2 + {n}) // (2 * {n})) AS DOUBLE) / 100 END"


def pct(num: str, den: str, scale: int = 4) -> str:
    return f"CAST(((({num}) * {2 * 100 * 10**scale}) + ({den})) // (2 * ({den})) AS DOUBLE) / {10**scale}"


REVENUE = f"count(*) AS trip_count, {total('total_amount')} AS total_revenue, {mean('total_amount')} AS avg_ticket"

TRIPS_BY_MONTH_SQL = f"""
SELECT strftime(date_trunc('month', pickup_date_id), '%Y-%m') AS year_month,
  CAST(date_trunc('month', pickup_date_id) AS TIMESTAMP) AS month_start, {REVENUE}
FROM {FACT} GROUP BY 1, 2 ORDER BY 2
"""

TRIPS_BY_VENDOR_SQL = f"SELECT vendor_id, {REVENUE} FROM {FACT} GROUP BY 1 ORDER BY 1 NULLS FIRST"

REVENUE_BY_ZONE_SQL = f"""
SELECT z.Borough AS borough, z.Zone AS zone_name, {REVENUE}
FROM {FACT} f JOIN zone_lookup z ON f.pickup_location_id = z.LocationID
GROUP BY 1, 2 ORDER BY total_revenue DESC NULLS LAST, 1, 2
"""

REVENUE_BY_DROPOFF_ZONE_SQL = f"""
SELECT z.Borough AS borough, z.Zone AS zone_name, {REVENUE}
FROM {FACT} f JOIN zone_lookup z ON f.dropoff_location_id = z.LocationID
GROUP BY 1, 2 ORDER BY total_revenue DESC NULLS LAST, 1, 2
"""

REVENUE_BY_PAYMENT_SQL = f"""
SELECT p.payment_type_description, {REVENUE},
  {total('tip_amount')} AS total_tips, {mean('tip_amount')} AS avg_tip
FROM {FACT} f JOIN payment_codes p ON f.payment_type_id = p.payment_type_id
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, 1
"""

REJECTION_RATE_SQL = f"""
WITH r AS (SELECT reject_reason, count(*) AS rejected_rows FROM ({QUARANTINED_TRIPS_SQL}) GROUP BY 1),
     a AS (SELECT count(*) AS accepted_rows FROM {FACT})
SELECT reject_reason, rejected_rows, accepted_rows,
  {pct('rejected_rows', 'rejected_rows + accepted_rows')} AS reject_pct
FROM r, a ORDER BY rejected_rows DESC, reject_reason
"""

REJECTION_RATE_BY_LOAD_SQL = f"""
SELECT _source_file, _ingested_at, count(*) AS bronze_rows,
  count(*) FILTER (WHERE {OUT_OF_RANGE_CONDITION}) AS rejected_rows,
  {pct('count(*) FILTER (WHERE ' + OUT_OF_RANGE_CONDITION + ')', 'count(*)')} AS reject_pct
FROM trip_records GROUP BY 1, 2
"""

TRIPS_BY_PICKUP_HOUR_SQL = f"SELECT CAST(hour(pickup_at) AS INTEGER) AS pickup_hour, {REVENUE} FROM {FACT} GROUP BY 1 ORDER BY 1"

TRIPS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(pickup_date_id) + 1 AS INTEGER) AS day_of_week,
  dayofweek(pickup_date_id) IN (0, 6) AS is_weekend, {REVENUE}
FROM {FACT} GROUP BY 1, 2 ORDER BY 1
"""

CARD_TIP_PERCENTAGE_BY_MONTH_SQL = f"""
SELECT strftime(date_trunc('month', pickup_date_id), '%Y-%m') AS year_month, count(*) AS card_trips,
  {mean('tip_percentage')} AS avg_tip_percentage
FROM {FACT} WHERE payment_type_id = 1 AND tip_percentage IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def _ranked(values: str, tenths: int) -> str:
    """The value at position ceil(n * tenths / 10) of ``values`` in ascending order."""
    listed = f"list({values} ORDER BY {values}) FILTER (WHERE {values} IS NOT NULL)"
    return f"({listed})[(count({values}) * {tenths} + 9) // 10]"


TYPICAL_TRIP_BY_ROUTE_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
  {_ranked('trip_duration_minutes', 5)} AS median_minutes, {_ranked('trip_duration_minutes', 9)} AS p90_minutes,
  {_ranked('total_amount', 5)} AS median_total
FROM {FACT} WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
"""
