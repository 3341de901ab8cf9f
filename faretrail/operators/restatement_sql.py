"""DuckDB statements of the restated revenue, missed dates, the trips that a longer period adds and a withdrawn delivery."""

from faretrail.operators.facts_sql import trip_fact_sql
from faretrail.operators.incremental_sql import INCREMENTAL_FACT_SQL, LOADED_FACT, NEW_BRONZE, REFRESHED_FACT


def _dollars(cents: str) -> str:
    return f"CAST(coalesce(sum({cents}), 0) AS DOUBLE) / 100"


REVENUE_RESTATEMENT_SQL = f"""
WITH o AS (SELECT trip_id, CAST(round(coalesce(total_amount, 0) * 100) AS BIGINT) AS was FROM {LOADED_FACT}),
     n AS (SELECT trip_id, strftime(pickup_date_id, '%Y-%m') AS year_month,
             CAST(round(coalesce(total_amount, 0) * 100) AS BIGINT) AS now FROM {REFRESHED_FACT})
SELECT year_month, count(was) AS trips_before, count(*) - count(was) AS late_trips,
  count(*) FILTER (WHERE was <> now) AS corrected_trips, count(*) AS trips_after,
  {_dollars('was')} AS revenue_before, {_dollars('CASE WHEN was IS NULL THEN now END')} AS late_revenue,
  {_dollars('now - was')} AS correction_change, {_dollars('now')} AS revenue_after
FROM n LEFT JOIN o USING (trip_id) GROUP BY 1 ORDER BY 1
"""

LOOKBACK_MISSES_BY_DAY_SQL = f"""
WITH right_rows AS (SELECT * FROM {REFRESHED_FACT}),
     loaded AS ({INCREMENTAL_FACT_SQL}),
     wrong AS (SELECT * FROM right_rows EXCEPT SELECT * FROM loaded)
SELECT pickup_date_id AS pickup_date,
  count(*) FILTER (WHERE trip_id NOT IN (SELECT trip_id FROM loaded)) AS missing_trips,
  count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM loaded)) AS stale_trips
FROM wrong GROUP BY 1 ORDER BY 1
"""

# The rules of the year 2024 moved on by one year.
TRIPS_OF_ADDED_YEAR_SQL = (
    trip_fact_sql(NEW_BRONZE).replace("2025-01-01", "2026-01-01").replace("2024-01-01", "2025-01-01")
)

WITHDRAWN_TRIPS_SQL = f"""
WITH f AS (SELECT * FROM {REFRESHED_FACT}),
     g AS ({trip_fact_sql(f"(SELECT * FROM {NEW_BRONZE} WHERE _source_file IS NULL OR NOT contains(_source_file, '/backfill/'))")}),
     changed AS (SELECT * FROM f EXCEPT SELECT * FROM g)
SELECT c.trip_id, c.pickup_at, CASE WHEN g.trip_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
  c.total_amount AS total_before, g.total_amount AS total_after
FROM changed c LEFT JOIN g ON c.trip_id = g.trip_id
"""
