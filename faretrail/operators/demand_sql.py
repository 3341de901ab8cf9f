"""DuckDB statements of demand over time, net revenue and the revenue cube."""

from faretrail.operators.marts_sql import FACT, REVENUE, cents
from faretrail.operators.trips_sql import LATEST_ORDER, TRIP_ID_EXPR, VALID_TRIPS_SQL

TRIPS_UNDER_WAY_SQL = f"""
WITH pieces AS (
  SELECT pickup_location_id AS zone, CAST(d AS DATE) AS day,
    greatest(pickup_at, d) AS since, least(dropoff_at, d + INTERVAL 1 DAY) AS until
  FROM (SELECT *, unnest(generate_series(date_trunc('day', pickup_at), dropoff_at, INTERVAL 1 DAY)) AS d FROM {FACT})
  WHERE pickup_location_id IS NOT NULL AND d < dropoff_at
), counted AS (
  SELECT s.zone, s.day, s.since, count(*) AS n
  FROM (SELECT DISTINCT zone, day, since FROM pieces) s
  JOIN pieces p ON p.zone = s.zone AND p.day = s.day AND p.since <= s.since AND p.until > s.since
  GROUP BY ALL
)
SELECT zone AS pickup_location_id, day, n AS peak_trips, since AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY zone, day ORDER BY n DESC, since) = 1
"""

HOURLY_DEMAND_TREND_SQL = f"""
WITH grid AS (
  SELECT borough, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
  FROM (SELECT DISTINCT Borough AS borough FROM zone_lookup)
), counts AS (
  SELECT z.Borough AS borough, date_trunc('hour', pickup_at) AS hour_start, count(*) AS n
  FROM {FACT} f JOIN zone_lookup z ON f.pickup_location_id = z.LocationID GROUP BY ALL
)
SELECT borough, hour_start, coalesce(n, 0) AS trip_count,
  avg(coalesce(n, 0)) OVER (PARTITION BY borough ORDER BY hour_start ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS weekly_mean
FROM grid LEFT JOIN counts USING (borough, hour_start)
"""

NET_REVENUE_BY_MONTH_SQL = f"""
WITH copies AS (
  SELECT *, row_number() OVER trip AS copy,
    first(_ingested_at) OVER trip AS kept_load, first(_source_file) OVER trip AS kept_file
  FROM (SELECT DISTINCT *, {TRIP_ID_EXPR} AS trip_id FROM ({VALID_TRIPS_SQL}))
  WINDOW trip AS (PARTITION BY trip_id ORDER BY {LATEST_ORDER})
), marked AS (
  SELECT *, copy > 1 AND total_amount < 0 AND _ingested_at = kept_load AND _source_file = kept_file AS refund,
    coalesce({cents("total_amount")}, 0) AS amount
  FROM copies
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) FILTER (copy = 1) AS trip_count,
  CAST(sum(amount) FILTER (copy = 1) AS DOUBLE) / 100 AS gross_revenue,
  count(DISTINCT trip_id) FILTER (refund) AS refunded_trips,
  CAST(coalesce(sum(amount) FILTER (refund), 0) AS DOUBLE) / 100 AS refunded_amount,
  CAST(sum(amount) FILTER (copy = 1 OR refund) AS DOUBLE) / 100 AS net_revenue
FROM marked GROUP BY 1
"""

REVENUE_CUBE_SQL = f"""
SELECT year_month, borough, payment_type_description, grouping(year_month) = 1 AS all_months,
  grouping(borough) = 1 AS all_boroughs, grouping(payment_type_description) = 1 AS all_payments, {REVENUE}
FROM (
  SELECT f.*, strftime(pickup_at, '%Y-%m') AS year_month, z.Borough AS borough, p.payment_type_description
  FROM {FACT} f LEFT JOIN zone_lookup z ON f.pickup_location_id = z.LocationID
  LEFT JOIN payment_codes p ON f.payment_type_id = p.payment_type_id
) GROUP BY CUBE (year_month, borough, payment_type_description)
"""

ZONE_DEMAND_SQL = f"""
SELECT pickup_location_id, CAST(date_trunc('hour', pickup_at) AS TIMESTAMP) AS hour_start, count(*) AS trip_count
FROM {FACT} WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
"""
