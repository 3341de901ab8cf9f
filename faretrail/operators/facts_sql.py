"""DuckDB statements of the derived metrics and the trip fact."""

from faretrail.operators.trips_sql import staged_trips_sql


def _half_up_2(expr: str) -> str:
    """A double rounded half up to 2 places on its shortest decimal text, as Spark's round does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


DURATION_SECONDS = "(CAST(floor(epoch(dropoff_at)) AS BIGINT) - CAST(floor(epoch(pickup_at)) AS BIGINT))"

METRICS_SELECT = f"""
    sign({DURATION_SECONDS}) * ((abs({DURATION_SECONDS}) * 200 + 60) // 120) / 100.0 AS trip_duration_minutes,
    CASE WHEN trip_distance_miles > 0 THEN {_half_up_2('total_amount / trip_distance_miles')} END AS amount_per_mile,
    CASE WHEN fare_amount > 0 THEN {_half_up_2('tip_amount / fare_amount * 100')} END AS tip_percentage
"""


def trip_metrics_sql(bronze: str = "trip_records") -> str:
    return f"SELECT trip_id, {METRICS_SELECT} FROM ({staged_trips_sql(bronze)})"


TRIP_METRICS_SQL = trip_metrics_sql()


def trip_fact_sql(bronze: str = "trip_records") -> str:
    """Fact rows of the staged trips of ``bronze`` (every staged pickup is a 2024 calendar day)."""
    return f"""
SELECT trip_id, CAST(pickup_at AS DATE) AS pickup_date_id, pickup_location_id, dropoff_location_id,
  CAST(payment_type_id AS INTEGER) AS payment_type_id, vendor_id, rate_code_id, store_and_fwd_flag,
  pickup_at, dropoff_at, passenger_count, trip_distance_miles, fare_amount, extra_amount, mta_tax_amount,
  tip_amount, tolls_amount, improvement_surcharge_amount, congestion_surcharge_amount, total_amount,
  {METRICS_SELECT}
FROM ({staged_trips_sql(bronze)})
WHERE pickup_at >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_at < TIMESTAMP '2025-01-01 00:00:00'
"""


TRIP_FACT_SQL = trip_fact_sql()
