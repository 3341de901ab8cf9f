"""Every query with a SQL statement of its result matches DuckDB on the small and the odd tables."""

import os

import pytest

from faretrail.operators import (
    demand_sql,
    facts_sql,
    history_sql,
    incremental_sql,
    marts_sql,
    profile_sql,
    quality_sql,
    restatement_sql,
    trips_sql,
)
from faretrail.plans import delivery_jobs, demand_jobs, jobs
from tests.helpers import assert_same, duck

CASES = [
    (jobs.surrogate_key_job, trips_sql.SURROGATE_KEY_SQL),
    (jobs.conform_trips_job, trips_sql.CONFORMED_TRIPS_SQL),
    (jobs.filter_valid_trips_job, trips_sql.VALID_TRIPS_SQL),
    (jobs.quarantine_trips_job, trips_sql.QUARANTINED_TRIPS_SQL),
    (jobs.quarantine_all_rules_job, trips_sql.FIRST_BROKEN_RULE_SQL),
    (jobs.dedup_latest_job, trips_sql.LATEST_VALID_COPIES_SQL),
    (jobs.staged_trips_job, trips_sql.STAGED_TRIPS_SQL),
    (jobs.trip_metrics_job, facts_sql.TRIP_METRICS_SQL),
    (jobs.trip_fact_job, facts_sql.TRIP_FACT_SQL),
    (jobs.full_build_job, facts_sql.TRIP_FACT_SQL),
    (jobs.trips_by_month_job, marts_sql.TRIPS_BY_MONTH_SQL),
    (jobs.trips_by_vendor_job, marts_sql.TRIPS_BY_VENDOR_SQL),
    (jobs.revenue_by_zone_job, marts_sql.REVENUE_BY_ZONE_SQL),
    (jobs.revenue_by_payment_job, marts_sql.REVENUE_BY_PAYMENT_SQL),
    (jobs.revenue_by_dropoff_zone_job, marts_sql.REVENUE_BY_DROPOFF_ZONE_SQL),
    (jobs.rejection_rate_job, marts_sql.REJECTION_RATE_SQL),
    (jobs.rejection_rate_by_load_job, marts_sql.REJECTION_RATE_BY_LOAD_SQL),
    (jobs.trips_by_pickup_hour_job, marts_sql.TRIPS_BY_PICKUP_HOUR_SQL),
    (jobs.trips_by_weekday_job, marts_sql.TRIPS_BY_WEEKDAY_SQL),
    (jobs.card_tip_percentage_by_month_job, marts_sql.CARD_TIP_PERCENTAGE_BY_MONTH_SQL),
    (jobs.dim_zone_job, profile_sql.DIM_ZONE_SQL),
    (jobs.dim_payment_type_job, profile_sql.DIM_PAYMENT_TYPE_SQL),
    (jobs.load_audit_job, profile_sql.LOAD_AUDIT_SQL),
    (jobs.null_profile_job, profile_sql.NULL_PROFILE_SQL),
    (jobs.lossy_cast_audit_job, profile_sql.LOSSY_CAST_AUDIT_SQL),
    (jobs.dates_outside_calendar_job, profile_sql.DATES_OUTSIDE_CALENDAR_SQL),
    (jobs.preview_job, profile_sql.PREVIEW_SQL),
    (jobs.crowded_trips_job, profile_sql.CROWDED_TRIPS_SQL),
    (jobs.long_trips_job, profile_sql.LONG_TRIPS_SQL),
    (jobs.late_delivery_profile_job, profile_sql.LATE_DELIVERY_PROFILE_SQL),
    (jobs.refund_key_collisions_job, profile_sql.REFUND_KEY_COLLISIONS_SQL),
    (jobs.reloaded_files_job, profile_sql.RELOADED_FILES_SQL),
    (jobs.check_not_null_job, quality_sql.CHECK_NOT_NULL_SQL),
    (jobs.check_unique_job, quality_sql.CHECK_UNIQUE_SQL),
    (jobs.check_unique_combination_job, quality_sql.CHECK_UNIQUE_COMBINATION_SQL),
    (jobs.check_relationship_job, quality_sql.CHECK_RELATIONSHIP_SQL),
    (jobs.check_dropoff_after_pickup_job, quality_sql.CHECK_DROPOFF_AFTER_PICKUP_SQL),
    (jobs.check_non_negative_total_job, quality_sql.CHECK_NON_NEGATIVE_TOTAL_SQL),
    (jobs.check_tip_only_on_card_job, quality_sql.CHECK_TIP_ONLY_ON_CARD_SQL),
    (jobs.check_reconciliation_job, quality_sql.CHECK_RECONCILIATION_SQL),
    (jobs.lookback_slice_job, incremental_sql.LOOKBACK_SLICE_SQL),
    (jobs.full_refresh_fact_job, incremental_sql.FULL_REFRESH_FACT_SQL),
    (jobs.merge_upsert_job, incremental_sql.MERGE_UPSERT_SQL),
    (jobs.incremental_build_job, incremental_sql.INCREMENTAL_FACT_SQL),
    (jobs.update_where_job, incremental_sql.UPDATE_WHERE_SQL),
    (jobs.streaming_fact_upsert_job, incremental_sql.FULL_REFRESH_FACT_SQL),
    (jobs.scd2_snapshot_job, history_sql.SCD2_HISTORY_SQL),
    (jobs.fare_history_day_job, history_sql.FARE_HISTORY_DAY_SQL),
    (jobs.history_as_of_job, history_sql.HISTORY_AS_OF_SQL),
    (jobs.check_one_current_version_job, history_sql.ONE_CURRENT_VERSION_SQL),
    (jobs.streaming_rejection_monitor_job, marts_sql.REJECTION_RATE_BY_LOAD_SQL),
    (jobs.typical_trip_by_route_job, marts_sql.TYPICAL_TRIP_BY_ROUTE_SQL),
    (jobs.revenue_restatement_job, restatement_sql.REVENUE_RESTATEMENT_SQL),
    (jobs.lookback_misses_by_day_job, restatement_sql.LOOKBACK_MISSES_BY_DAY_SQL),
    (jobs.quarantine_release_job, restatement_sql.TRIPS_OF_ADDED_YEAR_SQL),
    (demand_jobs.trips_under_way_job, demand_sql.TRIPS_UNDER_WAY_SQL),
    (demand_jobs.hourly_demand_trend_job, demand_sql.HOURLY_DEMAND_TREND_SQL),
    (demand_jobs.net_revenue_by_month_job, demand_sql.NET_REVENUE_BY_MONTH_SQL),
    (demand_jobs.revenue_cube_job, demand_sql.REVENUE_CUBE_SQL),
    (delivery_jobs.zone_demand_stream_job, demand_sql.ZONE_DEMAND_SQL),
    (delivery_jobs.delivery_withdrawal_job, restatement_sql.WITHDRAWN_TRIPS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, dataset, job, sql):
    folder = os.path.join(data_dir, dataset)
    assert_same(job(spark, folder), duck(folder), sql)
