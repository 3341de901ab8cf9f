"""Jobs on demand over time and on revenue beyond the fixed marts; see ``faretrail.plans.jobs`` for their arguments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from faretrail.config import DEFAULT_CONFIG
from faretrail.operators import demand, forecast, hubs, marts, refunds
from faretrail.operators.dimensions import dim_payment_type, dim_zone
from faretrail.plans.build import fact_from_bronze
from faretrail.plans.jobs import payments, trips, zones
from faretrail.sources.warehouse import Warehouse

# The month to forecast: the last one of the period.
FORECAST_FROM = dt.date(2024, 12, 1)


def trips_under_way_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand.trips_under_way(fact_from_bronze(spark, trips(spark, folder)))


def hourly_demand_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand.hourly_demand_trend(fact_from_bronze(spark, trips(spark, folder)), dim_zone(zones(spark, folder)))


def net_revenue_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return refunds.net_revenue_by_month(trips(spark, folder))


def revenue_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cube, rebuilt in full as a gold table."""
    fact = fact_from_bronze(spark, trips(spark, folder))
    cube = marts.revenue_cube(fact, dim_zone(zones(spark, folder)), dim_payment_type(payments(spark, folder)))
    return Warehouse.for_run(spark, "revenue_cube").write_table(cube, "gold", "revenue_cube")


def hub_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    return hubs.hub_zones(fact_from_bronze(spark, trips(spark, folder)), dim_zone(zones(spark, folder)))


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of the period's last month; its error and the naive one's are stored beside it."""
    wh = Warehouse.for_run(spark, "demand_forecast")
    fact, cfg = fact_from_bronze(spark, trips(spark, folder)), DEFAULT_CONFIG
    zone_ids = dim_zone(zones(spark, folder)).select("zone_id")
    expected = forecast.demand_forecast(fact, zone_ids, cfg.period_start, FORECAST_FROM, cfg.period_end)
    stored = wh.write_table(expected, "gold", "demand_forecast")
    wh.write_table(forecast.forecast_error(stored), "gold", "forecast_error")
    return stored.drop("naive_trips")
