"""Staging of bronze trips: validity filter, trip id, latest copy per trip, conformed names."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.config import DEFAULT_CONFIG, BuildConfig
from faretrail.functions.clock import ntz
from faretrail.functions.keys import NULL_KEY_PART, surrogate_key
from faretrail.operators.cleanse import DROPOFF, PICKUP, conform_trips, filter_valid_trips
from faretrail.operators.dedup import FIRST_TIE_BREAKS, dedup_latest, latest_copy_order, latest_over_time
from faretrail.operators.incremental import SHARE, SHARES, deal
from faretrail.schema import BRONZE_COLUMNS, STAGED_COLUMNS, STAGED_RENAMES, TRIP_KEY_COLUMNS


def with_trip_id(bronze: DataFrame) -> DataFrame:
    """Append ``trip_id``: the MD5 key of vendor, both meter times and both zones."""
    return bronze.withColumn("trip_id", surrogate_key(TRIP_KEY_COLUMNS))


def latest_valid_copies(
    bronze: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
    since: dt.datetime | None = None,
    compared: Sequence[str] = (),
) -> DataFrame:
    """Valid bronze rows keyed by ``trip_id``, one per trip: the latest copy.

    Validity is decided before deduplication, so a newer invalid copy never
    hides an older valid one. The window is partitioned by the columns that the
    trip id hashes: the groups are the same, the long id is not shuffled, and a
    later filter on pickup time can pass through the window to the scan. Rows are
    dealt by pickup date, so a write by that date needs no further shuffle.
    ``since`` keeps only pickups at or after it. Given ``compared`` columns, every copy stays
    that changed one of them when it was loaded: see ``latest_over_time``; ``known_from`` says
    when each bronze row was.
    """
    valid = filter_valid_trips(bronze, cfg)
    if since is not None:
        valid = valid.where(F.col(PICKUP) >= ntz(since))
    dealt = deal(valid.withColumn("_day", F.to_date(PICKUP)), "_day", TRIP_KEY_COLUMNS)
    present = [c for c in BRONZE_COLUMNS if c in bronze.columns]
    present += sorted(c for c in bronze.columns if c not in [*BRONZE_COLUMNS, "known_from"])
    by, order = [PICKUP, *[c for c in TRIP_KEY_COLUMNS if c != PICKUP], "_day", SHARE], latest_copy_order(present)
    latest = latest_over_time(dealt, by, order, "known_from", compared) if compared else dedup_latest(dealt, by, order)
    return with_trip_id(latest.drop("_day", SHARE))


def staged_trips(
    bronze: DataFrame,
    cfg: BuildConfig = DEFAULT_CONFIG,
    since: dt.datetime | None = None,
    compared: Sequence[str] = (),
) -> DataFrame:
    """Staged trips: valid, keyed, latest copy per trip, conformed. ``trip_id`` first.

    Extra bronze columns (such as a newly delivered fee) follow the 21 staged columns.
    """
    latest = latest_valid_copies(bronze, cfg, since, compared)
    conformed = conform_trips(latest)
    extra = [c for c in conformed.columns if c not in STAGED_COLUMNS and c != "trip_id"]
    return conformed.select(*STAGED_COLUMNS, *extra)


def staged_trips_statement(relation: str, partitions: int, cfg: BuildConfig = DEFAULT_CONFIG) -> str:
    """``staged_trips`` as Spark SQL text over ``relation``, a bronze table with the 21 bronze columns.

    A catalog view holds such text, so it stores no rows and shows every later load.
    Its trips are dealt to ``partitions`` tasks.
    """
    key = ", ".join(f"coalesce(cast({c} as string), '{NULL_KEY_PART}')" for c in TRIP_KEY_COLUMNS)
    order = [*FIRST_TIE_BREAKS, *[c for c in BRONZE_COLUMNS if c not in FIRST_TIE_BREAKS]]
    source = {"trip_id": f"md5(concat_ws('-', {key}))"} | {STAGED_RENAMES.get(c, c): f"try_cast({c} as int)" if c in ("RatecodeID", "passenger_count") else c for c in BRONZE_COLUMNS}
    return f"""
SELECT {", ".join(f"{source.get(c, c)} AS {c}" for c in STAGED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {PICKUP}, {", ".join(c for c in TRIP_KEY_COLUMNS if c != PICKUP)}, trip_day, trip_share
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in order)}
  ) AS copy FROM (
    SELECT /*+ REPARTITION({partitions}, trip_day, trip_share) */ *, to_date({PICKUP}) AS trip_day, pmod(hash({", ".join(TRIP_KEY_COLUMNS)}), {SHARES}) AS trip_share FROM {relation}
    WHERE DOLocationID IS NOT NULL AND payment_type IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
      AND {PICKUP} >= timestamp_ntz'{cfg.period_start}' AND {PICKUP} < timestamp_ntz'{cfg.period_end}'
      AND {DROPOFF} > {PICKUP} AND {DROPOFF} <= {PICKUP} + INTERVAL '{cfg.max_duration_hours}' HOUR
  )
) WHERE copy = 1"""
