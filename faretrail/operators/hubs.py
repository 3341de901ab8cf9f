"""Hub zones: where taxis end up in the long run when they go on from dropoff to dropoff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLLOW = 0.85
MAX_ERROR = 1e-7
MAX_STEPS = 200


def hub_zones(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Every zone of the fact's trips with its share of all taxis in the long run; the shares add up to 1.

    A taxi takes a next trip from where it stands with probability 0.85, as trips left that
    zone before; else, and from zones that no trip leaves, it goes to any zone alike. Trips
    without a pickup zone are left out. Without trips there are no rows.
    """
    scores = long_run_shares(routes(fact))
    names = dim_zone.groupBy("zone_id").agg(F.min("zone_name").alias("zone_name"))
    return scores.join(names, "zone_id", "left").select("zone_id", "zone_name", "score")


def routes(fact: DataFrame) -> DataFrame:
    """Trips per pair of zones: the only pass over the fact."""
    return (
        fact.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("origin"), F.col("dropoff_location_id").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def long_run_shares(routes: DataFrame) -> DataFrame:
    """(zone_id, score) of the fixed point, each within a relative error of ``MAX_ERROR``.

    Each step is one join and one grouping over the routes, checkpointed so that neither the
    plan nor the lineage grows. Only sums come back to decide on the next step: the rest of
    the way is at most 0.85 / 0.15 times the last step, and no score is below 0.15 / zones.
    """
    routes = routes.checkpoint()
    left = routes.groupBy("origin").agg(F.sum("trips").alias("departures"))
    shares = routes.join(left, "origin").select("origin", "zone_id", (F.col("trips") / F.col("departures")).alias("share"))
    shares = shares.checkpoint()
    ends = routes.select("zone_id", F.lit(False).alias("left")).union(routes.select("origin", F.lit(True)))
    zones = ends.groupBy("zone_id").agg(F.max("left").alias("left"))
    n = zones.count()
    state = zones.select("zone_id", "left", F.lit(1.0 / max(n, 1)).alias("score"), F.lit(1.0).alias("step")).checkpoint()
    for _ in range(MAX_STEPS if n else 0):
        stranded = state.where(~F.col("left")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        anywhere = (1 - FOLLOW + FOLLOW * stranded) / n
        moved = shares.join(state.select(F.col("zone_id").alias("origin"), "score"), "origin").select(
            "zone_id", F.lit(None).cast("boolean").alias("left"), (F.col("score") * F.col("share")).alias("arrived"), F.lit(0.0).alias("was")
        )
        stood = state.select("zone_id", "left", F.lit(0.0).alias("arrived"), F.col("score").alias("was"))
        new = moved.union(stood).groupBy("zone_id").agg(
            F.max("left").alias("left"), (F.lit(anywhere) + FOLLOW * F.sum("arrived")).alias("score"), F.sum("was").alias("was")
        )
        state = new.select("zone_id", "left", "score", F.abs(F.col("score") - F.col("was")).alias("step")).checkpoint()
        if state.agg(F.sum("step")).first()[0] * FOLLOW / (1 - FOLLOW) <= MAX_ERROR * (1 - FOLLOW) / n:
            break
    return state.select("zone_id", "score")
