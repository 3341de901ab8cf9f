"""faretrail: a Spark-native medallion pipeline for metered taxi trip records.

Raw monthly deliveries land in a raw zone, are appended to a bronze table with
lineage, cleansed and deduplicated into staged trips, modelled into a star
schema (trip fact plus calendar, zone and payment dimensions), aggregated into
gold marts and guarded by data-quality checks. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst plans, prunes and pushes down the whole chain.
"""

from faretrail.config import BuildConfig

__all__ = ["BuildConfig"]
