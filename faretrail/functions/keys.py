"""Surrogate keys hashed from natural-key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL key part, so that NULLs still give a stable key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex MD5 of the columns as text, NULL replaced by a sentinel, joined by '-'.

    Integers hash as decimal digits whatever their width, and timestamps as
    'yyyy-MM-dd HH:mm:ss' with a fractional part only when it is non-zero, so the
    same values give the same key in every table that holds them.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
