"""Shards of equal row count along a Hilbert curve through the rows' metadata.

Neighbours on the curve are close in every dimension at once. Each shard is a run
of the curve, so its files cover a narrow range of every metadata column and a
filter on any of them skips most shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.joins import broadcast_if_small
from faretrail.llm.staging import stored

BITS = 8


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points given as an (n, dimensions) array of ``bits``-bit coordinates.

    Follows the Gray-code construction: undo the rotations of each level, Gray-decode,
    then interleave the bits of all dimensions.
    """
    x = axes.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in x:
            flip = (axis & high) > 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> level) & 1)
    return index


def _with_rank(rows: DataFrame, column: str, rank: str) -> DataFrame:
    """``rows`` with ``rank``: how many rows have a smaller value of ``column``, null first, plus half of those with the same.

    Values are counted before they are ranked, and ranked part by part, so neither a
    frequent value nor many different ones gather in one task.
    """
    counts = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = stored(counts.repartitionByRange("_value").withColumn("_part", F.spark_partition_id()), "value_counts")
    parts = counts.groupBy(F.col("_part").alias("_of")).agg(F.sum("_n").alias("_rows"))  # one row per task
    before = parts.select("_of", (F.sum("_rows").over(Window.orderBy("_of")) - F.col("_rows")).alias("_before"))
    so_far = F.sum("_n").over(Window.partitionBy("_part").orderBy("_value"))
    ranked = counts.join(F.broadcast(before), F.col("_part") == F.col("_of")).select(
        "_value", (F.col("_before") + so_far - F.col("_n") / 2).alias(rank)
    )
    return rows.join(broadcast_if_small(ranked), F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def hilbert_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``rows`` with ``curve`` (Hilbert index), ``shard`` and ``slot`` (position in the shard, from 0).

    Each dimension (a string or numeric column) is cut into up to 2^``BITS`` steps of
    about equal row count, strings by their rank as a whole. Shards are runs of the curve
    whose row counts differ by at most one. Ties are ordered by all columns; equal rows keep
    separate slots. Columns of ``rows`` with one of the three new names are replaced. Rows
    should be narrow: every column travels through the sort.
    """
    names = {c: f"_in{i}" for i, c in enumerate(rows.columns)}
    result = [F.col(inner).alias(c) for c, inner in names.items() if c.lower() not in ("curve", "shard", "slot")]
    rows = rows.toDF(*names.values())
    kinds, numbered = dict(rows.dtypes), rows
    for i, column in enumerate(names[d] for d in dimensions):
        if kinds[column] == "string":
            numbered = _with_rank(numbered, column, f"_axis{i}")
        else:
            numbered = numbered.withColumn(f"_axis{i}", F.coalesce(F.col(column).cast("double"), F.lit(-1.0)))
    numbered = stored(numbered, "shard_rows")
    steps = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = numbered.agg(*[F.percentile_approx(f"_axis{i}", steps, 10_000) for i in range(len(dimensions))]).first()
    edges = [np.array(c or [0.0]) for c in cuts]

    def place(edge: np.ndarray, axis: pa.Array) -> np.ndarray:
        """The middle of the steps that a value fills, so that few values still spread over the whole axis."""
        values = axis.to_numpy(zero_copy_only=False)
        return (np.searchsorted(edge, values, "left") + np.searchsorted(edge, values, "right")) // 2

    @F.arrow_udf("bigint")
    def curve(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.column_stack([place(e, a) for e, a in zip(edges, axes)]), BITS))

    n_tasks = max(1, int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["curve", *rows.columns, "_row"]
    placed = numbered.select(
        *rows.columns, curve(*[f"_axis{i}" for i in range(len(dimensions))]).alias("curve"), F.monotonically_increasing_id().alias("_row")
    )
    run = placed.repartitionByRange(n_tasks, *order).sortWithinPartitions(*order)
    run = stored(run.withColumn("_place", F.monotonically_increasing_id()).drop("_row"), "shard_order")
    part, at = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    counts = dict(run.groupBy(part.alias("part")).count().orderBy("part").collect())  # one row per task
    total, offset, before = sum(counts.values()), {}, 0
    for p in sorted(counts):
        offset[p], before = before, before + counts[p]
    starts = run.sparkSession.createDataFrame(list(offset.items()), "_part int, _before bigint")
    return (
        run.join(F.broadcast(starts), part == F.col("_part"))
        .withColumn("_rank", F.col("_before") + at)
        .withColumn("shard", F.expr(f"cast((_rank * {shards}) div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*result, "curve", "shard", "slot")
    )
