"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

The best inner products are found in cover trees. Each vector gets one more coordinate
that brings all to the same length, so that the angle to a query decides its score. A
node knows the widest angle between its centre and its rows, which bounds the scores
below it from both sides. The search opens the most promising node first, skips nodes
outside the wanted scores and computes exact scores in the leaves.

Anchors meet all rows in blocks: a task holds one block of rows and one of anchors,
both of bounded size, and only the best few rows of each anchor leave it.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.llm.staging import stored

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 4096
TREE_ROWS = 4096
LEAF_ROWS = 32
NARROW = 0.05  # nodes no wider than this angle are not split


@dataclass
class Node:
    centre: np.ndarray
    angle: float  # the widest between the centre and a row below
    rows: np.ndarray  # positions in the tree's block; used in leaves
    children: list[Node]


class CoverTree:
    """A tree over the rows of ``x`` at positions ``rows``."""

    def __init__(self, x: np.ndarray, rows: np.ndarray):
        own = x[rows].astype(float)
        square = (own**2).sum(1)
        self.longest = math.sqrt(square.max()) or 1.0
        rest = np.sqrt(np.maximum(self.longest**2 - square, 0))
        points = np.column_stack([own, rest]) / self.longest
        alike = (points.astype(np.float32)) @ points.astype(np.float32).T

        def node(members: np.ndarray) -> Node:
            """A node around its first member."""
            chord = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(1).max())
            return Node(own[members[0]], 2 * math.asin(min(1.0, chord / 2)), rows[members], [])

        todo = [(np.arange(len(rows)), root := node(np.arange(len(rows))))]
        while todo:
            members, parent = todo.pop()
            if len(members) <= LEAF_ROWS or parent.angle <= NARROW:
                continue
            within = math.cos(parent.angle / 2)
            small: list[np.ndarray] = []
            while len(members):
                near = alike[members[0], members] >= within
                near[0] = True
                group, members = members[near], members[~near]
                if len(group) >= LEAF_ROWS // 2:
                    parent.children.append(child := node(group))
                    todo.append((group, child))
                else:
                    small.append(group)
            # Sparse balls share leaves, which are wider but far fewer.
            loose = np.concatenate([*small, np.zeros(0, np.int64)]).astype(np.int64)
            parent.children += [node(loose[i : i + LEAF_ROWS]) for i in range(0, len(loose), LEAF_ROWS)]
        self.root = root


class Block:
    """Rows of one block, searched through their cover trees."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        # Whole numbers below 2^53 multiply exactly as floats, and much faster.
        exact = float(np.abs(x).max(initial=0)) ** 2 * max(1, x.shape[1]) < 2**53
        self.ids, self.labels, self.x = ids, labels, x.astype(float) if exact else x
        self.trees = [CoverTree(self.x, r) for r in np.array_split(np.arange(len(ids)), -(-len(ids) // TREE_ROWS)) if len(r)]

    def best(self, anchor: int, label: int, q: np.ndarray, same: bool, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest, highest score), its ``k`` best rows as (score, id), smaller ids first among equals.

        Rows have the anchor's label if ``same``, else another one; the anchor itself is left out.
        """
        q = q.astype(self.x.dtype)
        length = math.sqrt(float((q.astype(float) ** 2).sum()))
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed = [low for low, _ in windows]
        heap: list[tuple[float, int, float, Node]] = []
        pushed = 0

        def offer(nodes: list[Node], longest: float) -> None:
            nonlocal pushed
            reach = length * longest
            cosines = np.array([n.centre for n in nodes]) @ q.astype(float) / (reach or 1.0)
            for node, c in zip(nodes, np.arccos(np.clip(cosines, -1, 1)).tolist()):
                slack = 1 + 1e-6 * reach
                most = reach * math.cos(max(0.0, c - node.angle)) + slack
                least = reach * math.cos(min(math.pi, c + node.angle)) - slack
                if any(most >= need and least <= high for need, (_, high) in zip(needed, windows)):
                    pushed += 1
                    heapq.heappush(heap, (-most, pushed, longest, node))

        for tree in self.trees:
            offer([tree.root], tree.longest)
        while heap and -heap[0][0] >= min(needed):
            _, _, longest, node = heapq.heappop(heap)
            if node.children:
                offer(node.children, longest)
                continue
            scores = self.x[node.rows] @ q
            fits = ((self.labels[node.rows] == label) == same) & (self.ids[node.rows] != anchor) & (scores >= min(needed))
            if not fits.any():
                continue
            rows = [(-int(s), int(i)) for s, i in zip(scores[fits], self.ids[node.rows[fits]])]
            for w, (_, high) in enumerate(windows):
                if inside := [r for r in rows if needed[w] <= -r[0] <= high]:
                    found[w] = sorted(found[w] + inside)[:k]
                    if len(found[w]) == k:
                        needed[w] = -found[w][-1][0]
        return [[(-s, i) for s, i in rows] for rows in found]


def _search(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each block for each anchor and window: (anchor_id, near, id, score).

    ``windows`` of an anchor are (near, low, high); ``near`` tells them apart.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    blocks, packs = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    left = rows.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack"))
    pack = F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int").alias("pack")
    query = [F.col(c).alias(f"anchor_{c}") for c in ("id", "label", "x")]
    right = anchors.select(*query, "windows", pack, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "near", "id", "score")])

    def meet(block: pa.Table, some: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and some.num_rows:
            x = np.array(block["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)).reshape(block.num_rows, -1)
            here = Block(block["id"].to_numpy(), block["label"].to_numpy(), x)
            for anchor, label, q, windows in zip(*(some[c].to_pylist() for c in ("anchor_id", "anchor_label", "anchor_x", "windows"))):
                bounds = [(w["low"], w["high"]) for w in windows]
                for w, best in zip(windows, here.best(anchor, label, np.array(q), same, bounds, k)):
                    out += [(anchor, w["near"], i, score) for score, i in best]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 4, schema=schema)

    cells = left.groupBy("block", "pack").cogroup(right.groupBy("block", "pack"))
    return cells.applyInArrow(meet, "anchor_id bigint, near bigint, id bigint, score bigint")


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows for each key, numbered from 1 by falling score, smaller ids first among equals."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score between two shares of the positive.

    ``vectors`` has ``id``, ``label`` (whole numbers) and ``x`` (array<bigint>). An
    anchor's positives are its best rows of the same label. Scores are inner products,
    which must fit 64 bits. Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).

    Rows with a null id, label or vector take no part, nor do vectors of another length
    than the most common one. Of anchors with the same id, one counts. A positive
    without negatives has no rows.
    """
    rows = stored(
        vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "x", is_anchor.alias("is_anchor"))
        .where("id is not null and label is not null and size(x) > 0"),
        "hard_negatives",
    )
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("x") == (width.width if width else 0))
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("a")).select("id", "a.*")
    rows = rows.drop("is_anchor")

    anywhere = F.array(F.struct(F.lit(0).alias("near"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    nearest = _first(_search(rows, anchors.withColumn("windows", anywhere), True, positives), positives, "anchor_id")
    nearest = stored(nearest.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")

    # Whole scores s with low_percent * positive <= 100 * s <= high_percent * positive.
    low = F.expr(f"cast(ceil(positive_score * {low_percent}bd / 100bd) as bigint)").alias("low")
    high = F.expr(f"cast(floor(positive_score * {high_percent}bd / 100bd) as bigint)").alias("high")
    window = F.struct(F.col("positive_score").alias("near"), low, high)
    windows = nearest.where(low <= high).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(window).alias("windows"))
    found = _first(_search(rows, anchors.join(windows, "id"), False, negatives), negatives, "anchor_id", "near")
    return found.withColumnRenamed("near", "positive_score").join(nearest, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
