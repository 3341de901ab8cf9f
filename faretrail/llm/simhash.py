"""Near-duplicate texts by SimHash: fingerprints, BK-tree search, connected groups.

Two 64-bit fingerprints within ``radius`` differing bits agree on most of their
blocks. Distinct fingerprints are therefore dealt into shards by the blocks they
may agree on. Each shard holds its fingerprints in a BK-tree, whose children are
keyed by their distance to the parent, and a search follows only the edges within
the radius. Copies of a text share one fingerprint and are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from faretrail.llm.staging import stored

SEED = 42
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 21
HOT_SHARD = 20_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for texts without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    spans = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), HASHES_AT_ONCE):
        hashes = b"".join([xxh64_digest(s, SEED) for s in spans[i : i + HASHES_AT_ONCE]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of each text: lower-cased (A-Z) words, ``shingle`` words a shingle, repeats included.

    A text with fewer words is one shingle; null and wordless texts have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return of(text)


class BKForest:
    """One BK-tree for each bucket, over codes that are distinct within it."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        self.codes = codes
        self.root = np.zeros(len(codes), np.int64)
        place, group, keys, nodes, top = np.arange(len(codes)), buckets, [], [], True
        while len(place):
            _, first, at = np.unique(group, return_index=True, return_inverse=True)
            parent = place[first]
            if top:
                self.root[place] = parent[at]
            else:
                keys.append(group[first])
                nodes.append(parent)
            rest = np.ones(len(place), bool)
            rest[first] = False
            place, parent = place[rest], parent[at][rest]
            group = parent * 65 + np.bitwise_count(codes[place] ^ codes[parent])
            top = False
        keys = np.concatenate([*keys, np.zeros(0, np.int64)])
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], np.concatenate([*nodes, np.zeros(0, np.int64)])[order].astype(np.int64)

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of positions at most ``radius`` bits apart in one bucket, in batches."""
        todo = [(np.arange(len(self.codes)), self.root)]
        while todo:
            query, node = todo.pop()
            if len(query) > PAIRS_AT_ONCE:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
            near = (distance <= radius) & (query < node)
            if near.any():
                yield query[near], node[near]
            found = []
            for step in range(-radius, radius + 1) if len(self.keys) else ():
                edge = node * 65 + distance + step
                at = np.minimum(np.searchsorted(self.keys, edge), len(self.keys) - 1)
                hit = (self.keys[at] == edge) & (distance + step >= 0) & (distance + step <= 64)
                found.append((query[hit], self.nodes[at[hit]]))
            if sum(len(q) for q, _ in found):
                todo.append(tuple(np.concatenate(x) for x in zip(*found)))


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    root = parent[at]
    while (root != (above := parent[root])).any():
        root = above
    parent[at] = root
    return root


def local_groups(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each of ``n`` positions is linked to, directly or not."""
    parent = np.arange(n)
    for a, b in pairs:
        while True:
            a, b = _roots(parent, a), _roots(parent, b)
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    return _roots(parent, np.arange(n))


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Searches the shards of one partition; links each fingerprint to the first of its group in the shard."""
    got = list(batches)
    if not got:
        return
    rows = pa.Table.from_batches(got)
    bucket, code = (rows[c].to_numpy().astype(np.int64) for c in ("bucket", "code"))
    order = np.lexsort((code, bucket))
    bucket, code = bucket[order], code[order]
    paired = np.zeros(len(bucket), bool)
    same = bucket[1:] == bucket[:-1]
    paired[1:] |= same
    paired[:-1] |= same
    bucket, code = bucket[paired], code[paired]
    if len(code):
        first = local_groups(len(code), BKForest(code.view(np.uint64), bucket).within(radius))
        linked = first != np.arange(len(code))
        yield pa.RecordBatch.from_arrays([pa.array(code[linked]), pa.array(code[first[linked]])], names=["a", "b"])


def agreement_masks(radius: int, blocks: int) -> list[int]:
    """Signed 64-bit masks of which two codes at most ``radius`` bits apart agree under at least one.

    Each mask keeps all but ``radius`` of ``blocks`` equal blocks of bits.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(block, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    ``codes`` has distinct values in column ``code``. A shard's fingerprints agree on
    half of their bits. A shard with more than ``HOT_SHARD`` of them is dealt anew by
    all its bits in finer blocks, which again loses no pair.
    """

    def dealt(masks: list[int], *more: Column) -> Column:
        return F.explode(F.array(*[F.xxhash64(*more, F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))

    coarse, fine = agreement_masks(radius, radius + 2), agreement_masks(radius, radius + 4)
    shards = codes.select("code", dealt(coarse).alias("bucket"))
    hot = shards.groupBy("bucket").count().where(F.col("count") > HOT_SHARD).select("bucket", F.lit(True).alias("hot"))
    shards = shards.join(hot, "bucket", "left")
    even = shards.where("hot is null").select("bucket", "code")
    split = shards.where("hot").select("code", dealt(fine, F.col("bucket")).alias("bucket")).select("bucket", "code")
    return (
        even.unionByName(split)
        .repartition("bucket")
        .mapInArrow(lambda batches: _shard_links(batches, radius), "a bigint, b bigint")
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root), by alternating large and small stars.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour. It ends when a round changes nothing.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "simhash_links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "simhash_links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a > b").distinct(), "simhash_links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def fingerprint_groups(prints: DataFrame, first: str, radius: int) -> DataFrame:
    """For each fingerprint ``code``, the smallest value of column ``first`` in its group: (code, first)."""
    codes = stored(prints.groupBy("code").agg(F.min(first).alias("first")), "simhash_codes")
    roots = connected(fingerprint_links(codes.select("code"), radius))
    rooted = codes.join(roots, codes.code == roots.node, "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    return rooted.select("code", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").select("code", "first")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Each row's fingerprint and group: (doc_id, code, component_id), one row per input row.

    Texts whose fingerprints differ in at most ``radius`` bits are linked; a group is
    all that links reach and is named by its smallest id. Null and wordless texts
    share fingerprint 0, linked like any other. Rows with a null id are kept and name
    a group (null) only if it has no other id.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("code")), "simhash_prints")
    groups = fingerprint_groups(prints, "doc_id", radius).withColumnRenamed("first", "component_id")
    return prints.join(groups, "code").select("doc_id", "code", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of each near-duplicate group, that of the smallest id; of rows with equal ids, exactly one stays."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), fingerprint(text, shingle).alias("code"))
    prints = stored(whole.withColumn("row", F.monotonically_increasing_id()), "simhash_docs")
    place = F.struct(F.col(f"doc.{doc_id}").isNull().alias("no_id"), F.col(f"doc.{doc_id}").alias("id"), "row")
    firsts = fingerprint_groups(prints.select("code", place.alias("place")), "place", radius)
    return prints.join(firsts.select("first.row").distinct(), "row", "left_semi").select("doc.*")
