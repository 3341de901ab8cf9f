"""Groups of documents whose sets of word shingles are nearly equal, found exactly.

The sets are searched by T-occurrence: a similar set must stand in at least T of the
inverted lists of a document's shingles. Only the short lists are merged, by counting;
what they leave as candidates is looked up in the long ones by binary search (DivideSkip).

A task must hold whole sets for that, so the sets are first dealt into clusters.
Each set is cut into parts by shingle hash, one more than the number of shingles in
which two similar sets of that size can differ. So they agree in one part at least,
and sets that share no part need not meet. Equal sets are one from the start.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faretrail.functions.joins import broadcast_if_small
from faretrail.llm.simhash import connected
from faretrail.llm.staging import stored

BLOCK_SHINGLES = 1_000_000
PIVOTS = 8
CACHED_WORDS = 1_000_000
LONG_LISTS = 16  # times the median length
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


_words = _WordHashes()


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[0]
    return (x ^ (x >> np.uint64(29))) * MIX[1]


def shingle_set(text: str | None, size: int = 3) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct shingles of ``size`` words; A-Z count as a-z.

    A text with fewer words is one shingle, one without words is an empty set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    n = max(1, len(ids) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for at in range(min(size, len(ids))):
        mixed = _scrambled(mixed + ids[at : at + n])
    return np.unique(mixed)


@lru_cache(maxsize=4096)
def _parts_of_band(band: int, percent: int) -> int:
    """Parts into which sets are cut that meet in ``band``: one more than two similar ones can differ in."""
    largest = math.floor((100 / percent) ** (band + 1) * (1 + 1e-6))
    return 2 * largest * (100 - percent) // (100 + percent) + 1


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """64-bit signatures of which two sets share one at least if their similarity reaches ``percent``.

    Sizes fall into bands whose ends are 100 / percent apart, so similar sets lie in one
    band or in neighbours; each set is cut for its own band and the next. If two sets
    agree in an empty part only, they differ in one shingle in every other part. Then
    half of the next part is equal, and an empty part is signed by those halves.
    """
    own = math.floor(math.log(len(shingles)) / (math.log(100 / percent) * (1 + 1e-9)))
    out = []
    for band in (own, own + 1):
        k = _parts_of_band(band, percent)
        half = (shingles % np.uint64(2 * k)).astype(np.int64)
        sums = np.zeros(2 * k, np.uint64)
        np.add.at(sums, half, _scrambled(shingles))
        parts = sums[0::2] + sums[1::2]
        seed = np.arange(k, dtype=np.uint64) * MIX[2] + np.uint64(band + 1)
        empty = np.bincount(half // 2, minlength=k) == 0
        out.append(_scrambled(parts[~empty] + _scrambled(seed[~empty])))
        if empty.any():
            after = np.roll(sums.reshape(k, 2), -1, axis=0)[empty]
            out += [_scrambled(after[:, side] + _scrambled(seed[empty] ^ MIX[side])) for side in (0, 1)]
    return np.concatenate(out)


class InvertedLists:
    """For each shingle, the ascending positions of the ``sets`` that hold it; sets are given by rising size."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles, starts = np.unique(shingles[order], return_index=True)
        self.starts = np.append(starts, len(order))
        self.sets = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.places = np.repeat(np.arange(len(starts)), np.diff(self.starts)) * len(sets) + self.sets

    def similar(self, query: np.ndarray) -> np.ndarray:
        """Positions of the sets similar to ``query``.

        Lists much longer than most are not merged but looked up for the candidates that
        the others leave; there must be fewer of them than T, or a set could stand in them alone.
        """
        n, p = len(query), self.percent
        first, last = np.searchsorted(self.sizes, [-(-n * p // 100), n * 100 // p + 1])
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = at[self.shingles[at] == query]
        least = -(-p * (n + -(-n * p // 100)) // (100 + p))  # T: the shared shingles that the smallest similar set needs
        if first == last or len(lists) < least:
            return np.zeros(0, np.int64)
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        n_long = min(least - 1, int((lengths > LONG_LISTS * np.median(lengths)).sum()))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.concatenate([self.sets[i:j] for i, j in zip(self.starts[short].tolist(), self.starts[short + 1].tolist())])
        counts = np.bincount(merged, minlength=len(self.sizes))[first:last]
        found = np.flatnonzero(counts >= least - n_long)
        shared, found = counts[found], found + first
        for k in long:
            wanted = k * len(self.sizes) + found
            shared = shared + (self.places[np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)] == wanted)
        return found[100 * shared >= p * (n + self.sizes[found] - shared)]


def block_links(nodes: list[int], roots: list[int], sets: list[np.ndarray], visitors: list[tuple[int, np.ndarray]], percent: int, within: bool):
    """Links (a, b) that connect all similar sets of a block, and each visitor with the sets like it.

    Members of one group need no comparison among themselves. So once the first sets of a
    cluster (``roots``) have been searched, only those outside its largest group are.
    Without ``within``, only visitors are searched.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    nodes, roots, sets = ([x[i] for i in order] for x in (nodes, roots, sets))
    index = InvertedLists(sets, percent)
    group = list(range(len(sets) + len(visitors)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    def search(i: int, query: np.ndarray, node: int):
        for s in index.similar(query).tolist():
            if top(s) != top(i):
                group[top(s)] = top(i)
                yield node, nodes[s]

    for i, (node, query) in enumerate(visitors, len(sets)):
        yield from search(i, query, node)
    clusters = defaultdict(list)
    for i, root in enumerate(roots):
        clusters[root].append(i)
    for members in clusters.values() if within else ():
        members = [members[i] for i in np.random.default_rng(0).permutation(len(members))]
        for i in members[:PIVOTS]:
            yield from search(i, sets[i], nodes[i])
        largest = Counter(map(top, members)).most_common(1)[0][0]
        for i in members[PIVOTS:]:
            if top(i) != top(largest):
                yield from search(i, sets[i], nodes[i])


def _described(text: Column | str, size: int, percent: int) -> Column:
    """(n, key, parts) of each text: size and 128-bit hash of its set, and the signatures of its parts."""
    kind = pa.struct([("n", pa.int64()), ("key", pa.binary()), ("parts", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:bigint,key:binary,parts:array<bigint>>")
    def run(texts: pa.Array) -> pa.Array:
        n, keys, parts = [], [], []
        for t in texts.to_pylist():
            s = shingle_set(t, size)
            n.append(len(s))
            keys.append(np.array([s.sum(), _scrambled(s).sum()], np.uint64).tobytes() if len(s) else None)
            parts.append(part_signatures(s, percent).view(np.int64) if len(s) else None)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(parts, kind["parts"].type)], fields=list(kind))

    return run(text)


def _linked(members: DataFrame, visitors: DataFrame, size: int, percent: int, within: bool) -> DataFrame:
    """Similar pairs (a, b) of nodes, block by block. Both tables have (block, root, node, text)."""

    def link(block: pa.Table, guests: pa.Table) -> pa.Table:
        found = []
        if block.num_rows:
            here = {x[0]: x for x in zip(*(block[c].to_pylist() for c in ("node", "root", "text")))}
            nodes, roots, texts = zip(*here.values())
            come = dict(zip(*(guests[c].to_pylist() for c in ("guest", "guest_text")))) if guests.num_rows else {}
            sets = [shingle_set(t, size) for t in texts]
            found = block_links(nodes, roots, sets, [(g, shingle_set(t, size)) for g, t in come.items()], percent, within)
        a, b = [*zip(*found)] or ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    guests = visitors.select(F.col("block").alias("guest_block"), F.col("node").alias("guest"), F.col("text").alias("guest_text"))
    return members.groupBy("block").cogroup(guests.groupBy("guest_block")).applyInArrow(link, "a bigint, b bigint").where("a != b")


def _similar_pairs(texts: DataFrame, size: int, percent: int, block_shingles: int) -> DataFrame:
    """Links that connect all similar sets of each cluster; ``texts`` has (node, root, n, text).

    Small clusters share blocks. A large one is dealt over several, which some of its
    sets visit in turn: first a few that tie the blocks together, then all that are
    still outside its largest group. Sets inside that group need not meet.
    """
    totals = texts.groupBy("root").agg(F.sum("n").alias("total"))
    blocks = F.ceil(F.col("total") / block_shingles)
    small = max(1, -(-(totals.where(blocks == 1).agg(F.sum("total")).first()[0] or 0) // block_shingles))
    large = F.xxhash64("root", F.pmod(F.xxhash64("node"), F.col("blocks")))
    block = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(small))).otherwise(large)
    dealt = stored(texts.join(totals.select("root", blocks.alias("blocks")), "root").withColumn("block", block), "jaccard_blocks")
    split = dealt.where("blocks > 1")

    def visiting(guests: DataFrame) -> DataFrame:
        """The rows once for each block of their cluster."""
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        return guests.select("root", "node", "text", part.alias("part")).withColumn("block", F.xxhash64("root", "part"))

    first = Window.partitionBy("root").orderBy(F.xxhash64("node"), "node")
    pivots = split.select("root", "node", F.row_number().over(first).alias("place")).where(F.col("place") <= PIVOTS)
    links = stored(_linked(dealt, visiting(split.join(pivots.select("node"), "node")), size, percent, True), "jaccard_links")
    if split.isEmpty():
        return links
    groups = split.select("root", "node").join(connected(links).withColumnRenamed("root", "in_group"), "node", "left")
    groups = stored(groups.select("root", "node", F.coalesce("in_group", "node").alias("in_group")), "jaccard_groups")
    largest = groups.groupBy("root", "in_group").count().groupBy("root").agg(F.max_by("in_group", F.struct("count", "in_group")).alias("largest"))
    outside = groups.join(largest, "root").where("in_group != largest").select("node")
    return links.unionByName(_linked(split, visiting(split.join(outside, "node")), size, percent, False))


def similar_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Each row's number of distinct shingles and group: (doc_id, n_shingles, component_id), one row per input row.

    Texts are linked if the shingles they share are at least ``percent`` of all they have
    together; a group is all that links reach and is named by its smallest id. Texts
    without words are linked with nothing. Of rows with a null id, those in a group with
    other ids take its name; the others have a null one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), _described(text, size, percent).alias("d")).select("doc_id", "d.*")
    rows = stored(rows, "jaccard_sets")
    # One row for each distinct set, whatever the number of its copies.
    sets = rows.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("parts").alias("parts"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "jaccard_sets")

    parts = sets.select("node", F.explode("parts").alias("part"))
    low = F.first("node").over(Window.partitionBy("part").orderBy("node"))
    meetings = parts.select("node", low.alias("low")).where("node != low").distinct()
    clusters = connected(meetings.select(F.col("node").alias("a"), F.col("low").alias("b")))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    chosen = stored(sets.select("node", "key", "first", "n").join(clusters, "node"), "jaccard_clusters")

    # Of several texts under one id, only the one with the set in question counts.
    bodies = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    texts = bodies.join(broadcast_if_small(chosen), F.col("id").eqNullSafe(F.col("first")))
    links = _similar_pairs(texts.select("node", "root", "n", "text"), size, percent, block_shingles)
    groups = connected(links)
    named = sets.select("key", "node", "first").join(groups, "node", "left").select("key", "first", F.coalesce("root", "node").alias("root"))
    names = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("key", "component_id")
    return rows.join(names, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
