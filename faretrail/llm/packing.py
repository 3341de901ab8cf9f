"""Documents packed into fixed-length training sequences by a grouping genetic algorithm.

Documents are tokenised once. The pieces are dealt at random into regions of
bounded size, and several islands look for the best packing of each region. An
individual is a set of filled sequences ("bins"). Crossover injects whole
well-filled bins of one parent into another, removes the bins that hold the same
pieces, and best-fits the displaced ones. After each epoch every island receives
its neighbour's best individual. An island stops at the fewest bins that the
region's tokens allow.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.staging import stored

SEPARATOR = 0
CACHED = 200_000
REGION_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6

# Bytes that a byte-level vocabulary writes as themselves; the others follow from code point 256.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER = [b for b in range(256) if b not in _PLAIN]
BYTE_LETTERS = {b: chr(b) for b in _PLAIN} | {b: chr(256 + i) for i, b in enumerate(_OTHER)}


# How the vocabulary cuts lower-case Latin-1 text: contractions, runs of letters, single digits, runs of other marks.
_LETTER, _DIGIT, _SPACE = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
UNIT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+")


class UnitEncoder:
    """Token ids of texts as little-endian 32-bit bytes, by a vocabulary that drops white space and case.

    Such a vocabulary encodes each unit of text on its own, so units and the
    white-space-separated chunks made of them are encoded once and kept, about
    ``CACHED`` of each. Chunks beyond Latin-1 are encoded whole.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.by_unit = Tokenizer(self.tokenizer.model)
        self.by_unit.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.ends_unit = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_unit[[i for t, i in self.tokenizer.get_vocab(False).items() if t.endswith("</w>")]] = True
        self.units: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_units(self, new: list[str]) -> None:
        """Encodes units together; the last token of each ends it."""
        joined = " ".join(new)
        if not (joined.isascii() and joined.isprintable()):
            joined = " ".join([u.encode().decode("latin-1").translate(BYTE_LETTERS) for u in new])
        ids = np.array(self.by_unit.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        cuts = (4 * np.flatnonzero(self.ends_unit[ids]) + 4).tolist()
        ids = ids.tobytes()
        self.units.update(zip(new, [ids[i:j] for i, j in zip([0, *cuts], cuts)]))

    def _learn(self, new: set[str]) -> None:
        joined = " ".join(new)
        if not joined.isascii() and max(joined) > "\xff":
            other = {c for c in new if max(c) > "\xff"}
            self.chunks.update((c, self._whole(c)) for c in other)
            new = new - other
            joined = " ".join(new)
        parts, units = [UNIT.findall(c) for c in joined.lower().split()], self.units
        if unknown := {u for p in parts for u in p if u not in units}:
            self._learn_units(list(unknown))
        self.chunks.update(zip(new, [units[p[0]] if len(p) == 1 else b"".join([units[u] for u in p]) for p in parts]))

    def __call__(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # separators for Python, marks for the vocabulary
            return self._whole(text)
        for cache in (self.units, self.chunks):
            if len(cache) > CACHED:
                cache.clear()
        chunks, known = text.split(), self.chunks
        if new := set(chunks).difference(known):
            self._learn(new)
        return b"".join([known[c] for c in chunks])


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> UnitEncoder:
    return UnitEncoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_path: str, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens and a separator, cut into pieces of at most ``length``.

    Returns (doc_id, piece, start, length, ids_crc32). Null and empty texts are one
    separator. The vocabulary file is read on the driver.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    separator = np.array([SEPARATOR], "<u4").tobytes()
    kind = pa.struct([(c, pa.int64()) for c in ("piece", "start", "length", "ids_crc32")])

    @F.arrow_udf("array<struct<piece:bigint,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encode = _encoder(vocabulary.value)
        out = []
        for t in texts.to_pylist():
            ids = encode(t or "") + separator
            cuts = [ids[i : i + 4 * length] for i in range(0, len(ids), 4 * length)]
            out.append(
                [{"piece": i, "start": i * length, "length": len(c) // 4, "ids_crc32": zlib.crc32(c)} for i, c in enumerate(cuts)]
            )
        return pa.array(out, pa.list_(kind))

    return docs.select(F.col(doc_id).alias("doc_id"), F.inline(pieces(text)))


class Bins:
    """One packing: the pieces of each bin and the room left in it."""

    def __init__(self, size: int):
        self.size, self.members, self.room = size, [], []
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.rooms = 0  # bit r is set if a bin has r tokens of room

    def add(self, pieces: list[int], room: int) -> None:
        self.members.append(pieces)
        self.room.append(room)
        self._offer(len(self.room) - 1, room)

    def _offer(self, b: int, room: int) -> None:
        self.by_room[room].append(b)
        self.rooms |= 1 << room

    def best_fit(self, pieces, lengths: list[int]) -> None:
        """Puts each piece into the bin that it fills most, or into a new one."""
        for p in pieces:
            n = lengths[p]
            fits = self.rooms >> n
            if not fits:
                self.add([p], self.size - n)
                continue
            room = n + (fits & -fits).bit_length() - 1
            b = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            self.members[b].append(p)
            self.room[b] = room - n
            self._offer(b, room - n)


def _assignment(bins: Bins, n: int) -> np.ndarray:
    out = np.empty(n, np.int64)
    for b, pieces in enumerate(bins.members):
        out[pieces] = b
    return out


def _fitness(packing: np.ndarray, lengths: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer bins first; among equals, the more unequal filling, which leaves larger gaps to use."""
    filled = np.bincount(packing, lengths)
    return -len(filled), float(((filled / size) ** 2).sum())


def crossover(into: np.ndarray, giver: np.ndarray, lengths: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A child of ``into`` with some of the best-filled bins of ``giver``."""
    filled = np.bincount(giver, lengths)
    best = np.argsort(-filled, kind="stable")[: max(1, len(filled) // 2)]
    injected = np.isin(giver, rng.choice(best, max(1, len(best) // 2), replace=False))
    broken = np.unique(into[injected])
    displaced = np.flatnonzero(np.isin(into, broken) & ~injected)
    child = Bins(size)
    for packing, kept in ((giver, injected), (into, ~injected & ~np.isin(into, broken))):
        own = np.flatnonzero(kept)
        own = own[np.argsort(packing[own], kind="stable")]
        for group in np.split(own, np.flatnonzero(np.diff(packing[own])) + 1) if len(own) else ():
            child.add(group.tolist(), size - int(lengths[group].sum()))
    jitter = lengths[displaced] * rng.uniform(0.9, 1.0, len(displaced))
    child.best_fit(displaced[np.argsort(-jitter, kind="stable")].tolist(), lengths.tolist())
    return _assignment(child, len(lengths))


def evolve(
    lengths: np.ndarray, size: int, seed: int, given: list[np.ndarray], generations: int = GENERATIONS, population: int = POPULATION
) -> np.ndarray:
    """The best packing that one island finds for pieces of ``lengths``, starting from the packings it is given."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(lengths.sum()) // size)
    people = list(given)
    while len(people) < population and not any(p.max() + 1 <= fewest for p in people):
        order = np.argsort(-lengths * (rng.uniform(0.8, 1.0, len(lengths)) if people or seed else 1.0), kind="stable")
        bins = Bins(size)
        bins.best_fit(order.tolist(), lengths.tolist())
        people.append(_assignment(bins, len(lengths)))
    rank = lambda p: _fitness(p, lengths, size)
    people.sort(key=rank, reverse=True)
    for _ in range(generations):
        if people[0].max() + 1 <= fewest:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(crossover(people[min(a, b)], people[max(a, b)], lengths, size, rng))
        people = sorted(people, key=rank, reverse=True)[:population]
    return people[0]


def _best_fit(lengths: Column | str, size: int) -> Column:
    """The packing of each region by falling length. Where it needs the fewest bins possible, no island has work."""

    @F.arrow_udf("array<int>")
    def run(all_lengths: pa.Array) -> pa.Array:
        packings = (evolve(np.array(n, np.int64), size, 0, [], generations=0, population=1) for n in all_lengths.to_pylist())
        return pa.array([p.astype(np.int32) for p in packings], pa.list_(pa.int32()))

    return run(lengths)


def _epoch(size: int, epoch: int) -> Column:
    @F.arrow_udf("array<int>")
    def run(island: pa.Array, lengths: pa.Array, own: pa.Array, migrant: pa.Array) -> pa.Array:
        out = []
        for i, n, *given in zip(island.to_pylist(), *(x.to_pylist() for x in (lengths, own, migrant))):
            best = evolve(np.array(n, np.int64), size, i + ISLANDS * epoch, [np.array(g, np.int64) for g in given if g])
            out.append(best.astype(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    return run("island", "lengths", "own", "migrant")


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (any columns with ``length``, 1 to ``size``) with ``sequence_id`` and ``offset`` in that sequence.

    Regions hold about ``REGION_PIECES`` pieces each, dealt by row number, so no key can
    make one large. Full pieces fill a sequence alone. An empty table stays empty.
    """
    placed = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing_pieces")
    open_pieces = placed.where(F.col("length") < size)
    regions = max(1, round(open_pieces.count() / REGION_PIECES))
    region = F.pmod(F.xxhash64("_row"), F.lit(regions)).alias("region")
    grouped = (
        open_pieces.select(region, F.struct("_row", F.col("length").cast("int").alias("length")).alias("p"))
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("p")).alias("p"))
    )
    regions_of = grouped.select("region", F.col("p._row").alias("rows"), F.col("p.length").alias("lengths"))
    packed = stored(regions_of.withColumn("own", _best_fit("lengths", size)), "packing_regions")
    islands = packed.select("*", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")).repartition("region", "island")
    state = islands.withColumn("migrant", F.lit(None).cast("array<int>"))
    for epoch in range(EPOCHS):
        best = stored(state.withColumn("own", _epoch(size, epoch)).drop("migrant"), "packing_islands")
        neighbour = best.select("region", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("own").alias("migrant"))
        state = best.join(neighbour, ["region", "island"])
    winner = best.groupBy("region").agg(F.min_by(F.struct("rows", "lengths", "own"), F.struct(F.array_max("own"), "island")).alias("w"))
    return _places(winner, placed, size)


def _places(winner: DataFrame, placed: DataFrame, size: int) -> DataFrame:
    """Joins each piece with its sequence and offset."""

    @F.arrow_udf("array<int>")
    def offsets(lengths: pa.Array, packings: pa.Array) -> pa.Array:
        out = []
        for n, packing in zip(lengths.to_pylist(), packings.to_pylist()):
            filled = [0] * (max(packing) + 1)
            at = []
            for length, b in zip(n, packing):
                at.append(filled[b])
                filled[b] += length
            out.append(at)
        return pa.array(out, pa.list_(pa.int32()))

    found = winner.select("region", "w.*").withColumn("at", offsets("lengths", "own"))
    found = found.select("region", F.inline(F.arrays_zip("rows", "own", "at"))).select(
        F.col("rows").alias("_row"), ((F.col("region") + 1) * (1 << 20) + F.col("own")).alias("sequence_id"), F.col("at").cast("long").alias("offset")
    )
    full = placed.where(F.col("length") >= size).select("*", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.where(F.col("length") < size).join(found, "_row").unionByName(full).drop("_row")
