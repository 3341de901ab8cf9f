"""Benchmark items that leaked into training text, by BM25 retrieval with block-max WAND.

The benchmark is the index and every passage of the corpus is a query. The terms are
word pairs, which ordinary text shares with an item far more rarely than words. A
posting holds the BM25 weight of a term as a share of its item's whole weight, so a
passage that contains an item scores near 1 whatever the item's length. The search skips
items whose upper bounds stay below the threshold, for whole lists and for blocks
of postings. Retrieved items count only if their text overlaps with the passage.

An index holds a bounded amount of benchmark text. Indexes are built in tasks and kept in
the shared folder, and each search loads one of them, so a larger benchmark takes
more searches but no more memory.
"""

from __future__ import annotations

import math
import pickle
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.staging import stored

WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
CHARACTER_OR_WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
SENTENCE = re.compile(r"(?<=[.!?:])\s+|(?<=[。！？：])")
K1, B = 1.2, 0.75
BLOCK = 16
SHINGLE = 5
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
MIN_PART_OVERLAP = 0.5
INDEX_BYTES = 2_000_000
LEAK_DDL = "array<struct<item_id:bigint,score:double,overlap:double,word:bigint>>"


def _words(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (WORD if text.isascii() or max(text) < UNSPACED[0] else CHARACTER_OR_WORD).findall(text)


def _shingles(words: list[str], size: int = SHINGLE) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(size))))


def _terms(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


@dataclass(slots=True)
class Postings:
    """Items with a term, ascending, with their weights, the largest weight of each block and of all."""

    items: list[int]
    weights: list[float]
    block_max: list[float]
    most: float


@dataclass(slots=True)
class LengthGroup:
    """Items ``first`` to ``end`` (exclusive), the longest at most four times as long as the shortest.

    ``reach`` is the longest item's length and a quarter for words put in between.
    ``bounds`` has the largest weight of each hashed word pair: pairs that meet in a slot only loosen it.
    """

    first: int
    end: int
    reach: int
    bounds: np.ndarray


def _slot(a, b, slots: int):
    return (a * 1_000_003 + b) & (slots - 1)


class LeakIndex:
    """Inverted index of benchmark items, given as (id, text). One word alone is no passage, so such items are left out."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items = []
        for item_id, text in items:
            parts = [p for s in SENTENCE.split(text or "") if (p := _words(s))]
            words = [w for p in parts for w in p]
            if len(words) > 1:
                # The last sentence is the answer; an item of one sentence ends in its answer.
                n_answer = len(parts[-1]) if len(parts) > 1 else -(-len(words) // 4)
                self.items.append((item_id, words, set(words[: len(words) - n_answer]), set(words[-n_answer:])))
        self.items.sort(key=lambda item: len(item[1]))
        mean = sum(len(words) - 1 for _, words, *_ in self.items) / max(1, len(self.items))
        found = Counter(t for _, words, *_ in self.items for t in set(_terms(words)))
        lists: dict[tuple[str, str], tuple[list[int], list[float]]] = {}
        for i, (_, words, *_) in enumerate(self.items):
            norm = K1 * (1 - B + B * (len(words) - 1) / mean)
            weight = {
                t: math.log1p((len(self.items) - found[t] + 0.5) / (found[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                for t, n in Counter(_terms(words)).items()
            }
            total = sum(weight.values())
            for t, x in weight.items():
                ids, weights = lists.setdefault(t, ([], []))
                ids.append(i)
                weights.append(x / total)
        self.postings = {
            t: Postings(ids, x, [max(x[i : i + BLOCK]) for i in range(0, len(x), BLOCK)], max(x)) for t, (ids, x) in lists.items()
        }
        self.word_ids = {w: i for i, w in enumerate({w for _, words, *_ in self.items for w in words}, 1)}
        by_length = groupby(range(len(self.items)), lambda i: (len(self.items[i][1]).bit_length() - 1) // 2)
        self.groups = [self._group(list(members)) for _, members in by_length]

    def _group(self, members: list[int]) -> LengthGroup:
        weights: dict[tuple[str, str], float] = {}
        for i in members:
            for t in set(_terms(self.items[i][1])):
                p = self.postings[t]
                weights[t] = max(weights.get(t, 0.0), p.weights[bisect_left(p.items, i)])
        bounds = np.zeros(1 << max(16, (8 * len(weights)).bit_length()))
        for (a, b), weight in weights.items():
            slot = _slot(self.word_ids[a], self.word_ids[b], len(bounds))
            bounds[slot] = max(bounds[slot], weight)
        longest = len(self.items[members[-1]][1])
        return LengthGroup(members[0], members[-1] + 1, longest + longest // 4, bounds)

    def search(self, terms: set[tuple[str, str]], least: float, first: int = 0, end: int | None = None) -> list[tuple[int, float]]:
        """All items from ``first`` to before ``end`` whose share of matched weight reaches ``least``, by block-max WAND."""
        end = len(self.items) if end is None else end
        lists = [self.postings[t] for t in sorted(terms.intersection(self.postings))]
        at = [0] * len(lists)
        found = []

        def advance(k: int, item: int) -> tuple[int, int] | None:
            at[k] = bisect_left(lists[k].items, item, at[k])
            return (lists[k].items[at[k]], k) if at[k] < len(lists[k].items) and lists[k].items[at[k]] < end else None

        live = [x for k in range(len(lists)) if (x := advance(k, first))]
        while live:
            live.sort()
            bound, pivot = 0.0, None
            for place, (_, k) in enumerate(live):
                bound += lists[k].most
                if bound >= least:
                    pivot = place
                    break
            if pivot is None:
                break
            item = live[pivot][0]
            while pivot + 1 < len(live) and live[pivot + 1][0] == item:
                pivot += 1
            block_bound, after = 0.0, live[pivot + 1][0] if pivot + 1 < len(live) else end
            for _, k in live[: pivot + 1]:
                p = lists[k]
                place = bisect_left(p.items, item, at[k])
                if place < len(p.items):
                    block = place // BLOCK
                    block_bound += p.block_max[block]
                    after = min(after, p.items[min((block + 1) * BLOCK, len(p.items)) - 1] + 1)
            if block_bound < least:
                item = max(after, item + 1)  # no item before the end of these blocks can reach the threshold
            elif live[0][0] == item:
                score = sum(lists[k].weights[at[k]] for _, k in live[: pivot + 1])
                if score >= least:
                    found.append((item, score))
                item += 1
            live = [x for k in [k for _, k in live[: pivot + 1]] if (x := advance(k, item))] + live[pivot + 1 :]
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float, int]]:
        """(item id, score, overlap, first word of the passage) of every item that ``text`` contains.

        Items of similar length are sought together. Their passages are twice their reach and
        start at every such length, so each occurrence lies whole in one of them. Only
        passages whose terms could together reach the threshold are searched.
        """
        words = _words(text)
        if len(words) < 2 or not self.items:
            return []
        get = self.word_ids.get
        ids = np.fromiter([get(w, 0) for w in words], np.int64, len(words))
        known = (ids[:-1] > 0) & (ids[1:] > 0)
        best: dict[int, tuple[int, float, float, int]] = {}
        for group in self.groups:
            bound = np.where(known, group.bounds[_slot(ids[:-1], ids[1:], len(group.bounds))], 0.0)
            sums = np.concatenate([[0.0, 0.0], np.cumsum(bound)])
            starts = np.arange(0, max(1, len(words) - group.reach + 1), group.reach)
            ends = np.minimum(starts + 2 * group.reach, len(words))
            hopeful = sums[ends] - sums[starts + 1] >= MIN_SCORE - 1e-9
            for start, end in zip(starts[hopeful].tolist(), ends[hopeful].tolist()):
                self._verify(words[start:end], start, group, best)
        return list(best.values())

    def _verify(self, passage: list[str], start: int, group: LengthGroup, best: dict[int, tuple[int, float, float, int]]) -> None:
        """Adds to ``best`` the items of ``group`` that ``passage`` matches in score, in text and in both question and answer."""
        inside, distinct = {SHINGLE: _shingles(passage)}, set(passage)
        for i, score in self.search(set(_terms(passage)), MIN_SCORE, group.first, group.end):
            item_id, item, question, answer = self.items[i]
            size = min(SHINGLE, len(item))  # a shorter item must occur as it is
            if size not in inside:
                inside[size] = _shingles(passage, size)
            own = _shingles(item, size)
            overlap = len(own & inside[size]) / len(own)
            parts = min(len(part & distinct) / len(part) for part in (question, answer))
            if overlap >= MIN_OVERLAP and parts >= MIN_PART_OVERLAP and (i not in best or overlap > best[i][2]):
                best[i] = (item_id, score, overlap, start)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index at a time from rows of (part, items)."""
    for batch in batches:
        for row in batch.to_pylist():
            index = pickle.dumps(LeakIndex([(r["i"], r["t"]) for r in row["items"]]))
            yield pa.RecordBatch.from_pydict({"part": pa.array([row["part"]], pa.int64()), "index": pa.array([index], pa.binary())})


@lru_cache(maxsize=1)
def _loaded(index: bytes) -> LeakIndex:
    return pickle.loads(index)


def leak_searches(
    benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", index_bytes: int = INDEX_BYTES
) -> Iterator[Callable[[Column | str], Column]]:
    """One search for each index of about ``index_bytes`` of benchmark text; together they cover all items.

    A search maps a text to the items found in it: an array of (item_id, score, overlap,
    word). ``overlap`` is the share of the item's five-word shingles in the passage that
    begins at ``word``; 0.8 is required, and half of the words of both question and
    answer. Null and empty texts contain nothing.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t")).distinct()
    n_indexes = max(1, -(-(items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // index_bytes))
    part = F.pmod(F.xxhash64("i", "t"), F.lit(n_indexes)).alias("part")
    dealt = items.groupBy(part).agg(F.sort_array(F.collect_list(F.struct("i", "t"))).alias("items"))
    indexes = stored(dealt.mapInArrow(_build, "part bigint, index binary"), "leak_indexes")
    for k in range(n_indexes):
        for row in indexes.where(F.col("part") == k).collect():
            yield _search_udf(spark.sparkContext.broadcast(bytes(row["index"])))


def leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", **index) -> DataFrame:
    """The columns ``keep`` of each text that contains a benchmark item, with item_id, score, overlap and word: a row per item."""
    none = docs.select(*keep, F.inline(F.lit(None).cast(LEAK_DDL)))
    return reduce(DataFrame.unionAll, [docs.select(*keep, F.inline(search(text))) for search in leak_searches(benchmark, **index)] or [none])


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **index) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item. They are stored between one index and the next."""
    for k, search in enumerate(leak_searches(benchmark, **index)):
        docs = (stored(docs, "decontamination") if k else docs).where(F.size(search(text)) == 0)
    return docs


def _search_udf(index) -> Callable[[Column | str], Column]:
    kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64()), ("word", pa.int64())])

    @F.arrow_udf(LEAK_DDL)
    def search(texts: pa.Array) -> pa.Array:
        names, find = [f.name for f in kind], _loaded(index.value).leaks
        return pa.array([[dict(zip(names, x)) for x in find(t)] for t in texts.to_pylist()], pa.list_(kind))

    return search
