"""Language identification by bit-sliced Bloom filters of character n-grams.

Each slot of the filter holds one bit per language. A single lookup of an n-gram
is the AND of a few slots and yields all languages that use the n-gram. A text's
language is the one that contains most of its n-grams, after removing the hits
that a filter as full as that language's would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18
PROBES = 3
UNKNOWN = "und"
SAMPLE_SEED = 7
SIZES = (2, 3)
MIN_SHARE = 3e-4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """Hashes of a text's character n-grams, lower case, with every run of other characters as one space."""
    code = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[code]
    use = letter.copy()
    use[1:] |= letter[:-1]  # the first character after a word stands for the space
    use[0] = True
    code = np.where(letter, code, np.uint32(32))[use].astype(np.uint64)
    if len(code) < 3:
        return np.zeros(0, np.uint64)
    out, h = [], code
    for n in SIZES:
        if n > 1:
            h = h[: len(code) - n + 1] * MULTIPLIER + code[n - 1 :]
        out.append((h + np.uint64(n)) * MULTIPLIER)
    return np.concatenate(out)


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        yield (grams >> np.uint64(64 - SLOT_BITS * (probe + 1))) & np.uint64((1 << SLOT_BITS) - 1)


@dataclass
class LanguageFilter:
    """``slots`` has a row of 64-bit masks for every 64 languages; ``chance`` is each language's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> "LanguageFilter":
        """From n-gram hashes and the position in ``languages`` of each one's language."""
        slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
        for at in _slots(grams):
            np.bitwise_or.at(slots, (owners // 64, at), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = [np.count_nonzero(slots[i // 64] & np.uint64(1 << i % 64)) / (1 << SLOT_BITS) for i in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, its share of all languages' corrected hits); ``und`` and 0 without a letter."""
        grams = ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        masks = None
        for at in _slots(grams):
            found = self.slots[:, at]
            masks = found if masks is None else masks & found
        hits = [np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.chance))]
        score = np.clip((np.array(hits) / len(grams) - self.chance) / (1 - self.chance), 0, None)
        best = int(score.argmax())
        return self.languages[best], float(score[best] / score.sum()) if score.sum() else 0.0


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 3000) -> LanguageFilter:
    """Fit the filters on about ``sample_docs`` random labelled texts of each language.

    An n-gram belongs to a language if it makes up ``MIN_SHARE`` of the language's
    n-grams of its length, which also bounds the n-grams collected here. Rows without
    text or label are ignored.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = dict(rows.groupBy("lang").count().collect())  # one row per language
    if not sizes:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64))
    languages = sorted(sizes)
    odds = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k]))])
    sample = rows.where(F.rand(SAMPLE_SEED) < odds[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for t, name in zip(*(batch[c].to_pylist() for c in ("text", "lang"))):
                by_lang.setdefault(name, []).append(ngrams(t))
            for name, grams in by_lang.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                columns = [pa.array([name] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    share = F.col("n") * len(SIZES) / F.col("total")
    frequent = counted.join(totals, "lang").where(share >= MIN_SHARE).select("lang", "gram").toPandas()
    owners = frequent["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter.build(languages, frequent["gram"].to_numpy(np.int64).view(np.uint64), owners)


def predict_language(docs: DataFrame, text: Column | str, model: LanguageFilter) -> Column:
    """(lang, score) of each text. Null texts and texts without a letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([k for k, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang", "score"]
        )

    return predict(text)
