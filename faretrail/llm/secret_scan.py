"""Secrets in text: patterns, extended by the guess cost of values in credential contexts.

A value beside a word such as "pwd" or "passphrase" may be a real secret or a
plain word. Its guess cost decides: the cheapest way for an attacker to build it
from dictionary words, dates, repeats, keyboard walks and brute force.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
SPAN_DDL = "array<struct<kind:string,start:bigint,end:bigint,base:boolean,log10_guesses:double>>"
SPAN = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()), ("log10_guesses", pa.float64())]
)

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Words that announce a credential, in the languages of the corpus. They may end a longer name, as in DB_PWD.
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "bearer", "key", "contrase", "mot de passe")
CONTEXT = re.compile(
    r"""(?:(?:passw(?:or)?[dt]|passphrase|passcode|pwd|secret|token|credentials?|bearer|(?:api|access|private|secret)[\x20_-]?key"""
    r"""|contraseña|mot\x20de\x20passe)["']?\x20*(?:[:=]|=>|\x20(?:is|ist|est|es)\x20)\x20*|bearer[\x20\t]+)["']?(?=[^\s"'<>]{8})""",
    re.IGNORECASE,
)

VALUE = re.compile(r"""[^\s"'<>]+""")

KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
LEET = str.maketrans("013457@$!", "oieastasi")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?[0-9]{1,2}(?:[-/.]?[0-9]{1,2})?)?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)?[0-9]{2}")
LONGEST_WORD = 24
MIN_LOG10_GUESSES = 10.0
# One word, or two with a hyphen or the like between them, in any language.
WORD = re.compile(r"[^\W\d_]+(?:[-–—/’.,;:…]{1,3}[^\W\d_]+)?")
AROUND_WORDS = "*_`()[]{}“”„«».,;:!?…–—"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
WORD_LIST_LOG10 = 7.0  # words and names in an attacker's lists of all languages


def _walk_lengths(value: str) -> list[int]:
    """For each end position, the characters of the keyboard walk that ends there."""
    place = {c: (r, i) for r, row in enumerate(KEYBOARD_ROWS) for i, c in enumerate(row)}
    runs, run = [0], 0
    for i, c in enumerate(value):
        a, b = place.get(value[i - 1]) if i else None, place.get(c)
        near = a and b and a != b and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
        run = run + 1 if near else 1
        runs.append(run)
    return runs


def letter_odds(ranks: dict[str, int]) -> dict[str, float]:
    """For each pair of letters, log10 of how much likelier it is in a word than in random letters; "^" begins a word."""
    pairs = Counter(a + b for w in ranks for a, b in zip("^" + w, w))
    first = Counter()
    for pair, n in pairs.items():
        first[pair[0]] += n
    smooth = len(LETTERS) / 2
    return {a + b: math.log10(len(LETTERS) * (pairs[a + b] + 0.5) / (first[a] + smooth)) for a in "^" + LETTERS for b in LETTERS}


def reads_like_word(value: str, odds: dict[str, float]) -> bool:
    """Whether ``value`` is written like a word and its letters follow each other as in words."""
    value = value.strip(AROUND_WORDS)
    if not WORD.fullmatch(value) or any(w not in (w.lower(), w.upper(), w.capitalize()) for w in re.findall(r"\w+", value)):
        return False
    plain = [c for c in unicodedata.normalize("NFKD", value.lower()) if c in LETTERS]
    return sum(odds[a + b] for a, b in zip(["^", *plain], plain)) >= 0


def guess_cost(value: str, ranks: dict[str, int], odds: dict[str, float] | None = None) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs.

    Dynamic programming over end positions. A segment costs its own guesses and a
    factor of ten for the attacker not knowing where it begins. Empty text costs 0.
    With ``odds`` of letter pairs, a value that reads like a word costs no more than a
    word of a long list, though ``ranks`` lacks it: dictionaries cover few languages.
    """
    low = value.lower()
    plain = low.translate(LEET)
    walks = _walk_lengths(low)
    dates: dict[int, list[int]] = {}
    for start in range(len(low)):
        if low[start].isdigit() and (m := DATE.match(low, start)):
            dates.setdefault(m.end(), []).append(start)
    best = [0.0]
    brute = 0.0  # cheapest cost of everything before a brute-force span, less its length
    repeat = 0
    for end in range(1, len(value) + 1):
        costs = [brute + end + 1]
        repeat = repeat + 1 if end > 1 and low[end - 1] == low[end - 2] else 1
        if repeat >= 3:
            costs.append(best[end - repeat] + 1 + math.log10(40 * repeat))
        if walks[end] >= 4:
            costs.append(best[end - walks[end]] + 1 + math.log10(40 * walks[end]) + 0.3 * walks[end])
        costs += [best[start] + 1 + math.log10(366 * 100) for start in dates.get(end, ())]
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            rank = ranks.get(low[start:end])
            if rank is None and (rank := ranks.get(plain[start:end])) is not None:
                rank *= 4
            if rank is not None:
                variants = 1 if value[start:end].islower() else 2
                costs.append(best[start] + 1 + math.log10(rank * variants))
        best.append(min(costs))
        brute = min(brute, best[end] - end)
    return min(best[-1], 1 + WORD_LIST_LOG10) if odds and reads_like_word(value, odds) else best[-1]


def ranked_words(vocabulary: str) -> dict[str, int]:
    """Words of a byte-pair vocabulary with word ends (the file's JSON text), ranked by merge order: frequent first."""
    tokens = json.loads(vocabulary)["model"]["vocab"]
    words = (t[:-4] for t, _ in sorted(tokens.items(), key=lambda x: x[1]) if t.endswith("</w>"))
    return {w: rank for rank, w in enumerate((w for w in words if len(w) >= 3 and w.isascii() and w.isalpha()), 1)}


@lru_cache(maxsize=2)
def _words(vocabulary: str) -> tuple[dict[str, int], dict[str, float]]:
    ranks = ranked_words(vocabulary)
    return ranks, letter_odds(ranks)


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of secrets by pattern, by start, then kind."""
    low = text.lower()
    found = []
    if any(w in low for w in ASSIGN_WORDS):
        found += [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


class _Values:
    """Ends of the values of one text, asked for by rising start. Each unbroken run of characters is measured once."""

    def __init__(self, text: str):
        self.text, self.run_end, self.end, self.last_digit = text, 0, 0, -1

    def end_of(self, start: int) -> int:
        """End of the value at ``start``: without the punctuation of the sentence, unless a quote closes the value."""
        if start >= self.run_end:
            self.run_end = end = VALUE.match(self.text, start).end()
            if self.text[end : end + 1] not in ('"', "'"):
                while end > start and self.text[end - 1] in ".,;:!?)":
                    end -= 1
            self.end = end
            self.last_digit = next((i for i in range(end - 1, start - 1, -1) if self.text[i].isdigit()), -1)
        return max(start, self.end)


def _scan(text: str, words) -> list[tuple[str, int, int, bool, float]]:
    base = base_spans(text)
    found = [(k, s, e, True, guess_cost(v, *words()) if k == "assign" else None) for k, s, e, v in base]
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        reach, values = 0, _Values(text)
        for m in ASSIGN.finditer(text):
            start = m.start(1)
            if start < reach or (end := values.end_of(start)) <= m.end():
                continue
            # The pattern stops inside this value, at a symbol or a letter outside ASCII.
            if len(m[1]) >= 6 or end - start >= 6 and values.last_digit >= start:
                found.append(("assign", start, end, False, guess_cost(text[start:end], *words())))
                reach = end
    if any(w in low for w in CONTEXT_WORDS):
        at, values = 0, _Values(text)
        covering = sorted((s, e) for _, s, e, *_ in found)
        covered, k = 0, 0  # how far the spans that begin up to here reach
        while m := CONTEXT.search(text, at):
            at = start = m.end()  # a cheap value may itself announce a credential
            end = values.end_of(start)
            while k < len(covering) and covering[k][0] <= start:
                covered, k = max(covered, covering[k][1]), k + 1
            if end <= covered:
                at = max(start, end)
            elif end - start >= 8 and (cost := guess_cost(text[start:end], *words())) >= MIN_LOG10_GUESSES:
                found.append(("assign", start, end, False, cost))
                at = covered = end
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(spark: SparkSession, text: Column | str, vocabulary_path: str) -> Column:
    """Secrets of each text: an array of (kind, start, end, base, log10_guesses), by start, then kind.

    ``base`` is true for pattern matches. It is false for whole values of which a
    pattern covers only the beginning, and for values in a credential context that cost
    at least 10^``MIN_LOG10_GUESSES`` guesses. ``vocabulary_path`` names a byte-pair vocabulary file with word ends,
    read on the driver; its words are the attacker's dictionary. Offsets are code
    points, the end exclusive. Null and empty texts have no spans.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf(SPAN_DDL)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "base", "log10_guesses")
        rows = [[dict(zip(names, x)) for x in _scan(t, lambda: _words(vocabulary.value))] if t else [] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(SPAN))

    return find(text)


def mask_secrets(text: Column | str, spans: Column | str, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are replaced together. Null stays null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(texts.to_pylist(), found.to_pylist()):
            if t is not None and spans:
                parts, at = [], 0
                for x in spans:
                    if x["start"] >= at:
                        parts += [t[at : x["start"]], mask]
                    at = max(at, x["end"])
                t = "".join([*parts, t[at:]])
            out.append(t)
        return pa.array(out, pa.string())

    return replace(text, spans)
