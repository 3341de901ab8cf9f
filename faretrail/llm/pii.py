"""Personal data in text: patterns, extended by a skip-chain conditional random field.

Patterns find complete emails, IP addresses, card and phone numbers. Texts also
repeat them in part: a phone number without its country code, a mailbox without
its top-level domain. Every identifier-like piece of a document is a node of a
random field. Neighbouring pieces are linked, and so are distant pieces that
repeat each other, so the label of a complete mention reaches its repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
SPAN_DDL = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
HOST = re.compile(r"[A-Za-z0-9-]++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
DIGITS = re.compile(r"[0-9]+")

SAME_DIGITS = 7
AREA_AND_NUMBER = 10
REPEAT_PRIOR = 6.0
MIN_BELIEF = 0.9
SAMPLE_SEED = 7


def _digits(piece: str) -> str:
    return "".join(DIGITS.findall(piece))


def luhn_valid(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _mailboxes(text: str, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost ``mailbox@domain`` spans, found from each ``@`` outwards in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        match = domain.match(text, at + 1)
        if match and start < at:
            end = match.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Complete mentions by pattern, in the order of ``KINDS``, then by start."""
    found = [("email", *span) for span in _mailboxes(text, DOMAIN)]
    if not DIGITS.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if len(digits) <= 19 and luhn_valid(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _split_number(text: str, start: int, end: int, known: dict[str, str]) -> Iterator[tuple[int, int]]:
    """Pieces of a run of numbers, cut where it repeats a mention: other numbers may stand right beside the repeat.

    ``known`` maps the last digits of complete mentions to all their digits.
    """
    places = [i for i in range(start, end) if text[i] in "0123456789"]
    digits = "".join(text[i] for i in places)
    first = 0  # digits before this one are in earlier pieces
    for stop in range(SAME_DIGITS, len(digits) + 1):
        whole = known.get(digits[stop - SAME_DIGITS : stop])
        if whole is None or stop - first < SAME_DIGITS or (stop < len(digits) and places[stop] == places[stop - 1] + 1):
            continue
        same = SAME_DIGITS
        while same < min(len(whole), stop - first) and whole[-same - 1] == digits[stop - same - 1]:
            same += 1
        begin = stop - same
        while begin > first and places[begin - 1] == places[begin] - 1:
            begin -= 1
        if begin > first and (same == len(whole) or same >= AREA_AND_NUMBER):
            if begin - first >= SAME_DIGITS:
                yield start, places[begin - 1] + 1
            start = places[begin] - (text[places[begin] - 1] in "+(")
        yield start, places[stop - 1] + 1
        first = stop
        start = places[stop] if stop < len(places) else end
    if len(digits) - first >= SAME_DIGITS:
        yield start, end


def _nodes(text: str, base: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, label) of identifier-like pieces in text order; label -1 where no pattern decided."""
    nodes = sorted({(s, e): LABELS.index(k) for k, s, e in base}.items())
    nodes = [(s, e, label) for (s, e), label in nodes]
    known = {_identity(text[s:e]): _digits(text[s:e]) for k, s, e in base if k != "email"}
    pieces = [*_mailboxes(text, HOST), *(x for m in NUMBER.finditer(text) for x in _split_number(text, *m.span(), known))]
    covered, i, extra = nodes, 0, []
    for start, end in sorted(pieces):
        while i < len(covered) and covered[i][1] <= start:
            i += 1
        if (i == len(covered) or covered[i][0] >= end) and (not extra or extra[-1][1] <= start):
            extra.append((start, end, -1))
    return sorted(nodes + extra)


def _identity(piece: str) -> str:
    """What repeats of one mention have in common: the mailbox name, or the last digits."""
    return piece.partition("@")[0].lower() if "@" in piece else _digits(piece)[-SAME_DIGITS:]


def _features(piece: str) -> list[float]:
    digits = _digits(piece)
    n = len(digits)
    shape = ("@" in piece, n < 10, 10 <= n <= 15, 16 <= n <= 19, n > 19, piece[0] == "+", piece.count(".") >= 3)
    return [1.0, *map(float, shape), float(n >= 16 and luhn_valid(digits))]


def _repeats(names: list[str]) -> list[tuple[int, int]]:
    """Links each piece to the latest earlier piece of the same identity: as many links as repeats."""
    last: dict[str, int] = {}
    links = []
    for i, name in enumerate(names):
        if name in last:
            links.append((last[name], i))
        last[name] = i
    return links


def _examples(text: str) -> list[list[float]]:
    """Training rows of a text: label, label before (-1: none), label of the last repeat (-1: none), features."""
    nodes = _nodes(text, base_spans(text))
    labels = [max(label, 0) for *_, label in nodes]
    pieces = [text[s:e] for s, e, _ in nodes]
    repeat = {b: a for a, b in _repeats([_identity(p) for p in pieces])}
    return [
        [labels[i], labels[i - 1] if i else -1, labels[repeat[i]] if i in repeat else -1, *_features(piece)]
        for i, piece in enumerate(pieces)
    ]


def _fit(rows: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the field by maximum pseudo-likelihood: piece shape, neighbour and repeat potentials.

    Repeats are rare, so their potentials are drawn towards agreement (``REPEAT_PRIOR``).
    """
    n = len(LABELS)
    one_hot = np.vstack([np.eye(n), np.zeros(n)])  # the last row stands for no such label
    y, before, repeat = (one_hot[rows[:, k].astype(int)] for k in range(3))
    x = np.hstack([rows[:, 3:], before, repeat])
    prior = np.zeros((x.shape[1], n))
    prior[-n:] = REPEAT_PRIOR * np.eye(n)
    weights = prior.copy()
    for _ in range(steps):
        score = x @ weights
        p = np.exp(score - score.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        weights -= 0.5 * (x.T @ (p - y) / len(x) + 1e-3 * (weights - prior))
    shape, chain, skip = np.split(weights, [x.shape[1] - 2 * n, x.shape[1] - n])
    return shape, chain, (skip + skip.T) / 2


def beliefs(unary: np.ndarray, edges: np.ndarray, pairwise: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Label probabilities of each node by loopy sum-product message passing, damped by half."""
    n_edges = len(edges)
    source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
    potential = np.concatenate([pairwise, pairwise.transpose(0, 2, 1)])
    reverse = np.r_[n_edges : 2 * n_edges, :n_edges]
    messages = np.zeros((2 * n_edges, unary.shape[1]))
    total = unary.copy()
    for _ in range(rounds if n_edges else 0):
        out = np.logaddexp.reduce((total[source] - messages[reverse])[:, :, None] + potential, axis=1)
        messages = (messages + out - out.max(1, keepdims=True)) / 2
        total = unary.copy()
        np.add.at(total, target, messages)
    p = np.exp(total - total.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _spread(text: str, base: list[tuple[str, int, int]], model) -> list[tuple[str, int, int]]:
    """Further mentions: undecided pieces that the field labels like a complete mention they repeat."""
    nodes = _nodes(text, base)
    if not base or all(label >= 0 for *_, label in nodes):
        return []
    shape, chain, skip = model
    pieces = [text[s:e] for s, e, _ in nodes]
    repeats = _repeats([_identity(p) for p in pieces])
    unary = np.array([_features(p) for p in pieces]) @ shape
    for i, (*_, label) in enumerate(nodes):
        if label >= 0:
            unary[i] = -50.0
            unary[i, label] = 0.0
    near = [(i, i + 1) for i in range(len(nodes) - 1)]
    pairwise = np.array([chain] * len(near) + [skip] * len(repeats))
    best = beliefs(unary, np.array(near + repeats, dtype=int).reshape(-1, 2), pairwise)
    known = {(label, _identity(p)) for (*_, label), p in zip(nodes, pieces) if label > 0}
    return [
        (LABELS[k], start, end)
        for (start, end, label), piece, p in zip(nodes, pieces, best)
        if label < 0 and p[k := int(p.argmax())] >= MIN_BELIEF and (k, _identity(piece)) in known
    ]


def fit_field(docs: DataFrame, text: str = "text", max_docs: int = 1000, max_chars: int = 20_000, max_pieces: int = 50_000):
    """Train the random field on a bounded sample, labelled by the patterns.

    The sample is about ``max_docs`` random texts that hold a digit group or an ``@``
    and have at most ``max_chars`` characters; ``max_pieces`` bounds the pieces taken
    from them. Returns None when no text qualifies; then only complete mentions are
    reported.
    """

    @F.arrow_udf("array<array<double>>")
    def examples(texts: pa.Array) -> pa.Array:
        return pa.array([_examples(t) for t in texts.to_pylist()], pa.list_(pa.list_(pa.float64())))

    holds_some = docs.select(F.col(text).alias("t")).where((F.length("t") <= max_chars) & F.col("t").rlike("[0-9]{4}|@"))
    sample = holds_some.where(F.rand(SAMPLE_SEED) < max_docs / max(1, holds_some.count()))
    rows = sample.select(F.explode(examples("t")).alias("row")).limit(max_pieces).collect()
    return _fit(np.array([r.row for r in rows])) if rows else None


def pii_spans(text: Column | str, model=None) -> Column:
    """Personal data of each text: an array of (kind, start, end, base), by kind, then start.

    Offsets are code points, the end exclusive. ``base`` is true for complete
    mentions found by pattern, false for repeats found by the random field. Null
    and empty texts have no spans.
    """

    @F.arrow_udf(SPAN_DDL)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            spans = []
            if t and (base := base_spans(t)):
                more = _spread(t, base, model) if model else []
                spans = [(k, s, e, True) for k, s, e in base] + [(k, s, e, False) for k, s, e in more]
                spans.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
            out.append([dict(zip(("kind", "start", "end", "base"), x)) for x in spans])
        return pa.array(out, pa.list_(SPAN))

    return find(text)
