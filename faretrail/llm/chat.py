"""Conversations as training tokens: turns marked by reserved ids, loss on the assistant's text.

Role and text of each turn are encoded on their own and joined by ids that no text
can produce. Control strings inside a text are escaped as well, so they stay
harmless wherever the tokens are turned back into text.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Openings of control strings that chat templates use: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
PLAIN = re.compile(r"([<\[])(\\*)" + CONTROL)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL)


def escape(text: str) -> str:
    """Puts a backslash behind the first character of every control string; ``unescape`` takes exactly that one away."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def loss_mask(length: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each of ``length`` tokens lies in a span, by the prefix sum of +1 at starts and -1 at ends."""
    steps = np.zeros(length + 1, np.int32)
    for start, end in spans:
        steps[start] += 1
        steps[end] -= 1
    return np.cumsum(steps)[:length] > 0


@dataclass
class ChatFormat:
    """A template over a byte-level vocabulary; the three ``MARKERS`` take the ids that follow it."""

    spark: SparkSession
    vocabulary_path: str
    trained_role: str = "assistant"

    def __post_init__(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(self.vocabulary_path, encoding="utf-8") as f:
            definition = f.read()
        self.first_marker = _tokenizer(definition).get_vocab_size()
        self.definition = self.spark.sparkContext.broadcast(definition)

    def encode(self, role: Column | str, text: Column | str) -> Column:
        """(ids, loss) of each turn: marker, role, marker, text, marker. Null roles and texts are empty."""
        definition, first, trained = self.definition, self.first_marker, self.trained_role

        @F.arrow_udf("struct<ids:array<int>,loss:array<boolean>>")
        def run(roles: pa.Array, texts: pa.Array) -> pa.Array:
            encode = _tokenizer(definition.value).encode
            ids, loss = [], []
            for r, t in zip(roles.to_pylist(), texts.to_pylist()):
                head = [first, *encode(escape(r or ""), add_special_tokens=False).ids, first + 1]
                body = encode(escape(t or ""), add_special_tokens=False).ids
                ids.append([*head, *body, first + 2])
                loss.append(loss_mask(len(ids[-1]), [(len(head), len(head) + len(body))] if r == trained else []))
            return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))], ["ids", "loss"])

        return run(role, text)

    def decode(self, ids: Column | str, loss: Column | str) -> Column:
        """(role, text, trained, formatted) of each encoded turn, from its tokens alone.

        ``trained`` is the text under the loss mask, ``formatted`` the whole turn with its
        markers, still escaped.
        """
        definition, first = self.definition, self.first_marker

        @F.arrow_udf("struct<role:string,text:string,trained:string,formatted:string>")
        def run(all_ids: pa.Array, masks: pa.Array) -> pa.Array:
            tokenizer = _tokenizer(definition.value)
            show = lambda ids: tokenizer.decode(ids, skip_special_tokens=False) if ids else ""
            out = []
            for ids, mask in zip(all_ids.to_pylist(), masks.to_pylist()):
                middle = ids.index(first + 1)
                role, text = show(ids[1:middle]), show(ids[middle + 1 : -1])
                trained = show([i for i, m in zip(ids, mask) if m])
                formatted = MARKERS[0] + role + MARKERS[1] + text + MARKERS[2]
                out.append({"role": unescape(role), "text": unescape(text), "trained": unescape(trained), "formatted": formatted})
            return pa.array(out, pa.struct([(c, pa.string()) for c in ("role", "text", "trained", "formatted")]))

        return run(ids, loss)


def format_conversations(turns: DataFrame, style: ChatFormat) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as tokens: (conv_id, turn, position, start, ids, loss).

    A conversation is its rows in the order of ``turn`` (ties by role, then text, null
    first), ``position`` numbers them from 0 and ``start`` is the turn's first token in
    the conversation. Conversations stay split by turn, so one of any length fits.
    """
    encoded = turns.select("conv_id", "turn", "role", "text", style.encode("role", "text").alias("e"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return encoded.select(
        "conv_id",
        "turn",
        (F.row_number().over(order) - 1).alias("position"),
        F.coalesce(F.sum(F.size("e.ids").cast("long")).over(before), F.lit(0)).alias("start"),
        "e.ids",
        "e.loss",
    )


def conversation_digests(formatted: DataFrame, style: ChatFormat) -> DataFrame:
    """Checksums of each conversation as read back from its tokens, to prove that formatting lost nothing.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    Rows stream through in order and only running hashes are kept.
    """
    import hashlib

    read = formatted.select("conv_id", "position", style.decode("ids", "loss").alias("d"))
    ordered = read.select(
        "conv_id",
        "position",
        F.concat("d.role", F.lit("\n"), "d.text", F.lit("\n")).alias("turn"),
        "d.trained",
        F.length("d.formatted").cast("long").alias("chars"),
    )
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches):
        state, key = None, None

        def closed():
            conv, n, turns, n_loss, loss, chars = state
            values = [[conv], [n], [turns.hexdigest()], [n_loss], [loss.hexdigest()], [chars]]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            done = []
            for conv, _, turn, trained, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != key:
                    if state is not None:
                        done.append(closed())
                    key, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(turn.encode())
                state[3] += len(trained)
                state[4].update(trained.encode())
                state[5] += chars
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state is not None:
            yield closed()

    kinds = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.mapInArrow(digest, kinds)
