"""Conversations as token ids with a loss mask.

A turn is put together from segments: a reserved id that opens it, the role,
a reserved id that opens the text, the text, and a reserved id that ends it.
Role and text are encoded apart from each other and from the template, so no
token spans a border. The reserved ids follow the tokenizer's own and stand
for the strings in ``CONTROLS``.

Every control string begins with ``<|``. In roles and texts a backslash is put
after each ``<|``, before any that stand there already, so content never
spells a control string and taking one backslash out again restores it.

The loss mask covers the texts of assistants, nothing else.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import Transducer, loaded
from .tables import stored

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNED_ROLE = "assistant"
TURNS = "conv_id bigint, position bigint, token_ids array<int>, loss_mask array<tinyint>, formatted string"
_SUMMARY = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    return text.replace("<|", "<|\\")


def unescape(text: str) -> str:
    return text.replace("<|\\", "<|")


def assemble(coder: Transducer, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of one turn."""
    reserved = len(coder.bytes)
    plain = lambda s: np.concatenate([np.empty(0, "<u4"), *coder.encode(escape(s))]).astype(np.int32)
    segments = [[reserved], plain(role), [reserved + 1], plain(text), [reserved + 2]]
    at = np.cumsum([0, *map(len, segments)])
    change = np.zeros(at[-1] + 1, dtype=np.int8)
    if role == LEARNED_ROLE:
        change[at[3]] += 1
        change[at[4]] -= 1
    return np.concatenate(segments).astype(np.int32), np.cumsum(change[:-1], dtype=np.int8)


def format_conversations(conversations: DataFrame, spec: str) -> DataFrame:
    """One row per turn: conv_id, position (from 0), token_ids, loss_mask and the formatted string.

    Turns are ordered by ``turn`` (null first), equal ones by role and text; a
    null role or text is empty. Extra columns are ignored. A conversation's rows
    pass through one task in order, but are never held there together.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(spec)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, current, position = loaded(shared.value), object(), 0
        for whole in batches:
            for k in range(0, len(whole), 256):
                batch, rows = whole.slice(k, 256), []
                for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                    position = position + 1 if conv == current else 0
                    current = conv
                    ids, mask = assemble(coder, role, text)
                    rows.append((conv, position, ids, mask, CONTROLS[0] + escape(role) + CONTROLS[1] + escape(text) + CONTROLS[2]))
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int8()), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["conv_id", "position", "token_ids", "loss_mask", "formatted"])

    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("bigint"), "turn", empty("role"), empty("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(build, TURNS)


def read_back(formatted: DataFrame, spec: str) -> DataFrame:
    """Per conversation, what its token ids and loss mask hold.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` are over all text under the mask, and
    ``formatted_chars`` counts the template and the escapes too.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(spec)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, current, state, done = loaded(shared.value), object(), None, []
        reserved = len(coder.bytes)
        plain = lambda ids: "".join(coder.decode(iter([ids])))
        summary = lambda conv, s: (conv, s["turns"], s["all"].hexdigest(), s["loss_chars"], s["loss"].hexdigest(), s["chars"])
        for batch in batches:
            for conv, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "token_ids", "loss_mask"))):
                ids, mask, conv = ids.values.to_numpy(), mask.values.to_numpy(), conv.as_py()
                if conv != current or state is None:
                    if state:
                        done.append(summary(current, state))
                    current, state = conv, {"turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0}
                middle = int(np.flatnonzero(ids == reserved + 1)[0])
                role, text, learned = plain(ids[1:middle]), plain(ids[middle + 1 : -1]), unescape(plain(ids[mask == 1]))
                state["turns"] += 1
                state["all"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state["loss"].update(learned.encode())
                state["loss_chars"] += len(learned)
                state["chars"] += len(role) + len(text) + sum(map(len, CONTROLS))
            yield _table(done)
            done = []
        if state:
            yield _table([summary(current, state)])

    return formatted.select("conv_id", "position", "token_ids", "loss_mask").repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(read, _SUMMARY)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_digests(conversations: DataFrame, spec: str) -> DataFrame:
    """Format all conversations, write the result, and return what is read back from it."""
    return read_back(stored(format_conversations(conversations, spec), "chat-format"), spec)
