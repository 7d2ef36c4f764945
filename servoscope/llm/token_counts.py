"""Token counts of whole texts, for budgets and length limits, without keeping any ids.

A byte-level tokenizer never lets a token run from a letter or mark into the
white space after it. So a text is cut into pieces of white space and what
follows it, and its count is the sum of theirs. Tasks work through slices of
equal bytes, however long the single texts are: the pieces of a slice that a
worker has not met lately go to the tokenizer library in one call, of whose
answer only the lengths are kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .bpe import tokenizer_file
from .texts import column_bytes, slices

# White space as tokenizers see it: Python also counts the four separators U+001C to U+001F.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# In a long piece without white space, a token also ends where one of these letters meets a digit or the reverse.
INNER_CUT = re.compile(r"(?<=[A-Za-z一-龥])(?=[0-9])|(?<=[0-9])(?=[A-Za-z一-龥])|(?<=[一-龥])(?=[、。，])")
LONG = 1 << 16
REMEMBERED = 400_000
SHORT = 64


class TokenCounter:
    """Counts the tokens of texts by one byte-level tokenizer, given as its file's JSON text."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        given = json.loads(spec)
        before = given["pre_tokenizer"] or {}
        if given["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before.get("use_regex", True):
            raise ValueError("token counts need a byte-level tokenizer that neither normalises texts nor puts a space before them")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in given["added_tokens"]]
        if any(re.search(r"\s", s) for s in self.special):
            raise ValueError("a special token holds white space, at which texts are cut")
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        pieces = [PIECES.findall(text) for text in texts]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*pieces)
        self.known.update(self._encoded(list(new)))
        found = [sum(map(self.known.__getitem__, own)) for own in pieces]
        for piece in new:
            if len(piece) > SHORT:
                del self.known[piece]
        return found

    def _encoded(self, pieces: list[str]) -> Iterator[tuple[str, int]]:
        long = [p for p in pieces if len(p) > LONG]
        short = [p for p in pieces if len(p) <= LONG] if long else pieces
        yield from zip(short, map(len, self.tokenizer.encode_batch_fast(short, add_special_tokens=False)))
        for piece in long:
            parts = [piece] if any(s in piece for s in self.special) else _joined(INNER_CUT.split(piece))
            yield piece, sum(len(self.tokenizer.encode(part, add_special_tokens=False)) for part in parts)


def _joined(parts: list[str]) -> Iterator[str]:
    """Neighbouring parts put together again until they are long enough for a call of their own."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= LONG:
            yield "".join(held)
            held, size = [], 0
    if held:
        yield "".join(held)


_LOADED: dict[str, TokenCounter] = {}


def _counter(spec: str) -> TokenCounter:
    if spec not in _LOADED:
        _LOADED.clear()
        _LOADED[spec] = TokenCounter(spec)
    return _LOADED[spec]


def count_tokens(docs: DataFrame, spec: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens, and over_limit, whether n_tokens > ``limit``.

    Strings of special tokens in a text count as one token each. A null text
    is empty and has no bytes or tokens. Repeated rows and a null doc_id are
    kept as they are, extra columns are ignored, and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            first = 0
            for column in slices(batch.column("text")):
                ids, first = batch.column("doc_id").slice(first, len(column)), first + len(column)
                _, offsets = column_bytes(column)
                counts = counter.counts([text or "" for text in column.to_pylist()])
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(offsets)), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document by the 50k byte-level vocabulary, and which ones exceed 1,024 tokens."""
    return count_tokens(tables.read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
