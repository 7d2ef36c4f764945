"""Byte-level BPE as a streaming transducer with bounded lookahead.

A tokenizer file gives the merge list. Text is read in blocks and cut into
words by the usual byte-level pattern. Within a word, tokens are emitted as
soon as no later byte can change them, so a word of any length needs constant
memory. The distance after which a token is stable follows from the merge
list alone (:func:`sufficient_lookahead`).

Words repeat, so each worker keeps the tokens of recent words; the memory for
that is bounded by ``REMEMBERED``.

Decoding feeds the tokens' bytes block by block to an incremental UTF-8
decoder, which holds an unfinished character back until its last byte comes.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .texts import slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
BLOCK = 1 << 18
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: printable ones for themselves, then from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes that must follow a token before no further byte can change it.

    Two texts that agree up to some byte are merged alike until a merge (u, v)
    reaches over that byte in only one of them. This moves the first difference
    back by the length of u, and only a later merge whose right part begins
    with u can move it again. The longest such chain is the answer.
    """
    furthest: dict[bytes, int] = {}
    for left, right in merges:
        chain = len(left) + max((furthest.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        furthest[left] = max(furthest.get(left, 0), chain)
    return max(furthest.values(), default=0)


class _Remembered(dict):
    """Tokens of pieces seen before; starts anew when full."""

    def __init__(self, compute) -> None:
        self.compute = compute

    def __missing__(self, piece: str) -> bytes:
        tokens = self.compute(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = tokens
        return tokens


class _OddSpace(Exception):
    """A piece whose white space belongs to a longer run."""


class Transducer:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            if token not in self.special:
                self.bytes[number] = as_bytes(token)
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in merges])
        self.rules = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.joined = [vocabulary[a + b] for a, b in merges]
        self.letter = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.decimals = [str(k) for k in range(len(self.bytes))]
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = _Remembered(self._word)
        self.pieces = _Remembered(self._piece)

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a short run of bytes: the earliest merge that applies is made, leftmost first, until none does."""
        tokens = [self.letter[b] for b in data]
        rank, never = self.rules.get, len(self.joined)
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < never:
            k = ranks.index(best)
            tokens[k : k + 2] = [self.joined[best]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((tokens[k - 1], tokens[k]), never)
            if k < len(ranks):
                ranks[k] = rank((tokens[k], tokens[k + 1]), never)
        return tokens

    def word(self, data: bytes) -> Iterator[int]:
        """Tokens of a word of any length, each emitted once ``lookahead`` further bytes were read."""
        start, window = 0, 4 * self.lookahead + 64
        while start < len(data):
            last = start + window >= len(data)
            stable = len(data) if last else start + window - self.lookahead
            for token in self.merged(data[start : start + window]):
                end = start + len(self.bytes[token])
                if end > stable:
                    break
                yield token
                start = end

    def _word(self, word: str) -> bytes:
        return np.fromiter(self.word(word.encode()), dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Tokens of what follows a blank or, if it begins with one, a line feed."""
        own = piece if piece[:1] == "\n" else " " + piece
        if len(own) < 2 or own[1].isspace():
            raise _OddSpace
        return b"".join(map(self.words.__getitem__, WORDS.findall(own)))

    def _plain(self, text: str) -> bytes:
        """Tokens of a block. Single blanks and line feeds are cut first, as most pieces were seen before."""
        first, *rest = text.replace("\n", " \n").split(" ")
        if first or not rest:
            try:
                return b"".join([*map(self.words.__getitem__, WORDS.findall(first)), *map(self.pieces.__getitem__, rest)])
            except _OddSpace:
                pass
        return b"".join([self.words[m[0]] if len(m[0]) < 256 else self._word(m[0]) for m in WORDS.finditer(text)])

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Tokens of the text, block by block. Special tokens' strings become their ids."""
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                yield np.array([self.special[part]], dtype="<u4")
                continue
            start = 0
            while start < len(part):
                cut = SAFE_CUT.search(part, start + BLOCK) if len(part) - start > BLOCK else None
                end = cut.start() if cut else len(part)
                yield np.frombuffer(self._plain(part[start:end]), dtype="<u4")
                start = end

    def decode(self, blocks: Iterator[np.ndarray]) -> Iterator[str]:
        """Text of the tokens, block by block; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in blocks:
            yield state.decode(b"".join(map(self.bytes.__getitem__, block.tolist())))
        yield state.decode(b"", final=True)


_LOADED: dict[str, Transducer] = {}


def loaded(spec: str) -> Transducer:
    """The transducer of a tokenizer file; a worker builds it once and keeps the latest."""
    if spec not in _LOADED:
        _LOADED.clear()
        _LOADED[spec] = Transducer(spec)
    return _LOADED[spec]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """One row per row of ``encoded``: doc_id and the text of its ``token_ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(shared.value)
        for batch in batches:
            texts = ["".join(coder.decode(iter([np.array(ids or [], dtype=np.int64)]))) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id bigint, text string")


def round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """Digests that prove an encoding and its decoding, without moving the tokens.

    Per document: doc_id, n_tokens, the SHA-256 of its ids in decimal joined by
    commas, and the SHA-256 of the text decoded from them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def digest(coder: Transducer, text: str) -> tuple[int, str, str]:
        count, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()

        def passing() -> Iterator[np.ndarray]:
            nonlocal count
            for block in coder.encode(text):
                if len(block):
                    ids.update((("," if count else "") + ",".join(map(coder.decimals.__getitem__, block.tolist()))).encode())
                    count += len(block)
                yield block

        for piece in coder.decode(passing()):
            decoded.update(piece.encode())
        return count, ids.hexdigest(), decoded.hexdigest()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(shared.value)
        for batch in batches:
            rows = [digest(coder, text.as_py() or "") for text in batch.column("text")]
            counts, ids, decoded = zip(*rows) if rows else ([], [], [])
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(answer, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenized(docs: DataFrame, spec: str) -> DataFrame:
    """Token ids to train on: doc_id, token_ids, n_tokens, and ``exact``, whether they decode to the same text."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(shared.value)
        for batch in batches:
            first = 0
            for column in slices(batch.column("text")):
                part, first = batch.slice(first, len(column)), first + len(column)
                texts = [t or "" for t in column.to_pylist()]
                ids = [np.concatenate([np.empty(0, "<u4"), *coder.encode(t)]).astype(np.int32) for t in texts]
                exact = ["".join(coder.decode(iter([i]))) == t for i, t in zip(ids, texts)]
                columns = [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array([len(i) for i in ids], pa.int64()), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens", "exact"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, token_ids array<int>, n_tokens bigint, exact boolean")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary and return the digests."""
    return round_trip(tables.read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
