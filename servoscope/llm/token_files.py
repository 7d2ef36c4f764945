"""Token ids in Parquet files made for selective reads.

Documents are encoded in ascending doc_id order and written as one row each:
``doc_id``, ``n_tokens``, ``first`` (ids before it in its file part) and the
list ``token_ids``. Ids are dictionary-encoded, the ascending columns
delta-encoded. Row groups of 32 MB, pages of 1 MB and the page index let a
reader fetch the metadata alone, or the tokens of a few documents.

Where a part starts in the whole sequence follows from the parts' sizes, which
a reader sums from the ``n_tokens`` column; no pass over the ids is needed.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import work_dir
from . import tables
from .bpe import tokenizer_file
from .texts import slices

FILE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
_LETTERS = r"a-z\u00df-\u00f6\u00f8-\u024f"
_MARKS = r"!-/:-@\[-`{-~"
PLAIN = re.compile(rf"[\t\n\r 0-9{_LETTERS}{_MARKS}]*")
WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[{_MARKS}]+")
REMEMBERED = 800_000
FILE_SCHEMA = "part int, doc_id bigint, first bigint, n_tokens bigint, token_ids array<int>"


class WordEncoder:
    """A tokenizer that ignores case and white space, with the ids of recent words kept.

    Texts of Latin letters, digits and ASCII marks are cut into words as the
    tokenizer does, and only new words are given to it, all in one text. Other
    texts, and those with special tokens, go to it whole.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(1 + max(vocabulary.values()), dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        small = [text.lower() for text in texts]
        words = [WORDS.findall(text) if PLAIN.fullmatch(text) and "<|" not in text else None for text in small]
        plain = [own for own in words if own is not None]
        if new := set().union(*plain).difference(self.words):
            if len(self.words) + len(new) > REMEMBERED:
                self.words.clear()
                new = set().union(*plain)
            self._learn(list(new))
        return [self._whole(text) if own is None else b"".join(map(self.words.__getitem__, own)) for text, own in zip(texts, words)]

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one text; the ids of each end with the next token that ends a word."""
        found = self._ids(" ".join(words))
        ids, ends = found.tobytes(), (4 * np.flatnonzero(self.ends_word[found]) + 4).tolist()
        self.words.update(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))


_LOADED: dict[str, WordEncoder] = {}


def _encoder(spec: str) -> WordEncoder:
    if spec not in _LOADED:
        _LOADED.clear()
        _LOADED[spec] = WordEncoder(spec)
    return _LOADED[spec]


def write_tokens(docs: DataFrame, spec: str, end_id: int, path: str) -> None:
    """Encode ``docs`` with the tokenizer ``spec``, end each with ``end_id``, and write the files to ``path``.

    A null text is empty and has the end id only. Rows with equal doc_id are
    all written, ordered by text; a null doc_id comes first. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        last = np.array([end_id], dtype="<u4").tobytes()
        for whole in batches:
            row = 0
            for texts in slices(whole.column("text")):
                batch, row = whole.slice(row, len(texts)), row + len(texts)
                ids = [found + last for found in encoder.encode([text or "" for text in texts.to_pylist()])]
                counts = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                at = np.concatenate([[0], np.cumsum(counts)])
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
                columns = [pa.array(np.full(len(ids), part, dtype=np.int32)), batch.column("doc_id"), pa.array(before + at[:-1]), pa.array(counts), lists]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "first", "n_tokens", "token_ids"])
                before += int(at[-1])

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows: part, doc_id, first, n_tokens and token_ids."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def part_starts(files: DataFrame) -> DataFrame:
    """(part, before): how many ids all earlier parts hold. Reads the counts only."""
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))


def checksums(files: DataFrame) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, and the CRC-32 of its ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids, at = memoryview(lists.values.to_numpy().astype("<u4")).cast("B"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("part", "doc_id", "first", "n_tokens")], pa.array(sums, pa.int64())], ["part", "doc_id", "first", "n_tokens", "ids_crc32"])

    checked = files.mapInArrow(check, "part int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint")
    return checked.join(part_starts(files), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files, read these back, and return places and checksums."""
    path = work_dir(spark, "token-files")
    write_tokens(tables.read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return checksums(read_tokens(spark, path))
