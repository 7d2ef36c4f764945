"""Removal of passages that repeat anywhere in a corpus.

A text is cut into units: lines, and long lines further after each sentence,
as a copied passage seldom starts where a line does. Units are normalised
(lower case, white space as single blanks). Units of fewer than ``least_words``
words repeat by chance, so they are joined to those after them, and also to
those before them, until they have that many words. Every unit of a repeated
passage of that length is then part of a stretch that lies within the passage.

Stretches are reduced to a 128-bit digest and grouped over the whole table; of
each, the occurrence with the smallest doc_id and then the earliest place is
kept and all others repeat it. Neighbouring repeats are joined to runs. A run of
``run_words`` words or ``RUN_SENTENCES`` sentences goes, and of a shorter one the
whole lines in it: a common sentence in the middle of other text is no copied
passage and stays.

Removed stretches are reported with their offsets in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

UNIT = re.compile(r"[^\n]*?[.!?](?=\s)|[^\n]+")
RUN_SENTENCES = 3
_STRETCHES = "doc_id bigint, start int, end int, digest binary"


def joined_units(sizes: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """(first, last) of the shortest stretch with enough words from each unit on, and of that up to each unit."""
    first = words = 0
    for last, size in enumerate(sizes):
        words += size
        if words < least_words and first:
            yield first - 1, last
        while words >= least_words and first <= last:
            yield first, last
            words -= sizes[first]
            first += 1


def stretches(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, start, end, digest) of every unit long enough, and of short ones joined; offsets count code points."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part, rows, starts, ends, digests = batch.slice(k, 256), [], [], [], []
                for row, text in enumerate(part.column("text")):
                    found = [(m, normal) for m in UNIT.finditer(text.as_py() or "") if (normal := " ".join(m[0].lower().split()))]
                    for first, last in joined_units([normal.count(" ") + 1 for _, normal in found], least_words):
                        m = found[first][0]
                        rows.append(row)
                        starts.append(m.start() + len(m[0]) - len(m[0].lstrip()))
                        ends.append(found[last][0].end())
                        digests.append(hashlib.blake2b(" ".join([normal for _, normal in found[first : last + 1]]).encode(), digest_size=16).digest())
                columns = [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "digest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, _STRETCHES)


def repeated_stretches(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """(doc_id, removed): sorted (start, end) of the stretches that an earlier place has too, without overlapping it. They may overlap each other."""
    found = tables.stored(stretches(docs, least_words), "text-stretches")
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    later = found.join(first, "digest").where("doc_id != first.doc_id or start >= first.end")
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))


def copied(text: str, spans: list[tuple[int, int]], least_words: int, run_words: int) -> Iterator[tuple[int, int]]:
    """Of the sorted ``spans``, joined where they overlap, those parts that lie in long runs or make up whole lines."""
    runs: list[list[tuple[int, int]]] = []
    for start, end in spans:
        last = runs[-1][-1] if runs else None
        if last and start < last[1]:
            runs[-1][-1] = last[0], max(last[1], end)
        elif last and not text[last[1] : start].strip():
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    for run in runs:
        first, last = run[0][0], run[-1][1]
        if len(text[first:last].split()) < run_words and sum(1 for _ in UNIT.finditer(text, first, last)) < RUN_SENTENCES:
            before, after = first, last
            while before and text[before - 1] != "\n" and text[before - 1].isspace():
                before -= 1
            while after < len(text) and text[after] != "\n" and text[after].isspace():
                after += 1
            if before and text[before - 1] != "\n":
                first = text.find("\n", first, last) + 1 or last
            if after < len(text) and text[after] != "\n":
                last = max(first, text.rfind("\n", first, last))
            if len(text[first:last].split()) < least_words:
                continue
        yield from ((max(start, first), min(end, last)) for start, end in run if start < last and end > first)


def drop_repeated_passages(docs: DataFrame, least_words: int = 8, run_words: int = 25) -> DataFrame:
    """One row per document: doc_id, its text without repeated passages, and ``removed``, their original offsets.

    A null text stays null and an empty one empty; both have nothing to remove.
    Rows with equal doc_id are one document. Rows without a doc_id keep their text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("removed")):
                text, at, kept = text.as_py(), 0, []
                gone = list(copied(text, [(s["start"], s["end"]) for s in spans.as_py()], least_words, run_words)) if text else []
                for start, end in gone:
                    kept.append(text[at:start])
                    at = end
                texts.append(text if not at else "".join(kept) + text[at:])
                removed.append([{"start": start, "end": end} for start, end in gone])
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, batch.schema.field("removed").type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "removed"])

    known = docs.select(F.col("doc_id").cast("bigint"), "text")
    cuts = repeated_stretches(known.where("doc_id is not null"), least_words)
    none = F.expr("array()").cast("array<struct<start:int,end:int>>")
    marked = known.join(cuts, "doc_id", "left").withColumn("removed", F.coalesce("removed", none))
    return marked.mapInArrow(cut, "doc_id bigint, text string, removed array<struct<start:int,end:int>>")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place, has too."""
    return drop_repeated_passages(tables.read(spark, folder, "documents"))
