"""Search for benchmark items inside training documents.

The test items form an inverted index with BM25 weights. Every passage of
every document is a query against it: 128 words, a new one each 64 words, so
that each stretch of 64 words lies whole in some passage. Items are indexed in
segments of at most 64 words. A segment's weights are divided by their sum:
a passage that holds all its words scores 1, whatever the item's length.

Retrieval is block-max WAND on arrays. Segments are numbered in blocks of
``BLOCK``; per term the index keeps the largest weight in each block. The sum
of these over a passage's terms bounds every score in the block. Only blocks
whose bound reaches the threshold are opened, there each segment is bounded on
its own, and the rest is scored exactly. All segments at or above the
threshold are found.

A retrieved item counts as leaked only if its own word triples occur in the
passage's surroundings: enough of the question (the item without its last
sentence) and of the answer (the last sentence).

Items of ``SHORTEST`` to ``LEAST_WORDS`` - 1 words are too short for weights:
they are found where all their words stand in a row, by a hash of the sequence.
Still shorter ones are everyday phrases and say nothing about a leak.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .texts import column_bytes, shingle_hashes, slices, word_hashes

SEGMENT = 64
BLOCK = 16
LEAST_WORDS = 8
SHORTEST = 4
ITEMS_PER_INDEX = 20_000
K1, B = 1.2, 0.75
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_FOUND = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, first_word bigint"


def words_of(text: str) -> np.ndarray:
    return word_hashes(*column_bytes(pa.array([text], pa.string())))[0]


def question_and_answer(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word triples of the item before its last sentence, and from there on; a single sentence is cut in the middle."""
    words = words_of(text)
    cut = len(words) - len(words_of(_SENTENCE_END.split(text.strip())[-1]))
    cut = cut if cut >= 3 and len(words) - cut >= 3 else len(words) // 2
    return np.unique(shingle_hashes(words[:cut], 3)), np.unique(shingle_hashes(words[cut:], 3))


@dataclass
class ItemIndex:
    """Inverted index of item segments: sorted terms, block maxima per term, and each block's own weights."""

    items: list[int]
    parts: dict[int, tuple[np.ndarray, np.ndarray]]
    lengths: dict[int, int]
    terms: np.ndarray
    maxima: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def build(texts: dict[int, str], weights: dict[int, float], mean_length: float) -> ItemIndex:
        """``weights`` holds the inverse document frequency of each term over all items."""
        items, segments, lengths = [], [], {}
        for item, text in sorted(texts.items()):
            words = words_of(text)
            lengths[item] = len(words)
            for part in np.array_split(words, -(-len(words) // SEGMENT)):
                terms, often = np.unique(part, return_counts=True)
                value = np.array([weights[t] for t in terms.tolist()]) * often * (K1 + 1) / (often + K1 * (1 - B + B * len(part) / mean_length))
                items.append(item)
                segments.append((terms, (value / value.sum()).astype(np.float32)))
        terms = np.unique(np.concatenate([t for t, _ in segments]))
        maxima = np.zeros((len(terms), -(-len(segments) // BLOCK)), dtype=np.float32)
        blocks = []
        for k in range(maxima.shape[1]):
            inside = segments[k * BLOCK : (k + 1) * BLOCK]
            own = np.unique(np.concatenate([t for t, _ in inside]))
            matrix = np.zeros((len(own), len(inside)), dtype=np.float32)
            for j, (t, value) in enumerate(inside):
                matrix[np.searchsorted(own, t), j] = value
            at = np.searchsorted(terms, own)
            maxima[at, k] = matrix.max(axis=1)
            blocks.append((at, matrix))
        return ItemIndex(items, {i: question_and_answer(t) for i, t in texts.items()}, lengths, terms, maxima, blocks)

    def retrieve(self, words: np.ndarray, at: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, score, first word) for each passage and segment at or above the threshold.

        ``at`` holds the n + 1 word offsets of the rows.
        """
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[place] == words)
        row = np.searchsorted(at, known, side="right") - 1
        halves = -(-np.diff(at) // SEGMENT)
        base = np.concatenate([[0], np.cumsum(halves)])
        half = base[row] + (known - at[row]) // SEGMENT
        pairs = np.unique(half * len(self.terms) + place[known])
        if not len(pairs):
            return
        half, term = pairs // len(self.terms), pairs % len(self.terms)
        first = np.flatnonzero(np.diff(half, prepend=-1))
        bound = np.zeros((base[-1] + 1, self.maxima.shape[1]), dtype=np.float32)
        for k in range(0, len(first), 4096):
            low, high = first[k], first[k + 4096] if k + 4096 < len(first) else len(half)
            bound[half[first[k : k + 4096]]] = np.add.reduceat(self.maxima[term[low:high]], first[k : k + 4096] - low, axis=0)
        follows = np.ones(base[-1], dtype=bool)
        follows[base[1:][halves > 0] - 1] = False
        bound[:-1][follows] += bound[1:][follows]
        starts = np.searchsorted(half, np.arange(base[-1] + 2))
        local = np.full(len(self.terms), -1, dtype=np.int64)
        for block in np.flatnonzero((bound[:-1] >= threshold - 1e-4).any(axis=0)).tolist():
            passages = np.flatnonzero(bound[:-1, block] >= threshold - 1e-4)
            own, matrix = self.blocks[block]
            local[own] = np.arange(len(own))
            read = np.zeros(base[-1] + 1, dtype=bool)
            read[passages] = True
            read[passages + follows[passages]] = True
            inside = np.flatnonzero(read[half] & (local[term] >= 0))
            first = inside[np.flatnonzero(np.diff(half[inside], prepend=-1))]
            each = np.zeros((base[-1] + 1, matrix.shape[1]), dtype=np.float32)
            each[half[first]] = np.add.reduceat(matrix[local[term[inside]]], np.searchsorted(inside, first), axis=0)
            most = each[passages] + each[passages + 1] * follows[passages, None]
            for passage in passages[(most >= threshold - 1e-4).any(axis=1)].tolist():
                terms = np.unique(local[term[starts[passage] : starts[passage + 1 + follows[passage]]]])
                scores = matrix[terms[terms >= 0]].sum(axis=0)
                for j in np.flatnonzero(scores >= threshold - 1e-4).tolist():
                    r = int(np.searchsorted(base, passage, side="right") - 1)
                    yield r, self.items[block * BLOCK + j], float(min(scores[j], 1.0)), int((passage - base[r]) * SEGMENT)
            local[own] = -1


def items_with_terms(items: DataFrame) -> DataFrame:
    """(item_id, text, terms, words): each item's distinct word hashes and number of words.

    Items that are null or have no id are left out; of rows with one id the
    longest text counts.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                found.append(np.unique(words).view(np.int64))
                lengths.append(len(words))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), batch.column("text"), pa.array(found, pa.list_(pa.int64())), pa.array(lengths, pa.int64())], ["item_id", "text", "terms", "words"])

    items = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("bigint")).agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text"))
    return items.mapInArrow(terms, "item_id bigint, text string, terms array<bigint>, words bigint")


def in_groups(items: DataFrame, total: int) -> Iterator[list]:
    """The rows of a stored item table, about ``ITEMS_PER_INDEX`` at a time."""
    groups = -(-total // ITEMS_PER_INDEX)
    for k in range(groups):
        if rows := items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == k).collect():
            yield rows


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all items (see :func:`items_with_terms`) of ``LEAST_WORDS`` or more words. Term weights count all of these."""
    known = items.where(F.col("words") >= LEAST_WORDS)
    total, mean = known.agg(F.count("*"), F.avg(F.least("words", F.lit(SEGMENT)))).first()
    if not total:
        return
    each = known.select("item_id", F.explode("terms").alias("term"))
    often = each.groupBy("term").agg(F.count("*").alias("n"))
    weight = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = each.join(often, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("weights"))
    ready = tables.stored(known.join(weights, "item_id").select("item_id", "text", "weights"), "benchmark-terms")
    for rows in in_groups(ready, total):
        yield ItemIndex.build({r.item_id: r.text for r in rows}, {w.term % 2**64: w.weight for r in rows for w in r.weights}, mean)


def short_items(items: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Per number of words, the sorted sequence hashes of the short items and their ids."""
    short = items.where(F.col("words").between(SHORTEST, LEAST_WORDS - 1)).select("item_id", "text", "words")
    for rows in in_groups(short, short.count()):
        found = {}
        for size in {r.words for r in rows}:
            own = sorted((int(shingle_hashes(words_of(r.text), size)[0]), r.item_id) for r in rows if r.words == size)
            found[size] = np.array([h for h, _ in own], dtype=np.uint64), np.array([i for _, i in own], dtype=np.int64)
        yield found


def leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """One row per document and test item that it contains.

    ``score`` is the best passage's BM25 score as a share of the item
    segment's full score, ``first_word`` where that passage begins, and the
    overlaps say which share of the question's and answer's word triples
    stands around it. A null or empty text contains nothing; without items the
    result is empty. Extra columns are ignored and repeated rows each count.
    """
    found = docs.sparkSession.createDataFrame([], _FOUND)
    known = tables.stored(items_with_terms(items), "benchmark-items")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    for index in item_indexes(known):
        found = found.union(texts.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(index), threshold, overlap), _FOUND))
    for short in short_items(known):
        found = found.union(texts.mapInArrow(_search_short(docs.sparkSession.sparkContext.broadcast(short)), _FOUND))
    best = F.max_by(F.struct("score", "question_overlap", "answer_overlap", "first_word"), F.struct("score", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")


def _search(shared, threshold: float, overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows, before = [], 0
            for text in slices(batch.column("text")):
                words, _, at = word_hashes(*column_bytes(text))
                for r, item, score, first in index.retrieve(words, at, threshold):
                    low, high = at[r] + max(0, first - index.lengths[item]), min(at[r + 1], at[r] + first + 2 * SEGMENT + index.lengths[item])
                    around = shingle_hashes(words[low:high], 3)
                    shares = [float(np.isin(part, around).mean()) for part in index.parts[item]]
                    if min(shares) >= overlap:
                        rows.append((before + r, item, score, *shares, first))
                before += len(text)
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
            ids = batch.column("doc_id").take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, t) for c, t in zip(columns[1:], kinds)]], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

    return search


def _search_short(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, before = [], 0
            for text in slices(batch.column("text")):
                words, _, at = word_hashes(*column_bytes(text))
                for size, (hashes, ids) in shared.value.items():
                    if len(words) < size:
                        continue
                    runs = shingle_hashes(words, size)
                    low, high = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, side="right")
                    for place in np.flatnonzero(high > low).tolist():
                        r = int(np.searchsorted(at, place, side="right")) - 1
                        if place + size <= at[r + 1]:
                            rows += [(before + r, item, place - int(at[r])) for item in ids[low[place] : high[place]].tolist()]
                before += len(text)
            row, item, first = list(zip(*rows)) or [[]] * 3
            whole = pa.array(np.ones(len(rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), whole, whole, whole, pa.array(first, pa.int64())],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"],
            )

    return search


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return leaks(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no test item."""
    return docs.join(leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
