"""Exact set-similarity join of documents on word n-grams, through a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches
``percent`` / 100. Every link between different sets counts, yet no step pairs
all members of a group:

1. A document is reduced to its set of shingle hashes. Documents with equal
   sets are one from here on.
2. Shingles are put in one global order, rare ones first. Linked documents
   must share a shingle among the first few of each (prefix filter), and the
   place of a shared shingle bounds how much two sets can have in common.
3. Similar documents are partitioned into groups: each document is compared
   with one likely partner, the leader of most of its shared shingles, and
   verified links are joined into groups.
4. The token-group matrix keeps, for each shingle and group, which set sizes
   and places occur in the group. A document opens another group only if
   this bound allows a link; only there it meets single documents, and only
   those pairs are verified: first by small parity vectors, which bound from
   below in how many shingles two sets differ, then by their texts.

The order of shingles only steers the cost, never the result. It uses counts
of all documents in ``COUNTERS`` hashed counters, 4 MB at any corpus size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .components import components
from .tables import stored
from .texts import mix, shingle_sets

COUNTERS = 1 << 20
_PARTS = 64


def class_counts(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """How many of the values in ``hashes`` fall in each of ``COUNTERS`` classes, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for values in hashes(batch):
                np.add.at(total, (values % np.uint64(COUNTERS)).astype(np.int64), 1)
        parts = [p.tobytes() for p in total.astype(np.int32 if total.max(initial=0) < 2**31 else np.int64).reshape(_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total, part = COUNTERS // _PARTS, None, None
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                values = np.frombuffer(counts, dtype=np.int32 if len(counts) == 4 * size else np.int64)
                total = values.astype(np.int64) if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    each = rows.mapInArrow(count, "part int, counts binary")
    found = each.groupBy("part").applyInArrow(add, "part int, counts binary").orderBy("part").collect()
    return np.concatenate([np.frombuffer(r.counts, dtype=np.int64) for r in found]) if found else np.zeros(COUNTERS, dtype=np.int64)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the shingles of each class occur."""
    return class_counts(docs.select("text"), lambda batch: shingle_sets(batch.column("text"), words))


def parities(shingles: np.ndarray) -> bytes:
    """For each class of hashes, whether the set has an odd number in it; about one class for each shingle.

    Sets differ in at least as many shingles as they have classes of different parity.
    """
    classes = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def differing(one: bytes, other: bytes) -> int:
    """In how many classes two results of :func:`parities` differ; the longer is folded to the other's classes."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def profiles(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document: doc_id, the set's size n, its 128-bit digest, its parities, and its first shingles in the global order."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = shared.value
        for batch in batches:
            sizes, digests, odd, firsts = [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                length = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                often = counted[(s % np.uint64(COUNTERS)).astype(np.int64)]
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                odd.append(parities(s))
                firsts.append(s[np.lexsort((s, often))[:length]].view(np.int64))
            at = np.concatenate([[0], np.cumsum([len(f) for f in firsts])]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(firsts) if firsts else [], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(odd, pa.binary()), prefix],
                ["doc_id", "n", "digest", "parities", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id bigint, n bigint, digest binary, parities binary, prefix array<bigint>")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, text) of the documents in ``wanted`` (doc), and of few others.

    A filter of ``COUNTERS`` hash classes passes over the ids, so that hardly
    any text is shuffled that the exact join would drop.
    """
    identity = lambda batch, name: mix(batch.column(name).to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(class_counts(wanted, lambda batch: [identity(batch, "doc")]) > 0)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value[(identity(batch, "doc") % np.uint64(COUNTERS)).astype(np.int64)]))

    return docs.where("doc_id is not null").select(F.col("doc_id").alias("doc"), "text").mapInArrow(choose, "doc bigint, text string")


def may_link(percent: int, n: str, place: str, other_least: str, other_reach: str) -> Column:
    """Whether sets can link that first meet at a shingle.

    ``place`` shingles of the first set, of size ``n``, come before the shared
    one; the other set has at least ``other_least`` shingles in all and
    ``other_reach`` from the shared one on.
    """
    common = F.least(F.col(n) - F.col(place), F.col(other_reach))
    return common * (100 + percent) >= percent * (F.col(n) + F.col(other_least))


def promising(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the parities of their sets do not rule out."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = batch.column("most").to_pylist()
            near = [differing(a.as_py(), b.as_py()) * (100 + percent) <= m for a, b, m in zip(batch.column("odd_a"), batch.column("odd_b"), most)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    one, two = (known.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parities").alias(f"odd_{x}")) for x in "ab")
    most = (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return pairs.join(one, "a").join(two, "b").select("a", "b", "odd_a", "odd_b", most.alias("most")).mapInArrow(choose, "a bigint, b bigint").distinct()


def verified(pairs: DataFrame, known: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Texts are joined to the pairs, not sets, since the hashes of a text's
    shingles take more room than the text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, known = None, None
        for batch in batches:
            similar = []
            for one, other in zip(shingle_sets(batch.column("text_a"), words), batch.column("text_b")):
                # Pairs arrive ordered by b where both sides were sorted for the join, so its set often serves again.
                if known is None or other != text:
                    text, known = other, next(shingle_sets(pa.array([other.as_py()], pa.string()), words))
                common = len(np.intersect1d(one, known, assume_unique=True))
                similar.append(100 * common >= percent * (len(one) + len(known) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    pairs = stored(promising(pairs, known, percent), "candidate-pairs")
    texts = texts_of(docs, pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct())
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles (set size) and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included. Texts with fewer than ``words`` words have one shingle,
    the whole sequence. Null texts and texts without words have none and link
    with nothing, not even each other. Extra columns are ignored; repeated
    rows are equal documents.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    known = stored(profiles(docs, words, percent, shingle_counts(docs, words)), "shingle-profiles")
    first = known.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    kept = known.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    places = kept.select(F.col("doc_id").alias("doc"), "n", F.posexplode("prefix").alias("place", "shingle"))

    # Only shingles in several sets can link; their leader has the fewest rarer shingles of its own.
    common = places.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    places = stored(places.join(common, "shingle", "left_semi"), "shared-shingles")
    order = F.struct((F.col("place") / F.col("n")).alias("share"), "doc", "n", "place")
    leads = places.groupBy("shingle").agg(F.min(order).alias("lead"))
    leads = leads.select("shingle", F.col("lead.doc").alias("lead"), F.col("lead.share").alias("share"), F.col("lead.n").alias("lead_n"), (F.col("lead.n") - F.col("lead.place")).alias("reach"))
    likely = places.join(leads, "shingle").where((F.col("doc") != F.col("lead")) & may_link(percent, "n", "place", "lead_n", "reach"))
    likely = likely.groupBy("doc", "lead").agg(F.struct(F.count("*").alias("shared"), -F.min("share"), -F.col("lead")).alias("order"))
    likely = likely.groupBy("doc").agg(F.max_by("lead", "order").alias("b")).withColumnRenamed("doc", "a")
    star = stored(verified(likely, known, docs, words, percent), "group-links")

    groups = components(star).toDF("doc", "group")
    matrix_rows = stored(places.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc")), "shingle-groups")
    matrix = matrix_rows.groupBy("shingle", "group").agg(F.min("n").alias("least_n"), F.max(F.col("n") - F.col("place")).alias("reach"))
    opened = (
        matrix_rows.join(matrix.withColumnRenamed("group", "other"), "shingle")
        .where((F.col("other") < F.col("group")) & may_link(percent, "n", "place", "least_n", "reach"))
        .select("shingle", F.col("doc").alias("a"), "n", "place", F.col("other").alias("group"))
    )
    inside = matrix_rows.select("shingle", "group", F.col("doc").alias("b"), F.col("n").alias("b_n"), (F.col("n") - F.col("place")).alias("b_reach"))
    sizes = (F.least("n", "b_n") * 100) >= (F.greatest("n", "b_n") * percent)
    pairs = opened.join(inside, ["shingle", "group"]).where(may_link(percent, "n", "place", "b_n", "b_reach") & sizes)
    # What two sets share is at most the shingles met so far and what is left of the shorter rest.
    pairs = pairs.groupBy("a", "b", "n", "b_n").agg(F.count("*").alias("shared"), F.least(F.col("n") - F.max("place"), F.min("b_reach")).alias("rest"))
    pairs = pairs.where((F.col("shared") + F.col("rest") - 1) * (100 + percent) >= percent * (F.col("n") + F.col("b_n"))).select("a", "b")
    links = star.union(verified(pairs, known, docs, words, percent))

    found = components(links).toDF("first", "component_id")
    return (
        known.join(first, "digest", "left")
        .join(found, "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "first", "doc_id").alias("component_id"))
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that agree in at least 90 % of their three-word shingles."""
    return similar_documents(tables.read(spark, folder, "documents"), words=3, percent=90)


def keep_first_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with all their columns, of each group of similar ones only that with the smallest doc_id.

    Rows without a doc_id can't be told apart as documents; all of them stay.
    """
    found = similar_documents(docs, words, percent).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
