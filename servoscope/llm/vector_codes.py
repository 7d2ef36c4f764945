"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so distances, ties and means are exact and
the codes don't depend on how the rows are spread over tasks.

Codebooks are learned in rounds. Between rounds most parts keep their entry,
and bounds prove it without measuring all distances: with each part the
numbers of its closest entries are stored, in the order of lower bounds on
their distances, and one outer bound for all other entries. When entries
move, bounds shrink by how far. An entry whose bound exceeds the distance to
the present one can't be nearer; the others are measured in integers, and only
if the outer bound fails all entries are. How many entries are listed adapts
to how many were needed in the round before.

A round reads the table of the round before and writes its own in the
shared folder; only the codebooks and their sums meet in one place.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

SCALE = 1024
LISTED = 16
ENOUGH = 0.98
LARGEST = 1 << 24
_STATE = "vec_id bigint, label string, vector array<int>, near array<int>, bounds array<float>, needed array<int>"


def scaled(vectors: DataFrame, identity: str, vector: str, label: str) -> DataFrame:
    """(vec_id, label, vector): components times 1,024, rounded down. Vectors that are null, empty or not wholly finite are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    given = vectors.select(F.col(identity).cast("bigint").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    whole = given.where((F.size("vector") > 0) & F.forall("vector", finite))
    return whole.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of n parts to all entries. Products below 2^53 are exact in floating point, which is faster."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    x, c = parts.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def _below(values: np.ndarray) -> np.ndarray:
    """The values in single precision, never rounded up."""
    return np.nextafter(values.astype(np.float32), np.float32(-np.inf))


def listed(parts: np.ndarray, entries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measure all entries: the numbers of the ``size`` closest, their bounds with the outer one, and the least distance."""
    far = distances(parts, entries)
    row = np.arange(len(parts))
    first = far.argmin(1)
    best = far[row, first]
    if size >= len(entries):
        near = np.argsort(far, axis=1, kind="stable")
        bounds = np.sqrt(far[row[:, None], near])
        return near, _below(np.column_stack([bounds, np.full(len(parts), np.inf)])), best
    far[row, first] = -1
    near = np.argpartition(far, size, axis=1)[:, : size + 1]
    near = near[row[:, None], np.argsort(far[row[:, None], near], axis=1)]
    far[row, first] = best
    return near[:, :size], _below(np.sqrt(far[row[:, None], near])), best


def renewed(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest entries after all entries moved by ``moved``: new lists and bounds, least distances, and how many listed entries were needed."""
    size, row = near.shape[1], np.arange(len(parts))
    lower = np.column_stack([bounds[:, :-1] - moved[near], bounds[:, -1] - moved.max(initial=0)]).astype(np.float64)
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    best = ((parts - entries[near[:, 0]]) ** 2).sum(1)
    needed = (lower <= np.sqrt(best)[:, None] * (1 + 1e-9) + 1e-6).sum(1)
    near, bounds = near.copy(), _below(lower)
    some = np.flatnonzero((needed > 1) & (needed <= size))
    if len(some):
        far = ((parts[some, None, :] - entries[near[some]]) ** 2).sum(2)
        order = np.lexsort((near[some], far))
        at = np.arange(len(some))[:, None]
        near[some] = near[some][at, order]
        best[some] = far[at[:, 0], order[:, 0]]
        exact = np.sqrt(far[at, order])
        bounds[some, :-1] = _below(np.minimum(exact, lower[some, -1:]))
    rest = np.flatnonzero(needed > size)
    if len(rest):
        near[rest], bounds[rest], best[rest] = listed(parts[rest], entries, size)
    return near, bounds, best, needed


def _columns(batch: pa.RecordBatch, name: str, parts: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), parts, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), math.prod(values.shape[1:]))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel(), kind))


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, size: int, last: bool) -> DataFrame:
    """Give every part its nearest entry. ``moved`` is None in the first round, which has no bounds yet; the last one returns codes."""
    shared = rows.sparkSession.sparkContext.broadcast((books, moved))
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            if not len(batch):
                continue
            vectors = _columns(batch, "vector", parts).astype(np.int64)
            if np.abs(vectors).max() > LARGEST:
                raise ValueError(f"vector components must lie within {LARGEST // SCALE} of 0 for exact distances")
            found = []
            for p in range(parts):
                if moved is None:
                    found.append((*listed(vectors[:, p], books[p], size), np.full(len(batch), size)))
                else:
                    near, bounds = _columns(batch, "near", parts)[:, p], _columns(batch, "bounds", parts)[:, p]
                    near, bounds = near[:, :size], np.column_stack([bounds[:, :size], bounds[:, size:].min(1)])
                    found.append(renewed(vectors[:, p], books[p], moved[p], near, bounds))
            near, bounds, best, needed = (np.stack(x, axis=1) for x in zip(*found))
            if last:
                codes = near[:, :, 0].astype(np.uint8).tobytes().hex()
                codes = [codes[k : k + 2 * parts] for k in range(0, len(codes), 2 * parts)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(best.sum(1))], ["vec_id", "label", "code", "error"])
            else:
                state = [_lists(near, pa.int32()), _lists(bounds, pa.float32()), _lists(needed, pa.int32())]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("vec_id", "label", "vector")], *state], ["vec_id", "label", "vector", "near", "bounds", "needed"])

    return rows.mapInArrow(assign, "vec_id bigint, label string, code string, error bigint" if last else _STATE)


def _totals(state: DataFrame, parts: int, entries: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per part and entry the number and sum of its vectors' parts, and how often each number of listed entries was needed."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needed = np.zeros((parts * entries, width + 1), dtype=np.int64), np.zeros(entries + 2, dtype=np.int64)
        for batch in batches:
            if len(batch):
                vectors, near = _columns(batch, "vector", parts), _columns(batch, "near", parts)[:, :, 0]
                needed += np.bincount(_columns(batch, "needed", parts).ravel(), minlength=entries + 2)
                place = (near + np.arange(parts) * entries).ravel()
                order = np.argsort(place, kind="stable")
                values = np.column_stack([np.ones(len(place), dtype=np.int64), vectors.reshape(-1, width)])[order]
                first = np.flatnonzero(np.diff(place[order], prepend=-1))
                sums[place[order][first]] += np.add.reduceat(values, first, axis=0)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), _lists(sums[used], pa.int64())], ["place", "total"])
        used = np.flatnonzero(needed)
        yield pa.RecordBatch.from_arrays([pa.array(-1 - used), _lists(needed[used][:, None], pa.int64())], ["place", "total"])

    partial = state.select("vector", "near", "needed").mapInArrow(add, "place bigint, total array<bigint>")
    rows = partial.groupBy("place").agg(F.array(*[F.sum(F.get("total", F.lit(k))) for k in range(width + 1)]).alias("total")).collect()
    sums, needed = np.zeros((parts * entries, width + 1), dtype=np.int64), np.zeros(entries + 2, dtype=np.int64)
    for place, total in rows:
        if place < 0:
            needed[-1 - place] = total[0]
        else:
            sums[place] = total
    return sums[:, 0].reshape(parts, entries), sums[:, 1:].reshape(parts, entries, width), needed


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes for ``vectors`` (vec_id, label, vector of int, see :func:`scaled`).

    Each of ``parts`` codebooks begins with that part of the vectors with the
    smallest ids, at most 256. A round gives every part its nearest entry
    (ties: the lower number), then moves each entry to the mean of its parts,
    rounded down; unused entries stay. Returns vec_id, code (two hex digits per
    part), error (squared distances summed over the parts), label_error (errors
    summed over equal labels, nulls together) and codebooks_sha256.

    All vectors must be as long as the one with the smallest id; others have
    no code and are left out. If the length doesn't divide by ``parts``, zeros
    are added at the end. Repeated rows and null ids are coded like any other,
    extra columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    known = vectors.select("vec_id", "label", "vector")
    chosen = [r.vector for r in known.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not chosen:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    length = len(chosen[0])
    width = -(-length // parts)
    fill = F.array_repeat(F.lit(0), parts * width - length)
    rows = known.where(F.size("vector") == length).withColumn("vector", F.concat("vector", fill))
    first = np.array([v + [0] * (parts * width - length) for v in chosen if len(v) == length], dtype=np.int64)
    books = first.reshape(len(first), parts, width).transpose(1, 0, 2)
    entries, moved, size = len(first), None, min(LISTED, len(first))
    for _ in range(rounds):
        rows = tables.stored(_assign(rows, books, moved, size, last=False), "vector-codes")
        counts, sums, needed = _totals(rows, parts, entries, width)
        means = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books)
        moved = np.nextafter(np.sqrt(((means - books) ** 2).sum(2)), np.inf)
        books = means
        within = np.cumsum(needed[: size + 1])
        size = max(min(2, size), int(np.searchsorted(within, ENOUGH * within[-1])))
    coded = tables.stored(_assign(rows, books, moved, size, last=True), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the errors they cause."""
    return compress(scaled(tables.read(spark, folder, "embeddings"), "vec_id", "embedding", "label"))
