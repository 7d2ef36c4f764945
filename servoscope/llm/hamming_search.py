"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and each segment has an index of its own. Codes
within distance d of a query agree with it up to d // segments bits in at
least one segment. So a query looks up all segment values at distance 0, then
1, 2 and so on, and verifies the codes found there. After radius r every code
closer than segments * (r + 1) has been seen; the search ends when the k-th
best verified distance is below that.

The work is spread over the data: queries go in blocks of ``QUERIES`` to all
partitions, each partition searches the codes it holds, and the partitions'
best k are merged. Equal codes are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

QUERIES = 20_000
HELD = 1 << 18
_FOUND = "code array<bigint>, id bigint, distance int"


def sign_codes(vectors: DataFrame, identity: str, vector: str) -> DataFrame:
    """(id, code): one bit for the sign of each component, in words of 64 bits. Null and empty vectors are left out.

    All codes are as long as that of the longest vector; components that a shorter one lacks count as not positive.
    """
    known = vectors.where(F.col(identity).isNotNull() & (F.size(vector) > 0))
    words = -(-(known.agg(F.max(F.size(vector))).first()[0] or 1) // 64)
    bit = lambda x, k: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), k)).otherwise(F.lit(0).cast("bigint"))
    word = lambda w: F.aggregate(F.transform(F.slice(F.col(vector), 64 * w + 1, 64), bit), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))
    return known.select(F.col(identity).cast("bigint").alias("id"), F.array(*map(word, range(words))).alias("code"))


@dataclass
class SegmentIndex:
    """Indexes of distinct codes, one row of words each: per segment the codes' order by value and where each value begins."""

    codes: np.ndarray
    width: int
    orders: list[np.ndarray]
    starts: list[np.ndarray]

    @staticmethod
    def build(codes: np.ndarray) -> SegmentIndex:
        """Segments are about as wide as the binary logarithm of the number of codes, so few codes share a value."""
        width = next(w for w in (4, 8, 16) if w == 16 or len(codes) <= 1 << w)
        orders, starts = [], []
        for k in range(codes.shape[1] * 64 // width):
            value = _segment(codes, k, width)
            orders.append(np.argsort(value, kind="stable"))
            starts.append(np.searchsorted(value[orders[-1]], np.arange((1 << width) + 1)))
        return SegmentIndex(codes, width, orders, starts)

    def nearest(self, query: np.ndarray, counts: np.ndarray, k: int, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes up to the distance at which ``k`` rows are reached; ``counts`` has the rows per code."""
        seen, bits = np.zeros(len(self.codes), dtype=bool), 64 * len(query)
        places, distances = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for radius, flips in enumerate(masks):
            found = []
            for j, (order, start) in enumerate(zip(self.orders, self.starts)):
                values = int(_segment(query[None], j, self.width)[0]) ^ flips
                low, size = start[values], start[values + 1] - start[values]
                low, size = low[size > 0], size[size > 0]
                if len(low):
                    step = np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
                    found.append(order[step + np.arange(len(step))])
            new = np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)
            new = new[~seen[new]]
            seen[new] = True
            places = np.concatenate([places, new])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)])
            covered = len(self.orders) * (radius + 1) - 1
            rows = np.cumsum(np.bincount(distances, weights=counts[places], minlength=bits + 1))
            if rows[min(covered, bits)] >= k:
                near = distances <= np.searchsorted(rows, k)
                return places[near], distances[near]
        return places, distances


def _segment(codes: np.ndarray, k: int, width: int) -> np.ndarray:
    word, shift = divmod(k * width, 64)
    return ((codes[:, word] >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)


def _search(queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, held = [], [], 0
        for batch in filter(len, batches):
            ids.append(batch.column("id").to_numpy())
            codes.append(batch.column("code").flatten().to_numpy().view(np.uint64).reshape(len(batch), -1))
            held += len(batch)
            if held >= HELD:
                yield from answer(np.concatenate(ids), np.concatenate(codes))
                ids, codes, held = [], [], 0
        if held:
            yield from answer(np.concatenate(ids), np.concatenate(codes))

    def answer(ids: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((ids, *codes.T))
        ids, codes = ids[order], codes[order]
        first = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]).any(axis=1)]))
        counts = np.minimum(np.diff(first, append=len(codes)), k)
        index = SegmentIndex.build(codes[first])
        values = np.arange(1 << index.width)
        masks = [values[np.bitwise_count(values) == r] for r in range(index.width + 1)]
        for query in queries.value:
            places, distances = index.nearest(np.array(query, dtype=np.int64).view(np.uint64), counts, k, masks)
            own = np.concatenate([ids[first[p] : first[p] + counts[p]] for p in places.tolist()])
            far = np.repeat(distances, counts[places])
            best = np.lexsort((own, far))[:k]
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(best), pa.list_(pa.int64())), pa.array(own[best]), pa.array(far[best].astype(np.int32))], ["code", "id", "distance"])

    return search


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries`` (both: id, code), itself left out.

    Returns query_id, rank (from 1), neighbor_id and distance; equally distant
    rows are ranked by id. With fewer than k other rows all are returned, and
    an empty table gives no rows. Ids must be unique. A code is one 64-bit word
    or an array of them, equally many in all codes.
    """
    if codes.schema["code"].dataType.typeName() != "array":
        codes, queries = (df.select("id", F.array(F.col("code").cast("bigint")).alias("code")) for df in (codes, queries))
    queries = tables.stored(queries.select("id", "code"), "search-queries")
    blocks = -(-queries.count() // QUERIES)
    found = codes.sparkSession.createDataFrame([], _FOUND)
    for b in range(blocks):
        wanted = queries.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == b).select("code").distinct()
        shared = codes.sparkSession.sparkContext.broadcast([r.code for r in wanted.collect()])
        found = found.union(codes.select("id", "code").mapInArrow(_search(shared, k + 1), _FOUND))
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "id"))), 1, k + 1)
    best = found.groupBy("code").agg(best.alias("best"))
    others = F.slice(F.filter("best", lambda n: n["id"] != F.col("query_id")), 1, k)
    ranked = queries.withColumnRenamed("id", "query_id").join(best, "code").select("query_id", F.posexplode(others).alias("place", "n"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("neighbor_id"), F.col("n.distance").alias("distance"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their components, of every hundredth one."""
    codes = sign_codes(tables.read(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_codes(codes, codes.where("id % 100 = 0"))
