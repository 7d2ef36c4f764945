"""Fill-in-the-middle examples: texts with a stretch moved to the end, to train infilling.

A text is cut between its units, which are words of the letters A to Z and
single other characters. The places where units begin form a compressed set
of integers: per 65,536 bytes of text a container holds them as a sorted
array, a bitmap or runs, whichever is smallest, and containers know how many
places lie before them. The k-th unit is found by a search over the
containers and a selection within one, so a cut costs the same in a text of
any length.

Where a document is cut, and in which form it is written, follows from a hash
of its id alone, so a task that runs again gives the same rows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .texts import column_bytes, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 1 << 16
_WORDS = SPAN // 64
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


class SortedPlaces:
    """Few places: their offsets as they are."""

    def __init__(self, places: np.ndarray) -> None:
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class Bitmap:
    """Dense places: one bit per offset."""

    def __init__(self, places: np.ndarray) -> None:
        bits = np.zeros(SPAN, dtype=bool)
        bits[places] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = int(np.searchsorted(upto, k, side="right"))
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - (int(upto[word - 1]) if word else 0)])


class Runs:
    """Places in unbroken rows: where each row begins, and how many places lie before it."""

    def __init__(self, places: np.ndarray, breaks: np.ndarray) -> None:
        self.before = np.concatenate([[0], breaks]).astype(np.uint16)
        self.starts = places[self.before].astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class Boundaries:
    """A set of ascending places that finds its k-th member."""

    def __init__(self) -> None:
        self.keys: list[int] = []
        self.before: list[int] = []
        self.containers: list[SortedPlaces | Bitmap | Runs] = []
        self.size = 0

    @staticmethod
    def of(places: np.ndarray) -> Boundaries:
        """The set of ascending ``places``."""
        found = Boundaries()
        first, n = 0, len(places)
        while first < n:
            key = int(places[first]) // SPAN
            last = n if places[-1] < SPAN * (key + 1) else int(np.searchsorted(places, SPAN * (key + 1)))
            found._add(key, places[first:last] - SPAN * key)
            first = last
        return found

    def _add(self, key: int, places: np.ndarray) -> None:
        breaks = np.flatnonzero(np.diff(places) != 1) + 1
        as_array, as_bitmap, as_runs = 2 * len(places), SPAN // 8, 4 * (len(breaks) + 1)
        least = min(as_array, as_bitmap, as_runs)
        self.keys.append(key)
        self.before.append(self.size)
        self.containers.append(Runs(places, breaks) if least == as_runs else SortedPlaces(places) if least == as_array else Bitmap(places))
        self.size += len(places)

    def select(self, k: int) -> int:
        """The member with ``k`` members before it."""
        c = bisect_right(self.before, k) - 1
        return SPAN * self.keys[c] + self.containers[c].select(k - self.before[c])


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a unit begins at each byte; ``offsets`` tells where texts begin and end."""
    letter = _IS_LETTER[data]
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    return _BEGINS_CHARACTER[data] & ~inside


def rearranged(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its text prepared for infilling.

    Returns doc_id, n (units), form, prefix_chars, middle_chars (both null if
    plain) and output. Forms: ``psm`` is <P>prefix<S>suffix<M>middle, ``spm`` is
    <S>suffix<P>prefix<M>middle for ``suffix_first_percent`` of the cut texts,
    and ``plain`` is the text itself, for ``plain_percent`` of the documents and
    for texts that are empty or hold a marker. A null text is empty, a null
    doc_id counts as 0 for the hash, rows with equal ids are cut by the same
    hash, and extra columns are ignored.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def cut(number: int | None, data: np.ndarray, starts: np.ndarray) -> tuple:
        text = data.tobytes()
        bounds = Boundaries.of(np.flatnonzero(starts))
        digest = hashlib.sha256(f"{seed}:{number or 0}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        if not text or h3 % 100 >= 100 - plain_percent or any(m in text for m in markers):
            return bounds.size, "plain", None, None, text
        low, high = (bounds.select(k) if k < bounds.size else len(text) for k in sorted((h1 % (bounds.size + 1), h2 % (bounds.size + 1))))
        before, between = (int(np.count_nonzero(_BEGINS_CHARACTER[part])) for part in (data[:low], data[low:high]))
        prefix, middle, suffix = markers[0] + text[:low], markers[2] + text[low:high], markers[1] + text[high:]
        if h4 % 100 < suffix_first_percent:
            return bounds.size, "spm", before, between, suffix + prefix + middle
        return bounds.size, "psm", before, between, prefix + suffix + middle

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for column in slices(batch.column("text")):
                ids, first = batch.column("doc_id").slice(first, len(column)), first + len(column)
                data, offsets = column_bytes(column)
                starts, at = unit_starts(data, offsets), offsets.tolist()
                rows = [cut(number, data[a:b], starts[a:b]) for number, a, b in zip(ids.to_pylist(), at, at[1:])]
                n, form, before, between, output = zip(*rows)
                columns = [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(between, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rearrange, schema)


def restored(output: Column, form: Column) -> Column:
    """The exact text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda k: F.get(parts, F.lit(k))
    in_order = F.when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))
    return F.when(form == "plain", output).otherwise(in_order)


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document prepared for infilling: its cuts, and digests of the output and of the text restored from it."""
    made = rearranged(tables.read(spark, folder, "documents"))
    output, text = F.col("output"), restored(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((output, "output_sha256"), (text, "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
