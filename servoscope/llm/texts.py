"""Vectorised access to the text columns of Arrow batches.

Text operators that run in tasks read the UTF-8 bytes of a whole batch as one
numpy array instead of making a Python string per document. Everything here
works in slices of bounded size, so a batch of long documents needs no more
memory than a batch of short ones.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACES = (9, 10, 11, 12, 13, 32)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(2026).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the multiplier and of its inverse, grown as longer slices come."""

    up = _powers(_MULTIPLIER, 1)
    down = up

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up = _powers(_MULTIPLIER, n)
            cls.down = _powers(pow(_MULTIPLIER, -1, 2**64), n)
        return cls.up, cls.down


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return (raw[at[0] : at[-1]], at - at[0]) if len(at) else (raw[:0], np.zeros(1, dtype=np.int64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words, the byte at which each starts, and the n + 1 word offsets of the rows."""
    inside = _IS_WORD[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, side="right")))
        low, high = starts[first], ends[last - 1]
        up, down = _Powers.to(int(high - low))
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[low:high]] * up[: high - low], out=total[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return hashes, starts, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of fewer words, one hash of the whole sequence; of none, none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + n])
    return out


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    for part in slices(column):
        data, offsets = column_bytes(part)
        words, _, at = word_hashes(data, offsets)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(shingle_hashes(words[a:b], size))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in consecutive parts of at most ``most`` bytes, or one row if that is longer."""
    _, offsets = column_bytes(column)
    first, n = 0, len(column)
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield column.slice(first, last - first)
        first = last
