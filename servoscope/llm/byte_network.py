"""A small convolutional network over bytes, trained and applied in numpy.

Filters of width two, three and four slide over a window of bytes, the largest
answer of every filter is kept (max pooling), and a softmax layer gives a
probability per class. Prediction looks filter answers up in tables of byte
pairs, which takes a few array operations per batch.
"""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 8
UNIT = 2.0**30


@dataclass
class ByteNetwork:
    """Weights: one (width, 256, filters) array per width, the filters' bias, and the softmax layer."""

    classes: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.dense, self.dense_bias]

    def tables(self) -> list[np.ndarray]:
        """Answers of two adjacent filter columns for all 65,536 byte pairs."""
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS).astype(np.float32)
        two, three, four = self.filters
        nothing = np.zeros_like(two[0])
        return [pair(two[0], two[1]), pair(three[0], three[1]), pair(three[2], nothing), pair(four[0], four[1]), pair(four[2], four[3])]

    def answers(self, windows: np.ndarray) -> list[np.ndarray]:
        """Answers of the filters of each width at every position."""
        n = windows.shape[1] - max(WIDTHS) + 1
        return [sum(column[windows[:, j : j + n]] for j, column in enumerate(f)) for f in self.filters]

    def probabilities(self, windows: np.ndarray, lookup: list[np.ndarray]) -> np.ndarray:
        """Class probabilities of each window; ``lookup`` holds the tables of this network."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        here, ahead = pairs[:, :-2], pairs[:, 2:]
        two, three, third, four, fourth = lookup
        answers = [two[here], three[here] + third[ahead], four[here] + fourth[ahead]]
        pooled = np.concatenate([a.max(axis=1) for a in answers], axis=1) + self.bias
        return softmax(np.maximum(pooled, 0) @ self.dense + self.dense_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def begin(classes: list[str], rng: np.random.Generator) -> ByteNetwork:
    """A network that has learnt nothing yet."""
    hidden = FILTERS * len(WIDTHS)
    return ByteNetwork(
        classes,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(hidden),
        rng.normal(0, 0.3, (hidden, len(classes))),
        np.zeros(len(classes)),
    )


def improve(net: ByteNetwork, seen: list[np.ndarray], windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, rate: float = 0.1) -> None:
    """One pass over the windows in gradient steps with adaptive rates (Adagrad, whose squares are in ``seen``), on batches of 32."""
    for rows in np.array_split(order := rng.permutation(len(windows)), max(1, len(order) // 32)):
        batch = windows[rows]
        answers = net.answers(batch)
        pooled = np.concatenate([a.max(axis=1) for a in answers], axis=1) + net.bias
        active = np.maximum(pooled, 0)
        error = softmax(active @ net.dense + net.dense_bias)
        error[np.arange(len(rows)), labels[rows]] -= 1
        error /= len(rows)
        back = (error @ net.dense.T) * (pooled > 0)
        grads = [np.zeros_like(w) for w in net.filters]
        for k, width in enumerate(WIDTHS):
            at = answers[k].argmax(axis=1)
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                np.add.at(grads[k][j], (np.take_along_axis(batch, at + j, axis=1), np.arange(FILTERS)[None, :]), own)
        for w, s, g in zip(net.weights(), seen, [*grads, back.sum(axis=0), active.T @ error, error.sum(axis=0)]):
            s += g * g
            w -= rate * g / np.sqrt(s)


def train(windows: np.ndarray, labels: np.ndarray, classes: list[str], epochs: int = 10, rate: float = 0.1, seed: int = 7) -> ByteNetwork:
    """Fit a network to windows that fit in memory."""
    rng = np.random.default_rng(seed)
    net = begin(classes, rng)
    seen = [np.full_like(w, 1e-6) for w in net.weights()]
    for _ in range(epochs):
        improve(net, seen, windows, labels, rng, rate)
    return net


def train_on_all(rows: DataFrame, classes: list[str], epochs: int = 10, part_rows: int = 16_000, seed: int = 7) -> ByteNetwork:
    """Fit a network to all rows (label, window, copies), however many; a row counts ``copies`` times.

    Rows are dealt by hash into parts of about ``part_rows``. In each pass every
    part starts from the same weights and learns from all its rows; then the
    parts' weights are averaged. They are summed as whole numbers, so
    the result does not depend on the order in which parts end.
    """
    net = begin(classes, np.random.default_rng(seed))
    seen = [np.full_like(w, 1e-6) for w in net.weights()]
    parts = -(-(rows.agg(F.sum("copies")).first()[0] or 0) // part_rows)
    dealt = rows.select("label", "window", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    dealt = dealt.select(F.pmod(F.xxhash64("window", "copy"), F.lit(max(1, parts))).alias("part"), "label", "window")
    dealt = dealt.repartition(max(1, parts), "part")
    for epoch in range(epochs):

        def learn(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
            own, squares = deepcopy((net, seen))
            part = part.sort_by([("window", "ascending"), ("label", "ascending")])
            windows = np.stack([np.frombuffer(w, dtype=np.uint8) for w in part.column("window").to_pylist()])
            improve(own, squares, windows, part.column("label").to_numpy(), np.random.default_rng([seed, epoch, key[0].as_py()]))
            state = np.concatenate([x.ravel().astype(np.float64) for x in (*own.weights(), *squares)])
            return pa.table({"place": np.arange(len(state), dtype=np.int32), "value": np.round(state * UNIT).astype(np.int64)})

        learnt = dealt.groupBy("part").applyInArrow(learn, "place int, value bigint").groupBy("place").agg(F.sum("value").alias("value"), F.count("*").alias("parts"))
        found = learnt.toArrow().sort_by("place")
        state, at = found.column("value").to_numpy() / found.column("parts").to_numpy() / UNIT, 0
        for x in (*net.weights(), *seen):
            x[...] = state[at : at + x.size].reshape(x.shape)
            at += x.size
    return net
