"""Search for secrets such as passwords and access keys in texts.

Three patterns find the usual forms; their findings always count. Beyond them
every other unbroken run of key characters is a candidate if it has ``LEAST`` of
them, or ``SHORT`` and is no plain word: a digit, a sign or an inner capital is in
it. A convolutional network reads the candidate with its surroundings, long ones
in several windows up to their end, and adds those that look like known findings.

The network learns from all windows of all documents: those of the patterns'
findings (positive) and of every other run (negative), equal ones once. Half of
the windows are shown without what stands before the secret, so that the secret
itself must tell. A third of the secrets, with all their windows, is kept from
training. All of these turn the network's answers into probabilities, and the
threshold is the highest that still finds ``RECALL`` of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .byte_network import ByteNetwork, train_on_all

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?:[A-Za-z0-9+/_.=-]{16,}|(?=[A-Za-z.-]*(?:[0-9+/_=]|(?<=[a-z])[A-Z]))[A-Za-z0-9+/_.=-]{6,})")
KINDS = ("assign", "access", "hex", "model")
LEAST, SHORT = 16, 6
BEFORE, AFTER = 24, 40
RECALL = 0.99
_FOUND = "doc_id bigint, spans array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass
class Scanner:
    """The network, slope and offset that turn its answers into probabilities, and the probability from which a candidate counts."""

    network: ByteNetwork
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    def scores(self, windows: np.ndarray, lookup: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.answers(windows, lookup) - self.offset))

    def answers(self, windows: np.ndarray, lookup: list[np.ndarray]) -> np.ndarray:
        """Log odds of the network to three places, kept within the range in which they tell something."""
        p = np.clip(self.network.probabilities(windows, lookup)[:, 1], 1e-9, 1 - 1e-9)
        return np.round(np.log(p / (1 - p)), 3)

    def calibrate(self, x: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """Fit slope and offset by logistic regression, and choose the threshold by recall, from answers that were given ``counts`` times."""
        positive, negative = counts[labels == 1].sum(), counts[labels == 0].sum()
        target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
        terms = np.stack([x, np.ones_like(x)])
        for _ in range(50):
            p = 1 / (1 + np.exp(-self.slope * x - self.offset))
            curve = (terms * (counts * p * (1 - p))) @ terms.T + 1e-3 * np.eye(2)
            step = np.linalg.solve(curve, terms @ (counts * (p - target)) + 1e-3 * np.array([self.slope - 1, self.offset]))
            self.slope, self.offset = max(0.01, self.slope - float(np.clip(step[0], -1, 1))), self.offset - float(np.clip(step[1], -1, 1))
        order = np.flatnonzero(labels == 1)[np.argsort(x[labels == 1])]
        lowest = x[order[np.searchsorted(np.cumsum(counts[order]), int((1 - RECALL) * positive), side="right")]]
        self.threshold = float(1 / (1 + np.exp(-self.slope * lowest - self.offset)))


def pattern_findings(text: str, runs: list[re.Match]) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the patterns' matches, in order. Long enough keys lie inside ``runs``."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    for run in runs:
        for kind, pattern, least in ((1, ACCESS_KEY, 20), (2, HEX, 24)):
            if run.end() - run.start() >= least:
                found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, *run.span()) if len(m[0]) >= least]
    return sorted(found)


def window(text: str, start: int, context: bool = True) -> np.ndarray:
    """The bytes around a candidate, which always begins at the same place."""
    out = np.zeros(BEFORE + AFTER, dtype=np.uint8)
    if context:
        before = np.frombuffer(text[max(0, start - BEFORE) : start].encode()[-BEFORE:], dtype=np.uint8)
        out[BEFORE - len(before) : BEFORE] = before
    after = np.frombuffer(text[start : start + AFTER].encode()[:AFTER], dtype=np.uint8)
    out[BEFORE : BEFORE + len(after)] = after
    return out


def candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """The patterns' findings, and the runs that touch none of them."""
    runs = list(RUN.finditer(text))
    found = pattern_findings(text, runs)
    free = [r.span() for r in runs if not any(s < r.end() and r.start() < e for s, _, e in found)]
    return found, free


def places(start: int, end: int) -> range:
    """Where the windows of a candidate begin: they follow each other up to ten characters after its end, at least."""
    return range(start, end + 10, AFTER)


def shown_windows(docs: DataFrame) -> DataFrame:
    """(label, secret, window): two windows of each finding of the patterns, and all those of the other runs."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found, free = candidates(text or "")
                for start, kind, end in found:
                    secret = ASSIGNMENT.match(text, start).start(2) if kind == 0 else start
                    key = hashlib.blake2b(text[secret:end].encode(), digest_size=8).digest()
                    rows += [(1, key, window(text, secret).tobytes()), (1, key, window(text, secret, False).tobytes())]
                for k, (start, end) in enumerate(free):
                    key = hashlib.blake2b(text[start:end].encode(), digest_size=8).digest()
                    rows += [(0, key, window(text, at, k % 2 == 0).tobytes()) for at in places(start, end)]
            labels, keys, windows = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(keys, pa.binary()), pa.array(windows, pa.binary())], ["label", "secret", "window"])

    return docs.select("text").mapInArrow(show, "label int, secret binary, window binary")


def answered(rows: DataFrame, scanner: Scanner) -> DataFrame:
    """How often the network gives each answer to the windows of each label."""
    shared = rows.sparkSession.sparkContext.broadcast(scanner)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = shared.value.network.tables()
        for batch in batches:
            if len(batch):
                windows = np.stack([np.frombuffer(w, dtype=np.uint8) for w in batch.column("window").to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(shared.value.answers(windows, lookup), pa.float64())], ["label", "answer"])

    return rows.select("label", "window").mapInArrow(ask, "label int, answer double").groupBy("label", "answer").count()


def fit(docs: DataFrame) -> Scanner | None:
    """Learn from the findings and the other runs of all documents; None without findings or without other runs."""
    held = F.pmod(F.xxhash64("secret"), F.lit(3)) == 0
    shown = tables.stored(shown_windows(docs).distinct().withColumn("held", held), "secret-windows")
    sizes = {(r.label, r.held): r["count"] for r in shown.groupBy("label", "held").count().collect()}
    if len({label for label, _ in sizes}) < 2:
        return None
    # With so few secrets that one side lacks a kind, all serve for both.
    apart = len(sizes) == 4
    learn, kept = (shown.where("not held"), shown.where("held")) if apart else (shown, shown)
    positive, negative = (sum(n for (label, held), n in sizes.items() if label == kind and not (apart and held)) for kind in (1, 0))
    # The rarer kind is repeated until it makes up a third at least.
    copies = F.when(F.col("label") == 1, max(1, -(-negative // (2 * positive)))).otherwise(max(1, -(-positive // (2 * negative))))
    scanner = Scanner(train_on_all(learn.withColumn("copies", copies), ["text", "secret"], epochs=6))
    found = answered(kept, scanner).toArrow().sort_by([("label", "ascending"), ("answer", "ascending")])
    scanner.calibrate(*(found.column(c).to_numpy() for c in ("answer", "label", "count")))
    return scanner


def scan(docs: DataFrame, scanner: Scanner | None) -> DataFrame:
    """One row per document: doc_id and ``spans`` (kind, start, end, score) ordered by start and kind.

    Offsets count code points, ends are exclusive. Findings of the patterns have
    score 1, those of the network (kind ``model``) the probability of their likeliest window. A null text
    is empty. Extra columns are ignored; repeated rows are each scanned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        lookup = known.network.tables() if known else []
        for whole in batches:
            for k in range(0, len(whole), 256):
                batch = whole.slice(k, 256)
                spans, runs, windows = [], [], []
                for row, text in enumerate(batch.column("text")):
                    text = text.as_py() or ""
                    found, free = candidates(text)
                    spans.append([(start, kind, end, 1.0) for start, kind, end in found])
                    for start, end in free if known else ():
                        runs += [(row, start, end)] * len(places(start, end))
                        windows += [window(text, at) for at in places(start, end)]
                best: dict[tuple[int, int, int], float] = {}
                for first in range(0, len(windows), 2048):
                    scores = known.scores(np.stack(windows[first : first + 2048]), lookup)
                    for j in np.flatnonzero(scores >= known.threshold).tolist():
                        best[runs[first + j]] = max(float(scores[j]), best.get(runs[first + j], 0.0))
                for (row, start, end), score in best.items():
                    spans[row].append((start, 3, end, score))
                rows = [[{"kind": KINDS[kind], "start": start, "end": end, "score": score} for start, kind, end, score in sorted(s)] for s in spans]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, _FOUND)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' findings, and all spans as text."""
    docs = tables.read(spark, folder, "documents")
    found = scan(docs, fit(docs))
    counted = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "model")), 256)
    return found.select("doc_id", *map(counted, KINDS[:3]), base.alias("base_sha256"), listed("spans").alias("spans"))
