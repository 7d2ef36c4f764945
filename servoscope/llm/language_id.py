"""Language identification with a byte-level convolutional network.

The network reads windows of 512 bytes and gives each a probability per
language. A document's probabilities are the mean over all of its windows,
weighted by the bytes they hold, so every byte of the text counts.

Training runs in numpy on a bounded sample of labelled documents:
``per_language`` documents of each language, chosen by a hash of their id,
with ``WINDOWS_PER_DOCUMENT`` windows each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tables
from .byte_network import ByteNetwork, train
from .texts import column_bytes, slices

WINDOW = 512
WINDOWS_PER_DOCUMENT = 4
UNDETERMINED = "und"


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded windows covering every row, the row of each window and the bytes it holds."""
    lengths = np.diff(offsets)
    count = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(lengths)), count)
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.zeros(int(first[-1]) * WINDOW, dtype=np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - offsets[:-1], lengths)
    out[np.arange(len(data)) + shift] = data
    held = np.minimum(WINDOW, lengths[row] - (np.arange(len(row)) - first[row]) * WINDOW)
    return out.reshape(-1, WINDOW), row, held


def labelled_windows(docs: DataFrame, learn: Column, per_language: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The bounded training sample: windows, the number of each one's language, and the languages."""
    order = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    known = docs.where(learn & F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    chosen = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= per_language).select("doc_id")
    spots = F.explode(F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOCUMENT)))
    length = F.length("text")
    start = 1 + F.pmod(F.xxhash64("doc_id", "spot"), F.greatest(length - WINDOW, F.lit(1)))
    sample = (
        known.select("doc_id", "lang", "text")
        .join(chosen, "doc_id", "left_semi")
        .withColumn("spot", spots)
        .select("doc_id", "spot", "lang", F.col("text").substr(start.cast("int"), F.lit(WINDOW)).alias("piece"))
        .orderBy("doc_id", "spot")
        .collect()
    )
    languages = sorted({r.lang for r in sample})
    windows = np.zeros((len(sample), WINDOW), dtype=np.uint8)
    for k, r in enumerate(sample):
        piece = np.frombuffer(r.piece.encode()[:WINDOW], dtype=np.uint8)
        windows[k, : len(piece)] = piece
    return windows, np.array([languages.index(r.lang) for r in sample], dtype=np.int64), languages


def fit(docs: DataFrame, learn: Column | None = None, per_language: int = 300) -> ByteNetwork | None:
    """Train on the labelled rows for which ``learn`` holds; None if there are no such rows."""
    windows, labels, languages = labelled_windows(docs, F.lit(True) if learn is None else learn, per_language)
    return train(windows, labels, languages) if len(windows) else None


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, its mean probability.

    A text that is null or holds no letter is ``und`` with score 0, and so is
    every text if there is no network (no labelled row to learn from). Extra
    columns of ``docs`` are ignored; repeated rows are each answered.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = model.value
        lookup = net.tables() if net else []
        for batch in batches:
            names, scores = [], []
            for text, letters in zip_slices(batch.column("text"), batch.column("letters")):
                data, offsets = column_bytes(text)
                best, score = np.zeros(len(text), dtype=np.int64), np.zeros(len(text))
                if net and len(data):
                    windows, row, held = windows_of(data, offsets)
                    total = np.zeros((len(text), len(net.classes)))
                    for k in range(0, len(windows), 256):
                        part = slice(k, k + 256)
                        np.add.at(total, row[part], net.probabilities(windows[part], lookup) * held[part, None])
                    total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                    best, score = total.argmax(axis=1), total.max(axis=1)
                known = letters & (net is not None)
                names += [net.classes[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist())]
                scores.append(np.where(known, np.minimum(score, 1.0), 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(answer, "doc_id bigint, lang_pred string, score double")


def zip_slices(text: pa.Array, other: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    flags, first = other.to_numpy(zero_copy_only=False).astype(bool), 0
    for part in slices(text):
        yield part, flags[first : first + len(part)]
        first += len(part)


def held_out() -> Column:
    """True for the third of the documents that is kept from training, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = tables.read(spark, folder, "documents")
    return predict(docs, fit(docs, ~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, min_score: float = 0.35) -> DataFrame:
    """The documents in a recognised language, with all their columns.

    Dropped are texts without a letter and texts whose best language stays
    below ``min_score``. Learns from all labelled documents of the table; if
    there are none, no language can be told and every document stays. Rows
    with equal ids, or without one, stay if one of them does.
    """
    network = fit(docs)
    if network is None:
        return docs
    found = predict(docs, network).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
    found = found.select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_semi")
