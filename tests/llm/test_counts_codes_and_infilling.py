"""Token counts, vector codes and infilling examples against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from servoscope.llm import bpe, fill_in_middle, token_counts, vector_codes

DOCUMENT = "doc_id long, text string, n long, output string, n_tokens string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    parts = ["a", "th", "ing", " ", " ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x1f", "\x85", " ", " ", "　", "é", "中文", "\U0001f600", "12", "'s", "'re", "!!", "<|endoftext|>", "́", "<", "M>"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    blob = "".join(rng.choice("abcdefXYZ0123456789+/") for _ in range(400_000))
    return [None, "", " ", "\n\n", "One", "One", "x" * 70_000, blob, blob[:70_000] + "<|endoftext|>9a", "中文。" * 60_000, "word " * 300_000, "a<P>b", "<S>", "x <M>", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, k, "mine", "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", 0, None, None)], DOCUMENT).repartition(5)


def test_counts_equal_the_tokenizer_library(docs, texts):
    from tokenizers import Tokenizer

    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    known = Tokenizer.from_str(spec)
    size = lambda text: len(known.encode(text or "", add_special_tokens=False))
    expected = [(k, len((t or "").encode()), size(t), size(t) > 1024) for k, t in enumerate(texts)]
    found = token_counts.count_tokens(docs, spec).collect()
    assert sorted(map(tuple, (r for r in found if r.doc_id is not None))) == sorted([*expected, expected[4]])
    assert [tuple(r) for r in found if r.doc_id is None] == [(None, 5, size("no id"), False)]


def test_counts_stay_right_when_the_memory_of_pieces_is_full(monkeypatch, texts):
    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    few = [t or "" for t in texts if len(t or "") < 200]
    expected = token_counts.TokenCounter(spec).counts(few)
    monkeypatch.setattr(token_counts, "REMEMBERED", 10)
    counter = token_counts.TokenCounter(spec)
    assert [n for k in range(0, len(few), 50) for n in counter.counts(few[k : k + 50])] == expected


def test_tokenizers_that_change_texts_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(bpe.tokenizer_file("word_bpe_49k.json"))


def infilled(number: int, text: str) -> tuple:
    """The rules of infilling, over a list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{number}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return number, len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return number, len(units), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), output


def test_infilling_cuts_as_a_list_of_units_does(docs, texts):
    from pyspark.sql import functions as F

    made = fill_in_middle.rearranged(docs).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    expected = [infilled(k, t or "") for k, t in enumerate(texts)]
    assert sorted(tuple(r)[:6] for r in made if r.doc_id is not None) == sorted([*expected, expected[4]])
    assert all(r.back == (texts[r.doc_id] or "") for r in made if r.doc_id is not None)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_boundaries_select_from_every_kind_of_container():
    rng = np.random.default_rng(6)
    places = np.concatenate([np.sort(rng.choice(65536, 900, replace=False)), 65536 + np.arange(50, 60_000), 5 * 65536 + np.sort(rng.choice(65536, 30_000, replace=False)), [9 * 65536]])
    found = fill_in_middle.Boundaries.of(places)
    assert [type(c).__name__ for c in found.containers[:3]] == ["SortedPlaces", "Runs", "Bitmap"]
    assert found.size == len(places)
    for k in [0, 1, 899, 900, 901, *rng.integers(0, len(places), 500).tolist(), len(places) - 1]:
        assert found.select(k) == places[k]


def plain_codes(rows: list[tuple], entries: int, parts: int = 4) -> tuple[dict, str]:
    """The rules of the codebooks with whole numbers and all distances."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[k : k + width] for k in range(0, len(v), width)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: {i: [min((far(own[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, own in cut.items()}
    for _ in range(4):
        found = nearest()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = nearest()
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    labels: dict = {}
    for i, _, label in kept:
        labels[label] = labels.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), errors[i], labels[label]) for i, _, label in kept}, digest


@pytest.mark.parametrize(("spread", "listed"), [(0.5, 16), (0.003, 16), (0.5, 2), (900.0, 5)])
def test_codes_equal_those_of_all_distances(spark, monkeypatch, spread, listed):
    monkeypatch.setattr(vector_codes, "LISTED", listed)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, spread, (12, 8))
    vectors = [[float(np.float32(x)) for x in centres[k % 12] + rng.normal(0, spread / 3, 8)] for k in range(700)]
    rows = [(k, v, None if k % 7 == 0 else k % 3) for k, v in enumerate(vectors)]
    rows += [(900 + k, vectors[5], 1) for k in range(40)]
    rows += [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, 1), (-5, [], 1)]
    given = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    found = vector_codes.compress(vector_codes.scaled(given, "vec_id", "embedding", "label"), entries=60).collect()
    expected, digest = plain_codes(rows, 60)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest} and len(found) == len(expected)


def test_empty_tables_and_odd_lengths(spark, docs):
    nothing = docs.limit(0)
    assert token_counts.count_tokens(nothing, bpe.tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert fill_in_middle.rearranged(nothing).count() == 0
    vectors = spark.createDataFrame([(1, [1, 2, 3, 4, 5], "a"), (1, [1, 2, 3, 4, 5], "a"), (None, [0, 0, 0, 0, 0], None), (2, [7], "a")], "vec_id long, vector array<int>, label string")
    assert vector_codes.compress(vectors.limit(0)).count() == 0
    assert sorted(str(r.vec_id) for r in vector_codes.compress(vectors).collect()) == ["1", "1", "None"]


def test_registered_jobs_return_whole_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    given = {r.doc_id: r.text or "" for r in documents.collect()}
    assert token_counts.document_token_counts(spark, folder).count() == documents.count()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in fill_in_middle.document_infilling(spark, folder).collect():
        assert (*tuple(r)[:5], r.output_sha256) == (*infilled(r.doc_id, given[r.doc_id])[:5], sha(infilled(r.doc_id, given[r.doc_id])[5]))
        assert r.restored_sha256 == sha(given[r.doc_id])
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding", "label").collect()]
    expected, digest = plain_codes(rows, 256)
    found = vector_codes.embedding_codes(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected and found[0].codebooks_sha256 == digest
