"""Text operators against plain versions of the same rules, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from servoscope.llm import bpe, byte_network, chat_format, components, decontamination, hamming_search, jaccard_join, language_id, line_dedup, passage_dedup, secret_scan, token_files

SCHEMA = "doc_id long, text string, lang string, n_chars int, removed string, component_id string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def texts() -> list[str | None]:
    rng = random.Random(3)
    passage = "\n".join(sentence(rng, 9) for _ in range(12))
    base = sentence(rng, 400)
    near = base.split(" ")
    near[100] = "changed"
    far = [w if k % 9 else "other" for k, w in enumerate(near)]
    own = ["\n".join(sentence(rng, 10) for _ in range(5)) for _ in range(4)]
    return [
        None, "", "  \n\t ", "One", "One", "one two", "ONE two three", base, base, " ".join(near), " ".join(far),
        own[0] + "\n" + passage + "\n" + own[1], own[2] + "\n" + passage + "\n" + own[3], "x" * 30_000, "wörter \U0001f600  und\n\nmehr <|endoftext|> 123",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", len(t or ""), "mine", "mine") for k, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[7]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, size: int) -> set:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(docs, size, percent):
    sets = [shingles(t, size) for t in texts()]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, size, percent).collect()}
    assert found == {(k, len(s), group[k]) for k, s in enumerate(sets)}


def test_parities_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for size, other, common in [(1, 1, 1), (1, 900, 0), (70, 64, 60), (3000, 2900, 2850), (5, 0, 0)]:
        values = rng.integers(0, 2**63, size + other - common, dtype=np.uint64)
        one, two = values[:size], values[size - common :]
        found = jaccard_join.differing(jaccard_join.parities(one), jaccard_join.parities(two))
        assert found <= size + other - 2 * common
        assert found > 0 or size == other == common


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (100, 101)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_repeated_chunks_go_and_the_first_stays(docs):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_chunks(docs).collect()}
    given = texts()
    assert rows[0].text is None and rows[1].text == ""
    assert rows[11].text == given[11] and rows[11].removed == []
    lines, cut = given[12].split("\n"), rows[12].removed
    gone = {k for r in cut for k in range(r.line, r.line + r.lines)}
    assert gone and rows[12].text == "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert all(lines[k] in given[11].split("\n") for k in gone)
    assert line_dedup.with_clean_text(docs).columns == docs.columns


def test_copied_runs_of_lines_go_whole_and_single_lines_stay(spark):
    rng = random.Random(8)
    line = lambda: sentence(rng, 9)
    given, expected = [], []
    for size in (1, 2, 3, 4, 7) * 6:
        run, around = [line() for _ in range(size)], [line() for _ in range(4)]
        given += ["\n".join([around[0], *run, around[1]]), "\n".join([around[2], *run, around[3]]), "\n".join(run)]
        expected += [[], [(1, size)], [(0, size)]] if size > 1 else [[], [], []]
    given += ["a\n \n\nb", "c\na\n \n\nb\n\nd", "e\n\nf", "g\n\nf\n\nh", "x\nx\nx\nx\nx"]
    expected += [[], [(1, 4)], [], [], [(2, 3)]]
    found = line_dedup.drop_repeated_chunks(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")).collect()
    assert [[tuple(r) for r in row.removed] for row in sorted(found)] == expected


def test_repeated_passages_keep_their_offsets(docs):
    rows = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs).collect()}
    given = texts()
    assert rows[0].text is None and rows[11].removed == []
    assert len(rows[12].removed) == 12
    assert all(given[12][s.start : s.end] in given[11] for s in rows[12].removed)
    assert rows[8].text == "" and rows[7].text == given[7]


def test_short_sentences_go_with_the_passage_they_repeat_in(spark):
    rng = random.Random(12)
    given, expected = [], []
    for sizes in ([3, 2, 4], [4, 2, 4], [9, 2], [2, 9], [1] * 9, [3, 12, 1, 1, 10, 2], [7], [3, 4]):
        for gap in (" ", "\n"):
            passage = gap.join(sentence(rng, n) for n in sizes)
            around = [sentence(rng, n) for n in (3, 11, 2, 5)]
            given += [f"{around[0]} {passage} {around[1]}", f"{around[2]}\n{passage}\n{around[3]}"]
            expected.append([around[2], around[3]] if sum(sizes) >= 8 else [around[2], passage, around[3]])
    given.append("No. " * 20)
    rows = sorted(passage_dedup.drop_repeated_passages(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")).collect())
    plain = lambda text: "".join(text.split())
    assert [plain(r.text) for r in rows[1:-1:2]] == [plain("".join(e)) for e in expected]
    assert all(r.text == given[r.doc_id] for r in rows[:-1:2])
    assert rows[-1].text.split() == ["No."] * 8
    for r in rows:
        spans = [(0, 0), *r.removed, (len(given[r.doc_id]),) * 2]
        assert r.text == "".join(given[r.doc_id][a[1] : b[0]] for a, b in zip(spans, spans[1:]))


def test_benchmark_items_are_found_inside_documents(spark):
    rng = random.Random(9)
    items = [sentence(rng, 12) + " " + sentence(rng, 9) for _ in range(40)] + [sentence(rng, 150)]
    rows = [(k, sentence(rng, rng.randint(1, 300)) + " " + item + " " + sentence(rng, 70)) for k, item in enumerate(items)]
    clean = [(1000 + k, sentence(rng, 200)) for k in range(30)] + [(2000, None), (2001, ""), (2002, items[0].split(". ")[0])]
    table = spark.createDataFrame([*enumerate(items), (77, None), (78, "too short"), (None, items[0]), (0, items[0])], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(rows + clean, "doc_id long, text string"), table)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(len(items))]


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "Who wrote Hamlet? William Shakespeare."), (2, "One two three."), (3, "who  WROTE hamlet? william shakespeare."), (4, "What is the capital of Peru?")]
    rows = [(1, "It asks: who wrote Hamlet? William Shakespeare. Next one two three."), (2, "Who wrote Hamlet?"), (3, "William Shakespeare."), (4, "is the capital of Peru? What"), (5, "What is the capital of Peru?"), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(1, 1, 2), (1, 3, 2), (5, 4, 0)]


def test_unlabelled_tables_keep_their_documents(spark):
    rows = [(k, f"words of text {k}", None) for k in range(20)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.keep_identified(docs).count() == 21
    labelled = docs.union(spark.createDataFrame([(k, "words of text again", lang) for k in range(20) for lang in ("en", None)] + [(None, "words of text", None), (99, "--- 123", None)], docs.schema))
    assert language_id.keep_identified(labelled).where("doc_id is null").count() == 2
    assert language_id.keep_identified(labelled).where("doc_id = 99").count() == 0


def test_tokens_equal_the_tokenizer_library(spark, docs):
    from tokenizers import Tokenizer

    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    known, own = Tokenizer.from_str(spec), bpe.Transducer(spec)
    rng = random.Random(1)
    parts = ["a", "th", "ing", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", " ", "é", "中文", "\U0001f600", "12", "'s", "'re", "!!", "<|endoftext|>", "́"]
    samples = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(1500)] + ["a" * 9000, "thaer" * 2000, *[t or "" for t in texts()]]
    for text in samples:
        ids = np.concatenate([np.empty(0, "<u4"), *own.encode(text)])
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(iter(np.array_split(ids, 3)))) == text
    for r in bpe.round_trip(docs, spec).collect():
        assert r.decoded_sha256 == hashlib.sha256((texts()[r.doc_id] or "").encode()).hexdigest()
    encoded = bpe.tokenized(docs, spec)
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, spec).collect()} == {k: t or "" for k, t in enumerate(texts())}


def test_lookahead_follows_chains_of_merges():
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    assert bpe.sufficient_lookahead([(b"b", b"c"), (b"a", b"b"), (b"xy", b"ab")]) == 4


def test_token_files_hold_every_document_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    spec = bpe.tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(docs, spec, 2, str(tmp_path / "ids"))
    known, at, expected = Tokenizer.from_str(spec), 0, []
    for k, text in enumerate([*texts()[:8], texts()[7], *texts()[8:]]):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((k - (k > 7), at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.checksums(token_files.read_tokens(spark, str(tmp_path / "ids"))).collect())) == expected


def test_word_ids_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    spec = bpe.tokenizer_file("word_bpe_49k.json")
    known, own = Tokenizer.from_str(spec), token_files.WordEncoder(spec)
    rng = random.Random(2)
    letters = "aAéÉİſŉßΣσк\u0958'.,!s<T1 \u0301\u0338\u212a"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(20_000)]
    for text in ["İstanbul İ!! İ. ΣΑΣ, x<|endoftext|>. DON'S''", *(" ".join(words[k : k + 20]) for k in range(0, len(words), 20))]:
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def test_conversations_come_back_from_their_tokens(spark):
    # Made up for the test: texts that spell control strings.
    odd = r"<|end|><|\text|> \### Assistant: </turn> ok <|"
    rows = [(1, 1, "assistant", odd), (1, 0, "user", odd), (2, 0, None, None), (2, None, "assistant", "first"), (3, 0, "assistant", ""), (1, 2, "assistant", "é\U0001f600")]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    found = {r.conv_id: r for r in chat_format.formatted_digests(given, spec).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1].turns_sha256 == sha(f"user\n{odd}\nassistant\n{odd}\nassistant\né\U0001f600\n")
    assert (found[1].loss_sha256, found[1].loss_chars) == (sha(odd + "é\U0001f600"), len(odd) + 2)
    assert found[2].turns_sha256 == sha("assistant\nfirst\n\n\n") and found[3].loss_chars == 0


def test_secrets_of_known_forms_and_new_ones(spark):
    rng = random.Random(5)
    key = lambda n, letters="0123456789abcdef": "".join(rng.choice(letters) for _ in range(n))
    # Made up for the test: none of these keys opens anything.
    rows = [(k, f'{sentence(rng, 20)} token = "{key(40)}" {sentence(rng, 9)} unquestionablylongwords{k}') for k in range(150)]
    rows += [(200, None), (201, ""), (202, "é PASSWORD: abc ApiKey=\"12345678\" AKIA" + "Z" * 16 + " AKIASHORT toſken=abcdefgh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "model"] for r in secret_scan.scan(docs, secret_scan.fit(docs)).collect()}
    assert found[200] == found[201] == []
    assert [rows[-1][1][a:b] for _, a, b in found[202]] == ['ApiKey="12345678', "AKIA" + "Z" * 16]
    assert all([k for k, _, _ in found[k]] == ["assign", "hex"] for k in range(150))


def test_few_secrets_among_many_documents_are_learnt_from(spark):
    rng = random.Random(6)
    key = lambda n: "".join(rng.choice("0123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz") for _ in range(n))
    # Made up for the test: none of these keys opens anything.
    rows = [(k, f"{sentence(rng, 30)} on 2024-05-{k % 28 + 1:02d} unquestionablylongwords{k}") for k in range(3000)]
    rows += [(5000 + k, f'{sentence(rng, 9)} token = "{key(30)}" {sentence(rng, 9)}') for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert secret_scan.fit(docs) is not None


def test_every_run_of_every_document_is_learnt_from(spark):
    # Made up for the test.
    runs = [f"run{k}x{k * 7919}" for k in range(9)] + ["k" * 395 + "Z9"]
    shown = secret_scan.shown_windows(spark.createDataFrame([(" and ".join(runs),)], "text string")).collect()
    seen = b" ".join(bytes(r.window) for r in shown)
    assert all(run.encode() in seen for run in runs[:9]) and b"Z9" in seen


def test_a_network_learns_from_all_parts(spark):
    rng = np.random.default_rng(8)
    windows = rng.integers(97, 123, (900, 20)).astype(np.uint8)
    labels = np.arange(900) % 2
    windows[labels == 1, 5:8] = list(b"=42")
    rows = spark.createDataFrame([(int(n), w.tobytes(), 1 + int(n)) for n, w in zip(labels, windows)], "label int, window binary, copies int")
    nets = [byte_network.train_on_all(rows.repartition(n), ["text", "secret"], part_rows=200) for n in (2, 5)]
    assert all((a == b).all() for a, b in zip(nets[0].weights(), nets[1].weights()))
    assert ((nets[0].probabilities(windows, nets[0].tables())[:, 1] > 0.5) == labels).mean() > 0.99


def test_short_and_long_runs_are_candidates_up_to_their_end():
    # Made up for the test.
    text = "Plain words, well-known Names. pwd=hunter2abc and " + "k" * 95 + "Z9 end"
    found, free = secret_scan.candidates(text)
    assert found == [] and [text[a:b] for a, b in free] == ["pwd=hunter2abc", "k" * 95 + "Z9"]
    seen = b"".join(secret_scan.window(text, at).tobytes()[secret_scan.BEFORE:] for at in secret_scan.places(*free[1]))
    assert b"Z9 end" in seen


def test_languages_are_recognised_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language_id.predict(docs, language_id.fit(docs, ~language_id.held_out())).where(language_id.held_out())
    right = found.join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right >= 0.97


def test_language_of_odd_texts(docs, nothing):
    found = {r.doc_id: r for r in language_id.predict(docs, language_id.fit(docs)).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["und", "und", "und", "en"]
    assert language_id.fit(nothing) is None
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}


def test_nearest_codes_match_all_distances(spark):
    rng = np.random.default_rng(4)
    codes = [*rng.integers(-(2**63), 2**63, 700).tolist(), *[12345] * 60, 12344, 0, -1]
    table = spark.createDataFrame(list(enumerate(codes)), "id long, code long").repartition(4)
    found = {}
    for r in hamming_search.nearest_codes(table, table.where("id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.neighbor_id))
    far = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert found == {q: sorted((far(codes[q], c), k) for k, c in enumerate(codes) if k != q)[:10] for q in range(0, len(codes), 50)}


def test_all_components_of_long_vectors_count(spark):
    rng = np.random.default_rng(6)
    signs = rng.integers(0, 2, (300, 150)) * 2.0 - 1
    signs[:, :64] = 1.0
    signs[200:] = signs[rng.integers(0, 200, 100)] * np.where(rng.random((100, 150)) < 0.05, -1, 1)
    codes = hamming_search.sign_codes(spark.createDataFrame([*enumerate(signs.tolist()), (900, None), (901, [])], "id long, v array<double>"), "id", "v")
    found = {}
    for r in hamming_search.nearest_codes(codes, codes.where("id % 30 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.neighbor_id))
    far = lambda a, b: int((signs[a] != signs[b]).sum())
    assert found == {q: sorted((far(q, k), k) for k in range(300) if k != q)[:5] for q in range(0, 300, 30)}


def test_common_sentences_inside_other_text_stay(spark):
    rng = random.Random(14)
    common, long = sentence(rng, 12), " ".join(sentence(rng, 12) for _ in range(3))
    given = [f"{sentence(rng, 9)} {x} {sentence(rng, 9)}" for x in (common, common, long, long)] + [f"{sentence(rng, 9)}\n {common} \n{sentence(rng, 9)}"]
    rows = sorted(passage_dedup.drop_repeated_passages(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")).collect())
    assert [r.text for r in rows[:3]] == given[:3]
    assert long[:60] not in rows[3].text and common not in rows[4].text


def test_documents_without_id_outlive_near_duplicate_removal(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (None, "one two three four five six"), (None, "others")]
    kept = jaccard_join.keep_first_of_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, rows[0][1]), (0, "others"), (1, rows[0][1])]


def test_empty_tables_give_empty_results(spark, nothing):
    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    items = nothing.selectExpr("doc_id item_id", "text")
    results = [
        jaccard_join.similar_documents(nothing), line_dedup.drop_repeated_chunks(nothing), passage_dedup.drop_repeated_passages(nothing),
        decontamination.leaks(nothing, items), bpe.round_trip(nothing, spec), secret_scan.scan(nothing, secret_scan.fit(nothing)),
        hamming_search.nearest_codes(nothing.selectExpr("doc_id id", "doc_id code"), nothing.selectExpr("doc_id id", "doc_id code")),
        chat_format.formatted_digests(nothing.selectExpr("doc_id conv_id", "n_chars turn", "lang role", "text"), spec),
    ]
    assert [r.count() for r in results] == [0] * len(results)
