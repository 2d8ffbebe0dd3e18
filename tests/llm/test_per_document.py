"""Operators that judge each document by itself."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from adledger.llm import host_quality, language_id, license_scan, piece_codec, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello  world", " lead", "trail ", "a\nb\tc", "ｆｕｌｌ ▁ mark", "<s> </s>", "naïve café über straße", "a \x00 b", "word " * 300, "y" * 900 + " z"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_token_counts_equal_the_library(spark, odd_documents, no_documents, library):
    rows = token_counts.count_tokens(odd_documents, MODEL, limit=4).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        n = len(library.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4)
    assert token_counts.count_tokens(no_documents, MODEL).collect() == []
    with open(MODEL, "rb") as file:
        assert token_counts.TokenCounter(file.read()).lengths(TEXTS).tolist() == [len(ids) for ids in library.encode(TEXTS)]


def test_pieces_equal_the_library_and_decode_again(spark, odd_documents, no_documents, library):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for r in piece_codec.encode_documents(odd_documents, MODEL).collect():
        assert r.pieces == library.encode(texts[r.doc_id])
        assert r.round_trip == ("▁" not in texts[r.doc_id])
    assert piece_codec.encode_documents(no_documents, MODEL).collect() == []
    with open(MODEL, "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    ids, counts = codec.encode(TEXTS)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library.encode(TEXTS)


def test_pieces_of_random_and_endless_words_equal_the_library(library):
    with open(MODEL, "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    choices = random.Random(3).choices
    texts = ["".join(choices("abcdeinorst", k=k % 40)) for k in range(3000)]
    texts += ["".join(choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", k=k)) for k in (511, 512, 513, 960, 961, 30_000)]
    texts += ["x" * 5000, "ab" * 3000, "1234567890" * 300, "日本の大きな中国人" * 400]
    ids, counts = codec.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library.encode(texts)


def test_viterbi_finds_the_best_segmentation():
    with open(MODEL, "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    pieces = {"▁": -3.5, "a": -2.25, "b": -2.5, "ab": -3.1, "ba": -3.2, "▁a": -3.3, "bab": -4.4}
    codec.use(list(pieces), np.array(list(pieces.values())), np.arange(len(pieces)))
    names, random_ = list(pieces), random.Random(5)

    def best(word: str) -> float:
        return max((s + best(word[len(p):]) for p, s in pieces.items() if word.startswith(p)), default=-np.inf) if word else 0.0

    words = ["▁" + "".join(random_.choices("ab", k=k)) for k in (1, 3, 3, 6, 9, 9)]
    ids, counts = codec.encode_words(words)
    for word, own in zip(words, np.split(ids, np.cumsum(counts)[:-1])):
        assert "".join(names[i] for i in own) == word
        assert sum(pieces[names[i]] for i in own) == pytest.approx(best(word))


def test_languages_are_learned_and_odd_texts_undetermined(spark, odd_documents, no_documents):
    words = {"aa": "lorem ipsum dolor amet", "bb": "grün schön über müde", "cc": "zzyx qwrt kjhg vbnm"}  # made up
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=20)), lang) for i, lang in enumerate(list(words) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.5 and not found[i].ambiguous for i, _, lang in rows)
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_documents, model).collect()}
    assert all((odd[i].lang_pred, odd[i].score, odd[i].ambiguous) == ("und", 0.0, True) for i in (0, 1, 2, 5))
    empty = language_id.learn_languages(no_documents)
    assert {r.lang_pred for r in language_id.identify_languages(odd_documents, empty).collect()} == {"und"}


def test_codewords_differ_in_several_places():
    for n in (2, 3, 4, 6, 20):
        codes = language_id.codewords(n)
        distance = min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i])
        assert distance >= {2: 1, 3: 2, 4: 4}.get(n, 8)


def _metrics(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_word_counts_equal_a_plain_count(spark, odd_documents, no_documents):
    lines = [(99, "a b c\nd é $$\na b c\n a b c\n\n\na b c|", None, "s0", 0, ""), (98, "x y z x y z x", None, None, 0, "")]
    docs = odd_documents.union(spark.createDataFrame(lines, odd_documents.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = host_quality.judge_hosts(docs, min_words=3).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r[m] for m in host_quality.METRICS) == _metrics(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 3 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert host_quality.judge_hosts(no_documents).collect() == []


def test_a_bad_host_takes_its_good_documents_along(spark):
    good, bad = "a b c d e f", "a"
    rows = [(i, bad if i % 10 else good, "bad") for i in range(200)] + [(1000 + i, good, f"good{i % 9}") for i in range(900)] + [(5000, bad, "small"), (5001, good, "small")]
    kept = {r.doc_id: r.kept for r in host_quality.judge_hosts(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_words=5).collect()}
    assert not any(kept[i] for i in range(200))
    assert all(kept[1000 + i] for i in range(900)) and kept[5001] and not kept[5000]


def test_licenses_are_found_with_small_changes(spark, odd_documents, no_documents):
    text = "Größe eins.\nLicensed under the *Apache* License, Version 2.0.\nAnd then: ALL RIGHTS RESERVED"
    changed = "This work is licensed under the new GNU General Public License, version 3"
    docs = spark.createDataFrame([(1, text), (2, changed), (3, "all rights are not reserved"), (4, None)], "doc_id long, text string")
    found = {(r.doc_id, r.license): r for r in license_scan.scan_licenses(docs).collect()}
    assert set(found) == {(1, "apache-2.0"), (1, "all-rights-reserved"), (2, "gpl-3.0")}
    hit = found[1, "apache-2.0"]
    assert text[hit.start : hit.end] == "Licensed under the *Apache* License, Version 2.0" and hit.coverage == 1.0
    assert license_scan.scan_licenses(odd_documents).collect() == license_scan.scan_licenses(no_documents).collect() == []


def test_licenses_are_found_with_any_word_changed(spark):
    changed = []
    for name, notice in license_scan.NOTICES.items():
        own = re.findall("[A-Za-z0-9]+", notice)
        changed += [(name, " ".join([*own[:i], "changed", *own[i + 1 :]])) for i in range(len(own)) if len(own) - 1 >= 0.8 * len(own)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate([*changed, ("mit", "Released under an MIT License")])], "doc_id long, text string")
    found = {r.doc_id: r.coverage for r in license_scan.scan_licenses(docs).collect()}
    assert len(found) == len(changed) + 1 and min(found.values()) >= 0.8


def test_whole_license_texts_are_found_with_words_missing(spark):
    rows, size = [], len(license_scan.license_templates())
    for i, (name, text) in enumerate(license_scan.license_templates()):
        parts = text.split()
        fewer = [w for k, w in enumerate(parts) if k % 19 != 18] if len(parts) > license_scan.NOTICE_WORDS else parts
        rows += [(i, name, f"Some words before. {text} And after."), (size + i, name, " ".join(["Before:", *fewer, "after"]))]
    docs = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = license_scan.scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((i, name) for i, name, _ in rows)
    assert all(r.coverage == 1.0 for r in found if r.doc_id < size)


def test_a_notice_never_counts_as_that_of_another_license(spark):
    texts = {
        "Released under the Apache License.": [],
        "Licensed under the GNU General Public License, version 1": [],
        "Licensed under CC BY-SA 3.0.": [],
        "SPDX-License-Identifier: EPL-2.0": [],
        "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "Released under the MIT License. Released under the MIT License.": ["mit", "mit"],
        "Released under the terms of the MIT License": ["mit"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def _full_alignment(template, words):
    """Score, matches, first and last word of the best local alignment, all cells filled."""
    nothing = (0, 0, -1, -1)
    above, best = [nothing] * (len(words) + 1), nothing
    for word in template:
        row = [nothing]
        for j, other in enumerate(words):
            score, matches, first, _ = above[j]
            cell = (score + 2, matches + 1, first if matches else j, j) if word == other else nothing
            cell = max(cell, *((c[0] - 1, *c[1:]) for c in (above[j + 1], row[j])))
            row.append(cell)
            best = max(best, cell)
        above = row
    return best[1:]


def test_banded_alignment_equals_a_full_one():
    random = np.random.default_rng(5)
    for _ in range(400):
        template, words = (random.integers(1, 5, random.integers(1, 14)).astype(np.uint64) for _ in range(2))
        width = len(template) + len(words)
        assert license_scan.align(template, words, 1 - len(template), width) == _full_alignment(template.tolist(), words.tolist())
