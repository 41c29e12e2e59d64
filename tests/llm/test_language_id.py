"""Language identification: sums over all segmentations, accuracy on texts kept from learning, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm import jobs, language_id
from marketlake.llm.words import _BYTE_CODE, sequence_hash


def hashes(pieces):
    ends = np.cumsum([len(p) for p in pieces])
    return sequence_hash(_BYTE_CODE[np.frombuffer(b"".join(pieces), np.uint8)], ends - [len(p) for p in pieces], ends)


def ways(word, chance):
    """Every way to cut a word into pieces, with its probability."""
    if not word:
        yield [], 1.0
    for n in range(1, len(word) + 1):
        if word[:n] in chance:
            for rest, p in ways(word[n:], chance):
                yield [word[:n], *rest], chance[word[:n]] * p


def test_forward_pass_equals_the_sum_over_all_ways():
    pieces = [b" ", b"a", b"b", b"c", b"ab", b"bc", b" a", b"abc", b" abc"]
    order = np.argsort(hashes(pieces))
    chance = dict(zip(pieces, np.random.default_rng(3).dirichlet(np.ones(len(pieces)))))
    chances = np.array([chance[pieces[i]] for i in order])
    words = [b" abcab", b" abc", b" cab", b" b"]
    lattice = language_id.Lattice(hashes(pieces)[order], language_id._filter(hashes(pieces)), words)
    got = lattice.whole(lattice.forward(chances[:, None]))[:, 0]
    assert got == pytest.approx([sum(p for _, p in ways(w, chance)) for w in words])

    counts = np.array([3.0, 1.0, 2.0, 5.0])
    expected = dict.fromkeys(pieces, 0.0)
    for word, n, total in zip(words, counts, got):
        for way, p in ways(word, chance):
            for piece in way:
                expected[piece] += n * p / total
    assert lattice.expected(chances, counts) == pytest.approx([expected[pieces[i]] for i in order])


def test_texts_kept_from_learning(spark, sf_dir):
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf_dir).join(known, "doc_id").collect()
    assert len(rows) == known.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 200 and np.mean([r.lang == r.lang_pred for r in held_out]) > 0.98


def test_odd_rows(spark):
    english, german = "the cat and the dog sat on the mat ", "der hund und die katze auf der matte "
    learn = spark.createDataFrame([(i, text * 5, lang) for i in range(20) for text, lang in ((english, "en"), (german, "de"))] + [(99, "x", None), (98, None, "en")],
                                  "doc_id long, text string, lang string")
    model = language_id.learned(learn, language_id.vocabulary_path())
    assert model.languages == ["de", "en"]
    texts = [english, german.upper(), None, "", " 12, 34!", "“…”", "the", "und der " * 200_000, "the" * 50_000, "日本語のテキスト", english, english]
    docs = spark.createDataFrame([(i % 11, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, lang_pred string")
    got = language_id.predicted(docs, model).collect()
    assert [r.lang_pred for r in got[:9]] == ["en", "de", "und", "und", "und", "und", "en", "de", "en"]
    assert [r.score for r in got[2:6]] == [0, 0, 0, 0] and got[0].score > 0.99
    assert len(got) == len(texts) and got[9].lang_pred in model.languages and got[10][1:] == got[11][1:]
    assert language_id.predicted(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    got = language_id.predicted(docs, language_id.learned(docs, language_id.vocabulary_path())).collect()
    assert [tuple(r) for r in got] == [(1, "und", 0.0)]
