"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marketlake.llm import collocations


def expected(rows, least, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                longer[lang, words[i:i + k]] = max(longer[lang, words[i:i + k]], a)
    found = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in longer or 100 * longer[lang, words] < 80 * a:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, x, y, sizes[lang], -score)
                  for lang, phrases in found.items() for i, (score, a, p, x, y) in enumerate(sorted(phrases)[:top], 1))


def found(spark, rows, least, top, budget):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "2 AS path", "3 AS word")
    return sorted(map(tuple, collocations.collocations(docs, least, top, budget=budget).collect()))


@pytest.mark.parametrize("budget", [150, 2_000_000])
def test_made_up_texts(spark, monkeypatch, budget):
    draw = random.Random(5)
    words = ["the", "The", "of", "a", "É", "é", "x" * 300, "naïve", "1.5", "b\tc", "d,", "e\n", "f."]
    rows = [(" ".join(draw.choices(words, [40, 5, 20, 9, 5, 5, 3, 5, 3, 3, 4, 3, 3], k=draw.randrange(60))), draw.choice(["en", "en", "de", "und", None])) for _ in range(400)]
    rows += [(None, "en"), ("", "fr"), (None, None), (" ,. ", "es")]
    monkeypatch.setattr(collocations, "_SORTED_AT_ONCE", 700)
    want = expected(rows, 5, 40)
    assert len(want) > 100
    assert found(spark, rows, 5, 40, budget) == want


def test_one_long_text_with_a_very_long_word(spark):
    rows = [("of the sea " * 40_000 + "z" * 200_000 + " of the " + "z" * 200_000 + " of the", "en")]
    assert found(spark, rows, 2, 50, 100_000) == expected(rows, 2, 50)


def test_given_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == expected(rows, 30, 2000)


def test_counts_beyond_64_bits_of_product(spark):
    got = spark.sql("SELECT (CAST(4000000000000000 AS DECIMAL(20, 0)) * 2000000) DIV (CAST(4000000000000001 AS DECIMAL(20, 0)) + 4000000000000000) AS score")
    assert got.first().score == 2_000_000 * 4 * 10 ** 15 // (8 * 10 ** 15 + 1)


def test_no_documents(spark):
    assert found(spark, [], 2, 10, 100) == []
