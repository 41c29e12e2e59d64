"""Quality rules: counts against a plain count per text, and the frequency of lines on built documents."""

from __future__ import annotations

import re
from collections import Counter

from marketlake.llm import jobs, line_quality
from tests.llm.rows import documents

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_plain_count(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        texts = Counter((r.doc_id, plain_counts(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
        rows = jobs.document_quality(spark, folder).collect()
        assert Counter((r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in rows) == texts
        for r in rows:
            assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
            assert not (r.kept and r.base_failed)


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_furniture_goes_and_depleted_documents_are_rejected(spark):
    menu = "Home About  Contact " + words(900_000, 12)
    rows = [(i, f"{menu}\n{words(i * 100, 30)}", "a", i) for i in range(30)]           # a menu over real text
    rows += [(100 + i, f"{menu.upper()}\n{words(i * 100 + 50, 3)}", "a", i) for i in range(5)]  # little but the menu
    rows += [(200 + i, menu, "b", i) for i in range(3)]                                # rare on this host
    rows += [(300 + i, words(500_000, 40), "a", i) for i in range(60)]                 # copies are not furniture
    docs = documents(spark, rows)
    kept = {r.doc_id for r in line_quality.judge(docs).filter("kept").collect()}
    assert kept == {*range(30), *range(200, 203), *range(300, 360)}
    cleaned = {r.doc_id: r for r in line_quality.clean(docs).collect()}
    assert set(cleaned) == kept
    assert cleaned[3].text == words(300, 30) and cleaned[3].n_chars == len(cleaned[3].text)
    assert cleaned[200].text == menu


def test_menus_that_are_most_of_each_page_are_furniture(spark):
    menu = f"{words(900_000, 60)}\n{words(910_000, 40)}"
    pages = [(i, f"{menu}\n{words(i * 100, 15)}", "a", i) for i in range(60)]
    pages += [(100 + i, f"{menu}\n{words(i * 100 + 10_000, 40)}", "b", i) for i in range(30)] * 2                # each page stored twice
    pages += [(200 + i, f"{words(500_000, 150)} w{i}\n{words(600_000, 50)}", "c", i) for i in range(60)]         # near copies
    pages += [(300 + i, f"{words(500_000, 150)} w{i}\n{words(600_000, 50)}", "d", i) for i in range(60)]
    pages += [(400 + i, f"{words(600_000, 50)}\n{words(i * 100 + 20_000, 60)}", "d", i) for i in range(21)]      # and enough others
    cleaned = {r.doc_id: r.text for r in line_quality.clean(documents(spark, pages)).collect()}
    assert set(cleaned) == {*range(100, 130), *range(200, 260), *range(300, 360), *range(400, 421)}
    assert cleaned[103] == words(10_300, 40) and cleaned[203] == pages[123][1]
    assert cleaned[303] == f"{words(500_000, 150)} w3" and cleaned[403] == words(20_300, 60)


def test_odd_rows(spark):
    rows = [(1, None, None, 0), (2, "", "a", 0), (3, " \n\t ", None, 0), (None, words(0, 20), None, None),
            (4, words(0, 300_000), "a", 5), (4, words(0, 300_000), "a", 5)]
    docs = documents(spark, rows, content="string", furniture="int", row="int", doc="int")
    got = sorted((str(r.doc_id), r.n_words, r.kept) for r in line_quality.judge(docs).collect())
    assert got == [("1", 0, False), ("2", 0, False), ("3", 0, False), ("4", 300_000, True), ("4", 300_000, True), ("None", 20, True)]
    cleaned = line_quality.clean(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == 3
    assert line_quality.clean(docs.limit(0)).count() == 0
