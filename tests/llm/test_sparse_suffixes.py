"""Repeated passages against a plain search for repeated runs of 50 words."""

from __future__ import annotations

from collections import defaultdict

from marketlake.llm import jobs, sparse_suffixes
from tests.llm.rows import documents

MIN = 50


def plain_words(rows):
    """(doc_id, word) of all words in runs of 50 words that occur in more than one place."""
    places = defaultdict(set)
    for i, text in rows:
        words = (text or "").encode().split()
        for j in range(len(words) - MIN + 1):
            places[b" ".join(words[j:j + MIN])].add((i, j))
    return {(i, j + k) for at in places.values() if len(at) > 1 for i, j in at for k in range(MIN)}


def found_words(found):
    return {(r.doc_id, k) for r in found for k in range(r.first_word, r.end_word)}


def test_matches_plain_search_on_the_sample(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    got, want = found_words(jobs.repeated_passages(spark, sf_dir).collect()), plain_words(rows)
    assert got == want


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_passages_that_hold_most_of_a_common_notice(spark):
    notice = words(10_000, 45)
    rows = [(i, f"{words(i * 1000 + 10 ** 6, 40)} {notice} {words(i * 1000 + 10 ** 6 + 500, 40)}", "s", 1) for i in range(2000)]
    for i in range(60):  # pairs that share 10 words before the notice, or 5 on either side, too
        before, after = (words(20_000 + i * 100, 10), "") if i % 2 else (words(20_000 + i * 100, 5), words(20_050 + i * 100, 5))
        rows += [(5000 + 2 * i + j, f"{words(i * 1000 + j * 500 + 10 ** 7, 40)} {before} {notice} {after} {words(i * 1000 + j * 500 + 10 ** 7 + 100, 40)}", "s", 1)
                 for j in range(2)]
    found = sparse_suffixes.repeated_passages(documents(spark, rows)).collect()
    assert found_words(found) == plain_words((i, text) for i, text, *_ in rows)
    assert {(r.doc_id, r.first_word, r.end_word) for r in found if r.repeated} == {(5001 + 2 * i, 40, 95) for i in range(60)}


def test_each_passage_stays_once(spark):
    shared, short = words(10_000, 60), words(20_000, 49)
    rows = [(i, f"{words(i * 1000 + 10 ** 6, 80)}\n{shared}\n{words(i * 1000 + 10 ** 6 + 500, 30)} {short}", "s", 1) for i in range(40)]
    rows += [(100, words(0, 70), "s", 1), (101, words(0, 70), "s", 1), (102, f"{shared} {words(500, 9)} {shared}", "s", 1), (103, "same " * 500, "s", 1)]
    rows += [(None, shared, "s", 1), (104, None, "s", 0), (105, "", None, 0), (106, words(3 * 10 ** 6, 200_000), "s", 1), (106, words(3 * 10 ** 6, 200_000), "s", 1)]
    docs = documents(spark, rows, version="int", cuts="string", doc="int", at="int")
    found = sparse_suffixes.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found if r.repeated and r.doc_id < 100} == {(i, 80, 140) for i in range(1, 40)}
    assert {r.doc_id for r in found} == {*range(40), 100, 101, 102, 103}
    left = sparse_suffixes.without_repeats(docs)
    assert left.columns == docs.columns
    texts = defaultdict(list)
    for r in left.collect():
        texts[r.doc_id].append(r.text)
    assert texts[0] == [rows[0][1]] and texts[100] == [words(0, 70)] and 101 not in texts
    assert texts[102][0].split() == words(500, 9).split() and 50 <= len(texts[103][0].split()) < 120
    assert len(texts[106]) == 2 and texts[104] == [None] and texts[105] == [""] and texts[None] == [shared]
    assert not plain_words([(i, t[0]) for i, t in texts.items() if i not in (None, 103)])
    assert sparse_suffixes.without_repeats(docs.limit(0)).count() == 0
