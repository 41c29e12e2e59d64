"""Similar documents against a comparison of all pairs, and on built groups of copies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from marketlake.llm import jobs, shingle_join
from tests.llm.rows import documents


def plain_components(rows, k, percent):
    """(doc_id, shingles, component) of (doc_id, text) rows by comparing every pair that shares a shingle."""
    sets = {}
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().lower().split()]
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    lists = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            lists[x].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    common = Counter((a, b) for ids in lists.values() for a in ids for b in ids if a < b)
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return sorted((i, len(sets[i]), find(i)) for i in sets)


def test_matches_all_pairs_on_the_sample(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in jobs.similar_documents(spark, sf_dir).collect())
    assert got == plain_components(rows, 4, 85)


def test_matches_all_pairs_on_chains_and_shared_passages(spark):
    rng = random.Random(5)
    def word():
        return f"w{rng.randrange(10 ** 6)}"

    passage = [word() for _ in range(30)]
    rows = []
    for group in range(12):
        text = [word() for _ in range(rng.choice([6, 40, 120]))] + passage * (group % 2)
        for _ in range(rng.choice([1, 2, 15])):  # each copy differs a little from the one before it
            text = list(text)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    rows += [(1000 + i, t) for i, t in enumerate(["a b", "A  b", "a b c", "", None, " \n", "a b c d"])]
    docs = documents(spark, [(i, t, "s", 0) for i, t in rows])
    for k, percent in ((4, 85), (5, 80), (2, 50)):
        got = sorted(tuple(r) for r in shingle_join.similar_documents(docs, k, percent).collect())
        assert got == plain_components(rows, k, percent)


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(5, long, "a", 1), (4, long + " end", "a", 1), (7, long, None, None), (7, long, None, None), (None, long, "a", 1),
            (8, None, "a", 0), (9, "", "a", 0), (10, "other words here", "a", 0), (10, "other words here", "a", 0)]
    docs = documents(spark, rows, id="string", doc="int", node="int")
    kept = shingle_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["10", "4", "8", "9", "None"]
    assert shingle_join.without_near_copies(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"w{i}" for i in range(start, start + 40)) for start in (0, 100, 200)]
    docs = documents(spark, [(1, texts[0], "s", 1), (1, texts[1], "s", 1), (1, texts[1], "s", 1), (2, texts[1], "s", 1), (2, texts[2], "s", 1)])
    assert sorted((r.doc_id, r.text) for r in shingle_join.without_near_copies(docs).collect()) == [(1, texts[0]), (1, texts[1]), (2, texts[2])]
