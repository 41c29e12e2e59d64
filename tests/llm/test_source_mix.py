"""Mixing: targets against a plain water filling, and what is taken against the targets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from marketlake.llm import jobs, source_mix
from tests.llm.rows import documents


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        per = left / sum(weight[s] for s in free)
        over = {s for s in free if per * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: per * weight[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_targets_and_taken_words(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
        size = defaultdict(int)
        for r in rows:
            size[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        want = plain_targets(size)
        source = {r.doc_id: r.source for r in rows}
        got, taken = jobs.source_mix_plan(spark, folder).collect(), Counter()
        assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in rows)
        for r in got:
            taken[source[r.doc_id]] += r.taken
            assert r.source_size == size[source[r.doc_id]]
            assert r.target == pytest.approx(want[source[r.doc_id]])
            assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        longest = max(r.size for r in got)
        assert all(abs(taken[s] - want[s]) <= longest for s in want)
        again = jobs.source_mix_plan(spark, folder).collect()
        assert sorted(map(str, again)) == sorted(map(str, got))


def test_limits_and_odd_rows(spark):
    rows = [(i, "one two three four", "big", 1) for i in range(300)] + [(900, "a b", "small", 1), (901, None, None, None), (902, "", "empty", 0)]
    docs = documents(spark, rows, key="string", place="int", copies="int")
    got = {r.doc_id: r for r in source_mix.mix(docs).collect()}
    assert (got[900].target, got[900].taken) == (6.0, 6) and got[901].target == 0.0
    assert sum(r.taken for i, r in got.items() if i < 300) == pytest.approx(1196, abs=4)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in got.values())
    assert source_mix.mix(docs.limit(0)).count() == 0 and source_mix.mixed_documents(docs.limit(0)).count() == 0
    assert source_mix.mix(docs.filter("doc_id > 900")).agg({"taken": "sum"}).first()[0] == 0
