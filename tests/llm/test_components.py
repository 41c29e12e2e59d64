"""Connected components against a plain search, and what near copies and quality rules leave on disk."""

from __future__ import annotations

import os
import random

import pytest

from marketlake.llm import components as components_module
from marketlake.llm import line_quality, shingle_join
from marketlake.session import checkpoint_dir
from tests.llm.rows import documents


def plain_roots(edges):
    """The least vertex of each vertex's component, without those that are it themselves."""
    root = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for u, v in edges:
            low = min(root[u], root[v])
            changed |= root[u] != low or root[v] != low
            root[u] = root[v] = low
    return sorted((x, r) for x, r in root.items() if x != r)


@pytest.mark.parametrize("sent", [0, 1000])
def test_components_match_a_plain_search(spark, monkeypatch, sent):
    monkeypatch.setattr(components_module, "MAX_SENT_IDS", sent)
    rng = random.Random(3)
    path = rng.sample(range(1000, 2000), 60)
    edges = [*zip(path, path[1:]), *((5000, i) for i in range(3000, 3040)), *((rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(80)), (7, 7), (7, 8), (8, 7)]
    found = components_module.components(spark.createDataFrame(edges, "u long, v long"))
    assert sorted(tuple(r) for r in found.collect()) == plain_roots(edges)
    none = components_module.components(spark.createDataFrame([(1, 1)], "u long, v long"))
    assert none.count() == 0


def tables_left(spark, make):
    """The names of the stored tables that there are after ``make`` and weren't before."""
    top = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "jobs")

    def tables():
        return {(name, run) for name in (os.listdir(top) if os.path.isdir(top) else []) for run in os.listdir(os.path.join(top, name))}
    before = tables()
    make()
    return sorted(name for name, _ in tables() - before)


def test_only_tables_that_the_result_reads_stay_on_disk(spark):
    # Made-up documents: near copies of one text, and others that share a line.
    long = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join([*long[:i], f"x{i}", *long[i + 1:]]), "s", 1) for i in range(30)]
    shared = [(100 + i, " ".join(f"t{i}_{j}" for j in range(30)) + "\nsubscribe to our letter", "s", 1) for i in range(30)]
    docs = documents(spark, copies + shared)
    assert tables_left(spark, lambda: shingle_join.similar_documents(docs)) == ["components", "shingle_nodes", "shingle_prefixes"]
    assert tables_left(spark, lambda: line_quality.judge(docs)) == ["furniture_lines", "line_quality"]
