"""The manifest against a plain computation of the same trees."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from marketlake.llm import merkle_manifest as mm
from tests.llm.rows import documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, fold=False):
    text = row.text
    if fold and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(level):
    """The root of some leaves, and each leaf's siblings as (left, right) pairs upwards."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 16 * 16
            run = level[first:first + 16]
            paths[k].append(("".join(run[:i - first]), "".join(run[i - first + 1:])))
            at[k] = i // 16
        level = ["".join(level[i:i + 16]) for i in range(0, len(level), 16)]
        level = [sha(x) for x in level]
    return level[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf(r), leaf(r, True)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        groups[name].sort()
        trees.append(tree([g[2] for g in groups[name]]))
    root, tops = tree([t[0] for t in trees])
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (known, doc_id, own, damaged), path in zip(groups[name], paths):
            found = damaged if known and zlib.crc32(str(doc_id).encode()) % 5 == 0 else own
            for left, right in path + top:
                found = sha(left + found + right)
            yield (doc_id if known else None, own, subroot, root, sha("".join(a + b for a, b in path + top)), found, found == root)


def key(row):
    return tuple(map(str, row))


@pytest.mark.parametrize("height", [1, 2, 3, 4])
def test_every_node_has_a_place_and_siblings_are_neighbours(height):
    places = [mm.address(height, depth, np.arange(16 ** depth)) for depth in range(1, height + 1)]
    assert sorted(np.concatenate(places).tolist()) == list(range(mm.room(height)))
    assert all((np.diff(p.reshape(-1, 16)) == 1).all() for p in places)


def test_given_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert sorted(map(tuple, mm.document_manifest(docs).collect()), key=key) == sorted(expected(docs.collect()), key=key)


def test_groups_over_one_block_lone_rows_and_nulls(spark):
    rows = [(i, f"Text {i}", "big", i) for i in range(4_200)] + [(i, "x", f"s{i}", None) for i in range(5_000, 5_020)]
    rows += [(None, None, None, None), (7, "Same", "twice", 1), (7, "Same", "twice", 1), (8, "", "", 0), (9, "É", "é", 1)]
    docs = documents(spark, rows, lang="string", tree="int", key="int", position="string", leaf="int")
    assert sorted(map(tuple, mm.document_manifest(docs).collect()), key=key) == sorted(expected(docs.collect()), key=key)


def test_empty_table(spark):
    assert mm.document_manifest(documents(spark, [], lang="string")).collect() == []
