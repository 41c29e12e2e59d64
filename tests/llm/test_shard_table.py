"""Sharding: the table's balance and stability, and placement of rows."""

from __future__ import annotations

from collections import Counter

import pytest

from marketlake.llm import jobs, shard_table
from tests.llm.rows import documents


def test_table_is_even_and_stable():
    names = shard_table.shard_names(20)
    held = Counter(before := shard_table.fill_table(names, 10_007))
    assert set(held) == set(range(20)) and max(held.values()) - min(held.values()) <= 1
    after = shard_table.fill_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * len(before)
    for wrong in ((names, 10_008), (names, 19), ([], 7), (["a", "a"], 7)):
        with pytest.raises(ValueError):
            shard_table.fill_table(*wrong)


def test_every_document_is_placed_evenly(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    assert "Python" not in shard_table.placed(docs, "doc_id", shard_table.shard_names())._jdf.queryExecution().toString()
    rows = jobs.document_shards(spark, sf_dir).collect()
    table = shard_table.fill_table(shard_table.shard_names())
    slots = docs.selectExpr("doc_id", f"pmod(xxhash64(doc_id), {len(table)}) AS slot").collect()
    assert sorted(rows) == sorted((r.doc_id, f"shard-{table[r.slot]:05d}") for r in slots)
    assert len({r.shard for r in rows}) > 120


def test_odd_rows_and_files(spark, tmp_path):
    rows = [(None, "text", "s", i) for i in range(500)] + [(7, None, None, None)] * 2
    docs = documents(spark, rows, shard="int", slot="string", row="int")
    got = shard_table.placed(docs, "doc_id", ["a", "b", "c"], spread=("n_chars",))
    assert got.columns == docs.columns
    shares = Counter(r.shard for r in got.collect())
    assert set(shares) == {"a", "b", "c"} and max(shares.values()) < 250
    assert len({r.shard for r in got.filter("doc_id = 7").collect()}) == 1
    back = shard_table.write_shards(got, str(tmp_path / "out"))
    assert back.columns == got.columns and Counter(back.collect()) == Counter(got.collect())
    assert Counter(r.shard for r in spark.read.parquet(str(tmp_path / "out")).collect()) == shares
    assert shard_table.write_shards(got.limit(0), str(tmp_path / "none")).count() == 0
    assert shard_table.placed(docs.limit(0), "doc_id", ["a"]).count() == 0
