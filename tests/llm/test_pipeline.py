"""The stages of the corpus pipeline in sequence."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_clean_documents_pass_and_the_rest_goes(spark, tmp_path):
    clean = [(i, words(i * 1000, 100), f"s{i % 2}", 1) for i in range(20)]
    rest = [(50, words(3000, 99) + " end", "s1", 1), (51, "too short", "s0", 1), (52, None, None, None), (53, "again and again " * 40, "s0", 1)]
    documents(spark, clean + rest, doc="int").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        assert sorted(r.doc_id for r in docs.collect()) == sorted([*range(20)] + [50] * (name == "quality_rules"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= set(range(20)) and all(r.n_pieces > 100 for r in out)
    assert 1500 <= sum(100 for _ in out) <= 2500  # the mix keeps the size of the corpus, in words
