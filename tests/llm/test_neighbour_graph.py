"""Nearest vectors: recall against all inner products, exact scores and order, and odd vectors."""

from __future__ import annotations

import numpy as np

from marketlake.llm import jobs, neighbour_graph


def test_recall_and_order(spark, sf_dir):
    rows = {r.vec_id: np.array(r.embedding, dtype=float) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()}
    got = {}
    for r in sorted(jobs.nearest_vectors(spark, sf_dir).collect()):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in rows if i % 20 == 0}
    hits = 0
    for i, found in got.items():
        assert [rank for rank, _, _ in found] == list(range(1, 21))
        assert found == sorted(found, key=lambda x: (-x[2], x[1]))
        assert all(abs(score - rows[i] @ rows[j]) < 1e-9 for _, j, score in found)
        hits += len({j for _, j, _ in found} & set(sorted((j for j in rows if j != i), key=lambda j: (-(rows[i] @ rows[j]), j))[:20]))
    assert hits >= 0.95 * 20 * len(got)


def test_odd_vectors(spark):
    rows = [(i, [1.0, 0.5], 1) for i in range(40, 200)] + [(i, [1.0, i / 10], 1) for i in range(10)]
    rows += [(20, None, 1), (220, [0.0, 0.0], 1), (240, [1.0, None], 1), (260, [float("nan"), 1.0], 1), (280, [float("inf"), 1.0], 1), (300, [1.0], 1), (None, [1.0, 1.0], 1), (0, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    got = neighbour_graph.nearest(table, "vec_id % 20 = 0", k=20).collect()
    assert {r.query_id for r in got} == {0, *range(40, 200, 20)} and len(got) == 20 * 9
    assert [r.vec_id for r in sorted(got) if r.query_id == 40] == [9, 8, 7, 6, 5, *range(41, 56)]
    few = neighbour_graph.nearest(table.filter("vec_id < 5"), "vec_id = 0", k=20).collect()
    assert [r.vec_id for r in sorted(few)] == [1, 2, 3, 4]
    assert neighbour_graph.nearest(table.limit(0), "vec_id = 0").count() == 0


def test_small_tables_with_many_partitions(spark):
    table = spark.createDataFrame([(i, [1.0, i / 10]) for i in range(20)], "vec_id long, embedding array<float>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = neighbour_graph.nearest(table, "vec_id % 10 = 0", k=20).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.query_id, r.vec_id) for r in sorted(got)] == [(0, j) for j in range(1, 20)] + [(10, j) for j in range(19, -1, -1) if j != 10]


def test_the_graph_is_built_until_hardly_a_neighbour_is_new(spark):
    vectors = np.random.default_rng(1).standard_normal((6000, 32))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "node long, vector array<double>")
    codes = table.mapInArrow(neighbour_graph._codes(32), "node long, code binary, orders array<long>")
    graph = neighbour_graph.neighbour_graph(codes, 32, block=16)  # as small a share of the table as in a large one
    assert graph.count() == 24 * 6000 and graph.filter("open").count() <= 0.01 * 24 * 6000
