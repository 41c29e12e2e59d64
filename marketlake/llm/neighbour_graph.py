"""Approximate nearest neighbours by inner product, over a neighbour graph built by NN-descent.

A neighbour of a neighbour is likely a neighbour. Starting from near vectors found by
random planes, every round joins each vector's nearest neighbours that it has not yet
looked at with *their* neighbours and keeps the best it finds, until hardly any
neighbour is new. A query then walks the
finished graph in the same way, with a longer list of places kept.

Each round is a join of (vector, neighbour) pairs with the graph; a vector's row in the
graph carries its neighbours' components in half precision, for a bounded number of
neighbours either way. Final scores are computed in double precision from the vectors as given.
Equal vectors are one vertex, so that many copies neither crowd each other's lists nor meet
in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import stored

NEIGHBOURS = 24
# The graph is finished when at most this share of all neighbours is still to be looked at.
OPEN_SHARE = 0.01
SEARCH_LIST = 320
SEARCH_ROUNDS = 8
_PLANES, _ORDERS, _BLOCK = 24, 8, 1024
# Blocks are cut within ranges of about so many rows, whatever the session's number of partitions.
_RANGE = 8 * _BLOCK


def nearest(rows: DataFrame, queries: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row that meets the SQL condition ``queries``.

    Columns: query_id, rank (from 1), the neighbour's id as ``vec_id`` and its inner product as ``score``, the
    nearest first and equal ones by id. A row is no neighbour of its own; a row equal to it
    is one. With ``k`` other rows or fewer, all are returned. Null and zero vectors, vectors with a null, infinite
    or undefined component, and vectors not of the most common length take no part. Rows without
    an id take no part, and of rows that repeat an id one does.
    """
    valid = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.expr(queries).alias("asks")).filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x != 0)")
    valid = stored(valid.groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("v")).select("id", "v.*", F.xxhash64("v.vector").alias("node")), "vectors")
    length = valid.agg(F.mode(F.size("vector"))).first()[0]
    if length is None:
        return valid.selectExpr("id AS query_id", "int(0) AS rank", "id AS vec_id", "double(0) AS score").limit(0)
    valid = valid.filter(F.size("vector") == length)
    # Of equal vectors the first k + 1 ids can be answers.
    first = Window.partitionBy("node").orderBy("id")
    members = stored(valid.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
                     .groupBy("node").agg(F.collect_list("id").alias("ids"), F.first("vector").alias("vector")), "vector_members")
    codes = stored(members.select("node", "vector").mapInArrow(_codes(length), "node long, code binary, orders array<long>"), "vector_codes")
    asking = valid.filter("asks").select("node").distinct()

    graph = neighbour_graph(codes, length)
    start = graph.join(asking, "node", "left_semi").withColumn("open", F.lit(True))
    found = _walk(start, _adjacency(graph, codes), codes, length, max(SEARCH_LIST, 2 * k), 2 * SEARCH_LIST // SEARCH_ROUNDS, SEARCH_ROUNDS)
    best = _best(found, 2 * k).select("node", "near").union(asking.select("node", F.col("node").alias("near")))
    pairs = (valid.filter("asks").select("node", F.col("id").alias("query_id"), F.col("vector").alias("q")).join(best, "node")
             .join(members.select(F.col("node").alias("near"), "ids", "vector"), "near"))
    score = F.aggregate(F.zip_with("q", "vector", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.select("query_id", score.alias("score"), F.explode("ids").alias("vec_id")).filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_graph(codes: DataFrame, length: int, open_share: float = OPEN_SHARE, block: int = _BLOCK) -> DataFrame:
    """Near neighbours of every vertex: node, near, score, open (whether ``near`` is still to be looked at)."""
    ordered = codes.select("node", "code", F.posexplode("orders").alias("which", "place"))
    parts = max(1, _ORDERS * codes.count() // _RANGE)
    start = (ordered.repartitionByRange(parts, "which", "place", "node").sortWithinPartitions("which", "place", "node")
             .select("node", "code").mapInArrow(_within_blocks(length, block), "node long, near long, score float"))
    graph = stored(_best(start.withColumn("open", F.lit(True)), NEIGHBOURS), "neighbour_graph")
    while graph.filter("open").count() > open_share * graph.count():
        graph = _walk(graph, _adjacency(graph, codes), codes, length, NEIGHBOURS, NEIGHBOURS // 3, 1)
    return graph


def _best(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` neighbours of each vertex; one that was looked at stays so."""
    one = found.groupBy("node", "near").agg(F.max("score").alias("score"), F.min("open").alias("open"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "near"))
    return one.withColumn("rank", rank).filter(F.col("rank") <= keep).drop("rank")


def _adjacency(graph: DataFrame, codes: DataFrame) -> DataFrame:
    """Each vertex with the ids and codes of its neighbours, and of the nearest that have it as theirs."""
    back = graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "score", "open")
    links = graph.select("node", "near").union(_best(back, NEIGHBOURS).select("node", "near")).distinct()
    near = codes.select(F.col("node").alias("near"), "code")
    return stored(links.join(near, "near").groupBy("node").agg(F.collect_list(F.struct("near", "code")).alias("links"))
                  .select(F.col("node").alias("near"), "links.near", "links.code").toDF("near", "ids", "codes"), "neighbour_lists")


def _walk(state: DataFrame, adjacency: DataFrame, codes: DataFrame, length: int, keep: int, width: int, rounds: int) -> DataFrame:
    """In each round look at the neighbours of the best ``width`` open places of each vertex."""
    for _ in range(rounds):
        by_score = Window.partitionBy("node", "open").orderBy(F.desc("score"), "near")
        least = F.when(F.count(F.lit(1)).over(Window.partitionBy("node")) >= keep, F.min("score").over(Window.partitionBy("node"))).otherwise(F.lit(float("-inf")))
        ranked = state.withColumn("least", least.cast("float")).withColumn("now", F.col("open") & (F.row_number().over(by_score) <= width))
        looking = ranked.filter("now").select("node", "near", "least").join(codes.select("node", "code"), "node").join(adjacency, "near")
        found = looking.select("node", "least", "code", "ids", "codes").mapInArrow(_scores(length), "node long, near long, score float")
        seen = ranked.select("node", "near", "score", (F.col("open") & ~F.col("now")).alias("open"))
        state = stored(_best(seen.union(found.withColumn("open", F.lit(True))), keep), "neighbour_graph")
    return state


def _codes(length: int) -> Callable:
    planes = np.random.default_rng(7).standard_normal((length, _ORDERS * _PLANES))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, length)
            scale = np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
            sides = (vectors / scale @ planes > 0).reshape(-1, _ORDERS, _PLANES)
            orders = (sides * (1 << np.arange(_PLANES, dtype=np.int64))).sum(axis=2)
            half = np.clip(vectors, -60_000, 60_000).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([v.tobytes() for v in half], pa.binary()), pa.array(list(orders), pa.list_(pa.int64()))],
                                             ["node", "code", "orders"])
    return codes


def _vectors(codes: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.float16).reshape(-1, length).astype(np.float32)


def _within_blocks(length: int, size: int) -> Callable:
    """The nearest in each block of ``size`` consecutive rows."""
    def within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, vectors = batch.column("node").to_numpy(), _vectors(batch.column("code"), length)
            for lo in range(0, len(nodes), size):
                lo = max(0, min(lo, len(nodes) - size))
                ids, at = np.unique(nodes[lo:lo + size], return_index=True)  # a small table has several orders in one block
                block = vectors[lo + at]
                scores = block @ block.T
                scores[ids[:, None] == ids] = -np.inf
                best = np.argpartition(-scores, min(NEIGHBOURS // 2, len(ids) - 1), axis=1)[:, :NEIGHBOURS // 2]
                values = np.take_along_axis(scores, best, axis=1)
                real = values > -np.inf
                yield _found(np.broadcast_to(ids[:, None], best.shape)[real], ids[best][real], values[real])
    return within_blocks


def _found(node: np.ndarray, near: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(near), pa.array(score.astype(np.float32))], ["node", "near", "score"])


def _scores(length: int) -> Callable:
    """The neighbours' neighbours that are better than the last place kept."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 512):
                batch = whole.slice(lo, 512)
                ids, counts = batch.column("ids").flatten().to_numpy(), np.diff(batch.column("ids").offsets.to_numpy())
                own = np.repeat(np.arange(len(counts)), counts)
                values = np.einsum("ij,ij->i", _vectors(batch.column("code"), length)[own], _vectors(batch.column("codes").flatten(), length))
                node, least = batch.column("node").to_numpy()[own], batch.column("least").to_numpy()[own]
                better = (values > least) & (node != ids)
                yield _found(node[better], ids[better], values[better])
    return scores
