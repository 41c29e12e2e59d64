"""Results that must not depend on how the input is partitioned, and exact counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.operators import ordering, sampling


def _frame(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    # Made-up rows: many repeated values in the first key, unique ids.
    rows = [(i, rnd.randint(0, 20), rnd.random()) for i in range(n)]
    return spark.createDataFrame(rows, "id long, k int, v double")


def test_dense_ids_gapless_and_ordered_under_any_partitioning(spark):
    df = _frame(spark)
    seen = None
    for parts, n in ((1, 3), (7, 5), (13, 11)):
        out = ordering.dense_ids(df.repartition(parts), ["k", F.col("id").desc()], id_col="rid", num_partitions=n)
        got = {r["id"]: r["rid"] for r in out.collect()}
        assert sorted(got.values()) == list(range(1, df.count() + 1))
        if seen is not None:
            assert got == seen
        seen = got
    rows = sorted(df.collect(), key=lambda r: (r["k"], -r["id"]))
    assert [seen[r["id"]] for r in rows] == list(range(1, len(rows) + 1))


def test_samples_repeat_across_partitionings(spark):
    df = _frame(spark)
    picks = []
    for parts in (1, 9):
        d = df.repartition(parts)
        exact = {r["id"] for r in sampling.sample_exact(d, 0.1, "id").collect()}
        assert len(exact) == 300
        quota = {r["id"]: r["label"] for r in sampling.quota_assign(d, {"a": 0.5, "b": 0.25}, "rest", "id").collect()}
        assert sum(1 for v in quota.values() if v == "a") == 1500
        assert sum(1 for v in quota.values() if v == "b") == 750
        weighted = {r["id"]: r["label"] for r in sampling.weighted_assign(d, {"x": 1, "y": 3}, "id").collect()}
        picks.append((exact, quota, weighted))
    assert picks[0] == picks[1]
    share_y = sum(1 for v in picks[0][2].values() if v == "y") / 3000
    assert 0.7 < share_y < 0.8


def _ntile(values, n_groups):
    """Plain ntile: positions 1..n split into groups whose sizes differ by at most one, larger first."""
    n = len(values)
    q, r = divmod(n, n_groups)
    out, pos = {}, 0
    for g in range(1, n_groups + 1):
        size = q + (1 if g <= r else 0)
        for key in values[pos:pos + size]:
            out[key] = g
        pos += size
    return out


def test_ntiles_match_plain_ntile(spark):
    from marketlake.operators.consumers import ntiles
    rnd = random.Random(11)
    # Made-up measures with many ties; 23 rows do not split evenly into 5 groups.
    rows = [(i, rnd.randint(0, 4), rnd.choice([1.5, 2.25, 10.0]) * rnd.randint(1, 3)) for i in range(23)]
    df = spark.createDataFrame(rows, "id long, a int, b double")
    got = {r["id"]: (r["ga"], r["gb"]) for r in
           ntiles(df, "id", [("ga", -F.col("a")), ("gb", F.col("b"))], 5).collect()}
    ga = _ntile([r[0] for r in sorted(rows, key=lambda r: (-r[1], r[0]))], 5)
    gb = _ntile([r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))], 5)
    assert got == {i: (ga[i], gb[i]) for i, _, _ in rows}
