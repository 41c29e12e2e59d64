"""Placing rows on shards through a lookup table that the shards fill in turns.

Each shard has its own order of preference over the slots of a table of prime size. In
turns, each claims the first slot of its order that is still free, until none is. Shards so
hold equal numbers of slots, give or take one, and adding or removing a shard moves few
others. A row's slot is its hash modulo the table's size: one lookup, at any number of rows.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


TABLE_SIZE = 65_537
SHARDS = 128


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the number of the shard that holds it; ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or size < len(shards) or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("shards need distinct names, and the table a prime size that is no less than their number")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:], "big") % (size - 1) + 1 for d in digests]
    held = [-1] * size
    for claim in range(size):
        i = claim % len(shards)
        while held[at[i]] >= 0:
            at[i] = (at[i] + step[i]) % size
        held[at[i]] = i
    return held


def slots(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows (slot, shard)."""
    numbers = F.from_json(F.lit(json.dumps(fill_table(shards, size))), "array<int>")
    names = F.from_json(F.lit(json.dumps(shards)), "array<string>")
    return spark.range(1).select(F.posexplode(numbers).alias("slot", "number")).select("slot", F.element_at(names, F.col("number") + 1).alias("shard"))


def placed(rows: DataFrame, key: str, shards: list[str], spread: tuple[str, ...] = (), size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with a column ``shard`` (in place of one of that name).

    Rows of one key share a shard. A row without a key goes by its values in the columns
    ``spread``, so that many such rows do not meet in one shard. The table that is sent to
    every task has ``size`` rows, whatever the data.
    """
    hashed: Column = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit(0), *spread))
    keyed = rows.select(F.struct("*").alias("row"), F.pmod(hashed, F.lit(size)).cast("int").alias("slot"))
    return (keyed.join(F.broadcast(slots(rows.sparkSession, shards, size)), "slot")
            .select(F.col("row").withField("shard", F.col("shard")).alias("row")).select("row.*"))


def shard_names(n: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def write_shards(rows: DataFrame, path: str) -> DataFrame:
    """Write placed rows as one Parquet folder per shard, ``shard=NAME`` below ``path``, which must not exist, and read them back.

    Rows are gathered by shard; adaptive execution splits a large shard over several tasks,
    each with a file of its own, so no task grows with the data.
    """
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
