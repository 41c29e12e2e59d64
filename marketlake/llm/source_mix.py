"""Mixing sources to target weights.

Every source gets a share of the corpus by its weight. Documents are taken in the order
of a hash, as many as fit the source's target; a target above the source's own size takes
all of it once or more, and part of it once again. The cut in that order comes from sums
by source and hash bucket, so documents are filtered and never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.thresholds import cutoffs, place
from marketlake.llm.words import texts_of
from marketlake.session import stored

# Weights of the sources in the order of their names, from the start again after the last.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def _key() -> F.Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, key (the source, never null), source, place in the order of taking, and size in words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = [np.diff(t.first) for t in texts_of(batch.column("text"))]
            yield batch.drop_columns("text").append_column("size", pa.array(np.concatenate([np.zeros(0, np.int64), *size])))
    return (docs.select("doc_id", _key().alias("key"), "source", place(F.xxhash64("doc_id", "text")).alias("place"), "text")
            .mapInArrow(count, "doc_id long, key string, source string, place long, size long"))


def targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``totals`` (source, source_size) with each source's target in words.

    Sources in the order of their names, null last, take the weights in turn and share the
    total size by weight. No target exceeds ``max_repeats`` times its source; what that
    leaves over is shared by the others. In the order of limit over weight the limited
    sources come first, and the share per weight is the greatest that any cut of that
    order gives. The windows hold one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("most", max_repeats * F.col("source_size"))
    onward = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    rows = rows.withColumn("share", left / F.sum("weight").over(onward))
    return (rows.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("share").over(everything)))
            .select("source", "source_size", "target"))


def _plan(held: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Per source: its target, how often all of it is taken, and the cutoff of those taken once more."""
    goals = stored(targets(held.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats).withColumn("key", _key())
                   .withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))), "mix_targets")
    cuts = cutoffs(held.select("key", "place", "size"), goals.select("key", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget")))
    return goals.join(cuts, "key").select("key", "source_size", "target", "rounds", "cutoff")


def _copies(max_repeats: int) -> F.Column:
    return F.least(F.col("rounds") + (F.col("place") < F.col("cutoff")).cast("long"), F.lit(max_repeats))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and ``taken``, the words that the mix takes of it.

    Takes doc_id, source and text; other columns are ignored. A null text has size 0; a null
    source is a source. The same rows give the same mix in any order or partitioning; rows
    that repeat in id and text are taken or left together.
    """
    held = stored(sizes(docs), "mix_sizes")
    return (held.join(_plan(held, weights, max_repeats), "key")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies(max_repeats)).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix, each as often as it is taken; the columns stay as they are."""
    held = stored(sizes(docs).drop("doc_id", "source"), "mix_sizes")
    plan = _plan(held.withColumn("source", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30))), weights, max_repeats)
    rows = docs.select(F.struct("*").alias("doc"), _key().alias("key"), place(F.xxhash64("doc_id", "text")).alias("place"))
    taken = rows.join(plan, "key").withColumn("copies", _copies(max_repeats)).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
