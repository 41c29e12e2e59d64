"""Selecting documents that resemble labelled good ones, by importance resampling.

Two models count hashed single words and word pairs: one over labelled good documents,
one over the whole corpus. A document's weight is the mean logarithm of the ratio of
their probabilities over its words and pairs. Adding Gumbel noise to the log weights and taking the
greatest is sampling without replacement in proportion to the weights; the cut comes
from counts by leading digits, not from a sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.counters import counted
from marketlake.llm.thresholds import PLACE_BITS, cutoffs
from marketlake.llm.words import Texts, mix, shingles, texts_of
from marketlake.session import stored

# At most so many labelled documents train the model of good text, chosen by a hash of their ids.
MAX_LABELS = 100_000
# A document's mean log ratio counts as that of a text of this many words and pairs, whatever its length.
SHARPNESS = 200.0
_BUCKETS = 1 << 16


def resampled(docs: DataFrame, labels: DataFrame, share: float | None = None, sharpness: float = SHARPNESS, max_labels: int = MAX_LABELS) -> DataFrame:
    """One row per document: doc_id, log_weight and ``sampled``.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad, null
    unknown; of several labels of a document the worst holds). ``share`` of all rows is
    sampled; by default the share of good documents among the labelled ones. A text without
    words has the least weight. Without good labels all log weights are 0. Repeated rows are sampled
    alike. Sampling repeats exactly on the same rows.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = stored(known.orderBy(F.xxhash64("doc_id")).limit(max_labels), "labels")
    if share is None:
        share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    good = F.broadcast(known.filter("quality = 1").select("doc_id", F.lit(True).alias("good")))  # no more than max_labels rows
    counts = counted(docs.select("doc_id", "text").join(good, "doc_id", "left").select("text", "good"), _labelled, 2 * _BUCKETS)
    raw, target = counts[:_BUCKETS], counts[_BUCKETS:]
    ratio = np.log((target + 1) / (target.sum() + _BUCKETS)) - np.log((raw + 1) / (raw.sum() + _BUCKETS))
    if not target.any():
        ratio = np.zeros(_BUCKETS)
    weighed = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("draw"), "text")
                     .mapInArrow(_weights(docs.sparkSession.sparkContext.broadcast(ratio), sharpness), "doc_id long, log_weight double, place long"), "document_weights")
    rows = weighed.select(F.lit("all").alias("key"), "place", F.lit(1).alias("size"))
    budget = weighed.agg((F.count(F.lit(1)) * share).alias("budget")).select(F.lit("all").alias("key"), "budget")
    return weighed.crossJoin(F.broadcast(cutoffs(rows, budget).select("cutoff"))).select("doc_id", "log_weight", (F.col("place") < F.col("cutoff")).alias("sampled"))


def _features(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the text that it is of."""
    words = t.word_hashes(fold=True)
    parts = [shingles(words, t.first, k, short=False) for k in (1, 2)]
    return (np.concatenate([h >> np.uint64(48) for h, _ in parts]).astype(np.int64),
            np.concatenate([np.repeat(np.arange(len(o) - 1), np.diff(o)) for _, o in parts]))


def _labelled(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    good = batch.column("good").is_valid().to_numpy(zero_copy_only=False)
    for t in texts_of(batch.column("text")):
        buckets, text = _features(t)
        yield buckets
        yield buckets[good[t.lo:t.hi][text]] + _BUCKETS


def _weights(ratio, sharpness: float) -> Callable:
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts_of(batch.column("text")):
                buckets, text = _features(t)
                n = np.bincount(text, minlength=t.hi - t.lo)
                log_weight = np.bincount(text, weights=ratio.value[buckets], minlength=t.hi - t.lo) / np.maximum(n, 1) * sharpness
                log_weight[n == 0] = ratio.value.min() * sharpness
                rows = batch.slice(t.lo, t.hi - t.lo)
                uniform = ((mix(rows.column("draw").to_numpy().view(np.uint64)) >> np.uint64(11)) + 0.5) / (1 << 53)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(log_weight), pa.array(_falling(log_weight - np.log(-np.log(uniform))))],
                                                 ["doc_id", "log_weight", "place"])
    return weights


def _falling(values: np.ndarray) -> np.ndarray:
    """Numbers of PLACE_BITS bits that fall as the values rise."""
    bits = values.view(np.uint64)
    rising = np.where(values < 0, ~bits, bits | np.uint64(1 << 63))
    return (~rising >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
