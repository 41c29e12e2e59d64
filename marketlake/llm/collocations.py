"""Phrases whose words occur together far more often than apart, per language.

Phrase counts come from suffix trees over words, cut at the length of the longest phrase. The
words are counted first. Then the suffixes are partitioned vertically, by the words they begin
with: prefixes are gathered into groups that fit a memory budget, and a word too frequent for
one group is extended by the words that follow it and spread over several. Every group's
subtree is built on its own by sorting its suffixes; a leaf holds how often its path occurs,
and the count of any phrase is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.word_stream import breaks_before, word_counts, words_by_language
from marketlake.llm.words import mix
from marketlake.session import stored

DEPTH = 4
#: Suffixes in one group's subtree, 40 bytes each.
GROUP_SUFFIXES = 2_000_000
#: Suffixes that a task sorts before it hands them on.
_SORTED_AT_ONCE = 1_000_000

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True


class Partition:
    """Which group a suffix belongs to: frequent first words are spread by the next two, others share groups."""

    def __init__(self, frequent: dict[int, int], suffixes: int, budget: int):
        self.shared = suffixes // budget + 1
        self.words = np.array(sorted(frequent), np.uint64)
        self.parts = np.array([frequent[w] // budget + 1 for w in sorted(frequent)], np.uint64)
        self.first = self.shared + np.concatenate([[0], np.cumsum(self.parts)]).astype(np.int64)

    def is_frequent(self, word: np.ndarray) -> np.ndarray:
        return np.isin(word, self.words)

    def groups(self, suffixes: list[np.ndarray]) -> np.ndarray:
        group = (suffixes[0] % np.uint64(self.shared)).astype(np.int64)
        at = np.flatnonzero(self.is_frequent(suffixes[0]))
        if len(at):
            word = np.searchsorted(self.words, suffixes[0][at])
            rest = mix(suffixes[1][at] * np.uint64(31) + suffixes[2][at])
            group[at] = self.first[word] + (rest % self.parts[word]).astype(np.int64)
        return group


def _merged(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows in order of ``columns``, equal ones as one with their counts added."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    first = np.flatnonzero(_changes(columns))
    return [c[first] for c in columns], np.add.reduceat(counts[order], first)


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """Where a row differs from the one before it; the first does."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = False
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return changed


def _suffix_rows(ids: np.ndarray, piece: np.ndarray, n: int, partition: Partition) -> Iterator[pa.RecordBatch]:
    """The suffixes that begin at the first ``n`` words, sorted, as one compressed array per group."""
    columns = [ids[:n]]
    for k in range(1, DEPTH):
        follows = np.zeros(n, np.uint64)
        upto = min(n, len(ids) - k)
        follows[:upto] = np.where(piece[k:k + upto] == piece[:upto], ids[k:k + upto], 0)
        columns.append(follows)
    (group, *columns), counts = _merged([partition.groups(columns), *columns], np.ones(n, np.int64))
    bounds = np.append(np.flatnonzero(_changes([group])), len(group))
    codec = pa.Codec("zstd", 1)
    blocks = [np.stack([*(c[a:b] for c in columns), counts[a:b].view(np.uint64)]) for a, b in zip(bounds, bounds[1:])]
    yield pa.RecordBatch.from_arrays([pa.array(group[bounds[:-1]]), pa.array([b.shape[1] for b in blocks], pa.int32()),
                                      pa.array([codec.compress(b.tobytes(), asbytes=True) for b in blocks], pa.binary())], ["part", "n", "suffixes"])


def phrase_counts(docs: DataFrame, words: DataFrame, least: int, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """Every phrase of 2 to 4 words that occurs ``least`` times or more: path (its word ids), n."""
    total = words.agg(F.sum("n")).first()[0] or 0
    # No more than total / budget words can be as frequent as this.
    partition = Partition({r.word_id % (1 << 64): r.n for r in words.filter(F.col("n") > budget).collect()}, total, budget)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, pieces, held, piece = [], [], 0, 0
        for batch in batches:
            row = 0
            for words, _, _, coded in words_by_language(batch, _GAPS):
                before, breaks = breaks_before(words, _BREAKS)
                ids.append(coded)
                pieces.append(piece + before + words.row)
                piece += breaks
                row = int(words.row[-1]) if len(words.row) else row
                held += len(coded)
                if held > _SORTED_AT_ONCE:
                    # The last words wait for those that follow them.
                    all_ids, all_pieces = np.concatenate(ids), np.concatenate(pieces)
                    held = DEPTH - 1
                    yield from _suffix_rows(all_ids, all_pieces, len(all_ids) - held, partition)
                    ids, pieces = [all_ids[-held:]], [all_pieces[-held:]]
            piece += row + 1
        if held:
            all_ids = np.concatenate(ids)
            yield from _suffix_rows(all_ids, np.concatenate(pieces), len(all_ids), partition)

    def subtree(table: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        blocks = [np.frombuffer(codec.decompress(b, n * 8 * (DEPTH + 1)), np.uint64).reshape(DEPTH + 1, -1)
                  for n, b in zip(table["n"].to_pylist(), table["suffixes"].to_pylist())]
        columns, leaves = _merged([np.concatenate([b[i] for b in blocks]) for i in range(DEPTH)], np.concatenate([b[DEPTH] for b in blocks]).view(np.int64))
        paths, counts = [], []
        for depth in range(2, DEPTH + 1):
            first = np.flatnonzero(_changes(columns[:depth]))
            below = np.add.reduceat(leaves, first)
            # A pair that begins with a frequent word has leaves in other groups, too.
            kept = (columns[depth - 1][first] > 0) & ((below >= least) | (depth == 2) & partition.is_frequent(columns[0][first]))
            path = np.stack([c[first[kept]] for c in columns[:depth]], axis=1).view(np.int64)
            paths += [pa.ListArray.from_arrays(pa.array(np.arange(len(path) + 1, dtype=np.int32) * depth), pa.array(path.ravel()))]
            counts += [below[kept]]
        return pa.table([pa.concat_arrays(paths), pa.array(np.concatenate(counts))], names=["path", "n"])

    parts = docs.select("lang", "text").mapInArrow(suffixes, "part long, n int, suffixes binary")
    nodes = parts.groupBy("part").applyInArrow(subtree, "path array<long>, n long")
    return nodes.groupBy("path").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    Texts are lower-cased (A-Z) and split at punctuation and line breaks; no phrase runs across
    such a place. Documents without a language count as ``und``; null and empty texts have no
    words. A phrase of 2 to 4 words that occurs ``a`` times, ``least`` or more, is cut in two
    where ``a / (l + r)`` is lowest, l and r being the counts of the parts; the first such place
    if several are. Its score is that share in units of 1 / 2,000,000, rounded down. A phrase
    is left out if a longer one of up to four words contains it and occurs at least
    ``covered_percent`` as often. Returns lang, rank, phrase, a, l, r, n (words of the language)
    and score, in order of score, a and phrase.
    """
    words = stored(word_counts(docs, _GAPS), "word_counts")
    phrases = stored(phrase_counts(docs, words, least, budget), "phrase_counts")

    # Parts of a phrase occur at least as often as it does, so each of them is here.
    known = phrases.unionByName(words.filter(F.col("n") >= least).select(F.array("word_id").alias("path"), "n"))
    cuts = (phrases.select("path", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(path) - 1)")).alias("cut"))
            .withColumn("left", F.expr("slice(path, 1, cut)")).withColumn("right", F.expr("slice(path, cut + 1, size(path))"))
            .join(known.select(F.col("path").alias("left"), F.col("n").alias("l")), "left")
            .join(known.select(F.col("path").alias("right"), F.col("n").alias("r")), "right")
            .withColumn("score", F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")))
    scored = cuts.groupBy("path", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s")).select("path", "a", "s.score", "s.l", "s.r")

    within = (phrases.filter(F.size("path") > 2)
              .select("n", "path", F.explode(F.expr("sequence(2, size(path) - 1)")).alias("k"))
              .select("n", F.explode(F.expr("transform(sequence(1, size(path) - k + 1), i -> slice(path, i, k))")).alias("path"))
              .groupBy("path").agg(F.max("n").alias("longer")))
    kept = (scored.join(within, "path", "left")
            .filter(F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {covered_percent} * CAST(a AS DECIMAL(20, 0))")).drop("longer"))

    frequent = words.filter(F.col("n") >= least).select("word_id", "lang", "word")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Ties stay in until the words tell which phrase comes first.
    best = (kept.withColumn("word_id", F.element_at("path", 1)).join(frequent.drop("word"), "word_id").drop("word_id")
            .withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top).drop("place"))
    spelled = (best.select("*", F.posexplode("path").alias("at", "word_id")).join(frequent.drop("lang"), "word_id")
               .groupBy("path", "lang", "a", "l", "r", "score").agg(F.expr("array_join(transform(array_sort(collect_list(struct(at, word))), w -> w.word), ' ')").alias("phrase")))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (spelled.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase"))).filter(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
