"""Linking documents whose sets of word shingles are similar: a grouped prefix join.

Two sets with a Jaccard similarity of at least t share a shingle among the first
n - ceil(t * n) + 1 of each, in any one order of all shingles. Taking rare shingles
first keeps the lists of documents per shingle short, however common a passage is.

1. Frequencies: a table of fixed size counts all shingles of the corpus by hash. It only
   decides the order, so collisions cost time and never a result.
2. Documents with equal sets are one node; nodes with the same size and prefix are one
   group. Only groups are listed by prefix shingle.
3. Groups that share a shingle and can reach the similarity by size and position are
   candidates; they are expanded to their nodes, whose full sets are then compared.
   A bitmap of each set (the parity of its shingles per bit) bounds from below in how many
   shingles two sets differ, and rules most others out.
4. Since only the components of the links are asked for, each list is first compared
   with one member, and then with another. In lists that still have many pairs between
   components, each group is compared with a few likely partners, as long as that joins most
   of them. What is in one component is not compared again, so a large group of near copies
   takes about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.counters import counted
from marketlake.llm.ids import sent_if_few
from marketlake.llm.words import Texts, lists, mix, released, sequence_hash, shingles, texts_of
from marketlake.session import discard, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Counters of the frequency table: 8 MB in all whatever the corpus.
_COUNTERS = 1 << 20
# Leaders of a list, and partners that a group is compared with at a time.
_PARTNERS = 4
_BITS = ["bits0", "bits1", "bits2", "bits3"]


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Takes doc_id and text; other columns are ignored. A-Z count as a-z. Documents link when
    100 * intersection >= percent * union of their shingle sets, and component_id is the
    least doc_id that links reach. A text of fewer words has its whole sequence as its one
    shingle; a null, empty or blank text has no shingles and no links. Repeated rows are
    kept, with equal results; a row without an id links with nothing and has no component.
    """
    rare_last = _frequencies(docs, words)
    sets = stored(docs.select("doc_id", "text").mapInArrow(
        _prefixes(words, percent, rare_last), f"doc_id long, n long, node long, group long, {', '.join(f'{b} long' for b in _BITS)}, prefix array<long>"), "shingle_prefixes")
    known = sets.filter("n > 0 AND doc_id IS NOT NULL")
    nodes = stored(known.groupBy("node", "n", "group").agg(F.min("doc_id").alias("first_id"), *(F.min(b).alias(b) for b in _BITS)), "shingle_nodes")
    roots = _roots(docs, known, nodes, words, percent)
    ids = (nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    ids = ids.join(ids.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("node", "n", "component_id")
    return (sets.join(ids, ["node", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each component, the one with the least id; the columns stay as they are.

    Rows that share an id but not their text are documents of their own; of rows equal in
    both one stays. Rows without an id stay.
    """
    known, key = docs.filter("doc_id IS NOT NULL"), F.xxhash64("doc_id", "text")
    placed = similar_documents(known.select(key.alias("doc_id"), "text"), words, percent).select(F.col("doc_id").alias("key"), "component_id").distinct()
    kept = (known.select(F.col("doc_id").alias("id"), key.alias("key")).join(placed, "key")
            .groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("least")).select("least.key"))
    one = known.select(key.alias("key"), F.struct("*").alias("doc")).join(kept, "key").groupBy("key").agg(F.first("doc").alias("doc"))
    return one.select("doc.*").union(docs.filter("doc_id IS NULL"))


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles of each hash bucket occur in the corpus, from one pass over all texts."""
    def buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for t in texts_of(batch.column("text")):
            yield _bucket(shingles(t.word_hashes(fold=True), t.first, words)[0])
    return counted(docs.select("text"), buckets, _COUNTERS)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _sets(t: Texts, words: int, frequency: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles, rare ones first (by hash alone without ``frequency``), and where each begins."""
    hashes, offsets = shingles(t.word_hashes(fold=True), t.first, words)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner) if frequency is None else (hashes, frequency[_bucket(hashes)], owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _node(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A hash of each set, the same in any order of its members."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1:])
    return pa.array(mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))


def _parity(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per set, for each of 64 * len(_BITS) places, whether an odd number of its shingles fall on it."""
    size = 64 * len(_BITS)
    at = np.repeat(np.arange(len(n)), n) * size + (hashes % np.uint64(size)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=len(n) * size) & 1).view(np.int64).reshape(len(n), len(_BITS)).copy()


def _prefixes(words: int, percent: int, frequency: np.ndarray) -> Callable:
    sent = SparkSession.getActiveSession().sparkContext.broadcast(frequency)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for t in texts_of(batch.column("text")):
                hashes, offsets = _sets(t, words, sent.value)
                n = np.diff(offsets)
                taken = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                inside = np.arange(len(hashes)) < np.repeat(offsets[:-1] + taken, n)
                prefix, at = hashes[inside], np.concatenate([[0], np.cumsum(taken)])
                group = mix(sequence_hash(prefix, at[:-1], at[1:]) ^ n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(t.lo, t.hi - t.lo), pa.array(n), _node(hashes, offsets), pa.array(group.view(np.int64)),
                     *map(pa.array, _parity(hashes, n).T), lists(prefix, at)],
                    ["doc_id", "n", "node", "group", *_BITS, "prefix"])
    return prefixes


def _roots(docs: DataFrame, sets: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Each node that is not the least of its component, with that least node: node, root."""
    groups = sets.groupBy("group", "n").agg(F.first("prefix").alias("prefix"))
    listed = groups.select("group", "n", F.posexplode("prefix").alias("at", "shingle"))
    shared = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("listed")).filter("listed > 1").select("shingle")
    listed = stored(listed.join(shared, "shingle"), "shared_shingles")
    members = nodes.select("group", "node", "n", "first_id")
    leads = stored(members.groupBy("group").agg(F.min(F.struct("node", "n", "first_id")).alias("v")), "shingle_leads")
    u = members.select("group", F.struct("node", "n", "first_id").alias("u"))

    def compared(near: DataFrame) -> DataFrame:
        """The links between all nodes of each group and the first node of the group it is ``near`` to (group, lead)."""
        return _verified(docs, near.join(u, "group").join(leads.withColumnRenamed("group", "lead"), "lead").select("u", "v"), words, percent)

    def settled(found: DataFrame, lists_: DataFrame, *last: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Where the links so far put each node and group, and which of the lists have members in several components.

        The links so far are those found now and the components of the ones before, which
        come first in ``last``. Removes all the tables that it is given.
        """
        roots = components(found.union(last[0]) if last else found)
        placed = stored(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "shingle_placed")
        state = placed.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                            *(F.when(F.count(F.lit(1)) == 1, F.min(b)).alias(b) for b in _BITS))
        placed_lists = lists_.select(listed.columns).join(state, "group")
        undecided = placed_lists.groupBy("shingle").agg(F.min("low").alias("a"), F.max("high").alias("b")).filter("a < b").select("shingle")
        still_open = stored(placed_lists.join(undecided, "shingle"), "open_lists")
        discard(found, lists_, *last)
        return roots, placed, state, still_open

    # Each node with the first node of its group, and of the group that leads most of its lists.
    last, still_open = (), listed
    for leader in (F.min("group"), F.max("group")):
        leaders = still_open.groupBy("shingle").agg(leader.alias("lead"))
        near = (still_open.join(leaders, "shingle").filter("group != lead").groupBy("group", "lead").agg(F.count(F.lit(1)).alias("lists"))
                          .groupBy("group").agg(F.max_by("lead", F.struct("lists", "lead")).alias("lead"))
                .union(leads.select("group", F.col("group").alias("lead"))))
        roots, placed, state, still_open = settled(compared(near), still_open, *last)
        last = roots, placed

    # Large groups of near copies that are not all like one leader: each with a few that may well be
    # like it, again and again while that settles a fifth of the pairs left.
    before, left, turn = None, _pairs_left(still_open), 0
    while left > still_open.count() and (before is None or 5 * left < 4 * before):
        roots, placed, state, still_open = settled(compared(_likely_partners(still_open, percent, turn)), still_open, roots, placed)
        before, left, turn = left, _pairs_left(still_open), turn + 1

    # All other candidates, but for those in one component by now.
    a, b = still_open.alias("a"), still_open.alias("b")
    pairs = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") < F.col("b.group")) & _apart() & _reachable(percent))
             .select(F.col("a.group").alias("group"), F.col("b.group").alias("other")).distinct()
             .union(state.filter("low < high").select("group", F.col("group").alias("other"))))
    u = placed.select("group", F.struct("node", "n", "first_id").alias("u"), F.col("root").alias("u_root"))
    v = placed.select(F.col("group").alias("other"), F.struct("node", "n", "first_id").alias("v"), F.col("root").alias("v_root"))
    rest = pairs.join(u, "group").join(v, "other").filter("u_root != v_root").select("u", "v")
    found = _verified(docs, rest, words, percent)
    all_roots = components(found.union(roots))
    discard(found, roots, placed, still_open, leads)
    return all_roots


def _pairs_left(lists_: DataFrame) -> int:
    """About how many pairs of groups share a list and are not in one component yet."""
    by_root = lists_.groupBy("shingle", "low").agg(F.count(F.lit(1)).cast("double").alias("k"))
    per_list = by_root.groupBy("shingle").agg(((F.sum("k") * F.sum("k") - F.sum(F.col("k") * F.col("k"))) / 2).alias("pairs"))
    return int(per_list.agg(F.sum("pairs")).first()[0] or 0)


def _likely_partners(lists_: DataFrame, percent: int, turn: int) -> DataFrame:
    """For each group a few of other components that may be similar enough: group, lead.

    Every list has a few leaders of its own, others at each ``turn``; of those that the sizes,
    positions and bitmaps allow, a group takes the ones it meets most often.
    """
    chosen = F.row_number().over(Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "group", F.lit(turn)), "group"))
    a, b = lists_.alias("a"), lists_.withColumn("place", chosen).filter(F.col("place") <= _PARTNERS).alias("b")
    met = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group")) & _apart() & _reachable(percent))
           .groupBy(F.col("a.group").alias("group"), F.col("b.group").alias("lead")).agg(F.count(F.lit(1)).alias("lists")))
    most = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("lists"), "lead"))
    return met.withColumn("place", most).filter(F.col("place") <= _PARTNERS).select("group", "lead")


def _apart() -> Column:
    """Whether two groups are not in one component yet."""
    return ~((F.col("a.low") == F.col("a.high")) & (F.col("b.low") == F.col("b.high")) & (F.col("a.low") == F.col("b.low")))


def _reachable(percent: int) -> Column:
    """Whether two sets with a common shingle at these places of their orders, and these bitmaps, can be similar enough."""
    n, m = F.col("a.n"), F.col("b.n")
    most = F.least(n - F.col("a.at"), m - F.col("b.at"))
    differ = sum((F.bit_count(F.col(f"a.{b}").bitwiseXOR(F.col(f"b.{b}"))) for b in _BITS), F.lit(0))
    few = (100 + percent) * differ <= (100 - percent) * (n + m)
    return (100 * most >= percent * (n + m - most)) & F.coalesce(few, F.lit(True))


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (u, v) of nodes whose full sets are similar enough."""
    small, large = F.least("u.n", "v.n"), F.greatest("u.n", "v.n")
    pairs = stored(pairs.filter((F.col("u.node") != F.col("v.node")) & (100 * small >= percent * large))
                   .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "shingle_candidates")
    wanted = stored(pairs.select(F.col("u.first_id").alias("doc_id")).union(pairs.select("v.first_id")).distinct(), "shingle_candidate_ids")
    sets = stored(docs.select("doc_id", "text").join(sent_if_few(wanted), "doc_id", "left_semi").select("text")
                  .mapInArrow(_full_sets(words), "node long, shingles array<long>"), "shingle_sets")
    both = (pairs.select(F.col("u.node").alias("u"), F.col("v.node").alias("v"))
            .join(sets.toDF("v", "v_set"), "v").join(sets.toDF("u", "u_set"), "u"))
    links = stored(both.mapInArrow(_similar(percent), "u long, v long"), "shingle_links")
    discard(pairs, wanted, sets)
    return links


def _full_sets(words: int) -> Callable:
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for t in texts_of(batch.column("text")):
                hashes, offsets = _sets(t, words)
                yield pa.RecordBatch.from_arrays([_node(hashes, offsets), lists(hashes, offsets)], ["node", "shingles"])
    return full_sets


def _similar(percent: int) -> Callable:
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            keep = []
            for a, b in zip(batch.column("u_set"), batch.column("v_set")):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return similar
