"""Quality rules for documents, with the frequency of lines across the documents of a host.

Menus, notices and other page furniture are lines that recur in many documents of a
host. Each document's lines are hashed (words joined by one space, A-Z lower-cased) and
counted by distinct document; lines above the limit are taken out, and a document left
with too little text is rejected, as is one that fails the rules on its own text.

A document that has copies must not be rejected for them: copies are for the
deduplication that follows. So a line is furniture if it is in more documents than the
limit *of which no two are copies*: no two share 80% of all their five-word shingles, the
line's own included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.llm.ids import sent_if_few
from marketlake.llm.words import IS_SPACE, lists, mix, released, sequence_hash, shingles, texts_of
from marketlake.session import discard, stored

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A line is furniture of its host in more than this many different documents.
MAX_DOCUMENTS = 20
# A document is depleted if its other lines have fewer words than MIN_WORDS, or less than this share.
MIN_LEFT_PERCENT = 20
# Documents that share so much of their shingles are copies.
COPY_PERCENT = 80

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def features(docs: DataFrame) -> DataFrame:
    """Counts on each text, and its lines as hashes: doc_id, host, content, version, FEATURES, lines.

    ``content`` identifies rows that are equal in id, source and text, ``version`` equal texts. ``lines`` holds
    each different line with a word once, with its words over all its occurrences.
    """
    rows = docs.select("doc_id", F.col("source").alias("host"), F.xxhash64("doc_id", "source", "text").alias("content"),
                       F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(_features, f"doc_id long, host string, content long, version long, {', '.join(f'{c} long' for c in FEATURES)}, "
                                      "lines array<long>, line_words array<long>")


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "host", "content", "version", *FEATURES, "lines", "line_words"]
    for batch in released(batches):
        for t in texts_of(batch.column("text")):
            rows = batch.slice(t.lo, t.hi - t.lo)
            n_words = np.diff(t.first)
            text_of_word = np.repeat(np.arange(len(n_words)), n_words)
            chars = _sums(((t.data & 0xC0) != 0x80) & ~IS_SPACE[t.data], t.offsets)
            folded = t.word_hashes(fold=True)
            repeated = _repeated_words(t.word_hashes(fold=False), t.first, text_of_word)
            lines, words, line_offsets, dup_lines = _lines(t, folded)
            yield pa.RecordBatch.from_arrays([
                *(rows.column(c) for c in ("doc_id", "host", "content", "version")),
                *(pa.array(np.asarray(x, dtype=np.int64)) for x in (n_words, chars, _sums(_SYMBOL[t.data], t.offsets), dup_lines, repeated)),
                lists(lines, line_offsets), lists(words, line_offsets)], names)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _repeated_words(words: np.ndarray, first: np.ndarray, text_of_word: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of WINDOW_WORDS found twice or more in it."""
    counts = np.diff(first)
    windows, offsets = shingles(words, first, WINDOW_WORDS, short=False)
    made = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), made)
    _, which, times = np.unique(windows ^ mix(owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    at = (np.arange(len(windows)) - np.repeat(offsets[:-1], made) + np.repeat(first[:-1], made))[times[which] > 1]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW_WORDS, -1)
    return np.bincount(text_of_word[np.cumsum(change[:-1]) > 0], minlength=len(counts))


def _lines(t, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different lines, their words, where each text's lines begin, and its repeated lines."""
    breaks = np.flatnonzero(t.data == 10)
    begins = np.sort(np.concatenate([t.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([t.offsets[1:], breaks]))
    lo, hi = np.searchsorted(t.starts, begins), np.searchsorted(t.starts, ends)
    some = hi > lo
    begins, ends, lo, hi = begins[some], ends[some], lo[some], hi[some]
    owner = np.searchsorted(t.first, lo, "right") - 1
    hashes = sequence_hash(words, lo, hi)
    _, at, which, times = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    total = np.bincount(which, weights=hi - lo, minlength=len(at)).astype(np.int64)
    dups, seen = np.zeros(len(t.first) - 1, dtype=np.int64), set()
    for i in np.flatnonzero(times[which] > 1):  # equal but for case and spacing; only exact repeats count
        line = (owner[i], t.data[begins[i]:ends[i]].tobytes())
        dups[owner[i]] += line in seen
        seen.add(line)
    order = np.argsort(at)
    at = at[order]
    return hashes[at], total[order], np.searchsorted(owner[at], np.arange(len(t.first))), dups


def judge(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and ``furniture``, the hashes of its frequent lines.

    Takes doc_id, source (the host) and text; other columns are ignored. A null source is a
    host of its own. A null or empty text has no words and fails. Repeated rows are judged
    alike. Lines are grouped by host, line and text and then by host and line, both
    with partial sums before the shuffle, so that a line in a third of all documents is
    no load on any one task.
    """
    held = stored(features(docs).withColumn("row", F.monotonically_increasing_id()), "line_quality")
    lines = (held.select("row", "host", "version", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
             .select("row", "version", F.xxhash64("host", "l.lines").alias("key"), F.col("l.lines").alias("line"), F.col("l.line_words").alias("words")))
    frequent = _frequent(docs, lines.select("key", "version").distinct(), max_documents)
    removed = lines.join(frequent, "key").groupBy("row").agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("furniture"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = (left < MIN_WORDS) | (100 * left < MIN_LEFT_PERCENT * F.col("n_words"))
    return (held.join(removed, "row", "left")
            .select("doc_id", *FEATURES, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                    F.coalesce("furniture", F.array().cast("array<long>")).alias("furniture"), "content"))


def _frequent(docs: DataFrame, places: DataFrame, max_documents: int) -> DataFrame:
    """The keys in ``places`` (key, version) with more than ``max_documents`` texts of which no two are copies.

    Takes each key's texts in the order of their hashes and chooses those that are no copy of
    one chosen before, some texts at a time: the first few are compared with each other, and
    all others with those chosen. Most keys are settled by their first few. Lines
    that are in the same texts, as those of a menu, are settled together.
    """
    often = stored(places.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("version").alias("a"), F.bit_xor(F.xxhash64("version")).alias("b"))
                   .filter(F.col("n") > max_documents).select("key", F.xxhash64("n", "a", "b").alias("texts")), "frequent_lines")
    left = stored(places.join(often.groupBy("texts").agg(F.min("key").alias("key")), "key").select("texts", "version"), "frequent_line_texts")
    counts = stored(left.select("texts", F.lit(0).cast("long").alias("n")).limit(0), "frequent_line_counts")
    while not left.isEmpty():
        place = F.row_number().over(Window.partitionBy("texts").orderBy("version"))
        few = stored(left.withColumn("place", place).filter(F.col("place") <= 2 * max_documents).drop("place"), "frequent_line_few")
        few_sets = _shingle_sets(docs, few)
        chosen = stored(few.join(few_sets, "version").groupBy("texts")
                        .applyInArrow(_different(max_documents + 1), "texts long, version long"), "frequent_line_chosen")
        new = chosen.groupBy("texts").agg(F.count(F.lit(1)).alias("n"))
        last = left, counts
        counts = stored(counts.union(new).groupBy("texts").agg(F.sum("n").alias("n")), "frequent_line_counts")
        settled = counts.filter(F.col("n") > max_documents).select("texts")
        rest = stored(left.join(few, ["texts", "version"], "left_anti").join(settled, "texts", "left_anti"), "frequent_line_rest")
        pairs = rest.join(chosen.withColumnRenamed("version", "other"), "texts")
        sets = _shingle_sets(docs, pairs.select("version").union(pairs.select("other")))
        copies = (pairs.select("version", "other").distinct().join(sets, "version")
                  .join(sets.toDF("other", "other_shingles"), "other").mapInArrow(_copies, "version long, other long"))
        left = stored(rest.join(pairs.join(copies, ["version", "other"]).select("texts", "version").distinct(), ["texts", "version"], "left_anti"), "frequent_line_texts")
        discard(few, few_sets, chosen, rest, sets, *last)
    frequent = stored(often.join(counts.filter(F.col("n") > max_documents), "texts").select("key"), "furniture_lines")
    discard(often, left, counts)
    return frequent


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the wanted texts: version, shingles."""
    wanted = stored(wanted.select("version").distinct(), "copy_texts")
    texts = docs.select(F.xxhash64("text").alias("version"), "text").join(sent_if_few(wanted), "version", "left_semi")
    sets = stored(texts.mapInArrow(_sets, "version long, shingles array<long>").dropDuplicates(["version"]), "copy_shingles")
    discard(wanted)
    return sets


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        for t in texts_of(batch.column("text")):
            hashes, offsets = shingles(t.word_hashes(fold=True), t.first, WINDOW_WORDS)
            sets = [np.unique(hashes[lo:hi]) for lo, hi in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("version").slice(t.lo, t.hi - t.lo), lists(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))],
                                             ["version", "shingles"])


def _copy(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < COPY_PERCENT * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= COPY_PERCENT * (len(a) + len(b) - both)


def _different(enough: int) -> Callable:
    """Of one key's texts, in the order of their hashes, those that are no copy of one before, until there are enough."""
    def different(table: pa.Table) -> pa.Table:
        table, chosen = table.sort_by("version").combine_chunks(), []
        sets = [s.values.to_numpy() for s in table.column("shingles")]
        for i, own in enumerate(sets):
            if len(chosen) < enough and not any(_copy(own, sets[j]) for j in chosen):
                chosen.append(i)
        return table.select(["texts", "version"]).take(pa.array(chosen))
    return different


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        same = [_copy(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(batch.column("shingles"), batch.column("other_shingles"))]
        yield batch.select(["version", "other"]).filter(pa.array(same, pa.bool_()))


def clean(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that pass, without the furniture lines of their hosts; the columns stay as they are.

    ``n_chars``, where there is such a column, follows the new text.
    """
    verdicts = judge(docs, max_documents).filter("kept").groupBy("content").agg(F.first("furniture").alias("furniture"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("content"))
    # Texts that stay as they are don't leave the JVM.
    changed = F.when(F.size("furniture") > 0, F.col("doc.text"))
    doc = F.col("doc").withField("text", F.coalesce(_without_lines(changed, "furniture"), "doc.text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length(doc.getField("text")).cast(docs.schema["n_chars"].dataType))
    return rows.join(verdicts, "content").select(doc.alias("doc")).select("doc.*")


@F.arrow_udf(StringType())
def _without_lines(text: pa.Array, furniture: pa.Array) -> pa.Array:
    return pa.array((_rewrite(t.as_py(), set(gone.as_py())) if t.is_valid else None for t, gone in zip(text, furniture)), pa.string())


def _rewrite(text: str, gone: set[int]) -> str:
    lines = text.split("\n")
    kept = []
    for t in texts_of(pa.array(lines)):
        words = t.word_hashes(fold=True)
        hashes = sequence_hash(words, t.first[:-1], t.first[1:]).view(np.int64)
        kept += [line for line, h, n in zip(lines[t.lo:t.hi], hashes.tolist(), np.diff(t.first)) if not (n and h in gone)]
    return "\n".join(kept)
