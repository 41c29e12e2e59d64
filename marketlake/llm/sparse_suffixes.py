"""Passages that occur in more than one place of a corpus, found with a sparse suffix array.

Suffixes begin at chosen words only: in each window of WINDOW_WORDS places the one whose
next few words have the least hash. The choice depends on content alone, so two copies of
a passage of ``min_words`` words have a chosen place in common, with at least
min_words - WINDOW_WORDS + 1 words of the passage after it. The suffixes are sorted over the whole
corpus by these words and then by the words on both sides of them; neighbours that are
equal in all of these share the whole stretch. Sorting by range splits even a passage that very many
documents share over tasks.

Where suffixes begin alike but differ in the words around, as those in a notice shorter than
min_words do, places that share more than the notice need not be neighbours. One place of each such
context is therefore looked up by the hashes of all runs of min_words words around it.

Texts with exact copies enter once; their copies are wholly repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.llm.ids import sent_if_few
from marketlake.llm.words import Texts, released, sequence_hash, texts_of
from marketlake.session import stored

MIN_WORDS = 50
WINDOW_WORDS = 20
_CHOICE_WORDS = 4
# Words beside the common part are compared by 16-bit codes; 0 stands for no word.
_SIDE = WINDOW_WORDS - 1
_SORTED = ["key", "right", "left", "doc_id", "at"]
_SUFFIX = "key long, right binary, doc_id long, at int, version long, left binary"
_MATCH = "doc_id long, version long, begin int, end int, other_id long, repeated boolean"


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and passage of at least ``min_words`` words that also occurs elsewhere.

    Takes doc_id and text; other columns are ignored. Columns: doc_id, first_word and
    end_word (counted from 0, the end excluded), ``repeated`` (true if an earlier
    place has the passage, by doc_id and then by position; false for the place that keeps
    it), other_id (the least document found to share it) and ``version`` (a hash of the
    text, which tells rows with one id apart). Overlapping passages are joined. White space
    does not count, case does. Null, empty and short texts and rows without an id have none.
    Rows equal in id and text are one document.
    """
    if min_words < 2 * WINDOW_WORDS:
        raise ValueError(f"min_words must be at least {2 * WINDOW_WORDS}")
    texts = stored(docs.filter("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), F.xxhash64(F.lit(1), "text").alias("check"), "text")
                   .mapInArrow(_word_counts, "doc_id long, version long, check long, words int").filter(F.col("words") >= min_words).distinct(), "suffix_texts")
    first = texts.groupBy("version", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    copied = stored(texts.join(first, ["version", "check"]), "suffix_copies")
    copies = copied.select("doc_id", "version", F.lit(0).alias("begin"), F.col("words").alias("end"),
                           F.when(F.col("doc_id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")).alias("other_id"),
                           (F.col("doc_id") != F.col("first_id")).alias("repeated"))

    later = stored(copies.filter("repeated").select("doc_id", "version"), "suffix_later_copies")
    single = docs.filter("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), "text").join(sent_if_few(later), ["doc_id", "version"], "left_anti")
    suffixes = single.mapInArrow(_suffixes(min_words), _SUFFIX)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(suffixes.repartitionByRange(parts, *_SORTED).sortWithinPartitions(*_SORTED)
                   .mapInArrow(_neighbours(min_words, True), f"{_MATCH}, edge struct<{_SUFFIX.replace(' ', ':').replace(',:', ',')}>"), "suffix_matches")
    # The first and last suffix of each range have a neighbour in another one.
    edges = found.filter("edge IS NOT NULL").select("edge.*").coalesce(1).sortWithinPartitions(*_SORTED).mapInArrow(_neighbours(min_words, False), _MATCH)
    matches = found.filter("edge IS NULL").drop("edge").union(stored(edges, "suffix_edge_matches"))
    mixed = stored(matches.filter("end IS NULL").groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("begin")).alias("places")), "suffix_contexts")
    return _joined(matches.filter("end IS NOT NULL").union(_shared_runs(docs, mixed, min_words)).union(copies))


def _shared_runs(docs: DataFrame, mixed: DataFrame, min_words: int) -> DataFrame:
    """Matches of the runs of ``min_words`` words around the given places (doc_id, version, places) that begin in two places or more."""
    texts = (docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
             .join(sent_if_few(stored(mixed.select("doc_id", "version"), "suffix_context_ids")), ["doc_id", "version"], "left_semi"))
    runs = stored(texts.join(mixed, ["doc_id", "version"]).mapInArrow(_runs(min_words), "run long, doc_id long, version long, at int, begin int"), "suffix_runs")
    place = F.struct("doc_id", "begin", "version")
    shared = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    both = (runs.join(shared, "run").withColumn("repeated", place != F.col("first"))
            .withColumn("other", F.when(F.col("repeated"), F.col("first")).otherwise(F.col("last"))))
    spans = (both.groupBy("doc_id", "version", "at", "repeated", F.col("other.doc_id").alias("other_id"), F.col("other.version").alias("other_version"),
                          (F.col("begin") - F.col("other.begin")).alias("shift"))
             .agg(F.min("begin").alias("begin"), (F.max("begin") + min_words).alias("end")))
    within = F.col("repeated") & (F.col("doc_id") == F.col("other_id")) & (F.col("version") == F.col("other_version"))
    # A passage that overlaps its own copy stays whole once.
    begin = F.when(within, F.greatest("begin", F.col("end") - F.col("shift"))).otherwise(F.col("begin"))
    return spans.select("doc_id", "version", begin.alias("begin"), "end", "other_id", "repeated").filter("begin < end")


def _runs(min_words: int) -> Callable:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for t in texts_of(batch.column("text")):
                rows = batch.slice(t.lo, t.hi - t.lo)
                places = rows.column("places")
                text = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
                at = places.flatten().to_numpy() + t.first[text]
                begins, which = np.unique(at[:, None] - np.arange(WINDOW_WORDS), return_index=True)
                which //= WINDOW_WORDS
                text, at = text[which], at[which]
                inside = (begins >= t.first[text]) & (begins + min_words <= t.first[text + 1])
                begins, text, at = begins[inside], text[inside], at[inside]
                yield pa.RecordBatch.from_arrays([
                    pa.array(sequence_hash(t.word_hashes(fold=False), begins, begins + min_words).view(np.int64)),
                    *(rows.column(c).take(pa.array(text)) for c in ("doc_id", "version")),
                    *(pa.array((x - t.first[text]).astype(np.int32)) for x in (at, begins))], ["run", "doc_id", "version", "at", "begin"])
    return runs


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each repeated passage in its first place only; the columns stay as they are.

    A document of which no word is left goes. ``n_chars``, where there is such a column,
    follows the new text.
    """
    cuts = (repeated_passages(docs, min_words).filter("repeated").groupBy("doc_id", "version")
            .agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias("cuts")))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("version")).join(cuts, ["doc_id", "version"], "left")
    doc = F.col("doc").withField("text", F.col("left_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("left_text").cast(docs.schema["n_chars"].dataType))
    cut = (rows.filter("cuts IS NOT NULL").withColumn("left_text", _cut("doc.text", "cuts.first_word", "cuts.end_word"))
           .filter("left_text != ''").select(doc.alias("doc")))
    return rows.filter("cuts IS NULL").select("doc").union(cut).select("doc.*")


@F.arrow_udf(StringType())
def _cut(text: pa.Array, first: pa.Array, end: pa.Array) -> pa.Array:
    """The texts without the words from each first to its end; blank if no word is left."""
    def cut(value: pa.Scalar, lows: list[int], highs: list[int]) -> bytes:
        t = next(texts_of(pa.array([value])))
        kept, at = [], 0
        for lo, hi in zip(lows, highs):
            kept.append(t.data[at:t.starts[lo]].tobytes())
            at = t.starts[hi] if hi < len(t.starts) else len(t.data)
        left = b"".join([*kept, t.data[at:].tobytes()])
        return left if left.strip() else b""

    return pa.array((cut(value, lows.as_py(), highs.as_py()) for value, lows, highs in zip(text, first, end)), pa.binary()).cast(pa.string())


def _joined(matches: DataFrame) -> DataFrame:
    """Overlapping or touching spans of a document as one; the window holds one document's matches."""
    place = Window.partitionBy("doc_id", "version", "repeated").orderBy("begin", "end")
    upto = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    new = matches.withColumn("new", F.coalesce((F.col("begin") > upto).cast("int"), F.lit(1)))
    return (new.withColumn("passage", F.sum("new").over(place)).groupBy("doc_id", "version", "repeated", "passage")
            .agg(F.min("begin").alias("first_word"), F.max("end").alias("end_word"), F.min("other_id").alias("other_id"))
            .select("doc_id", "first_word", "end_word", "repeated", "other_id", "version"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        words = [np.diff(t.first) for t in texts_of(batch.column("text"))]
        yield batch.drop_columns("text").append_column("words", pa.array(np.concatenate([np.zeros(0, np.int64), *words]).astype(np.int32)))


def _suffixes(min_words: int) -> Callable:
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for t in texts_of(batch.column("text")):
                words = t.word_hashes(fold=False)
                at = _chosen(t, words, min_words)
                if not len(at):
                    continue
                text = np.searchsorted(t.first, at, "right") - 1
                after = at + min_words - _SIDE
                codes = (words % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
                side = np.arange(_SIDE)
                yield pa.RecordBatch.from_arrays([
                    pa.array(sequence_hash(words, at, after).view(np.int64)),
                    _codes(codes, after[:, None] + side, t.first[text], t.first[text + 1]),
                    batch.column("doc_id").take(pa.array(text + t.lo)), pa.array((at - t.first[text]).astype(np.int32)),
                    batch.column("version").take(pa.array(text + t.lo)),
                    _codes(codes, at[:, None] - 1 - side, t.first[text], t.first[text + 1])],
                    ["key", "right", "doc_id", "at", "version", "left"])
    return suffixes


def _chosen(t: Texts, words: np.ndarray, min_words: int) -> np.ndarray:
    """The places with the least hash of their next words in some window of the text."""
    counts = np.diff(t.first)
    full = np.flatnonzero(np.arange(len(words)) <= np.repeat(t.first[1:] - min_words, counts))  # where min_words words begin
    if not len(full):
        return full
    begins = np.arange(len(words) - _CHOICE_WORDS + 1)
    windows = np.lib.stride_tricks.sliding_window_view(sequence_hash(words, begins, begins + _CHOICE_WORDS), WINDOW_WORDS)
    return np.unique(full + windows[full].argmin(axis=1))


def _codes(codes: np.ndarray, at: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> pa.Array:
    """The codes at each row of places, 0 outside the text, as binary values of equal length."""
    inside = (at >= lo[:, None]) & (at < hi[:, None])
    values = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], 0).astype(np.uint16)
    offsets = np.arange(len(at) + 1, dtype=np.int32) * (2 * _SIDE)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _neighbours(min_words: int, edges: bool) -> Callable:
    """Compare each suffix of a sorted stream with the next one.

    Neighbours equal in key and context match. Where only the key is equal, the first place of
    either context is returned, with no ``end``. From batch to batch the last suffix and the
    first of its context are carried on.
    """
    common = min_words - _SIDE

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in released(batches):
            if not batch.num_rows:
                continue
            if edges and held is None:
                yield _edge(batch.slice(0, 1))
            rows = batch if held is None else pa.concat_batches([*held, batch])
            same_key, same = _alike(rows)
            first = np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, np.arange(rows.num_rows)))
            yield _matches(rows, np.flatnonzero(same), common, edges)
            # Suffixes at the edges of ranges may belong to a context that began, or is followed by another, elsewhere.
            mixed = np.flatnonzero(same_key & ~same if edges else same_key)
            yield _places(rows, np.unique(np.concatenate([first[mixed], mixed + 1])), edges)
            held = [rows.slice(first[-1], 1), rows.slice(rows.num_rows - 1)]
        if edges and held is not None:
            yield from map(_edge, held)
    return neighbours


def _alike(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row and the next are equal in key, and whether in key and context."""
    a, b = rows.slice(0, rows.num_rows - 1), rows.slice(1)
    key, right, left = (pc.equal(a.column(c), b.column(c)).to_numpy(zero_copy_only=False).astype(bool) for c in ("key", "right", "left"))
    return key, key & right & left


def _places(rows: pa.RecordBatch, at: np.ndarray, edges: bool) -> pa.RecordBatch:
    rows = rows.take(pa.array(at))
    arrays = [rows.column("doc_id"), rows.column("version"), rows.column("at"), *(pa.nulls(len(at), kind) for kind in (pa.int32(), pa.int64(), pa.bool_()))]
    names = ["doc_id", "version", "begin", "end", "other_id", "repeated"]
    return pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(at), rows.to_struct_array().type)] if edges else arrays, [*names, "edge"] if edges else names)


def _edge(row: pa.RecordBatch) -> pa.RecordBatch:
    nothing = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_())]
    return pa.RecordBatch.from_arrays([*nothing, row.to_struct_array()], ["doc_id", "version", "begin", "end", "other_id", "repeated", "edge"])


def _inside(values: pa.Array, at: np.ndarray) -> np.ndarray:
    """How many words of their text the rows have on this side."""
    return (np.frombuffer(b"".join(values.take(pa.array(at)).to_pylist()), np.uint16).reshape(-1, _SIDE) != 0).sum(axis=1)


def _matches(rows: pa.RecordBatch, a: np.ndarray, common: int, edges: bool) -> pa.RecordBatch:
    """What rows a, equal in context to the row after them, have in common with it."""
    doc, at, version = (rows.column(c).to_numpy() for c in ("doc_id", "at", "version"))
    b = a + 1
    left, right = _inside(rows.column("left"), a), _inside(rows.column("right"), a)
    one_place = (doc[a] == doc[b]) & (at[a] == at[b]) & (version[a] == version[b])
    some = (left + right >= _SIDE) & ~one_place
    a, b, left, right = a[some], b[some], left[some], right[some]
    swap = (doc[a] > doc[b]) | ((doc[a] == doc[b]) & (at[a] > at[b]))
    a, b = np.where(swap, b, a), np.where(swap, a, b)  # a is the earlier place
    first_end = at[a] + common + right
    begin = at[b] - left
    within = (doc[a] == doc[b]) & (version[a] == version[b])  # a passage that overlaps its own copy stays whole once
    begin = np.where(within, np.maximum(begin, first_end), begin)
    end = at[b] + common + right
    real = begin < end
    columns = [np.concatenate(x) for x in (
        (doc[a], doc[b][real]), (version[a], version[b][real]), (at[a] - left, begin[real]), (first_end, end[real]),
        (doc[b], doc[a][real]), (np.zeros(len(a), bool), np.ones(int(real.sum()), bool)))]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_())
    arrays, names = [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "version", "begin", "end", "other_id", "repeated"]
    if edges:
        arrays, names = [*arrays, pa.nulls(len(columns[0]), rows.to_struct_array().type)], [*names, "edge"]
    return pa.RecordBatch.from_arrays(arrays, names)
