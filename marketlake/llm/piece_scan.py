"""SentencePiece encoding and decoding, with giant documents split over tasks.

Byte-pair merges have a local test: a sequence of pieces is the encoding of its text if,
and only if, every two adjacent pieces are the encoding of theirs. A giant document is cut
into chunks at several candidate places per boundary. Each chunk yields a transfer matrix:
for a start and an end place, the first and last piece of the text between them. A
path through all chunks scores 0 where the pieces that meet at a boundary pass the
test and minus infinity where they don't. The matrices of neighbouring chunks are combined,
then those of neighbouring groups, until one spans the document; each remembers the places
between its parts. These are handed back down, level by level, so that every chunk learns
where it begins and ends and is encoded on its own. The ids equal those of encoding the document whole.

No piece holds a space after another character, so a place before a space is always a
cut: such a boundary has one candidate, and the matrix of a chunk between two of them needs
no work. Text without spaces takes as many candidates as the longest piece has characters.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.session import stored

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768
# A boundary looks this far for a space before it takes several candidates.
_LOOK_CHARS = 1_024
_BATCH_TEXTS = 256
# Neighbouring matrices that one step combines.
_FAN_IN = 16
_PIECES = "array<int>"


def model_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Pieces:
    return Pieces(model)


class Pieces:
    """A model, with what cutting a text needs to know of it."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.longest = max(map(len, pieces))
        if any("▁" in p.lstrip("▁") for p in pieces) or len(self.model.encode("\n")) != 2:
            raise ValueError("the model must split text at spaces and have no piece with a line break")

    def whole(self, texts: list[str]) -> list[list[int]]:
        """The ids of whole documents, encoded line by line, which takes less time than long texts do."""
        lines = [text.split("\n") for text in texts]
        ids = iter(self.model.encode(["\n" * (i > 0) + line for parts in lines for i, line in enumerate(parts)], num_threads=1))
        return [list(chain.from_iterable(next(ids)[int(i > 0):] for i in range(len(parts)))) for parts in lines]

    def inner(self, text: str) -> list[int]:
        """The ids of text that does not begin a document: a line break, which joins nothing, takes the added space."""
        return self.model.encode("\n" + text)[2:]

    def meets(self, a: int, b: int) -> bool:
        """Whether two adjacent pieces stay as they are."""
        if self.model.is_byte(a) or self.model.is_byte(b):
            return True
        return self.inner((self.model.id_to_piece(a) + self.model.id_to_piece(b)).replace("▁", " ")) == [a, b]

    def cuts(self, text: str, at: int) -> list[int]:
        """Candidate places to cut near ``at``."""
        for i in range(at, min(at + _LOOK_CHARS, len(text))):
            if text[i] == " " and text[i - 1] != " ":
                return [i]
        return list(range(at, min(at + self.longest + 1, len(text))))


def _model(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, path: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document: doc_id, n_pieces and ``pieces``, the ids of its text.

    Takes doc_id and text; other columns are ignored. A null text has null pieces, an empty
    one none. Repeated rows are encoded alike. ``path`` is a SentencePiece BPE model.
    """
    model = _model(docs.sparkSession, path or model_path())
    rows = docs.select("doc_id", "text")
    giant = F.length("text") > chunk_chars
    short = rows.filter(~F.coalesce(giant, F.lit(False))).mapInArrow(_encode_texts(model), f"doc_id long, pieces {_PIECES}")
    long = _encode_giants(rows.filter(giant), model, chunk_chars)
    return short.union(long).select("doc_id", F.when(F.col("pieces").isNotNull(), F.size("pieces")).cast("long").alias("n_pieces"), "pieces")


def decoded(rows: DataFrame, path: str | None = None) -> DataFrame:
    """``rows`` (doc_id, pieces and any others) with the text of their pieces as ``text``."""
    model = _model(rows.sparkSession, path or model_path())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _loaded(model.value).model
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(at, _BATCH_TEXTS)
                texts = [None if p is None else sp.decode(p) for p in part.column("pieces").to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))
    rows = rows.drop("text")
    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("text", StringType())]))


def _encode_texts(model) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _loaded(model.value).whole
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(at, _BATCH_TEXTS)
                texts = part.column("text").to_pylist()
                pieces = whole([t or "" for t in texts])
                pieces = [None if t is None else p for t, p in zip(texts, pieces)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(pieces, pa.list_(pa.int32()))], ["doc_id", "pieces"])
    return encode


def _best_cuts(matrices: DataFrame, model) -> DataFrame:
    """For each chunk (giant, node) the candidate places, start and end, that the best path through its text takes.

    Between two places there is one encoding at most, so a matrix has one entry for each pair
    of candidates, however much text it spans.
    """
    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        meets = lru_cache(maxsize=None)(_loaded(model.value).meets)
        spans: dict = {}
        for n, (_, part) in enumerate(parts.sort_values("node").groupby("node")):
            entries = list(part[["start", "end", "first", "last"]].itertuples(index=False))
            if not n:
                spans = {(e.start, e.end): (e.first, e.last, []) for e in entries}
                continue
            wider: dict = {}
            for (start, place), (first, last, between) in spans.items():
                for e in entries:
                    if e.start == place and (start, e.end) not in wider and meets(last, e.first):
                        wider[start, e.end] = (first, e.last, [*between, place])
            spans = wider
        return pd.DataFrame([(parts["giant"].iloc[0], parts["node"].iloc[0] // _FAN_IN, *ends, *found) for ends, found in spans.items()],
                            columns=["giant", "node", "start", "end", "first", "last", "between"])

    levels, top = [], matrices.agg(F.max("node")).first()[0] or 0
    while top or not levels:
        below = levels[-1] if levels else matrices
        levels.append(stored(below.groupBy("giant", F.floor(F.col("node") / _FAN_IN)).applyInPandas(
            combine, "giant long, node int, start int, end int, first int, last int, between array<int>"), "giant_spans"))
        top //= _FAN_IN
    # A whole text has one place to start and one to end.
    chosen = levels[-1].select("giant", "node", "start", "end")
    for level in reversed(levels):
        places = F.concat(F.array("start"), "between", F.array("end"))
        parts = chosen.join(level, ["giant", "node", "start", "end"]).select("giant", "node", places.alias("places"))
        chosen = (parts.select("giant", "node", "places", F.explode(F.sequence(F.lit(0), F.size("places") - 2)).alias("part"))
                  .select("giant", (F.col("node") * _FAN_IN + F.col("part")).alias("node"), F.get("places", F.col("part")).alias("start"),
                          F.get("places", F.col("part") + 1).alias("end")))
    return chosen


def _encode_giants(rows: DataFrame, model, chunk_chars: int) -> DataFrame:
    """Chunks of the giant texts spread over tasks: matrices, the best cuts, and each chunk encoded on its own."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _loaded(model.value)
        for batch in batches:
            for doc_id, giant, text in batch.itertuples(index=False):
                cuts = [[0], *(pieces.cuts(text, at) for at in range(chunk_chars, len(text) - _LOOK_CHARS - pieces.longest, chunk_chars)), [len(text)]]
                yield pd.DataFrame({
                    "doc_id": pd.array([doc_id] * (len(cuts) - 1), dtype="Int64"), "giant": giant, "chunk": range(len(cuts) - 1),
                    "starts": [[i - a[0] for i in a] for a in cuts[:-1]], "ends": [[i - a[0] for i in b] for a, b in zip(cuts, cuts[1:])],
                    "text": [text[a[0]:b[-1]] for a, b in zip(cuts, cuts[1:])]})

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _loaded(model.value)
        for batch in batches:
            found = [(giant, chunk, i, j, ids[0], ids[-1])
                     for giant, chunk, starts, ends, text in batch.itertuples(index=False)
                     for i, a in enumerate(starts) for j, b in enumerate(ends)
                     for ids in [(pieces.inner if chunk else pieces.model.encode)(text[a:b])]]
            yield pd.DataFrame(found, columns=["giant", "node", "start", "end", "first", "last"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _loaded(model.value)
        for batch in batches:
            batch["pieces"] = [(pieces.inner if chunk else pieces.model.encode)(text[a:b])
                               for chunk, text, a, b in batch[["chunk", "text", "begin", "stop"]].itertuples(index=False)]
            yield batch[["doc_id", "giant", "chunk", "pieces"]]

    cut = stored(rows.select("doc_id", F.monotonically_increasing_id().alias("giant"), "text").mapInPandas(
        chunks, "doc_id long, giant long, chunk int, starts array<int>, ends array<int>, text string"), "giant_chunks")
    # Only texts with a boundary that has several candidates need matrices.
    open_texts = cut.filter("size(starts) > 1").select("giant").distinct()
    open_chunks = cut.join(open_texts, "giant", "left_semi").select("giant", "chunk", "starts", "ends", "text")
    matrices = stored(open_chunks.repartition("giant", "chunk").mapInPandas(transfers, "giant long, node int, start int, end int, first int, last int"), "giant_matrices")
    paths = _best_cuts(matrices, model)
    chosen = cut.join(paths.withColumnRenamed("node", "chunk"), ["giant", "chunk"], "left").select(
        "doc_id", "giant", "chunk", "text", F.coalesce(F.get("starts", "start"), F.lit(0)).alias("begin"),
        F.coalesce(F.get("ends", "end"), F.element_at("ends", 1)).alias("stop"))
    done = chosen.mapInPandas(encode, f"doc_id long, giant long, chunk int, pieces {_PIECES}")
    whole = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "pieces"))), lambda c: c["pieces"]))
    return done.groupBy("giant").agg(F.first("doc_id").alias("doc_id"), whole.alias("pieces")).select("doc_id", "pieces")
