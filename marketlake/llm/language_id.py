"""The language of a text, from the pieces its words can be made of.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; a forward pass adds up the probabilities of all of them, so that no
single way has to be chosen. A text scores the product over its words, in each language. The
probabilities are learned by expectation maximisation over the words of labelled texts: each
round counts how often a piece is expected in them, again over all ways to cut them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.word_stream import Words, word_counts, words_in
from marketlake.llm.words import _BYTE_CODE, FOLD, sequence_hash
from marketlake.session import stored

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Labelled texts of each language that the probabilities are learned from.
SAMPLE_TEXTS = 10_000
ROUNDS = 4
#: Bytes of the longest piece, and of a word; a longer word is read in parts of this size.
PIECE_BYTES, WORD_BYTES = 12, 32
#: The least probability of a piece; that of WORD_BYTES such pieces is still above zero.
_FLOOR = 1e-9
_WORDS_AT_ONCE = 1_000_000
_FILTER_BITS = 22

# Words are runs of letters; bytes of other than ASCII characters count as such.
_GAPS = np.zeros(256, dtype=bool)
_GAPS[:128] = [not chr(b).isalpha() for b in range(128)]


def vocabulary_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_pieces(path: str) -> np.ndarray:
    """Hashes of the pieces that can be part of a word, and of all single bytes, in order.

    The file has a piece in base64 and its rank in each line. A piece that begins a word begins
    with a space.
    """
    pieces = {bytes([b]) for b in range(256)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = FOLD[np.frombuffer(base64.b64decode(line.split()[0]), np.uint8)]
            if len(piece) <= PIECE_BYTES and not _GAPS[piece[1:]].any() and (piece[0] == 0x20 or not _GAPS[piece[0]]):
                pieces.add(piece.tobytes())
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    return np.unique(sequence_hash(_BYTE_CODE[data], ends - [len(p) for p in pieces], ends))


class Lattice:
    """All ways to cut some words (byte strings, longest first) into pieces."""

    def __init__(self, pieces: np.ndarray, may_be: np.ndarray, words: list[bytes]):
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        left = np.repeat(starts + lengths, lengths) - np.arange(len(data))  # bytes from here to the end of the word
        word, begin = np.repeat(np.arange(len(words)), lengths), np.arange(len(data)) - np.repeat(starts, lengths)
        codes = _BYTE_CODE[data]
        steps = []
        for n in range(1, min(PIECE_BYTES, int(lengths[0])) + 1):
            at = np.flatnonzero(left >= n)
            hashes = sequence_hash(codes, at, at + n)
            likely = may_be[hashes >> np.uint64(64 - _FILTER_BITS)]
            at, hashes = at[likely], hashes[likely]
            piece = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
            found = pieces[piece] == hashes
            steps.append((begin[at[found]], np.full(int(found.sum()), n), word[at[found]], piece[found]))
        begin, size, word, piece = map(np.concatenate, zip(*steps))
        order = np.lexsort((size, begin + size))
        begin, size, word, piece = begin[order], size[order], word[order], piece[order]
        bounds = np.append(np.flatnonzero(np.r_[True, (np.diff(begin + size) != 0) | (np.diff(size) != 0)]), len(begin))
        #: Pieces by their end and length: where they begin and end, and the words and pieces concerned; by rising end.
        self.steps = [(int(begin[a]), int(begin[a] + size[a]), word[a:b], piece[a:b]) for a, b in zip(bounds, bounds[1:])]
        self.lengths = lengths

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """The probability of each beginning of each word, in each language: [bytes, word, language]."""
        upto = np.zeros((self.lengths[0] + 1, len(self.lengths), chances.shape[1]))
        upto[0] = 1
        for begin, end, word, piece in self.steps:
            upto[end, word] += upto[begin, word] * chances[piece]
        return upto

    def whole(self, upto: np.ndarray) -> np.ndarray:
        return upto[self.lengths, np.arange(len(self.lengths))]

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given how often each word occurs; one language."""
        upto = self.forward(chances[:, None])
        weight = counts / self.whole(upto)[:, 0]
        after = np.zeros(upto.shape[:2])
        after[self.lengths, np.arange(len(self.lengths))] = 1
        total = np.zeros(len(chances))
        for begin, end, word, piece in reversed(self.steps):
            share = chances[piece] * after[end, word]
            after[begin, word] += share
            total += np.bincount(piece, share * upto[begin, word, 0] * weight[word], len(chances))
        return total


class Model(NamedTuple):
    """The languages in order of name, how common each is, the pieces, and their log-free probabilities: [piece, language]."""

    languages: list[str]
    shares: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """The logarithm of each word's probability in each language."""
        may_be = _filter(self.pieces)
        parts = [(i, part) for i, w in enumerate(words) for part in _parts(w)]
        parts.sort(key=lambda p: -len(p[1]))
        out = np.zeros((len(words), len(self.languages)))
        step = max(64, (1 << 16) // len(self.languages))
        for a in range(0, len(parts), step):
            held = parts[a:a + step]
            lattice = Lattice(self.pieces, may_be, [p for _, p in held])
            np.add.at(out, [i for i, _ in held], np.log(lattice.whole(lattice.forward(self.chances))))
        return out


def _filter(pieces: np.ndarray) -> np.ndarray:
    """For each value of the first bits of a hash, whether a piece has it; most strings are ruled out by it."""
    may_be = np.zeros(1 << _FILTER_BITS, dtype=bool)
    may_be[pieces >> np.uint64(64 - _FILTER_BITS)] = True
    return may_be


def _parts(word: bytes) -> list[bytes]:
    """A word with the space before it, in parts of bounded size."""
    word = b" " + word
    return [word[i:i + WORD_BYTES] for i in range(0, len(word), WORD_BYTES)]


def learned(docs: DataFrame, vocabulary: str, sample: int = SAMPLE_TEXTS) -> Model:
    """Piece probabilities of the languages that documents (doc_id, text, lang) are labelled with.

    Up to about ``sample`` texts of each language are used, chosen by a hash of id and length;
    rows without a language don't count. The model holds one number per piece and language.
    """
    pieces = read_pieces(vocabulary)
    labelled = docs.filter(F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Model([], np.zeros(0), pieces, np.zeros((len(pieces), 0)))
    wanted = docs.sparkSession.createDataFrame([(x, sample / sizes[x]) for x in names], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) / 1_000_000
    # One row per language, as many as the model has columns.
    chosen = labelled.join(F.broadcast(wanted), "lang").filter(draw < F.col("share"))
    words = stored(word_counts(chosen, _GAPS).select("lang", "word", "n"), "language_words")

    chances = np.full((len(pieces), len(names)), 1 / len(pieces))
    for _ in range(ROUNDS):
        total = np.zeros_like(chances)
        for row in _expected(words, names, pieces, chances).collect():
            total[:, names.index(row.lang)] = np.frombuffer(row.counts)
        chances = np.maximum((total + 0.01) / (total.sum(axis=0) + 0.01 * len(pieces)), _FLOOR)
    shares = np.array([sizes[x] for x in names], float)
    return Model(names, shares / shares.sum(), pieces, chances)


def _expected(words: DataFrame, names: list[str], pieces: np.ndarray, chances: np.ndarray) -> DataFrame:
    """How often each piece is expected in the words of each language: lang, counts."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_be, total = _filter(pieces), {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            spelled, counts = batch.column("word").cast(pa.binary()).to_pylist(), batch.column("n").to_numpy()
            for lang in set(langs):
                parts = sorted(((part, counts[i]) for i in np.flatnonzero(langs == lang) for part in _parts(spelled[i])), key=lambda p: -len(p[0]))
                lattice = Lattice(pieces, may_be, [p for p, _ in parts])
                total[lang] = total.get(lang, 0) + lattice.expected(chances[:, names.index(lang)], np.array([n for _, n in parts], float))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["lang", "counts"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table([[key[0].as_py()], [sum(np.frombuffer(c) for c in table["counts"].to_pylist()).tobytes()]], names=["lang", "counts"])

    return words.mapInArrow(expect, "lang string, counts binary").groupBy("lang").applyInArrow(add, "lang string, counts binary")


def predicted(docs: DataFrame, model: Model) -> DataFrame:
    """Each document's doc_id with the most probable language of its whole text and that probability: lang_pred, score.

    The language is ``und`` and the score 0 where the text is null or has no letter, or where
    the model knows no language. Equal languages go to the first by name.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            scores = np.tile(np.log(model.shares), (len(texts), 1))
            held: list[Words] = []
            count = 0
            for words in words_in(texts, _GAPS):
                held.append(words)
                count += len(words.row)
                if count > _WORDS_AT_ONCE:
                    _add_scores(scores, held, model)
                    held, count = [], 0
            _add_scores(scores, held, model)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, chance = np.zeros(len(texts), int), np.zeros(len(texts))
            if model.languages:
                best = scores.argmax(axis=1)
                chance = np.where(known, 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1), 0)
            names = np.array([*model.languages, "und"], object)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[np.where(known, best, len(model.languages))], pa.string()), pa.array(chance)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def _add_scores(scores: np.ndarray, held: list[Words], model: Model) -> None:
    """Add the words' scores to those of their texts; each different word is scored once."""
    if not held or not model.languages:
        return
    hashes = np.concatenate([w.hashes for w in held])
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    begins = np.cumsum([0] + [len(w.hashes) for w in held])
    window = np.searchsorted(begins, first, "right") - 1
    of_word = model.word_scores([held[w].text(i - begins[w]) for w, i in zip(window, first)])
    rows = np.concatenate([w.row for w in held])
    for k in range(scores.shape[1]):
        scores[:, k] += np.bincount(rows, of_word[which, k], len(scores))


def held_out(column: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by the CRC-32 of its decimal id."""
    return F.coalesce(F.crc32(column.cast("string")) % 4 == 2, F.lit(False))
