"""SentencePiece ids against encoding each text whole, and the exact round trip."""

from __future__ import annotations

import random

import sentencepiece

from marketlake.llm import jobs, piece_scan
from tests.llm.rows import documents


def test_round_trip_of_the_sample(spark, odd_dir):
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect())
    rows = jobs.document_pieces(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == texts
    assert all(r.n_pieces == len(r.pieces) for r in rows if r.text is not None)


def test_giant_texts_have_the_ids_of_whole_texts(spark):
    rng = random.Random(3)
    spaced = " ".join("".join(rng.choices("etaoin shrdlu,.\n", k=rng.randrange(1, 12))) for _ in range(3000))
    solid = "".join(rng.choices(["the", "ing", "a", "tion", "é", "漢", "字", "0", "x", "er", "①"], k=9000))
    texts = [spaced, solid * 5, "a" * 9000, solid[:7000] + " " * 4000 + spaced, " " * 9000, "漢" * 5000, "short", "", None, " lead", "a  b "]
    docs = documents(spark, [(i, t, "s", 0) for i, t in enumerate(texts)] + [(None, spaced, None, None), (0, spaced, "s", 0)],
                     pieces="string", giant="int", chunk="int")
    whole = sentencepiece.SentencePieceProcessor(model_file=piece_scan.model_path())
    got = piece_scan.encoded(docs, chunk_chars=3000)
    rows = got.collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[r.doc_id or 0]
        assert r.pieces == (None if text is None else whole.encode(text)), r.doc_id
    assert {r.doc_id: r.text for r in piece_scan.decoded(got).collect() if r.doc_id} == dict(list(enumerate(texts))[1:])
    assert piece_scan.encoded(docs.limit(0)).count() == 0
