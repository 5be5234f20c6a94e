"""Piece encoding against the model's own library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tessera.llm import pieces


@pytest.fixture(scope="module")
def model(spark):
    return pieces.read_model(spark)


def _random_texts(n: int) -> list[str]:
    draw = random.Random(1)
    letters = "aaabbeeinst  rstlo.,'\n\t\x000123é日本語ß́😀<>/x_-=(²▁"
    return ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(4_000)][:n]


def test_ids_equal_the_library(model):
    library, encoder = SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    for text in [*_random_texts(4_000), "<s> </s> <unk> <0x0A>", "a  b   c ", " ", "▁▁x▁", "nospace" * 3_000]:
        assert encoder.ids(text).tolist() == library.encode(text), text


def test_other_cuts_and_small_memory_change_nothing(model, monkeypatch):
    monkeypatch.setattr(pieces.PieceEncoder, "_cuts", lambda self: "(?s:.+)")
    monkeypatch.setattr("tessera.llm.words.HELD_BYTES", 40_000)
    monkeypatch.setattr(pieces, "HELD_PAIRS", 10)
    library, encoder = SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    assert all(encoder.ids(t).tolist() == library.encode(t) for t in _random_texts(500))


def test_documents_keep_their_columns(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_CHARS", 50)
    texts = [None, "", *_random_texts(60), "twice", "twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "_text int, text string").withColumns(
        {"decoded": F.lit(7), "`": F.lit(None), "found": F.create_map(F.lit("a"), F.col("_text"))})
    got = pieces.encode(docs.repartition(2), model).orderBy("_text").collect()
    library = SentencePieceProcessor(model_proto=model)
    assert [(r.text, r.found["a"]) for r in got] == [(t, i) for i, t in enumerate(texts)]
    assert [r.ids for r in got] == [library.encode(t or "") for t in texts]
    assert [r.decoded for r in got] == [library.decode(library.encode(t or "")) for t in texts]
    assert pieces.encode(docs.where("false"), model).isEmpty()


def test_models_that_change_texts_are_refused(model):
    spec = ModelProto()
    spec.ParseFromString(model)
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        pieces.PieceEncoder(spec.SerializeToString())
