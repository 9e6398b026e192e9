"""Offset-preserving SentencePiece encoding against the public library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from strato.llm.piece_offsets import PieceEncoder, decode_ids, encode_text, roundtrip_digests

ALPHABET = ["a", "b ", " ", "  ", "\n", "é", "é", "the ", "'s", "1", "!", "日", "\t", "ｶﾞ", "①", "ﬁ", "🙂", "▁", "​", " ", "\x00", "کتاب", "x"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    odd = ["", " ", "   ", "▁", "a", " a ", "\n", "\n\n a", "a \n b", "<s></s><unk>", "<0x41>", "a" * 3000, "日本語 テスト", "�"]
    return odd + ["".join(r.choice(ALPHABET) for _ in range(r.randint(1, 40))) for _ in range(1500)]


def _model(folder: str, normalizer: dict | None) -> bytes:
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    if normalizer is None:
        return model
    # A later message of the same field overrides an earlier one.
    return model + sentencepiece.SentencePieceNormalizer(**normalizer).serialized_model_proto()


MODELS = {
    "own": None,
    "nfkc": {"rule_name": "nmt_nfkc"},
    "nfkc_cf_trimmed": {"rule_name": "nfkc_cf", "remove_extra_whitespaces": True},
    "no_prefix": {"rule_name": "identity", "add_dummy_prefix": False},
}


@pytest.mark.parametrize("name", MODELS)
def test_pieces_spans_and_text_equal_the_library(texts, tokenizers, name):
    model = _model(tokenizers, MODELS[name])
    own, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts:
        ids, begins, ends = own.encode(text)
        pieces = [(p.id, p.begin, p.end) for p in library.encode(text.encode(), return_type="proto").pieces]
        assert list(zip(ids.tolist(), begins.tolist(), ends.tolist())) == pieces, text
        assert own.decode(ids) == library.decode(ids.tolist()), text


def test_decoding_of_any_ids_equals_the_library(tokenizers):
    model, r = _model(tokenizers, None), random.Random(5)
    own, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for _ in range(2000):
        ids = [r.choice([r.randrange(300), r.randrange(32000), 28705, 259]) for _ in range(r.randint(0, 8))]
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_texts_of_several_stretches(monkeypatch, texts, tokenizers):
    model = _model(tokenizers, None)
    whole = PieceEncoder(model)
    monkeypatch.setattr("strato.llm.piece_offsets.STRETCH", 7)
    monkeypatch.setattr("strato.llm.piece_offsets.KNOWN_WORDS", 50)
    cut = PieceEncoder(model)
    for text in texts[:400]:
        assert [x.tolist() for x in cut.encode(text)] == [x.tolist() for x in whole.encode(text)]


def test_columns(spark, tokenizers):
    model = _model(tokenizers, None)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(1, None), (2, ""), (3, "Hello  wörld 🙂"), (3, "Hello  wörld 🙂"), (4, " a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    found = docs.select("text", encode_text(F.col("text"), model).alias("e"), roundtrip_digests(F.col("text"), model).alias("d"))
    for r in found.withColumn("back", decode_ids(F.col("e")["ids"], model)).collect():
        ids = library.encode(r.text or "")
        assert r.e["ids"] == ids and r.back == (r.text or "")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(r.d) == (len(ids), sha(",".join(map(str, ids))), sha(r.text or ""), len((r.text or "").encode()))
    assert found.limit(0).collect() == []
