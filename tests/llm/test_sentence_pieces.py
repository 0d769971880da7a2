"""Piece ids equal those of the SentencePiece library, and decode to the text they came from."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from corpus import SCHEMA, odd_documents, prose

from pitwall.llm import sentence_pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library_and_decode_back(spark, model):
    rng = random.Random(1)
    odd = ["", " ", "   ", " lead", "trail  ", "two  spaces   three", "a\nb\tc\r\n", "▁mark▁ ▁", "🎉漢字 é́", "<s> </s> <unk> <0x0A>", "\x01\x7f", "aaaaaaaaaaaaaaaaaaaaaaaaa",
           "The internationalization of thoroughly unrelated things, 12345.67!"]
    texts = odd + [prose(rng, 50) for _ in range(30)] + [r[1] for r in odd_documents()]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    coded = frame.select("doc_id", sentence_pieces.encoded_pieces(frame["text"], model).alias("ids"))
    found = coded.select("doc_id", "ids", sentence_pieces.decoded_text(coded["ids"], model).alias("text")).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]]
        assert r["ids"] == (None if text is None else library.encode(text)), text
        # the mark that stands for a space comes back as a space
        assert r["text"] == (text and text.replace("▁", " "))


def test_nul_characters_become_byte_pieces(model):
    vocabulary, library = sentence_pieces.Vocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    # made up for the test
    texts = ["plain words before", "a\0b and \0 between\0\0", "\0", "other words after it"]
    for _ in range(2):
        found = [ids.tolist() for ids in vocabulary.encode(texts)]
        assert found == [library.encode(t) for t in texts]
        assert [vocabulary.decode(np.array(ids)) for ids in found] == texts


def test_forgotten_words_are_found_again(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_WORDS", 40)
    monkeypatch.setattr(sentence_pieces, "INDEXED_CHARACTERS", 100)
    vocabulary, library = sentence_pieces.Vocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for seed in range(4):
        text = prose(random.Random(seed), 100)
        assert vocabulary.encode([text])[0].tolist() == library.encode(text)
