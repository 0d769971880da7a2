"""Packed pieces hold every token once; sequences are as few as a one-by-one best fit makes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import SCHEMA, document, odd_documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import packing
from pitwall.llm.tables import SharedTables

END = 1


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def one_by_one(lengths, capacity):
    """Gaps left by placing single pieces, longest first, each into the smallest gap that fits."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting) if fitting else capacity
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return sorted(gaps)


def test_every_token_has_one_place(spark, definition):
    odd = "It's ‘quoted’ don't İSTANBUL ΣΑΣ <|endoftext|>x <|ENDOFTEXT|> Y<|Endoftext|>\u00a0y\x1cz\tq\u2003w é\r\nA\u030a"
    rows = odd_documents() + [document(100, odd), document(None, "no id")]
    capacity = 64
    packed = packing.pack(spark.createDataFrame(rows, SCHEMA).withColumn("length", F.lit("x")), definition, END, SharedTables(spark), capacity).collect()
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [END])) for r in rows)
    whole = defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert 0 < len(ids) == r["length"] <= capacity and r["start"] == capacity * r["piece"]
        whole[r["doc_id"], r["start"]].append(ids)
    for (doc_id, ids), copies in expected.items():
        for start in range(0, len(ids), capacity):
            assert whole[doc_id, start].count(list(ids[start : start + capacity])) >= copies
    assert sum(len(p) for p in whole.values()) == sum(-(-len(ids) // capacity) * n for (_, ids), n in expected.items())
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


@pytest.mark.parametrize("seed", range(6))
def test_runs_fit_as_well_as_single_pieces(seed):
    rng = random.Random(seed)
    capacity = 50
    lengths = [min(50, int(rng.expovariate(0.08)) + 1) for _ in range(400)] + [17] * 100 * (seed % 2)
    runs = packing.best_fit_runs(dict(Counter(lengths)), capacity)
    places = defaultdict(list)
    for i, (length, rank, first, offset) in enumerate(runs):
        following = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else lengths.count(length)
        for sequence in range(first, first + following - rank):
            places[sequence].append((offset, length))
    assert sorted(length for found in places.values() for _, length in found) == sorted(lengths)
    for found in places.values():
        found.sort()
        assert [offset for offset, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sum(n for _, n in found) <= capacity
    assert len(places) == len(one_by_one(lengths, capacity))


def test_no_documents(spark, definition):
    assert packing.pack(spark.createDataFrame([], SCHEMA), definition, END, SharedTables(spark)).count() == 0


def test_forgotten_words_are_encoded_again(definition, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    texts = [prose(random.Random(i), 200).encode() for i in range(5)]
    encoder = packing.WordEncoder(definition)
    again = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert again == [encoder.tokenizer.encode(t.decode(), add_special_tokens=False).ids for t in texts]


def test_a_frequent_word_is_encoded_once(definition, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 40)
    encoder, given = packing.WordEncoder(definition), []

    class Listening:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer, encoder.lowered = Listening(encoder.tokenizer), Listening(Tokenizer.from_str(definition))
    for i in range(30):
        list(encoder.encode([" ".join(["often", *(f"rare{i}x{k}" for k in range(12))]).encode()]))
    assert " ".join(given).split().count("often") == 1


def test_words_encoded_together_keep_their_own_ids(definition):
    # made up for the test: characters that normalization changes or combines, and the word that lies between others
    odd = ["~", "a~b", "~~", "KÅ", "İx", "ẞ", "́e", "é", "ÉTÉ", "x y", "\x85", "<|endoftext|>", "<|ENDOFTEXT|>", "ΣΑΣ", "你好"]
    tokenizer = Tokenizer.from_str(definition)
    for words in (odd, odd[3:], odd[8:9] + ["", "plain", "it's", "50%"], *([word, "next"] for word in odd)):
        text = " ".join(words)
        ids = b"".join(packing.WordEncoder(definition).encode([text.encode()]))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
