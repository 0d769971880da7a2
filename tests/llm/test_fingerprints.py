"""Fingerprints add up, tell texts apart and measure likeness; edited texts equal a plain edit."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from corpus import SCHEMA, document, odd_documents, prose
from pyspark.sql import functions as F

from pitwall.llm import fingerprints
from pitwall.llm.tables import SharedTables


def vectors(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return {r["i"]: r["lanes"] for r in fingerprints.fingerprint_vectors(frame, "i").collect()}


def test_paragraphs_add_up_in_any_order(spark):
    lines = prose(random.Random(1), 300).split("\n")
    shuffled = random.Random(2).sample(lines, len(lines))
    found = vectors(spark, ["\n".join(lines), "\n".join(shuffled), "\n".join(lines[:9]), "\n".join(lines[9:]), "\n".join(lines[1:]), "", lines[0]])
    assert found[0] == found[1] and len({tuple(v) for v in found.values()}) == 6
    frame = spark.createDataFrame([(found[2], found[3], found[0], found[6])], "a array<long>, b array<long>, whole array<long>, line array<long>")
    row = frame.select(fingerprints.combined(F.col("a"), F.col("b")).alias("sum"), fingerprints.combined(F.col("whole"), F.col("line"), -1).alias("less")).first()
    assert row["sum"] == found[0] and row["less"] == found[4]


def test_edits_of_odd_documents(spark):
    rng = random.Random(9)
    rows = odd_documents() + [document(20 + i, prose(rng, 500)) for i in range(30)] + [document(-7, "first of all"), document(None, "no id")]
    found = fingerprints.compare_with_edited(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).collect()
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    ids = sorted(texts)
    expected = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        edited = text
        if doc_id is not None:
            following = texts[ids[ids.index(doc_id) - 1]]
            third = len(text) // 3
            edited = text[: len(text) - third] + following[:third]
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in found) == expected
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[1]["lanes"] == by_id[2]["lanes"] == by_id[9]["lanes"] and by_id[2]["near_next"] == 1
    assert by_id[3]["lanes"] == by_id[4]["lanes"]
    for i in range(21, 50):
        assert by_id[i]["near_edited"] > 0.4 > by_id[i]["near_next"]


def test_long_repetitive_text_is_like_its_edited_text(spark):
    rows = [document(1, prose(random.Random(3), 500)), document(2, "\n".join(["word"] * 40_000))]
    found = fingerprints.compare_with_edited(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).collect()
    assert {r["doc_id"]: r["near_edited"] for r in found}[2] > 0.6


def test_no_documents(spark):
    assert fingerprints.compare_with_edited(spark.createDataFrame([], SCHEMA), SharedTables(spark)).count() == 0
