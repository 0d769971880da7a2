"""Held-out accuracy of the language, toxicity and quality models on made-up texts, and their odd cases."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from corpus import SCHEMA, document, odd_documents

from pitwall.llm import language, site_quality, toxicity
from pitwall.llm.tables import SharedTables

# Made-up languages: syllables that their words are built from.
LANGUAGES = {"aa": "ka lo mi ter", "bb": "schu ung ber ei", "cc": "ção ñe ya lo", "dd": "eau ou que ter", "ee": "дом ка ло", "ff": "zz xi qu mi"}


def text_of(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.mark.parametrize("names", [["aa"], ["aa", "bb"], list(LANGUAGES)])
def test_languages_of_unseen_texts(spark, names):
    rng = random.Random(2)
    train = [(text_of(rng, LANGUAGES[x], 40), x) for x in names for _ in range(20)] + [(None, "aa"), ("lost label", None)]
    model = language.fit_languages(spark.createDataFrame(train, "text string, label string"))
    assert model.languages == names
    tests = [(text_of(rng, LANGUAGES[x], 12), x) for x in names for _ in range(30)]
    found = model.decode(pa.array([t for t, _ in tests])).to_pylist()
    assert np.mean([f["lang"] == x for f, (_, x) in zip(found, tests)]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 🎉",), ("a",)], "text string")
    rows = [r[0] for r in odd.select(model.predict(odd["text"])).collect()]
    assert [r["lang"] for r in rows[:3]] == ["und"] * 3 and rows[3]["lang"] in names
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_no_language_learned(spark):
    model = language.fit_languages(spark.createDataFrame([], "text string, label string"))
    assert model.decode(pa.array(["some words"])).to_pylist()[0]["lang"] == "und"


def test_codewords_differ_for_many_classes():
    codes = language.codewords(60)
    distance = (codes[:, None, :] != codes[None, :, :]).sum(axis=2) + 99 * np.eye(60, dtype=int)
    assert distance.min() >= 5


def test_toxicity_of_unseen_texts(spark):
    # made-up insults; texts with one of them are labelled toxic
    rng = random.Random(4)
    stems, endings = ["grobbl", "snarvo", "fulmpe"], ["a", "ete", "ung", "ish", "o"]
    rows, labels = [], []
    for i in range(1500):
        words, toxic = text_of(rng, LANGUAGES["aa"], 60).split(), i % 5 == 0
        for _ in range(rng.randint(2, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(stems) + rng.choice(endings))
        rows.append(document(i, " ".join(words)))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows + [document(None, "x"), document(5000, None)], SCHEMA)
    known = spark.createDataFrame(labels[:1000] + [(None, 1), (9999, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, known)
    scores = np.array(model.scores(pa.array([r[1] for r in rows[1000:]])).to_pylist())
    truth = np.array([t for _, t in labels[1000:]])
    assert np.mean((scores >= 0.5) == truth) > 0.98
    odd = model.scores(pa.array([None, "", "Grobblende!", "you are an IDIOT, a stupid moron"])).to_pylist()
    assert odd[0] == odd[1] < 0.5 < odd[3]


def test_toxicity_without_labels_knows_plain_insults(spark):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(odd_documents(), SCHEMA), empty)
    plain, insulting = model.scores(pa.array(["a fine day", "idiot moron stupid scum loser trash worthless pathetic"])).to_pylist()
    assert plain < insulting


def test_alike_voters_share_their_vote():
    rng = np.random.default_rng(3)
    truth = rng.random(3000) < 0.3
    votes = np.stack([np.where(truth, rng.random(3000) < 0.7, rng.random(3000) < 0.1) for _ in range(4)], axis=1)
    votes = np.column_stack([votes, votes[:, 0], votes[:, 0]]).astype(float)
    model = toxicity.fit_votes(votes, votes.mean(axis=1))
    assert model.independence[4] < 0.5 < model.independence[1]
    assert np.mean((model.posterior(votes) > 0.5) == truth) > 0.85


def quality_documents():
    """Made-up good texts, and bad ones full of symbols or repeated words, over two sites and one tiny site."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words, good = text_of(rng, LANGUAGES["aa"], rng.randint(30, 90)).split(), i % 3 > 0
        if not good:
            words = [w + " |" for w in words] if i % 2 else [w for w in words[:5] for _ in range(12)]
        rows.append(document(i, " ".join(words), source=f"site{i % 2}"))
        labels.append((i, int(good)))
    return rows, labels


def test_quality_of_unseen_texts(spark):
    rows, labels = quality_documents()
    documents = spark.createDataFrame(rows + odd_documents()[:1] + [document(None, None, None, None)], SCHEMA)
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int")
    found = site_quality.judge_quality(documents, known, SharedTables(spark)).collect()
    assert len(found) == len(rows) + 2
    good = {r["doc_id"]: r["good"] for r in found}
    assert np.mean([good[i] == bool(q) for i, q in labels[400:]]) > 0.95
    kept = site_quality.keep_quality_documents(documents, known, SharedTables(spark))
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(r["doc_id"]) for r in found if r["good"])


def test_sparse_sites_stay_near_all_documents(spark):
    rows = [("good", "s", 0.9)] * 900 + [("bad", "s", 0.1)] * 900 + [("tiny", "s", 0.0)]
    shifts = {r["site"]: r for r in site_quality.section_shifts(spark.createDataFrame(rows, "site string, section string, good double")).collect()}
    assert shifts["good"]["shift"] > 0.9 and shifts["bad"]["shift"] < -0.9
    assert abs(shifts["tiny"]["shift"]) < 0.1


def test_quality_of_nothing(spark):
    empty, known = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert site_quality.judge_quality(empty, known, SharedTables(spark)).count() == 0
    odd = spark.createDataFrame(odd_documents(), SCHEMA)
    assert site_quality.judge_quality(odd, known, SharedTables(spark)).count() == len(odd_documents())
