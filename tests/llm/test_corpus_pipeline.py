"""The whole pipeline over a small made-up corpus: junk, copies and repeated passages go, the rest is packed."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import SCHEMA, document, odd_documents
from test_passages import long_words


def write_tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_drop_junk_copies_and_passages(spark, tmp_path):
    rng = random.Random(9)
    passage = long_words(rng, 80)
    rows = [document(i, " ".join(long_words(rng, 150)), source=f"site{i % 4}") for i in range(40)]
    rows[7] = document(7, " ".join(long_words(rng, 60) + passage + long_words(rng, 60)))
    rows[8] = document(8, " ".join(long_words(rng, 60) + passage + long_words(rng, 60)))
    rows += [document(40, rows[3][1]), document(41, "too short"), document(42, "again and again " * 30)]
    write_tables(spark, tmp_path, rows, [(i, 1, 0) for i in range(20)])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(40))
    length = {r["doc_id"]: r["length"] for r in packed}
    assert length[8] < 0.75 * length[7]


def test_odd_and_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path / "odd", odd_documents(), [(1, 1, 0), (6, 0, 0), (None, None, None)])
    # most documents of site0 break the rules, so its others go too; 9 has no site
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()} == {9, 13}
    write_tables(spark, tmp_path / "none", [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
