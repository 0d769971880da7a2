"""Document counts against a plain count, and the verdicts of sites."""

from __future__ import annotations

import re
from collections import Counter

from corpus import SCHEMA, document, odd_documents
from pyspark.sql import functions as F

from pitwall.llm import site_rules
from pitwall.llm.tables import SharedTables


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_count(spark):
    rows = odd_documents()
    judged = site_rules.judge_documents(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).collect()
    assert len(judged) == len(rows)
    expected = Counter((r[0], *plain_counts(r[1])) for r in rows)
    assert Counter((r["doc_id"], *(r[c] for c in site_rules.COUNTS)) for r in judged) == expected
    for r in judged:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_a_failing_site_takes_its_good_documents_along(spark):
    good = "one two three four five six seven eight nine ten eleven"
    rows = [document(i, "too short" if i % 20 else good, source="junk") for i in range(200)]
    rows += [document(1000 + i, good if i % 10 else "too short", source=f"site{i % 7}") for i in range(700)]
    rows += [document(5000, "too short", source="tiny"), document(5001, good, source="tiny"), document(5002, good, source=None)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("site_rejected", F.lit("another meaning"))
    judged = {r["doc_id"]: r for r in site_rules.judge_documents(frame, SharedTables(spark)).collect()}
    assert not judged[0]["kept"] and not judged[0]["base_failed"]
    assert judged[1001]["kept"] and judged[5001]["kept"] and judged[5002]["kept"]
    kept = site_rules.keep_good_documents(frame, SharedTables(spark))
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, r in judged.items() if r["kept"]}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert site_rules.judge_documents(empty, SharedTables(spark)).count() == 0
    assert site_rules.keep_good_documents(empty, SharedTables(spark)).count() == 0
