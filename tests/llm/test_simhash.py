"""Fingerprints against a plain SimHash; groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from corpus import SCHEMA, document, odd_documents, prose

from pitwall.llm import simhash
from pitwall.llm.tables import SharedTables


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(found[i : i + size]) for i in range(max(len(found) - size + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], radius: int) -> list[int]:
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_and_groups_of_odd_documents(spark):
    rng = random.Random(3)
    rows = odd_documents()
    base = prose(rng, 400)
    rows += [document(100 + i, base.replace(base.split()[7 * i], "other", 1)) for i in range(12)]
    rows.append(document(None, base))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).collect()
    assert len(found) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    ids = sorted(k for k in prints if k is not None)
    groups = dict(zip(ids, (ids[x] for x in plain_groups([prints[i] for i in ids], 3))))
    for r in found:
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]]
        assert r["component"] == (None if r["doc_id"] is None else groups[r["doc_id"]])


def test_shard_search_loses_no_link_and_adds_none():
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = np.unique([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for c in centres for _ in range(60)])
    values = values.astype(np.uint64)
    label = simhash.linked_groups(values, np.zeros(len(values), np.int64), 3)
    assert label.tolist() == plain_groups(values.tolist(), 3)


def test_keys_put_every_close_pair_into_a_common_shard(spark):
    rng = random.Random(4)
    pairs = []
    for i in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        pairs.append((i, *(x - (1 << 64) if x >> 63 else x for x in (a, b))))
    frame = spark.createDataFrame(pairs, "i long, a long, b long")
    shared = frame.select("i", simhash.shard_keys(frame["a"], 3).alias("x"), simhash.shard_keys(frame["b"], 3).alias("y"))
    assert shared.selectExpr("min(size(array_intersect(x, y)))").first()[0] >= 1


def test_one_document_of_each_group_stays(spark):
    frame = spark.createDataFrame(odd_documents() + [document(None, "alone")], SCHEMA)
    kept = simhash.one_of_each_group(frame, SharedTables(spark))
    assert kept.columns == frame.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and 2 not in ids and 9 not in ids and None in ids and ids.count(13) == 1
    assert simhash.one_of_each_group(frame.limit(0), SharedTables(spark)).count() == 0


def test_a_text_that_shares_its_key_with_a_duplicate_stays(spark):
    rng = random.Random(6)
    one, two = prose(rng, 80), prose(rng, 80)
    frame = spark.createDataFrame([document(1, one), document(2, one), document(2, two)], SCHEMA)
    kept = simhash.one_of_each_group(frame, SharedTables(spark)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, one), (2, two)]


def test_columns_with_clashing_names_stay(spark):
    from pitwall.llm import passages

    names = ["_text_hash", "_Kept_key", "_id", "_starts"]
    frame = spark.createDataFrame([(*r, *names) for r in odd_documents()], f"{SCHEMA}, {', '.join(n + ' string' for n in names)}")
    for kept in (simhash.one_of_each_group(frame, SharedTables(spark)), passages.cut_repeated_passages(frame, SharedTables(spark))):
        assert kept.columns == frame.columns
        assert {tuple(r[n] for n in names) for r in kept.collect()} == {tuple(names)}
