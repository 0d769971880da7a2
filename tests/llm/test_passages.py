"""Planted passages are found and cut, whole and with small edits; other text is left alone."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute
from corpus import SCHEMA, document, odd_documents, words

from pitwall.llm import passages
from pitwall.llm.tables import SharedTables


def long_words(rng, n):
    """Made-up words that hardly repeat."""
    return ["".join(words(rng, 2)) + str(rng.randrange(10**4)) for _ in range(n)]


def planted(rng, n_documents=40, size=60):
    """Documents of unlike text, every third with the same passage in its midst, the last of these with two edits."""
    passage, rows, places = long_words(rng, size), [], {}
    for i in range(n_documents):
        text = long_words(rng, rng.randint(100, 200))
        if i % 3 == 0:
            own = list(passage)
            if i % 2:
                own[20] = "changed"
                del own[size - 20]
            at = rng.randrange(10, 90)
            text[at:at] = own
            places[i] = (" ".join(text[:at]), " ".join(own), " ".join(text[at + len(own):]))
        rows.append(document(i, " ".join(text)))
    return rows, places


def test_planted_passages_are_found_and_cut(spark):
    rows, places = planted(random.Random(2))
    frame = spark.createDataFrame(rows, SCHEMA)
    found = passages.shared_passages(frame, SharedTables(spark)).collect()
    assert {r["doc_id"] for r in found} == set(places) - {0}
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        head, own, _ = places[r["doc_id"]]
        assert r["first_id"] < r["doc_id"] and r["similarity"] >= 0.8
        assert texts[r["doc_id"]][r["start"]:r["end"]] == own and r["start"] == len(head) + 1
    cut = {r["doc_id"]: r for r in passages.cut_repeated_passages(frame, SharedTables(spark)).collect()}
    for i, text in texts.items():
        expected = text if i not in places or i == 0 else f"{places[i][0]}  {places[i][2]}"
        assert cut[i]["text"] == expected and cut[i]["n_chars"] == len(expected)


def test_passage_goes_on_after_a_long_insertion(spark):
    rng = random.Random(7)
    passage, new = long_words(rng, 300), long_words(rng, 12)
    for after, expected in ((30, [270]), (60, [60, 240])):
        copy = passage[:after] + new + passage[after:]
        rows = [document(1, " ".join(long_words(rng, 40) + passage)), document(2, " ".join(copy + long_words(rng, 40)))]
        found = passages.shared_passages(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).orderBy("start").collect()
        assert [r["words"] for r in found] == expected
        assert rows[1][1][found[-1]["start"]:found[-1]["end"]] == " ".join(passage[after:])


def test_parts_in_earlier_documents_do_not_hide_a_passage(spark):
    rng = random.Random(8)
    passage = long_words(rng, 60)
    parts = [passage[:30], passage[27:], passage, passage]
    rows = [document(i + 1, " ".join(long_words(rng, 40) + part + long_words(rng, 40))) for i, part in enumerate(parts)]
    found = passages.shared_passages(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).collect()
    assert {(r["doc_id"], r["first_id"], r["words"]) for r in found} == {(4, 3, 60)}


def test_passages_with_many_small_changes_are_found(spark):
    rng = random.Random(10)
    for every in (8, 6):
        rows = []
        for i in range(40):
            passage = long_words(rng, 60)
            changed = [w if k % every else "changed" + w for k, w in enumerate(passage, 1)]
            rows += [document(1000 * side + i, " ".join(long_words(rng, 40) + part + long_words(rng, 40))) for side, part in enumerate((passage, changed))]
        found = passages.shared_passages(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).collect()
        assert {(r["doc_id"], r["first_id"]) for r in found} == {(1000 + i, i) for i in range(40)}


def test_common_seeds_give_the_same_passages(spark, monkeypatch):
    frame = spark.createDataFrame(planted(random.Random(4))[0], SCHEMA)
    found = [set(passages.shared_passages(frame, SharedTables(spark)).collect())]
    monkeypatch.setattr(passages, "COMMON_SEEDS", 20)
    found.append(set(passages.shared_passages(frame, SharedTables(spark)).collect()))
    assert found[0] == found[1] and found[0]


def test_short_passages_stay(spark):
    rows, _ = planted(random.Random(3), size=40)
    assert passages.shared_passages(spark.createDataFrame(rows, SCHEMA), SharedTables(spark)).count() == 0


def test_odd_documents(spark):
    rows = odd_documents() + [document(None, odd_documents()[0][1])]
    frame = spark.createDataFrame(rows, SCHEMA)
    cut = passages.cut_repeated_passages(frame, SharedTables(spark)).collect()
    left = [r["doc_id"] for r in cut]
    # 2 and 9 repeat document 1 whole; 13 has other capitals than ASCII's, so its words differ
    assert sorted(map(str, left)) == sorted(str(r[0]) for r in rows if r[0] not in (2, 9))
    assert cut[0].asDict().keys() == dict.fromkeys(frame.columns).keys()
    assert passages.cut_repeated_passages(frame.limit(0), SharedTables(spark)).count() == 0


def test_chains_equal_the_best_of_all_orders():
    rng = np.random.default_rng(5)
    for _ in range(30):
        x, y = rng.integers(0, 400, 12), rng.integers(0, 400, 12)
        best = {}
        for i in np.lexsort((-y, x)):
            earlier = [best[j] - passages.GAP_COST * (x[i] - x[j] + y[i] - y[j]) for j in best if x[j] <= x[i] and y[j] < y[i]]
            best[i] = passages.SEED_GAIN + max([0, *earlier])
        top = max(best, key=best.get)
        first = passages.best_chains(x, y)[0]
        assert (first[1], first[3]) == (x[top], y[top])


def test_every_shared_run_of_sixteen_words_keeps_a_seed():
    rng = np.random.default_rng(6)
    shared = rng.integers(1, 1 << 62, passages.SEED_WINDOW, dtype=np.uint64)
    for _ in range(50):
        one, two = (np.concatenate([rng.integers(1, 1 << 62, 30, dtype=np.uint64), shared, rng.integers(1, 1 << 62, 9, dtype=np.uint64)]) for _ in range(2))
        kept = [set(k[passages.lowest_in_window(k, np.zeros(len(k), np.int64))].tolist()) for k in (one, two)]
        assert kept[0] & kept[1] & set(shared.tolist())


def test_seeds_travel_packed(spark):
    rows, _ = planted(random.Random(9))
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    packs = pa.Table.from_batches(passages.seeds(4)(iter([batch])))
    assert len(packs) <= 8
    found = pa.concat_tables(passages.matched(packs.filter(pa.compute.equal(packs["range"], k))) for k in range(4))
    rest = found.filter(pa.compute.is_null(found["first_id"]))
    # the passage is in fourteen documents, whose seeds are common in so small a batch
    assert set(rest["doc_id"].to_pylist()) == set(range(3, 40, 3))
    assert set(found.filter(pa.compute.is_null(found["doc_id"]))["first_id"].to_pylist()) >= {0}
