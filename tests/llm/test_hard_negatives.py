"""Mined negatives against a plain comparison of all rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from pitwall.llm import hard_negatives as hn
from pitwall.llm.tables import SharedTables

SCHEMA = "vec_id long, embedding array<double>, label int, share string"


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    units = {}
    for key, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            units[key] = min(units.get(key, (label + 1,)), (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, (label, vector) in units.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), key, its) for key, (its, other) in units.items() if key != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score]
            found |= {(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits[:5], 1)}
    return found


def test_negatives_of_odd_rows_equal_all_pairs(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        label = i % 4 if i % 3 else 1
        rows.append((i, [c + rng.gauss(0, 0.7) for c in centres[label]], label, "x"))
    rows += [(i, rows[7][1], i % 3, "x") for i in range(400, 430)]
    rows += [(500, None, 1, "x"), (510, [1.0, None], 1, "x"), (520, [math.nan] * 6, 1, "x"), (530, [math.inf], 2, "x"),
             (540, [1.0] * 6, None, "x"), (550, [0.0] * 6, 2, "x"), (560, [0.5, 0.25], 1, "x"), (570, [], 0, "x"),
             (580, [3e5] * 6, 3, "x"), (590, [-4e5] * 6, 3, "x"), (600, [2e5] * 6, 1, None), (610, [3e5] * 6, 3, "x"), (20, rows[20][1], 2, "x")]
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA)
    found = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0, SharedTables(spark), block_bytes=2000).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows, 10)


def test_score_bounds_hold_every_score():
    import numpy as np

    rng = np.random.default_rng(2)
    units = np.concatenate([rng.integers(-300, 300, (200, 5)), np.outer([1, 2, -3, 0], [7, 7, 0, 1, 2])])
    angles = hn.angles_to(units, np.eye(5)[:3])
    block = hn.Block(*(x.tobytes() for x in (np.arange(204), np.zeros(204, np.int64), units, angles)))
    for i in range(204):
        low, high = block.bounds(block, i)
        scores = units @ units[i]
        assert (low <= scores).all() and (scores <= high).all()


def test_without_rows_there_are_no_negatives(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(frame, F.col("vec_id") % 10 == 0, SharedTables(spark)).count() == 0


def test_a_task_returns_only_the_best_of_all_its_blocks():
    import numpy as np

    rng = np.random.default_rng(5)
    # lengths whose products fit floats, doubles and only integers
    for scale in (1, 1 << 14, 1 << 26):
        units, labels = rng.integers(-9, 10, (3000, 4)) * scale, rng.integers(0, 3, 3000)
        angles = hn.angles_to(units, np.eye(4)[:2])
        blocks = [hn.Block(*(x[i:i + 100].tobytes() for x in (np.arange(3000), labels, units, angles))) for i in range(0, 3000, 100)]
        anchors, scores = blocks[3], units[300:400] @ units.T
        found = hn.best_of_label(anchors, blocks, 4)
        best = {(i, j): scores[i - 300, j] for i in range(300, 400) for j in
                sorted(np.flatnonzero((labels == labels[i]) & (np.arange(3000) != i)).tolist(), key=lambda j: (-scores[i - 300, j], j))[:4]}
        assert dict(zip(zip(*map(np.ndarray.tolist, found[:2])), found[2])) == best and len(found[0]) == 400
        below = hn.best_below(anchors, blocks, found, 5, (80, 100))
        assert np.unique(np.stack(below[:2]), axis=1, return_counts=True)[1].max() == 5
