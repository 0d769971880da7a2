"""Hard negatives: rows of other labels that score almost as high against an anchor as its best rows of the same label.

Vectors are rounded down to whole units, so scores are exact integer inner
products. Each row is stored with its angles to a few reference directions. By
the triangle inequality these give an interval for the angle between anchors
and rows; its cosines, multiplied by both lengths and widened by more than
rounding can move them, bound the score. Only rows whose bounds reach a score
that is still wanted get an integer score.

Anchors and rows lie in blocks of bounded size. A task compares a bounded number
of anchor blocks with a bounded number of blocks of rows, whatever label these
have, and returns only the best of all its rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import SharedTables, bounded_sample

SCALE = 256
# Reference directions, and the rows they are chosen from.
REFERENCES, REFERENCE_SAMPLE = 8, 2048
BLOCK_BYTES = 1 << 20
# Blocks of anchors and of rows that a task compares, and tasks for each core while there are few blocks.
BLOCKS_AT_ONCE, TASKS_PER_CORE = 64, 3
# Neighbouring rows whose angles are bounded together, and anchors compared at once.
STRIP, ANCHORS_AT_ONCE = 128, 256
# Longest vector whose scores are sure to fit a long, and the largest products of lengths that floats and doubles add up exactly.
LONGEST, EXACT_FLOAT, EXACT_PRODUCT = float(1 << 31), float(1 << 24), float(1 << 52)
NO_SCORE = np.iinfo(np.int64).min
# Share of the lengths' product by which score bounds are widened: the angles' own error is below 1e-7.
SLACK = 1e-6

BLOCK_SCHEMA = "part int, number int, ids binary, row_labels binary, units binary, angles binary"


def whole_units(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Usable rows as (id, label, units): each component times ``scale``, rounded down."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    length = F.sqrt(F.aggregate("units", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(~unusable)
    return (usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), units.alias("units"))
            .where(length < LONGEST).groupBy("id").agg(F.min(F.struct("label", "units")).alias("row")).select("id", "row.*"))


def reference_directions(rows: DataFrame) -> np.ndarray:
    """Directions far from each other, chosen one by one from a bounded sample of the rows."""
    sample = [r["units"] for r in bounded_sample(rows, "id", REFERENCE_SAMPLE).orderBy("id").limit(2 * REFERENCE_SAMPLE).collect()]
    vectors = np.zeros((len(sample), max(map(len, sample), default=0)))
    for place, units in zip(vectors, sample):
        place[: len(units)] = units
    lengths = np.linalg.norm(vectors, axis=1)
    vectors = vectors[lengths > 0] / lengths[lengths > 0, None]
    chosen: list[np.ndarray] = []
    nearest = np.zeros(len(vectors))
    while len(vectors) and len(chosen) < REFERENCES:
        chosen.append(vectors[np.argmin(nearest)])
        nearest = np.maximum(nearest if len(chosen) > 1 else -1.0, vectors @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """The vectors with zeros added up to ``width``."""
    return np.pad(vectors, [(0, 0)] * (vectors.ndim - 1) + [(0, width - vectors.shape[-1])])


def angles_to(units: np.ndarray, references: np.ndarray) -> np.ndarray:
    width = max(units.shape[1], references.shape[1])
    vectors = fitted(units.astype(float), width)
    lengths = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ fitted(references, width).T / np.maximum(lengths, 1.0)[:, None]
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def packed_blocks(batches: Iterator[pa.RecordBatch], references: np.ndarray, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows (part, id, label, units) of one task as blocks of about ``block_bytes`` each, with their angles."""
    number = 0
    for batch in batches:
        lists = batch.column("units")
        sizes = np.diff(lists.offsets.to_numpy())
        width = int(sizes.max(initial=1))
        units = np.zeros((len(sizes), width), np.int64)
        units[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        ids, labels, angles = batch.column("id").to_numpy(), batch.column("label").to_numpy(), angles_to(units, references)
        if angles.size:
            # rows of like direction become neighbours
            order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), labels))
            ids, labels, units, angles = ids[order], labels[order], units[order], angles[order]
        step = max(1, block_bytes // (8 * width))
        for i in range(0, len(ids), step):
            some = slice(i, i + step)
            values = [batch.column("part")[0].as_py(), number, ids[some].tobytes(),
                      labels[some].tobytes(), units[some].tobytes(), angles[some].tobytes()]
            types = [pa.int32(), pa.int32()] + [pa.binary()] * 4
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                             ["part", "number", "ids", "row_labels", "units", "angles"])
            number += 1


def stored_blocks(rows: DataFrame, references: np.ndarray, tables: SharedTables, block_bytes: int) -> DataFrame:
    """All rows in blocks, those of a label together."""
    ordered = rows.repartitionByRange("label", "id").sortWithinPartitions("label", "id")
    return tables.store(ordered.select(F.spark_partition_id().alias("part"), "id", "label", "units")
                        .mapInArrow(lambda batches: packed_blocks(batches, references, block_bytes), BLOCK_SCHEMA))


class Block:
    """Rows of one block as arrays."""

    def __init__(self, ids: bytes, row_labels: bytes, units: bytes, angles: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(row_labels, np.int64)
        self.units = np.frombuffer(units, np.int64).reshape(len(self.ids), -1)
        self.angles = np.frombuffer(angles).reshape(len(self.ids), -1)
        self.lengths = np.linalg.norm(self.units.astype(float), axis=1)

    @cached_property
    def floats(self) -> np.ndarray:
        return self.units.astype(np.float32)

    @cached_property
    def doubles(self) -> np.ndarray:
        return self.units.astype(float)

    @cached_property
    def strips(self) -> tuple[np.ndarray, ...]:
        """Least and greatest angles and lengths of each strip of rows."""
        starts = np.arange(0, len(self.ids), STRIP)
        return tuple(of.reduceat(values, starts) for values in (self.angles, self.lengths) for of in (np.minimum, np.maximum))

    def bounds(self, anchors: Block, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each row may have against anchor ``i``."""
        apart, together = np.abs(self.angles - anchors.angles[i]), self.angles + anchors.angles[i]
        closest = apart.max(axis=1, initial=0.0)
        farthest = np.minimum(together, 2 * np.pi - together).min(axis=1, initial=np.pi)
        product = self.lengths * anchors.lengths[i]
        slack = SLACK * product + 1
        return product * np.cos(farthest) - slack, product * np.cos(closest) + slack

    def within_reach(self, anchors: Block, some: slice, least: int) -> np.ndarray:
        """Rows of the strips that may have a score of ``least`` or more against some of the anchors."""
        nearest, farthest, shortest, longest = self.strips
        angles, lengths = anchors.angles[some], anchors.lengths[some]
        apart = np.maximum(nearest - angles.max(axis=0), angles.min(axis=0) - farthest).max(axis=1, initial=0.0)
        cosines = np.cos(np.minimum(apart, np.pi))
        greatest = cosines * np.where(cosines > 0, longest * lengths.max(), shortest * lengths.min())
        reaches = greatest + SLACK * longest * lengths.max() + 1 >= least
        return np.flatnonzero(np.repeat(reaches, STRIP)[: len(self.ids)])

    def scores(self, anchors: Block, some: slice, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Integer inner products of some anchors with the given rows; those surely below an anchor's ``least`` may be left out."""
        width = min(self.units.shape[1], anchors.units.shape[1])
        product = self.lengths[rows].max() * anchors.lengths[some].max()
        if product < EXACT_PRODUCT:
            mine, other = (self.floats, anchors.floats) if product < EXACT_FLOAT else (self.doubles, anchors.doubles)
            mine = mine if len(rows) == len(mine) else mine[rows]
            return other[some, :width] @ mine[:, :width].T
        scores = np.full((len(least), len(rows)), NO_SCORE)
        for i, (found, wanted) in enumerate(zip(scores, least), some.start):
            near = self.bounds(anchors, i)[1][rows] >= wanted
            found[near] = self.units[rows[near], :width] @ anchors.units[i, :width]
        return scores


class Best:
    """The best ``most`` rows of each group so far, by falling score and rising id."""

    def __init__(self, groups: int, most: int, least: np.ndarray):
        self.groups, self.most, self.least = groups, most, least
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in more rows; ``least`` becomes the last score that still counts in each full group."""
        if not len(group):
            return
        group, score, ids = (np.concatenate(pair) for pair in ((self.group, group), (self.score, score.astype(np.int64)), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        ordered = group[order]
        rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        order, rank = order[rank < self.most], rank[rank < self.most]
        self.group, self.score, self.id = group[order], score[order], ids[order]
        last = rank == self.most - 1
        self.least[self.group[last]] = self.score[last]


def parts_of(anchors: Block) -> Iterator[slice]:
    return (slice(i, min(i + ANCHORS_AT_ONCE, len(anchors.ids))) for i in range(0, len(anchors.ids), ANCHORS_AT_ONCE))


def best_of_label(anchors: Block, blocks: list[Block], most: int) -> tuple[np.ndarray, ...]:
    """For each anchor the highest scores of other rows with its label: anchors, rows and scores."""
    best = Best(len(anchors.ids), most, np.full(len(anchors.ids), NO_SCORE))
    for block in blocks:
        for some in parts_of(anchors):
            labels, least = anchors.labels[some], best.least[some]
            rows = block.within_reach(anchors, some, least.min())
            rows = rows[np.isin(block.labels[rows], labels)]
            if not len(rows):
                continue
            scores = block.scores(anchors, some, rows, least)
            if least.min() == NO_SCORE and len(rows) > most + 1:
                # nothing is known yet: the anchor itself and ``most`` others of its label are enough
                own = np.where(block.labels[rows] == labels[:, None], scores, scores.dtype.type(NO_SCORE))
                least = np.maximum(least, np.partition(own, -most - 1, axis=1)[:, -most - 1].astype(np.int64))
            i, j = np.nonzero(scores >= least.astype(scores.dtype)[:, None])
            fits = (block.labels[rows[j]] == labels[i]) & (block.ids[rows[j]] != anchors.ids[some][i]) & (scores[i, j] > NO_SCORE)
            i, j = i[fits], j[fits]
            best.add(i + some.start, scores[i, j], block.ids[rows[j]])
    return anchors.ids[best.group], best.id, best.score


def best_below(anchors: Block, blocks: list[Block], positives: tuple[np.ndarray, ...], most: int, share: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """For each anchor's positive the highest scores of other labels in its window: anchors, positives, their scores, rows and scores.

    ``positives`` are the anchors, rows and scores of ``best_of_label``.
    """
    by_id = np.argsort(anchors.ids)
    owner = by_id[np.searchsorted(anchors.ids, positives[0], sorter=by_id)]
    least = np.array([-(-share[0] * score // share[1]) for score in positives[2].tolist()], np.int64)
    order = np.argsort(owner, kind="stable")
    order = order[least[order] <= positives[2][order]]
    owner, ids, top = owner[order], positives[1][order], positives[2][order]
    best = Best(len(owner), most, least[order])
    first = np.searchsorted(owner, np.arange(len(anchors.ids) + 1))
    for block in blocks:
        for some in parts_of(anchors):
            windows = slice(first[some.start], first[some.stop])
            size = some.stop - some.start
            lowest, highest = np.full(size, np.iinfo(np.int64).max), np.full(size, NO_SCORE)
            np.minimum.at(lowest, owner[windows] - some.start, best.least[windows])
            np.maximum.at(highest, owner[windows] - some.start, top[windows])
            labels = anchors.labels[some]
            rows = block.within_reach(anchors, some, lowest.min())
            if (labels == labels[0]).all():
                rows = rows[block.labels[rows] != labels[0]]
            if not len(rows) or windows.start == windows.stop:
                continue
            scores = block.scores(anchors, some, rows, lowest)
            i, j = np.nonzero((scores >= lowest.astype(scores.dtype)[:, None]) & (scores <= highest.astype(scores.dtype)[:, None]))
            fits = (block.labels[rows[j]] != labels[i]) & (scores[i, j] > NO_SCORE)
            i, j = i[fits], j[fits]
            # each of these rows may lie in several windows of its anchor
            begin, count = first[i + some.start], first[i + some.start + 1] - first[i + some.start]
            again = np.repeat(np.arange(len(i)), count)
            window = begin[again] + np.arange(len(again)) - np.repeat(np.cumsum(count) - count, count)
            score = scores[i, j].astype(np.int64)[again]
            inside = (score >= best.least[window]) & (score <= top[window])
            best.add(window[inside], score[inside], block.ids[rows[j]][again[inside]])
    return anchors.ids[owner[best.group]], ids[best.group], top[best.group], best.id, best.score


def compared(anchors: DataFrame, rows: DataFrame, work: Callable, schema: str, *carry: str) -> DataFrame:
    """``work`` over every anchor block and the blocks of rows of each task.

    Blocks of rows are dealt out by hash to shares and anchor blocks to groups; every share meets every group in one task.
    """
    count = max(rows.count(), 1)
    shares = min(count, max(-(-count // BLOCKS_AT_ONCE), TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism))
    groups = max(-(-anchors.count() // BLOCKS_AT_ONCE), 1)
    columns = ["ids", "row_labels", "units", "angles"]
    names = [part.split()[0] for part in schema.split(", ")]

    def dealt(blocks: DataFrame, own: int, others: int, task: Callable[[Column, Column], Column], *more: str):
        place, other = F.pmod(F.xxhash64("part", "number"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        copies = blocks.select(*columns, *more, place.alias("place"), other.alias("other"))
        return (copies.select(task(F.col("place"), F.col("other")).cast("long").alias("task"), *columns, *more)
                .repartition(shares * groups, "task").groupBy("task"))

    def run(anchor_blocks: pa.Table, row_blocks: pa.Table) -> pa.Table:
        opened = [Block(*(value.as_py() for value in row)) for row in zip(*(row_blocks[c] for c in columns))]
        found = [work(Block(*(value.as_py() for value in row[: len(columns)])), opened, *row[len(columns):])
                 for row in zip(*(anchor_blocks[c] for c in (*columns, *carry)))] if opened else []
        return pa.table([np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*found)] if found else [pa.array([], pa.int64())] * len(names), names)

    return (dealt(anchors, groups, shares, lambda group, share: share * groups + group, *carry)
            .cogroup(dealt(rows, shares, groups, lambda share, group: share * groups + group)).applyInArrow(run, schema))


def hard_negatives(rows: DataFrame, is_anchor: Column, tables: SharedTables, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = SCALE, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100),
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that don't score higher than the positive.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Positives are the other rows of the anchor's label with the
    highest scores; negatives have another label and at least ``share[0] / share[1]``
    of the positive's score. Higher scores come first, ties by the smaller key.
    ``is_anchor`` is a condition on ``key``.

    Rows with a null key, label, vector or component take no part, nor do those
    with a component that isn't finite or a length of 2**31 units or more. Missing
    last components count as 0. Rows that share a key count once, with the
    smallest label and vector. An empty table gives no rows.
    """
    units = tables.store(whole_units(rows, key, vector, label, scale))
    references = reference_directions(units)
    chosen = units.select(F.col("id").alias(key), *units.columns).where(is_anchor).drop(key)
    blocks, anchors = (stored_blocks(some, references, tables, block_bytes) for some in (units, chosen))

    def first(found: DataFrame, most: int, score: str, tie: str, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = first(compared(anchors, blocks, lambda a, r: best_of_label(a, r, positives), "anchor long, id long, score long"),
                 positives, "score", "id", "anchor")
    # each anchor's positives go to the block that holds it
    places = anchors.select("part", "number", F.explode(anchor_ids(F.col("ids"))).alias("anchor"))
    windows = (tables.store(best).join(places, "anchor").groupBy("part", "number")
               .agg(F.collect_list(F.struct("anchor", "id", "score")).alias("positives")))

    def below(block: Block, others: list[Block], found: pa.ListScalar) -> tuple[np.ndarray, ...]:
        return best_below(block, others, tuple(column.to_numpy() for column in found.values.flatten()), negatives, share)

    found = compared(anchors.join(windows, ["part", "number"]), blocks, below,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", "positives")
    return (first(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def anchor_ids(ids: Column) -> Column:
    """The ids that a block holds as bytes."""
    def listed(blocks: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(b.as_py(), np.int64) for b in blocks], pa.list_(pa.int64()))

    return F.arrow_udf(listed, "array<long>")(ids)
