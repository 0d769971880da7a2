"""Packs tokenized documents into sequences of a fixed length by best fit.

Documents are cut only where they are longer than a sequence. The remaining
pieces are packed longest first, each into the smallest gap that it fits.

Pieces of one length are alike, and so are gaps of one size. Both are therefore
kept as runs sorted by size, at most one run of pieces for each length below
the capacity, however many documents there are. A round matches the run of the
longest open pieces with the nearest run of gaps that are large enough, gives
the pieces to the gaps by rank, and moves those gaps to their new size, until
no piece is left. The pieces themselves never leave their tasks: each is
numbered among those of its length and looks up its place by that rank.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta
from pitwall.llm.tables import SharedTables

CAPACITY = 4096
# Distinct words whose ids a Python worker remembers; beyond that, those not seen for longest are forgotten.
REMEMBERED_WORDS = 400_000
# Words that the tokenizer gets as one text, with a word between them that has one id of its own.
WORDS_A_TEXT, BETWEEN = 128, "~"
# A normalizer that only puts texts of SIMPLE characters in lower case: these do not combine, and their only white space is the space.
LOWERING = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
SIMPLE = re.compile("[ -~\u00a1-\u02ff]*")
PIECES_TYPE = "doc_id long, piece int, start long, length long, ids binary, task int, place long"


def lowered_words(text: bytes) -> list[bytes]:
    """The text's words with ASCII letters in lower case, which only makes words equal that the tokenizer makes equal.

    Words that may hold a special token stay as they are: its letters' case matters.
    """
    if b"<|" in text:
        return [word if b"<|" in word else word.lower() for word in text.replace(b"\n", b" ").split(b" ")]
    return text.lower().replace(b"\n", b" ").split(b" ")


class WordEncoder:
    """Token ids of whole texts, made word by word.

    For tokenizers that drop white space and never join characters across it:
    then a text's ids are those of its words in order, and words that were seen
    before cost a look-up.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        # for texts that are normalized by ``str.lower``, which takes less time
        self.lowered = Tokenizer.from_str(json.dumps(parts | {"normalizer": None})) if parts.get("normalizer") == LOWERING else None
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        # words seen lately, and those seen before them
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The worker's encoder for a tokenizer definition, made once."""
        return ta.remembered(hashlib.sha256(definition.encode()).hexdigest(), lambda: cls(definition))

    def ids_of(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word. Several words are one text for the tokenizer, as each text costs it time."""
        between = f" {BETWEEN} ".encode()
        for i in range(0, len(words), WORDS_A_TEXT):
            group = words[i : i + WORDS_A_TEXT]
            text, tokenizer = between.join(group).decode(), self.tokenizer
            # the case of a special token's letters matters
            if self.lowered and "<|" not in text and SIMPLE.fullmatch(text):
                text, tokenizer = text.lower(), self.lowered
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.between[0]) if len(self.between) == 1 else ()
            if len(ends) == len(group) - 1:
                data, ends = ids.tobytes(), 4 * np.append(ends, len(ids)).astype(int)
                yield from [data[start:end] for start, end in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]
            else:
                # a word has the id that should lie between words
                for word in self.tokenizer.encode_batch_fast([w.decode() for w in group], add_special_tokens=False):
                    yield np.array(word.ids, "<u4").tobytes()

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of ``words`` that are not in ``known``, which has them from then on."""
        again = words & self.earlier.keys()
        ids = dict(zip(again, map(self.earlier.pop, again)))
        new = list(words - again)
        ids.update(zip(new, self.ids_of(new)))
        if len(self.known) + len(ids) > REMEMBERED_WORDS // 2:
            self.known, self.earlier = {}, self.known
        self.known.update(ids)
        return ids

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        for a, b in ta.blocks(texts):
            split = [lowered_words(text) for text in texts[a:b]]
            parts = [list(map(self.known.get, words)) for words in split]
            gaps = [[i for i, found in enumerate(ids) if found is None] for ids in parts]
            learned = self.learn({words[i] for words, gap in zip(split, gaps) for i in gap})
            for words, ids, gap in zip(split, parts, gaps):
                for i in gap:
                    ids[i] = learned[words[i]]
                yield b"".join(ids)


def tokenized_pieces(documents: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut into pieces of at most ``capacity``.

    ``definition`` is the tokenizer's JSON text. Returns doc_id, piece (from 0),
    start, length and ids (little-endian unsigned 32-bit); ``task`` and ``place``
    number the pieces of each length within a task. A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder.of(definition), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            texts, doc_ids = ta.encoded(batch.column("text")), batch.column("doc_id").to_pylist()
            for first in range(0, len(texts), 1000):
                rows = []
                for doc_id, ids in zip(doc_ids[first : first + 1000], encoder.encode(texts[first : first + 1000])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        part = ids[4 * start : 4 * (start + capacity)]
                        length = len(part) // 4
                        rows.append((doc_id, piece, start, length, part, task, seen[length]))
                        seen[length] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids", "task", "place"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES_TYPE)


def best_fit_runs(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length: rows of (length, first rank, first sequence, offset).

    The pieces of a row's length from its first rank up to the next row's go to
    consecutive sequences, all at the same offset. Rows are sorted.
    """
    runs, sequences = [], 0
    sizes: list[int] = []
    gaps: dict[int, list[tuple[int, int]]] = {}

    def open_gap(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                bisect.insort(sizes, size)
                gaps[size] = []
            gaps[size].append((first, count))

    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, count = gaps[size].pop()
                used = min(count, left)
                runs.append((length, rank, first, capacity - size))
                open_gap(size, first + used, count - used)
                if not gaps[size]:
                    del gaps[size], sizes[at]
                open_gap(size - length, first, used)
                rank, left = rank + used, left - used
            else:
                # new sequences, each filled with this length before the next is opened
                fit = capacity // length
                for count, each in ((left // fit, fit), (1, left % fit)):
                    if count and each:
                        for i in range(each):
                            runs.append((length, rank, sequences, i * length))
                            rank += count
                        open_gap(capacity - each * length, sequences, count)
                        sequences += count
                left = 0
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def pack(documents: DataFrame, definition: str, end_id: int, tables: SharedTables, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids, sequence_id, offset.

    The driver receives the number of pieces of each length, at most
    ``capacity`` numbers. Repeated rows and rows without doc_id are packed like
    any other.
    """
    pieces = tables.store(tokenized_pieces(documents, definition, end_id, capacity))
    counts = tables.store(pieces.groupBy("length", "task").count())
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = best_fit_runs(totals, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    bounds = np.searchsorted(runs[:, 0], np.arange(capacity + 2))

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        at = np.zeros(len(length), np.int64)
        for n in np.unique(length):
            mine = length == n
            at[mine] = bounds[n] + np.searchsorted(runs[bounds[n]:bounds[n + 1], 1], rank[mine], "right") - 1
        return pa.StructArray.from_arrays([pa.array(runs[at, 2] + rank - runs[at, 1]), pa.array(runs[at, 3])], names=["sequence_id", "offset"])

    placed = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("place") + F.col("before"))
    return (pieces.join(offsets, ["length", "task"]).withColumn("placed", placed)
            .select("doc_id", "piece", "start", "length", "ids", "placed.sequence_id", "placed.offset"))
