"""Encodes and decodes texts with a SentencePiece BPE vocabulary, by a suffix array of the batch.

The words of a batch that weren't seen before are joined into one text, whose
suffixes are sorted as far as the longest piece reaches. A binary search for
every piece gives the range of its occurrences, so all pieces are found at once
however often they occur. The occurrences, sorted by position, are the edges
between the places of each word; the words then relax over their edges in the
vocabulary's order: the best-scored edge that joins two neighbouring pieces is
taken, the leftmost of equals, until none is left. Characters without a piece
become byte pieces.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta

SPACE_MARK = "▁"
WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
REMEMBERED_WORDS = 1_000_000
# Characters of new words that are indexed together.
INDEXED_CHARACTERS = 1_000_000


class Vocabulary:
    """Pieces of a serialized SentencePiece model of BPE type with identity normalization and byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normalizer, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if (proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or normalizer.precompiled_charsmap
                or not normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback):
            raise ValueError("only BPE models with identity normalization, a leading space and byte fallback are supported")
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p.piece) for _, p in normal):
            raise ValueError("a piece reaches over the beginning of a word")
        self.ids = np.array([i for i, _ in normal])
        self.lengths = np.array([len(p.piece) for _, p in normal])
        self.longest = int(self.lengths.max())
        # a better score comes first; equal scores share a place in the order
        self.order = np.unique([-p.score for _, p in normal], return_inverse=True)[1]
        self.pieces = np.zeros((len(normal), self.longest), np.uint32)
        for row, (_, p) in zip(self.pieces, normal):
            row[: len(p.piece)] = [ord(c) for c in p.piece]
        self.byte_ids = np.zeros(256, np.int32)
        self.written = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.written[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type != kinds.CONTROL:
                self.written[i] = p.piece.replace(SPACE_MARK, " ").encode()
        self.known: dict[str, np.ndarray] = {}

    @classmethod
    def of(cls, model: bytes) -> Vocabulary:
        """The worker's vocabulary for a model, read once."""
        return ta.remembered(hashlib.sha256(model).hexdigest(), lambda: cls(model))

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of each text; none for an empty text, null for a null."""
        words = [WORD.findall(SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts]
        new = {w for found in words for w in found} - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = {w for found in words for w in found}
        some, size = [], 0
        for word in new:
            some.append(word)
            size += len(word) + 1
            if size > INDEXED_CHARACTERS:
                self.known.update(zip(some, self.segment(some)))
                some, size = [], 0
        if some:
            self.known.update(zip(some, self.segment(some)))
        get, nothing = self.known.__getitem__, b""
        return [None if t is None else np.frombuffer(nothing.join(map(get, found)), np.int32) for t, found in zip(texts, words)]

    def occurrences(self, text: np.ndarray) -> np.ndarray:
        """For each position of a text of code points and each length, the piece that stands there (its row), or -1."""
        padded = np.append(text, np.zeros(self.longest, np.uint32)).astype(np.int64)
        # as many characters as fit into one number, then twice as many with each step
        letters, code = np.unique(padded, return_inverse=True)
        bits = max(int(len(letters) - 1).bit_length(), 1)
        reach = min(63 // bits, self.longest)
        key = np.zeros(len(code), np.int64)
        for i in range(reach):
            key = key << bits | np.append(code[i:], np.zeros(i, np.int64))
        while reach < self.longest:
            rank = np.unique(key, return_inverse=True)[1]
            key = rank * (len(rank) + 1) + np.append(rank[reach:], np.zeros(reach, np.int64))
            reach *= 2
        suffixes = np.argsort(key[: len(text)])
        found = np.full((len(text), self.longest + 1), -1, np.int32)
        low, high = self._bound(padded, suffixes, False), self._bound(padded, suffixes, True)
        count = high - low
        piece = np.repeat(np.arange(len(count)), count)
        at = suffixes[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        found[at, self.lengths[piece]] = piece
        return found

    def _bound(self, padded: np.ndarray, suffixes: np.ndarray, after: bool) -> np.ndarray:
        """Binary search for all pieces at once: the first suffix that is not before (or is after) those with the piece."""
        low, high = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), len(suffixes))
        column = np.arange(self.longest)
        inside = column < self.lengths[:, None]
        while (open_ := low < high).any():
            middle = (low + high) // 2
            start = suffixes[np.minimum(middle, len(suffixes) - 1)]
            text = padded[start[:, None] + column]
            differs = (text != self.pieces) & inside
            first = differs.argmax(axis=1)
            row = np.arange(len(first))
            equal = ~differs[row, first]
            before = np.where(equal, after, text[row, first] < self.pieces[row, first])
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        return low

    def segment(self, words: list[str]) -> list[bytes]:
        """Ids of each word as bytes of 32-bit numbers."""
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        edges = self.occurrences(text)
        # words may have NUL characters too, so their lengths tell where they end
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(word)) + word
        length = np.ones(len(start), np.int64)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(start):
            joined = length[:-1] + length[1:]
            piece = np.where((word[:-1] == word[1:]) & (joined <= self.longest), edges[start[:-1], np.minimum(joined, self.longest)], -1)
            choice = np.where(piece >= 0, self.order[piece] * (1 << 32) + np.arange(len(piece)), np.iinfo(np.int64).max)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(np.append(choice, np.iinfo(np.int64).max), first)
            merging = best < np.iinfo(np.int64).max
            size = np.diff(np.append(first, len(start)))
            rest = np.repeat(merging, size)
            done.append((start[~rest], length[~rest], word[~rest]))
            left = best[merging] & ((1 << 32) - 1)
            length[left] = joined[left]
            rest[left + 1] = False
            start, length, word = start[rest], length[rest], word[rest]
        start, length, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(start)
        start, length, word = start[order], length[order], word[order]
        piece = edges[start, length]
        ids = np.where(piece >= 0, self.ids[piece], -1).astype(np.int32)
        bounds = np.searchsorted(word, np.arange(len(words) + 1))
        missing = set(word[ids < 0].tolist())
        raw = ids.tobytes()
        out = [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for w in missing:
            parts = range(bounds[w], bounds[w + 1])
            out[w] = np.concatenate([ids[i : i + 1] if ids[i] >= 0 else self.byte_ids[list(chr(text[start[i]]).encode())] for i in parts]).astype(np.int32).tobytes()
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: without the leading space; bytes that form no character are replaced."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encoded_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of each text, an array of ints; null for a null."""
    def encode(texts: pa.Array) -> pa.Array:
        parts = Vocabulary.of(model).encode(texts.to_pylist())
        offsets = np.append(0, np.cumsum([0 if p is None else len(p) for p in parts])).astype(np.int32)
        values = pa.array(np.concatenate([p for p in parts if p is not None] or [np.zeros(0, np.int32)]))
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([p is None for p in parts]))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded_text(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null for a null."""
    def decode(rows: pa.Array) -> pa.Array:
        values, offsets = rows.values.to_numpy(), rows.offsets.to_numpy()
        found = [Vocabulary.of(model).decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array([None if missing else t for t, missing in zip(found, rows.is_null().to_pylist())], pa.string())

    return F.arrow_udf(decode, "string")(ids)
