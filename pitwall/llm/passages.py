"""Finds passages that documents share, with small differences, and cuts the repeats.

All runs of five words are seeds, so two documents that share five words in a
row always share a seed. Each seed belongs to the first document that has it
(the smallest doc_id), and every other occurrence is matched with that one, so
a passage in thousands of documents gives a match for each and not all pairs.

The first documents with a passage's short seeds may each have only a part of
it. Runs of 20 and of 50 words are therefore seeds too, each with a first
document of its own: the first with a run of 50 words has a whole passage. Of
every twelve neighbouring long seeds the one with the smallest hash is kept, so
an exact repeat of 61 words is found whatever else the earlier documents share.

Nearly every run of words gives a seed and most seeds occur once, so they travel
packed: each batch of texts sends one row of bytes for each range of hashes, and
only the matches found in a range become rows of their own.

A document's matches with one first document are put in order by collinear
chaining: the best chain up to each match is looked up in a Fenwick tree, less
a cost for the gap between them. Each chain's two stretches of text are then
aligned word by word from a shared seed outwards, over small edits, to find the
passage's real ends and how alike both are. Where that ends before the chain
does, the next seed beyond starts another alignment, so a chain can hold several
passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta
from pitwall.llm.tables import SharedTables, unused

SEED_WORDS = 5
SEED_WINDOW = 12
# Longer seeds: each is made of two of the length before, which overlap if need be; those in LONG_SEEDS are used.
LENGTHS, LONG_SEEDS = (10, 20, 40, 50), (20, 50)
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
# In characters: what a seed adds to a chain, what a character of gap takes away, and the largest gap.
SEED_GAIN, GAP_COST, MAX_GAP = 30.0, 0.1, 600
# Matches at most so many characters apart, at equal distances in both texts, are an unbroken run.
NEAR = 16
# Characters on both sides of a chain that the alignment may reach.
MARGIN = 800
# Largest edit (words on one side) that the alignment steps over, and the words that must agree after it.
MAX_EDIT, AGREE_AFTER = 8, 3
# Words on each side of a lone seed that tell whether more than a short run agrees.
LOOK_AHEAD = 24
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A seed is common in a batch of texts if it has over one in this many of the batch's occurrences.
COMMON_SEEDS = 10_000
# Bytes of text for each range of hashes, whose seeds one task holds at a time, and the fewest ranges.
RANGE_BYTES, FEWEST_RANGES = 12 << 20, 64
# Bytes kept of a seed's hash; its range tells more of it.
SEED_BYTES = 6
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def packed(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of 64-bit values, first all lowest ones, then all second ones: equal bytes compress well."""
    return values.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The values of ``packed``, as far as their lowest bytes tell."""
    values = np.zeros((len(data) // size, 8), np.uint8)
    values[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return values.reshape(-1).view(np.int64)


def seeds_of(block: ta.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept seeds of a block of texts: hash, number of the text, character position in it."""
    starts, ends, first = block.pieces(ta.SPACE)
    keys, at = ta.windows(block.hashes(starts, ends), first, SEED_WORDS)
    text = ta.owner(first)[at]
    keys, chosen = runs_of_all_lengths(keys, text)
    at, text = at[chosen], text[chosen]
    characters = np.cumsum(ta.CHARACTER[block.data]) - 1
    return keys, text, characters[starts[at]] - characters[np.minimum(block.starts[text], len(characters) - 1)]


def seeds(ranges: int):
    """Function for ``mapInArrow``: the kept seeds of each batch of texts, packed by range of hashes.

    Of a common seed only the first occurrence in the batch goes to its range,
    marked by a negative place. The others are ``rest``, dealt over all ranges.
    """
    def by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ta.forget()
        for batch in batches:
            texts, doc_ids = ta.encoded(batch.column("text")), batch.column("doc_id").to_numpy()
            parts = []
            for a, b in ta.blocks(texts):
                keys, text, place = seeds_of(ta.TextBlock(texts[a:b], lower=True))
                parts.append((keys, doc_ids[a + text], place))
            if not parts:
                continue
            keys, docs, places = (np.concatenate(c) for c in zip(*parts))
            rest = np.zeros(len(keys), bool)
            ordered = np.sort(keys)
            edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
            common = ordered[edges[:-1][np.diff(edges) > max(1, len(keys) / COMMON_SEEDS)]]
            if len(common):
                at = np.flatnonzero(common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys)
                at = at[np.lexsort((places[at], docs[at], keys[at]))]
                later = np.append(False, keys[at[1:]] == keys[at[:-1]])
                rest[at[later]] = True
                places[at[~later]] = ~places[at[~later]]
            number = ((keys >> np.uint64(48)) * np.uint64(ranges) >> np.uint64(16)).astype(np.uint16)
            number[rest] = np.arange(np.count_nonzero(rest)) * ranges // max(np.count_nonzero(rest), 1)
            rows = []
            for kind in (False, True):
                chosen = np.flatnonzero(rest == kind)
                chosen = chosen[np.argsort(number[chosen], kind="stable")]
                for group in np.split(chosen, np.flatnonzero(np.diff(number[chosen])) + 1):
                    if len(group):
                        rows.append((int(number[group[0]]), kind, packed(keys[group].view(np.int64), SEED_BYTES),
                                     packed(np.diff(docs[group], prepend=0), 8), packed(places[group], 4)))
            kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 3)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                             names=["range", "rest", "seeds", "doc_ids", "places"])

    return by_range


def matched(packs: pa.Table) -> pa.Table:
    """Match the seeds of one range of hashes with the first document that has each.

    Rows are matches (without ``seed``), the first places of common seeds
    (without ``doc_id``) and the rest of their occurrences (without ``first_id``).
    """
    def opened(rest: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = packs.filter(pa.compute.equal(packs["rest"], rest))
        return (np.concatenate([np.zeros(0, np.int64), *(unpacked(v, SEED_BYTES) for v in rows["seeds"].to_pylist())]),
                np.concatenate([np.zeros(0, np.int64), *(np.cumsum(unpacked(v, 8)) for v in rows["doc_ids"].to_pylist())]),
                np.concatenate([np.zeros(0, np.int32), *(unpacked(v, 4).astype(np.int32) for v in rows["places"].to_pylist())]))

    keys, docs, places = opened(False)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    # most seeds occur once and need no more work
    order = order[(np.append(same, False) | np.append(False, same)[: len(order)] if len(order) else same) | (places[order] < 0)]
    keys, docs, places = keys[order], docs[order], places[order]
    common = places < 0
    places = np.where(common, ~places, places)
    order = np.lexsort((places, docs, keys))
    keys, docs, places, common = keys[order], docs[order], places[order], common[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    found = np.flatnonzero(docs != docs[first])
    wide = np.unique(first[common])
    rest_keys, rest_docs, rest_places = opened(True)

    def column(kind: pa.DataType, *parts) -> pa.ChunkedArray:
        sizes = (len(found), len(wide), len(rest_keys))
        return pa.chunked_array([pa.nulls(n, kind) if p is None else pa.array(p, kind) for n, p in zip(sizes, parts)], kind)

    return pa.table({
        "doc_id": column(pa.int64(), docs[found], None, rest_docs), "place": column(pa.int32(), places[found], None, rest_places),
        "first_id": column(pa.int64(), docs[first[found]], docs[wide], None), "first_place": column(pa.int32(), places[first[found]], places[wide], None),
        "seed": column(pa.int64(), None, keys[wide], rest_keys)})


def runs_of_all_lengths(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of SEED_WORDS words and the kept ones of the lengths in LONG_SEEDS: hashes and places in ``keys``."""
    places = [np.arange(len(keys))]
    found, run, size = [keys], keys, SEED_WORDS
    for length in LENGTHS:
        step, size = length - size, length
        if len(run) <= step:
            break
        run = ta.mixed(run[:-step] * np.uint64(2 * length + 1) + run[step:])
        if length in LONG_SEEDS:
            inside = np.flatnonzero(text[: len(run)] == text[length - SEED_WORDS :])
            places.append(inside[lowest_in_window(run[inside], text[inside])])
            found.append(run[places[-1]])
    return np.concatenate(found), np.concatenate(places)


def lowest_in_window(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of keys that are the smallest of some SEED_WINDOW neighbours in the same text."""
    if not len(keys):
        return np.zeros(0, np.int64)
    # room between texts keeps their windows apart
    at = np.arange(len(keys)) + text * (SEED_WINDOW - 1) + SEED_WINDOW - 1
    room = np.full(at[-1] + SEED_WINDOW, LARGEST)
    room[at] = keys
    low = np.lib.stride_tricks.sliding_window_view(room, SEED_WINDOW).min(axis=1)
    high = np.lib.stride_tricks.sliding_window_view(np.where(low == LARGEST, np.uint64(0), low), SEED_WINDOW).max(axis=1)
    return np.flatnonzero(high[at - SEED_WINDOW + 1] == keys)


def best_chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int, list[int], list[int]]]:
    """Chains of matches that move forward in both texts: x of the first and last match, y of the first and last, all x and all y.

    Matches are taken by x; a Fenwick tree over y holds the best score of the
    chains that end at or before a place, with the gap cost taken off. Every match is in one
    chain at most, the best-scored chains first.
    """
    order = np.lexsort((-y, x))
    xs, ys = x[order].tolist(), y[order].tolist()
    ranks = (np.searchsorted(np.unique(y), y[order]) + 1).tolist()
    size = max(ranks)
    tree = [(-np.inf, -1)] * (size + 1)
    score, before = [], []
    for i, (a, b, rank) in enumerate(zip(xs, ys, ranks)):
        best, at = (-np.inf, -1), rank - 1
        while at:
            if tree[at] > best:
                best = tree[at]
            at &= at - 1
        gained = best[0] - GAP_COST * (a + b)
        previous = best[1]
        if gained > 0 and a - xs[previous] <= MAX_GAP and b - ys[previous] <= MAX_GAP:
            score.append(SEED_GAIN + gained)
            before.append(previous)
        else:
            score.append(SEED_GAIN)
            before.append(-1)
        entry, at = (score[i] + GAP_COST * (a + b), i), rank
        while at <= size:
            if tree[at] < entry:
                tree[at] = entry
            at += at & -at
    used, chains = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        chain.reverse()
        if len(chain) > 1 or chain and not any(c[0] <= xs[chain[0]] <= c[1] for c in chains):
            chains.append((xs[chain[0]], xs[chain[-1]], ys[chain[0]], ys[chain[-1]], [xs[k] for k in chain], [ys[k] for k in chain]))
    return chains


def corners(firsts: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Positions of a document's matches, by first document, without those inside an unbroken run of matches.

    A run keeps its ends and a match in every NEAR * 4 characters, which chain as all of them would.
    """
    order = np.lexsort((x, x - y, firsts))
    f, a, d = firsts[order], x[order], (x - y)[order]
    joined = (f[1:] == f[:-1]) & (d[1:] == d[:-1]) & (a[1:] - a[:-1] <= NEAR)
    inside = np.append(False, joined & (a[1:] // (4 * NEAR) == a[:-1] // (4 * NEAR))) & np.append(joined, False)
    return order[~inside]


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each document (doc_id, ``firsts``, ``places``, ``first_places``) that may be passages, with the places of their seeds."""
    for batch in batches:
        rows = []
        columns = [batch.column(c) for c in ("firsts", "places", "first_places")]
        firsts, places, first_places = (c.flatten().to_numpy() for c in columns)
        offsets = np.append(0, np.cumsum(np.diff(columns[0].offsets.to_numpy())))
        for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
            order = start + corners(firsts[start:end], places[start:end], first_places[start:end])
            edges = np.concatenate([[0], np.flatnonzero(np.diff(firsts[order])) + 1, [len(order)]])
            alone = np.diff(edges) == 1
            # most first documents share one seed by chance: a chain of its own
            single = order[edges[:-1][alone]]
            rows += [(doc_id, first, x, x, y, y, [x], [y])
                     for first, x, y in zip(firsts[single].tolist(), places[single].tolist(), first_places[single].tolist())]
            for a, b in zip(edges[:-1][~alone].tolist(), edges[1:][~alone].tolist()):
                group = order[a:b]
                rows += [(doc_id, int(firsts[group[0]]), *c) for c in best_chains(places[group], first_places[group])]
        kinds = (pa.int64(), pa.int64(), *[pa.int32()] * 4, *[pa.list_(pa.int32())] * 2)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)],
                                         names=["doc_id", "first_id", "start", "end", "first_start", "first_end", "seeds", "first_seeds"])


def stretch(one: list[str], other: list[str], i: int, j: int) -> tuple[int, int, int]:
    """Follow two word lists from places i and j while they agree but for small edits: ends in both, and words in common."""
    best, score, common = (i, j, 0), 0, 0
    top = 0
    while i < len(one) and j < len(other):
        if one[i] == other[j]:
            i, j, score, common = i + 1, j + 1, score + 1, common + 1
            if score >= top:
                top, best = score, (i, j, common)
            continue
        near, other_near = one[i : i + MAX_EDIT + AGREE_AFTER], other[j : j + MAX_EDIT + AGREE_AFTER]
        if set(zip(*(near[k:] for k in range(AGREE_AFTER)))).isdisjoint(zip(*(other_near[k:] for k in range(AGREE_AFTER)))):
            break
        for edit in range(1, MAX_EDIT + 1):
            steps = [(edit, edit), *((edit, k) for k in range(edit)), *((k, edit) for k in range(edit))]
            found = next(((p, q) for p, q in steps if one[i + p : i + p + AGREE_AFTER] == other[j + q : j + q + AGREE_AFTER]
                          and len(one) >= i + p + AGREE_AFTER), None)
            if found:
                break
        else:
            break
        i, j, score = i + found[0], j + found[1], score - 2 * edit
        if score < top - 20:
            break
    return best


def word_numbers(text: str, places: list[int]) -> list[int]:
    """How many words begin before each of the characters, which are in order and begin words themselves."""
    numbers, number, before = [], 0, 0
    for place in places:
        number += len(text[before:place].encode().split())
        numbers.append(number)
        before = place
    return numbers


def agreeing(one: list[bytes], other: list[bytes]) -> int:
    """Words that agree from the start of two lists cut to LOOK_AHEAD words, if ``stretch`` would end after them; else MIN_WORDS."""
    n = next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
    reach = n + MAX_EDIT + AGREE_AFTER
    if reach > LOOK_AHEAD and max(len(one), len(other)) == LOOK_AHEAD:
        return MIN_WORDS
    near, other_near = one[n:reach], other[n:reach]
    if set(zip(*(near[k:] for k in range(AGREE_AFTER)))).isdisjoint(zip(*(other_near[k:] for k in range(AGREE_AFTER)))):
        return n
    return MIN_WORDS


def by_chance(text: str, other: str, at: int, other_at: int) -> bool:
    """Whether the only seed of two stretches lies in a short run of equal words with unlike words on both sides."""
    after, other_after = (t[i:].encode().lower().split(None, LOOK_AHEAD)[:LOOK_AHEAD] for t, i in ((text, at), (other, other_at)))
    right = agreeing(after, other_after)
    if right >= MIN_WORDS:
        return False
    before, other_before = (t[:i].encode().lower().rsplit(None, LOOK_AHEAD)[:-LOOK_AHEAD - 1:-1] for t, i in ((text, at), (other, other_at)))
    return right + agreeing(before, other_before) < MIN_WORDS


def passages_between(text: str, other: str, at: list[int], other_at: list[int]) -> list[tuple[int, int, int, float]]:
    """Align two stretches from the characters where both have the same seeds: start and end character of each
    passage in the first, its words and its similarity. Those too short or too different are left out."""
    if len(at) == 1 and by_chance(text, other, at[0], other_at[0]):
        return []
    # bytes split at the separators of WORD, and only ASCII letters change, as in the seeds
    one, two = text.encode().lower().split(), other.encode().lower().split()
    one_back, two_back = one[::-1], two[::-1]
    found, places, reached = [], None, 0
    for i, j in zip(word_numbers(text, at), word_numbers(other, other_at)):
        if i < reached:
            continue
        right = stretch(one, two, i, j)
        left = stretch(one_back, two_back, len(one) - i, len(two) - j)
        start, end, common = len(one) - left[0], right[0], left[2] + right[2]
        reached = end
        length = max(end - start, right[1] - len(two) + left[1], 1)
        if end - start >= MIN_WORDS and common >= MIN_SIMILARITY * length:
            places = places or [m.span() for m in WORD.finditer(text)]
            found.append((places[start][0], places[end - 1][1], end - start, common / length))
    return found


def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of chains with the stretches of text around them; ``before`` and ``first_before`` are where these begin.

    Only passages come back: a function of columns would keep every stretch, on disk if need be, until its result is there.
    """
    for batch in batches:
        rows = []
        for r in zip(*(batch.column(c).to_pylist() for c in (
                "doc_id", "text_key", "first_id", "before", "first_before", "part", "first_part", "seeds", "first_seeds"))):
            doc_id, text_key, first_id, before, first_before, part, first_part, at, first_at = r
            rows += [(doc_id, text_key, first_id, before + start, before + end, words, similarity) for start, end, words, similarity
                     in passages_between(part, first_part, [x - before for x in at], [x - first_before for x in first_at])]
        kinds = (*[pa.int64()] * 3, *[pa.int32()] * 3, pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                                         names=["doc_id", "text_key", "first_id", "start", "end", "words", "similarity"])


def seed_matches(texts: DataFrame, tables: SharedTables) -> DataFrame:
    """Each occurrence of a seed with the first document that has it: doc_id, place, first_id, first_place.

    A range of hashes gets few occurrences of a common seed from each batch of
    texts, so no task holds them all. The rest are joined with its first place.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(max(size // RANGE_BYTES, FEWEST_RANGES), 1 << 16)
    found = tables.store(
        texts.mapInArrow(seeds(ranges), "range int, rest boolean, seeds binary, doc_ids binary, places binary")
        .groupBy("range").applyInArrow(matched, "doc_id long, place int, first_id long, first_place int, seed long"))
    columns = ["doc_id", "place", "first_id", "first_place"]
    firsts = found.where("doc_id is null").select("seed", "first_id", "first_place")
    rest = found.where("first_id is null").select("seed", "doc_id", "place").join(firsts, "seed").where("doc_id != first_id")
    return found.where("seed is null").select(columns).unionByName(rest.select(columns))


def around(text: str, start: str, end: str) -> Column:
    """The part of a text between two characters, with MARGIN characters more on both sides."""
    return F.expr(f"substring({text}, greatest({start} - {MARGIN}, 0) + 1, {end} - greatest({start} - {MARGIN}, 0) + {MARGIN})")


def shared_passages(documents: DataFrame, tables: SharedTables) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that an earlier document has too.

    Returns doc_id, text_key (xxhash64 of the text), first_id (the earlier
    document), start and end (characters, from 0), words and similarity: one row
    for each passage of MIN_WORDS words or more that agrees with the earlier one
    in MIN_SIMILARITY of its words or more. Passages of a document may overlap.
    Nothing is compared within a document; null texts and doc_ids have no passages.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    matches = (seed_matches(texts, tables)
               .groupBy("doc_id").agg(F.collect_list(F.struct("first_id", "place", "first_place")).alias("m"))
               .select("doc_id", F.col("m.first_id").alias("firsts"), F.col("m.place").alias("places"), F.col("m.first_place").alias("first_places")))
    chains = matches.mapInArrow(chained, "doc_id long, first_id long, start int, end int, first_start int, first_end int, seeds array<int>, first_seeds array<int>")
    chains = tables.store(chains.withColumnRenamed("doc_id", "later_id"))
    # both joins read the same shuffled texts
    with_first = (chains.join(texts, F.col("first_id") == F.col("doc_id"))
                  .select(*chains.columns, around("text", "first_start", "first_end").alias("first_part")))
    both = (with_first.join(texts, F.col("later_id") == F.col("doc_id"))
            .select("doc_id", F.xxhash64("text").alias("text_key"), "first_id", F.greatest(F.col("start") - MARGIN, F.lit(0)).alias("before"),
                    F.greatest(F.col("first_start") - MARGIN, F.lit(0)).alias("first_before"), around("text", "start", "end").alias("part"),
                    "first_part", "seeds", "first_seeds"))
    # several chains can lead to one passage
    return both.mapInArrow(aligned, "doc_id long, text_key long, first_id long, start int, end int, words int, similarity double").distinct()


def without(text: Column, starts: Column, ends: Column) -> Column:
    """The text without the given stretches of characters, which may overlap."""
    def cut(texts: pa.Array, all_starts: pa.Array, all_ends: pa.Array) -> pa.Array:
        out = []
        for value, begins, finishes in zip(texts.to_pylist(), all_starts.to_pylist(), all_ends.to_pylist()):
            if value is not None and begins:
                kept, at = [], 0
                for start, end in sorted(zip(begins, finishes)):
                    kept.append(value[at:start])
                    at = max(at, end)
                value = "".join([*kept, value[at:]])
            out.append(value)
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string").asNondeterministic()(text, starts, ends)


def cut_repeated_passages(documents: DataFrame, tables: SharedTables) -> DataFrame:
    """``documents`` without the passages that an earlier document has too; each stays where it comes first.

    Other columns are unchanged, except that ``n_chars``, if there, counts the
    new text. A document that has no word left after a cut is dropped.
    """
    found = tables.store(shared_passages(documents, tables))
    key, text_key, starts, ends = (unused(name, documents.columns) for name in ("_id", "_text_key", "_starts", "_ends"))
    cuts = (found.groupBy(F.col("doc_id").alias(key), F.col("text_key").alias(text_key))
            .agg(F.collect_list("start").alias(starts), F.collect_list("end").alias(ends)))
    joined = documents.join(cuts, (documents["doc_id"] == F.col(key)) & (F.xxhash64(documents["text"]) == F.col(text_key)), "left")
    changed = (joined.withColumn("text", without(F.col("text"), F.col(starts), F.col(ends)))
               .where(F.col(key).isNull() | F.col("text").rlike(WORD.pattern)))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(key).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return changed.select(*documents.columns)
