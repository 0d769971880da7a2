"""Near-duplicate documents by SimHash fingerprints, found with Burkhard-Keller trees.

Equal fingerprints are merged first. Fingerprints that differ in at most
``max_bits`` bits agree in at least ``BLOCKS - max_bits`` of BLOCKS blocks of
bits, so each fingerprint goes to one shard for every choice of that many
blocks and no link is lost. In a shard the fingerprints form a tree whose
children are keyed by their distance to the parent; a search follows only
edges within the radius. A shard returns a spanning star for each linked group
instead of all its pairs, and the stars of all shards are joined into
connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta
from pitwall.llm.components import connected_components
from pitwall.llm.tables import SharedTables, unused

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BITS = 64
# Search steps that are held in memory at a time.
STEP_ROWS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is 1 if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lower-cased and words joined by a space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(len(words) - shingle_words + 1, 1)
    ends = ends[len(words) - n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed long with the same 64 bits; a null text counts as empty."""
    def all_of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t, shingle_words) for t in ta.encoded(texts)), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return F.arrow_udf(all_of, "long")(text)


def shard_keys(value: Column, max_bits: int) -> Column:
    """The shards of a fingerprint: its bits in every choice of two of ``max_bits + 2`` blocks."""
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), 2)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


class DistanceForest:
    """A Burkhard-Keller tree for each group of fingerprints, all built and searched level by level."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values, self.groups = values, groups
        links, children = [], []
        rest, slot = np.arange(len(values)), groups.astype(np.int64)
        self.roots = np.zeros(0, np.int64)
        while len(rest):
            _, first, inverse = np.unique(slot, return_index=True, return_inverse=True)
            nodes = rest[first]
            if not len(self.roots):
                self.roots = nodes
            else:
                links.append(slot[first])
                children.append(nodes)
            left = np.ones(len(rest), bool)
            left[first] = False
            parent, rest = nodes[inverse[left]], rest[left]
            slot = parent * (BITS + 1) + np.bitwise_count(values[rest] ^ values[parent])
        links = np.concatenate(links) if links else np.zeros(0, np.int64)
        order = np.argsort(links)
        self.links = links[order]
        self.children = np.concatenate(children)[order] if children else links

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different members of a group within the radius, in parts of bounded size."""
        members = np.arange(len(self.values))
        todo = [(members[i : i + STEP_ROWS], self.roots[self.groups[i : i + STEP_ROWS]])
                for i in range(0, len(members), STEP_ROWS)]
        while todo:
            query, node = todo.pop()
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            hit = (distance <= radius) & (query != node)
            yield query[hit], node[hit]
            base = node * (BITS + 1)
            low = np.searchsorted(self.links, base + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.links, base + np.minimum(distance + radius, BITS), "right")
            count = high - low
            parts = np.append(np.flatnonzero(np.diff(np.cumsum(count) // STEP_ROWS)) + 1, len(count))
            start = 0
            for end in parts:
                some = count[start:end]
                at = np.arange(some.sum()) + np.repeat(low[start:end] - np.cumsum(some) + some, some)
                if len(at):
                    todo.append((np.repeat(query[start:end], some), self.children[at]))
                start = end


def linked_groups(values: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first member of its group that it reaches by links within the radius."""
    label = np.arange(len(values))
    for a, b in DistanceForest(values, groups).near(radius):
        while True:
            low = np.minimum(label[a], label[b])
            apart = label[a] != label[b]
            if not apart.any():
                break
            np.minimum.at(label, label[a[apart]], low[apart])
            np.minimum.at(label, label[b[apart]], low[apart])
            while (label[label] != label).any():
                label = label[label]
    return label


def shard_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning stars (a, b) of the nodes that shards link; rows hold a shard's ``nodes`` and ``prints``."""
    for batch in batches:
        nodes, prints = batch.column("nodes"), batch.column("prints")
        sizes = np.diff(nodes.offsets.to_numpy())
        ids = nodes.flatten().to_numpy()
        values = prints.flatten().to_numpy().view(np.uint64)
        order = np.lexsort((ids, np.repeat(np.arange(len(sizes)), sizes)))
        ids, values = ids[order], values[order]
        label = linked_groups(values, np.repeat(np.arange(len(sizes)), sizes), max_bits)
        linked = label != np.arange(len(label))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])


def near_duplicate_groups(documents: DataFrame, tables: SharedTables, text: str = "text", key: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint and group of every document: (key, the ``carry`` columns, fingerprint long, component).

    ``component`` is the smallest key reachable over fingerprints that differ in
    at most ``max_bits`` bits, the document itself included. Documents without
    words share fingerprint 0 and are linked like any other. Rows with a null
    key get a fingerprint and a null component; repeated rows are returned as
    often as they come.
    """
    prints = tables.store(documents.select(key, *carry, fingerprints(F.col(text), shingle_words).alias("fingerprint")))
    distinct = tables.store(prints.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("node")))
    shards = (distinct.select("node", "fingerprint", F.explode(shard_keys(F.col("fingerprint"), max_bits)).alias("shard"))
              .groupBy("shard").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
              .where(F.size("members") > 1)
              .select(F.col("members.node").alias("nodes"), F.col("members.fingerprint").alias("prints")))
    links = shards.mapInArrow(lambda batches: shard_links(batches, max_bits), "a long, b long")
    components = connected_components(links, tables)
    groups = (distinct.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component")))
    return (prints.join(groups, "fingerprint", "left")
            .select(key, *carry, "fingerprint", F.when(F.col(key).isNotNull(), F.col("component")).alias("component")))


def one_of_each_group(documents: DataFrame, tables: SharedTables, text: str = "text", key: str = "doc_id",
                      shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` without near-duplicates: of each group, one row with the smallest key stays, whole and unchanged.

    Rows with a null key are in no group; of those with equal texts one stays.
    """
    hashed, kept_key, kept_hash = (unused(name, documents.columns) for name in ("_text_hash", "_kept_key", "_kept_hash"))
    marked = documents.withColumn(hashed, F.xxhash64(text))
    groups = near_duplicate_groups(marked, tables, text, key, shingle_words, max_bits, carry=(hashed,))
    alone = F.when(F.col("component").isNull(), F.col(hashed))
    kept = (groups.groupBy("component", alone.alias("alone")).agg(F.min(F.struct(F.col(key).alias("key"), F.col(hashed).alias("hash"))).alias("kept"))
            .select(F.col("kept.key").alias(kept_key), F.col("kept.hash").alias(kept_hash)))
    chosen = marked.join(kept, marked[key].eqNullSafe(F.col(kept_key)) & (F.col(hashed) == F.col(kept_hash)), "left_semi")
    return chosen.dropDuplicates([key, hashed]).select(*documents.columns)
