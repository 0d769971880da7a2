"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. It is named by its depth and the
smallest conversation that begins with it. Sequences are recognised by two
running sums of 64-bit hashes of the turns and their places.

Totals of subtrees are rolled up in bands of fixed height. Within a band each node
adds to its ancestors there, at most ``band`` of them. The bands' roots form a trie
of their own, ``band`` times less deep, which is rolled up in the same way; its
completed totals are then added to the ancestors in the band above. So a trie of
any depth takes a logarithmic number of rounds, and no node is copied to all of
its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import SharedTables

BAND = 4
# Ids of one node that are joined to a text at a time when members are hashed.
CHUNK_IDS = 1 << 16
NODE = ["node", "depth"]


class Trie(NamedTuple):
    """``nodes``: one row for each distinct prefix. ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_nodes(turns: DataFrame, tokens: Callable[[Column], Column]) -> DataFrame:
    """Each conversation's turns from 1 with their nodes: (conv_id, depth, tokens, node, n_convs)."""
    texts = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = texts.withColumn("depth", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"sum{i}": F.sum(F.xxhash64(F.lit(i), "role", "text", "depth").cast("decimal(20,0)")).over(so_far) for i in range(2)}
    keyed = numbered.withColumns(sums).select("conv_id", "depth", tokens(F.col("text")).cast("long").alias("tokens"), *sums)
    nodes = keyed.groupBy("depth", *sums).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    return keyed.join(nodes, ["depth", *sums]).select("conv_id", "depth", "tokens", "node", "n_convs")


def lines_of_descent(places: DataFrame, unit: int, band: int) -> DataFrame:
    """For each node whose depth is a multiple of ``unit``, the last ``band`` of those above it and itself, top first."""
    order = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, 0)
    return (places.where(F.col("depth") % unit == 0).withColumn("line", F.collect_list("node").over(order))
            .where(F.col("node") == F.col("conv_id")).select(*NODE, "line"))


def added_up(rows: DataFrame, line: Column, below: int, unit: int, sums: list[str]) -> DataFrame:
    """The sums of ``rows`` for every node of their ``line``, whose last one lies ``below`` units above the row."""
    return (rows.select("depth", *sums, F.size(line).alias("size"), F.posexplode(line).alias("at", "node"))
            .withColumn("depth", F.col("depth") - (F.col("size") - 1 - F.col("at") + below) * unit)
            .groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in sums)))


def subtree_sums(places: DataFrame, own: DataFrame, deepest: int, tables: SharedTables, band: int, unit: int = 1) -> DataFrame:
    """For each node of ``own`` (node, depth, numbers), the numbers added up over its subtree."""
    sums = [c for c in own.columns if c not in NODE]
    lines = tables.store(lines_of_descent(places, unit, band))
    inside = F.expr(f"cast(depth div {unit} % {band} + 1 as int)")
    within = tables.store(added_up(own.join(lines, NODE), F.slice("line", -inside, inside), 0, unit, sums))
    if deepest < unit * band:
        return within
    tops = F.col("depth") % (unit * band) == 0
    whole = subtree_sums(places, within.where(tops), deepest, tables, band, unit * band)
    above = added_up(whole.where("depth > 0").join(lines, NODE), F.slice("line", 1, F.size("line") - 1), 1, unit, sums)
    return tables.store(within.unionByName(above).groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in sums)))


def prefix_trie(turns: DataFrame, tables: SharedTables, conversations: DataFrame | None = None,
                tokens: Callable[[Column], Column] = F.length, band: int = BAND) -> Trie:
    """Trie of the prefixes of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first, then by role and text; a null role or
    text counts as empty, and repeated rows are turns of their own. Conversations
    without turns can be given in ``conversations`` (conv_id); they belong to the
    root. Rows with a null conv_id are left out. Without conversations there is no node.

    ``nodes`` has, for each node: conv_id, the smallest conversation that begins with it;
    depth, its number of turns (0 for the root); parent_conv_id; n_convs, the
    conversations that begin with it; n_children; n_leaves, the childless nodes of
    its subtree, itself included; saved_tokens, the tokens of last turns that needn't
    be kept again, over its subtree. ``ends`` has conv_id, node and depth.

    A conversation's turns are put in order by one task, which spills if they are many.
    """
    told = turns.select(F.col("conv_id").cast("long"))
    ids = (told if conversations is None else told.unionByName(conversations.select(F.col("conv_id").cast("long")))).where("conv_id is not null").distinct()
    root = ids.agg(F.min("conv_id").alias("node"), F.count("*").alias("n")).first()
    numbers = {"tokens": F.lit(0).cast("long"), "node": F.lit(root["node"]).cast("long"), "n_convs": F.lit(root["n"]).cast("long")}
    placed = turn_nodes(turns, tokens).unionByName(ids.withColumn("depth", F.lit(0)).withColumns(numbers))
    order = Window.partitionBy("conv_id").orderBy("depth")
    places = tables.store(placed.withColumns({"parent": F.lag("node").over(order), "last": F.lead("node").over(order).isNull()}))
    deepest = places.agg(F.max("depth")).first()[0] or 0

    nodes = places.where(F.col("node") == F.col("conv_id")).drop("conv_id", "last")
    children = (nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = tables.store(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    own = nodes.select(*NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens"))
    totals = subtree_sums(places, own, deepest, tables, band)
    return Trie(nodes.join(totals, NODE).select(F.col("node").alias("conv_id"), F.col("depth").cast("long"), F.col("parent").alias("parent_conv_id"),
                                                "n_convs", "n_children", "n_leaves", "saved_tokens"),
                places.where("last").select("conv_id", "node", F.col("depth").cast("long")))


def hashed_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts (node, depth, text), which come one after another, joined by commas."""
    def row(key: tuple[int, int], digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": key[0], "depth": key[1], "members_sha256": digest.hexdigest()}])

    key, digest = None, hashlib.sha256()
    for batch in batches:
        for node, depth, text in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "text"))):
            if (node, depth) == key:
                digest.update(b",")
            else:
                if key:
                    yield row(key, digest)
                key, digest = (node, depth), hashlib.sha256()
            digest.update(text.encode())
    if key:
        yield row(key, digest)


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, SHA-256 of their ids in ascending order, joined by commas.

    Ids are sorted and joined in ranges first, so a node where very many end is hashed from few long texts.
    """
    chunks = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk"))
              .agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("text")))
    ordered = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return ordered.select(*NODE, "text").mapInArrow(hashed_members, "node long, depth long, members_sha256 string")
