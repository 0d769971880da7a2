"""Turns a folder's documents into packed training sequences.

Each stage takes all documents that the one before it kept. Its result is
written to the folder that all executors share and read back, so a lost
executor costs no earlier stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import jobs, passages, simhash, site_quality, site_rules
from pitwall.llm.tables import SharedTables


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text quality rules and whose site does."""
    return site_rules.keep_good_documents(docs, SharedTables(spark))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, finds good."""
    return site_quality.keep_quality_documents(docs, jobs.read(spark, sf_dir, "labels"), SharedTables(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, SharedTables(spark))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return passages.cut_repeated_passages(docs, SharedTables(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their token ids and their places in sequences of 4096 tokens."""
    return jobs.packed(spark, docs)


STAGES = [
    ("quality_rules", drop_rule_failures),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces."""
    tables = SharedTables(spark)
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = tables.store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
