"""Queries over stored tables: each reads its table whole, applies one operator and names the result's columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (fingerprints, language, packing, passages, sentence_pieces, simhash, site_quality, site_rules, toxicity, url_filter,
                         web_archive)
from pitwall.llm.tables import SharedTables, bound_batches
from pitwall.session import ship_library


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; also makes this library known to local Python workers."""
    ship_library(spark)
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of document and site rules for every document."""
    judged = site_rules.judge_documents(read(spark, folder, "documents"), SharedTables(spark))
    return judged.select("doc_id", *site_rules.COUNTS, "base_failed", "kept", "site_failure_rate")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"), SharedTables(spark))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def held_out(parts: int, rest: int) -> Column:
    """Documents that no model may learn from: crc32 of the doc_id's text leaves ``rest`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of those not held out."""
    documents = read(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, read(spark, folder, "labels").where(~held_out(5, 0)))
    return (documents.select("doc_id", held_out(5, 0).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from its text and the site and language section it comes from."""
    return site_quality.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), SharedTables(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones not held out."""
    documents = read(spark, folder, "documents")
    model = language.fit_languages(documents.where(~held_out(4, 2)).select("text", F.col("lang").alias("label")))
    return (documents.select("doc_id", held_out(4, 2).alias("held_out"), model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, with their likeness and that of the next document."""
    found = fingerprints.compare_with_edited(read(spark, folder, "documents"), SharedTables(spark))
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("lanes")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited_lanes")).alias("edited_fingerprint"), "near_edited", "near_next")


URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the address rules of URL_RULES and its aliases."""
    return url_filter.judge_pages(read(spark, folder, "pages"), URL_RULES, SharedTables(spark))


WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Documents packed into sequences of 4096 tokens: each piece's place, its ids (little-endian unsigned 32-bit) and their checksum."""
    placed = packing.pack(documents, tokenizer_file(WORD_TOKENIZER).decode(), END_OF_DOCUMENT, SharedTables(spark))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in as few sequences of 4096 tokens as best fit needs."""
    return packed(spark, read(spark, folder, "documents")).drop("ids")


PIECE_MODEL = "piece_bpe_32k.model"


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to exactly its text."""
    model = tokenizer_file(PIECE_MODEL)
    coded = read(spark, folder, "documents").select("doc_id", "text", sentence_pieces.encoded_pieces(F.col("text"), model).alias("ids"))
    return coded.select("doc_id", "ids", F.size("ids").alias("n_ids"),
                        sentence_pieces.decoded_text(F.col("ids"), model).eqNullSafe(F.col("text")).alias("decodes_to_text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read(spark, folder, "documents"), SharedTables(spark))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and read each back by its address: kind of record, and size and hash of the payload."""
    pages, tables = read(spark, folder, "pages"), SharedTables(spark)
    archive = web_archive.write_archive(pages, f"{tables.root}/web-archive", tables)
    payload = {"payload_bytes": F.length("payload").cast("long"), "sha256": F.sha2("payload", 256)}
    records = tables.store(archive.records(pages, tables).withColumns(payload).drop("payload", "url"))
    # a revisit has the payload of the response that it refers to
    full = records.where("refers_to is null").select(F.col("page_id").alias("holder"), F.col("sha256").alias("payload_digest"), "payload_bytes").distinct()
    return (records.drop("sha256", "payload_bytes").withColumn("holder", F.coalesce("refers_to", "page_id")).join(full, ["holder", "payload_digest"])
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
