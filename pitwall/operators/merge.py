"""Idempotent merge of reading batches into a stored reading table keyed by ``seq``.

The store is Parquet partitioned by ``seq_block`` (a range of sequence
numbers) and ``batch_id``. Merging batch N inserts the batch's distinct
readings whose ``seq`` is in no other batch's partition. Only the blocks the
batch touches are read (partition pruning on ``seq_block``), and re-running
batch N recomputes and replaces exactly its own partitions, so a re-run after
a stop never duplicates a reading. Per batch, the counts of inserted and
skipped readings are logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.reshape import READING_COLUMNS
from pitwall.session import freed_shuffles
from pitwall.sources.tables import path_exists

SEQ_BLOCK = 1_000_000


def with_block(df: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    return df.withColumn("seq_block", F.floor(F.col("seq") / F.lit(block)).cast("long"))


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int,
                block: int = SEQ_BLOCK) -> dict:
    """Upsert ``batch`` into the store at ``store`` as batch ``batch_id``; returns the counts."""
    # by both keys, so that the join with the stored ones needs no other shuffle of whole readings
    keys = ["seq_block", "seq"]
    seqs = with_block(batch.select("seq"), block).distinct()
    new = with_block(batch.select(*READING_COLUMNS), block).dropDuplicates(keys)
    total, lo, hi = seqs.agg(F.count(F.lit(1)), F.min("seq_block"), F.max("seq_block")).first()
    inserted = total
    with freed_shuffles(spark):
        if total and path_exists(spark, store):
            existing = (spark.read.parquet(store)
                        .where(F.col("seq_block").between(lo, hi) & (F.col("batch_id") != F.lit(batch_id)))
                        .select(*keys))
            new = new.join(existing, keys, "left_anti")
            # counted by their numbers alone, so that no copy of the batch is stored
            inserted = seqs.join(existing, keys, "left_anti").count()
        # only this batch's partitions are replaced, and those are not read
        (new.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "seq_block")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("seq_block", "batch_id").parquet(store))
    counts = {"inserted": inserted, "skipped": total - inserted}
    (spark.createDataFrame([(batch_id, inserted, total - inserted)], "batch_id long, inserted long, skipped long")
     .coalesce(1).write.mode("overwrite").parquet(f"{store}_log/batch={batch_id}"))
    return counts


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The merged readings with ``inserted`` true for rows added by a merge (batch id above 0)."""
    return (spark.read.parquet(store)
            .select(*READING_COLUMNS, (F.col("batch_id") > 0).alias("inserted")))
