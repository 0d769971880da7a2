"""Intermediate tables in the folder that all executors share, and small helpers for samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root, freed_shuffles


# Whole texts may be long: few of them go to a Python worker at a time.
TEXTS_PER_BATCH, BYTES_PER_BATCH = "2000", "8m"


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches of this session's text queries small, on both sides of the worker's pipe."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


class SharedTables:
    """Writes intermediate results once, below ``spark.checkpoint.dir``, and reads them back.

    A stored table cuts the lineage, survives lost executors and is computed
    once however many later steps read it. ``drop`` removes a table that this
    object wrote and that no later step needs.
    """

    def __init__(self, spark: SparkSession):
        bound_batches(spark)
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/pitwall-text/{uuid.uuid4().hex}"
        self.made: list[tuple[DataFrame, str]] = []

    def store(self, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.made):04d}-{uuid.uuid4().hex[:8]}"
        with freed_shuffles(self.spark):
            rows.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(rows.schema).parquet(path)
        self.made.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        context = self.spark.sparkContext
        for made, path in self.made:
            if made is table:
                target = context._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps now.

        It does so once the driver's JVM has collected what referred to them, which may be long after.
        """
        self.spark.sparkContext._jvm.System.gc()


def unused(name: str, taken: list[str]) -> str:
    """``name``, made longer until no column in ``taken`` has it."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name


def hash_share(key: Column, salt: int = 0) -> Column:
    """A repeatable number from 0 to 1 for each key, to draw samples by."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bounded_sample(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows (of each value of ``by``), drawn by a hash of the key; all if there are fewer.

    Only the key and ``by`` are read to count, and no row is sent to the driver.
    ``by`` must have few values, such as a label.
    """
    if by is None:
        total = rows.count()
        return rows.where(hash_share(F.col(key)) <= min(1.0, most / max(total, 1)))
    share = F.lit(0.0)
    for value, total in rows.groupBy(by).count().collect():
        share = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(min(1.0, most / max(total, 1)))).otherwise(share)
    return rows.where(hash_share(F.col(key)) <= share)
