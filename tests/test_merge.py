"""Merging readings: each once, with true counts and without copies of the batch on disk."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitwall.operators import merge
from pitwall.schemas import TABLE_SCHEMAS
from pitwall.session import checkpoint_root


def readings(spark, seqs):
    schema = TABLE_SCHEMAS["telemetry_readings"]
    columns = [F.col("seq") if f.name == "seq" else F.lit("1" if f.dataType.simpleString() == "string" else None).cast(f.dataType).alias(f.name)
               for f in schema.fields]
    return spark.createDataFrame([(s,) for s in seqs], "seq long").select(columns)


def checkpoint_files(spark) -> int:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(len(files) for _, _, files in os.walk(folder))


def test_merge_counts_and_keeps_each_reading_once(spark, tmp_path):
    checkpoint_root(spark)
    before = checkpoint_files(spark)
    store = str(tmp_path / "store")
    assert merge.merge_batch(spark, store, readings(spark, [1, 2, 2, 12]), 0, 10) == {"inserted": 3, "skipped": 0}
    for _ in range(2):
        assert merge.merge_batch(spark, store, readings(spark, [2, 3, 3, 12, 25]), 1, 10) == {"inserted": 2, "skipped": 2}
    assert merge.merge_batch(spark, store, readings(spark, [1, 3, 25]), 2, 10) == {"inserted": 0, "skipped": 3}
    assert merge.merge_batch(spark, store, readings(spark, [1]).limit(0), 3, 10) == {"inserted": 0, "skipped": 0}
    assert sorted((r["seq"], r["inserted"]) for r in merge.read_store(spark, store).collect()) == [
        (1, False), (2, False), (3, True), (12, False), (25, True)]
    assert checkpoint_files(spark) <= before
