"""Exact medians over heavy ties, and row numbers over many range partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators import stats


@pytest.mark.parametrize("n", [1000, 1001])
def test_median_between_two_heavy_values_ends(spark, monkeypatch, n):
    monkeypatch.setattr(stats, "READ_LIMIT", 50)
    frame = spark.range(n).select(F.when(F.col("id") < 500, 0.0).otherwise(1.0).alias("x"))
    assert stats.exact_medians(frame, ["x"]) == {"x": 0.5 if n == 1000 else 1.0}


def test_median_inside_heavy_ends(spark, monkeypatch):
    monkeypatch.setattr(stats, "READ_LIMIT", 3)
    frame = spark.range(1001).select(F.when(F.col("id") < 499, 0.0).when(F.col("id") > 501, 9.0).otherwise(F.col("id") - 498.0).alias("x"))
    assert stats.exact_medians(frame, ["x"]) == {"x": 2.0}


def test_global_index_keeps_every_row(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        frame = spark.range(200_000).select((F.col("id") * 7 % 200_003).alias("key"))
        found = stats.global_index(frame, ["key"], "at").select("at", "key")
        assert found.agg(F.count("*"), F.countDistinct("at"), F.min("at"), F.max("at")).first() == (200_000, 200_000, 0, 199_999)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
