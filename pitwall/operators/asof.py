"""As-of join: the latest mark of the same keys at or before each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_mark(events: DataFrame, marks: DataFrame, keys: list[str], at: str, value: str, seconds: int = 60) -> DataFrame:
    """``events`` with ``value`` of the latest of ``marks`` that isn't later; null where there is none.

    Both have the key columns and the timestamp ``at``; of marks at one instant
    the largest value counts. Events and marks are merged in time order within
    buckets of some ``seconds``, so a key with very many events is spread over
    tasks. Into each bucket the last mark before it is carried over. Events without
    a time get no mark.
    """
    bucket = F.floor(F.unix_micros(at) / (seconds * 1_000_000))
    timed = events.where(F.col(at).isNotNull()).withColumns({"_event": F.lit(True), "_bucket": bucket})
    known = marks.where(F.col(at).isNotNull()).groupBy(*keys, at).agg(F.max(value).alias(value)).withColumn("_bucket", bucket)
    merged = timed.unionByName(known, allowMissingColumns=True)
    # marks sort before events of the same instant
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(at, F.col("_event").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    inside = merged.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).where("_event")

    ends = (timed.select(*keys, "_bucket").distinct()
            .unionByName(known.groupBy(*keys, "_bucket").agg(F.max_by(value, at).alias("_end")), allowMissingColumns=True)
            .groupBy(*keys, "_bucket").agg(F.max("_end").alias("_end")))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_bucket", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    found = (inside.join(carried, [*keys, "_bucket"]).withColumn(value, F.coalesce(value, "_carried"))
             .select(*events.columns, value))
    return found.unionByName(events.where(F.col(at).isNull()), allowMissingColumns=True)
