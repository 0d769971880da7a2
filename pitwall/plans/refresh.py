"""Driving features kept up to date: each batch of readings derives anew only the laps that it touches.

A batch's features are stored under its id, with a list of its series (a car's
lap in a race) and the car numbers that it told. A series' rows are those of the
last batch that touched it, so nothing already stored is rewritten, and a batch
that is applied again replaces its own output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import reshape as rs
from pitwall.operators.features import FEATURE_COLUMNS, driving_features
from pitwall.schemas import SERIES_KEYS
from pitwall.streaming import sinks


def refresh_features(spark: SparkSession, store: str, readings: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Bring the features in the folder ``store`` up to date with the new readings of ``batch``.

    ``readings`` are all readings so far, those of the batch included; of these
    only the touched series are used. The first batch of a store may be all readings.
    """
    touched = rs.parsed_channel_values(batch).where("value is not null").select(*SERIES_KEYS).distinct().checkpoint()
    series = readings.join(touched, SERIES_KEYS, "left_semi").repartition(*SERIES_KEYS)
    wide = rs.pivot_readings(rs.parsed_channel_values(series)).withColumn("vehicle_number", F.lit(None).cast("long"))
    sinks.write_batch(driving_features(wide).drop("vehicle_number"), f"{store}/features", batch_id)
    sinks.write_batch(rs.vehicle_number_map(batch).select("race_id", "vehicle_id", "vehicle_number"), f"{store}/numbers", batch_id)
    # last, as features count only once their series are listed
    sinks.write_batch(touched, f"{store}/series", batch_id)


def refreshed_features(spark: SparkSession, store: str) -> DataFrame:
    """The driving features of all readings that the store has seen."""
    newest = sinks.read_numbered_batches(spark, f"{store}/series").groupBy(*SERIES_KEYS).agg(F.max("batch").alias("batch"))
    # a later batch can tell a larger car number, which holds for all of the car's laps
    numbers = sinks.read_batches(spark, f"{store}/numbers").groupBy("race_id", "vehicle_id").agg(F.max("vehicle_number").alias("vehicle_number"))
    return (sinks.read_numbered_batches(spark, f"{store}/features").join(newest, [*SERIES_KEYS, "batch"], "left_semi")
            .join(numbers, ["race_id", "vehicle_id"], "left").select(*FEATURE_COLUMNS))


def refresh_report(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """Each series' rows and latest time, and whether the batch left it as it was, rebuilt it or brought it."""
    status = (F.when(F.max("batch") < batch_id, "kept").when(F.min("batch") == batch_id, "new").otherwise("rebuilt"))
    listed = (sinks.read_numbered_batches(spark, f"{store}/series").where(F.col("batch") <= batch_id)
              .groupBy(*SERIES_KEYS).agg(status.alias("status")))
    return (refreshed_features(spark, store).groupBy(*SERIES_KEYS).agg(F.count("*").alias("rows"), F.max("ts").alias("last_ts"))
            .join(listed, SERIES_KEYS).select(*SERIES_KEYS, "rows", "last_ts", "status"))
