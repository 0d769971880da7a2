"""Tire wear forecast: how much time a car will lose on its next lap, by boosted regression trees.

A lap's loss is its time beyond the best of its stint so far. The trees are
fitted by Spark from histograms that tasks add up, on laps of some cars, and
judged on the others.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.expressions import parse_number
from pitwall.operators.strategy import car_laps, timed_laps

FEATURES = ["tire_age", "LAP_NUMBER", "loss", "recent_loss", "lateral_g", "longitudinal_g"]
RACE_LAPS, PIT_LOSS = 27, 34.0


def lap_forces(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Mean cornering and braking force of each car's laps; timing marks tell which car a vehicle is."""
    value = F.abs(parse_number("telemetry_value"))
    forces = (readings.where(F.col("telemetry_name").isin("accx_can", "accy_can")).groupBy("race_id", "vehicle_id", F.col("lap").alias("LAP_NUMBER"))
              .agg(F.avg(F.when(F.col("telemetry_name") == "accy_can", value)).alias("lateral_g"),
                   F.avg(F.when(F.col("telemetry_name") == "accx_can", value)).alias("longitudinal_g")))
    cars = marks.groupBy("race_id", "vehicle_id").agg(F.mode("vehicle_number", True).alias("NUMBER"))
    return forces.join(cars, ["race_id", "vehicle_id"]).groupBy("race_id", "NUMBER", "LAP_NUMBER").agg(
        F.avg("lateral_g").alias("lateral_g"), F.avg("longitudinal_g").alias("longitudinal_g"))


def wear_rows(laps: DataFrame, forces: DataFrame) -> DataFrame:
    """One row per lap with what is known at its end (FEATURES), ``next_lap_loss`` and the car's ``split``.

    ``next_lap_loss`` is null unless both laps are without a stop and the next one is timed under green flag.
    """
    stint = Window.partitionBy("race_id", "NUMBER", "stint").orderBy("LAP_NUMBER")
    rows = timed_laps(laps).withColumn("best", F.min("seconds").over(stint.rowsBetween(Window.unboundedPreceding, 0)))
    following = F.lead(F.struct("LAP_NUMBER", "seconds", "pitted", "green")).over(car_laps())
    rows = rows.withColumns({"next": following, "loss": F.last(F.col("seconds") - F.col("best"), ignorenulls=True).over(stint)})
    fair = (F.col("next.LAP_NUMBER") == F.col("LAP_NUMBER") + 1) & ~F.col("pitted") & ~F.col("next.pitted") & F.col("next.green")
    # every fifth car of a race in a repeatable random order, so that small races have some too
    drawn = F.dense_rank().over(Window.partitionBy("race_id").orderBy(F.xxhash64("race_id", "NUMBER"), "NUMBER"))
    validation = drawn % 5 == 3
    return (rows.withColumns({"recent_loss": F.avg("loss").over(stint.rowsBetween(-2, 0)), "next_lap_loss": F.when(fair, F.col("next.seconds") - F.col("best")),
                              "split": F.when(validation, "validation").otherwise("train")})
            .join(forces, ["race_id", "NUMBER", "LAP_NUMBER"], "left").fillna(0.0, ["lateral_g", "longitudinal_g"])
            .select("race_id", "NUMBER", "LAP_NUMBER", "split", "next_lap_loss", "pitted", "best", *(c for c in FEATURES if c != "LAP_NUMBER")))


def with_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def fit_wear(rows: DataFrame, trees: int = 15, depth: int = 3) -> GBTRegressionModel:
    """Fit on the training cars' laps with a known next loss; absolute errors count, so single slow laps weigh little."""
    known = with_features(rows.where("split = 'train' and next_lap_loss is not null and best is not null"))
    return GBTRegressor(labelCol="next_lap_loss", maxIter=trees, maxDepth=depth, stepSize=0.3, lossType="absolute", seed=7).fit(known)


def forecasts(model: GBTRegressionModel, rows: DataFrame) -> DataFrame:
    """Forecast loss of each lap's next one, what a stop now would gain until the finish, and the advice.

    Null on laps with a stop and before a stint's first lap time.
    """
    usable = ~F.col("pitted") & F.col("best").isNotNull()
    scored = model.transform(with_features(rows.fillna(0.0, ["loss", "recent_loss"]))).withColumn("forecast_loss", F.when(usable, F.col("prediction")))
    gain = F.col("forecast_loss") * F.greatest(F.lit(RACE_LAPS) - F.col("LAP_NUMBER"), F.lit(0)) - PIT_LOSS
    return (scored.withColumn("pit_gain_seconds", gain)
            .withColumn("recommendation", F.when(gain > 0, "pit").when(gain.isNotNull(), "continue"))
            .select("race_id", "NUMBER", "LAP_NUMBER", "split", "next_lap_loss", "forecast_loss", "pit_gain_seconds", "recommendation"))


def wear_errors(found: DataFrame) -> DataFrame:
    """Per split: laps, mean absolute error, and that of predicting the training laps' mean loss."""
    known = found.where("next_lap_loss is not null and forecast_loss is not null")
    mean = known.where("split = 'train'").agg(F.avg("next_lap_loss")).first()[0]
    return known.groupBy("split").agg(F.count("*").alias("rows"), F.avg(F.abs(F.col("forecast_loss") - F.col("next_lap_loss"))).alias("mae"),
                                      F.avg(F.abs(F.lit(mean).cast("double") - F.col("next_lap_loss"))).alias("baseline_mae"))
