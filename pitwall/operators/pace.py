"""Pace of a season's drivers, corrected for the races that each of them drove."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.strategy import clean_lap, timed_laps

# Mean remaining misfit of a driver, in seconds a lap, at which the fit ends.
TOLERANCE = 1e-9


def driven_races(laps: DataFrame, marks: DataFrame) -> DataFrame:
    """Clean laps (``n``) and their summed ``seconds`` of each driver in each race; cars without timing marks are left out."""
    drivers = marks.groupBy("race_id", F.col("vehicle_number").alias("NUMBER")).agg(F.min("vehicle_id").alias("vehicle_id"))
    return (timed_laps(laps).where(clean_lap()).join(drivers, ["race_id", "NUMBER"])
            .groupBy("race_id", "vehicle_id").agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds")))


def linked_groups(driven: DataFrame) -> DataFrame:
    """Add ``group_id``: the smallest vehicle_id that shared races lead to.

    The smallest id spreads by one race in each round, so there are as many rounds as races between the farthest drivers.
    """
    race, driver = Window.partitionBy("race_id"), Window.partitionBy("vehicle_id")
    linked = driven.withColumn("group_id", F.col("vehicle_id"))
    while True:
        linked = (linked.withColumn("_before", F.col("group_id")).withColumn("group_id", F.min("group_id").over(race))
                  .withColumn("group_id", F.min("group_id").over(driver)).checkpoint())
        if linked.where("group_id < _before").isEmpty():
            return linked.drop("_before")


def season_pace(driven: DataFrame, most_rounds: int = 1000) -> DataFrame:
    """Each driver's effect on the lap time in seconds, less their group's mean, where race plus driver fit all laps best.

    Takes the result of ``driven_races``. Lap times enter only as sums, so the fit's work depends on drivers and
    races, not laps. Race effects are eliminated and the drivers' equations solved by conjugate gradients; each
    round sums over races and then over drivers, and only four sums come to the driver program.
    """
    race, driver = Window.partitionBy("race_id"), Window.partitionBy("vehicle_id")
    per_race = F.sum("n").over(race)
    once = F.row_number().over(driver.orderBy("race_id")) == 1
    fit = (linked_groups(driven).withColumn("misfit", F.col("seconds") - F.col("n") * F.sum("seconds").over(race) / per_race)
           .withColumns({"misfit": F.sum("misfit").over(driver), "laps": F.sum("n").over(driver), "races": F.count("*").over(driver), "once": once})
           .withColumns({"effect": F.lit(0.0), "step": F.col("misfit") / F.col("laps")}))
    for _ in range(most_rounds):
        fit = (fit.withColumn("shared", F.sum(F.col("n") * F.col("step")).over(race) / per_race)
               .withColumn("image", F.col("laps") * F.col("step") - F.sum(F.col("n") * F.col("shared")).over(driver)).checkpoint())
        laps, left, along, mixed, squared = fit.where("once").selectExpr(
            "sum(laps)", "sum(misfit * misfit / laps)", "sum(step * image)", "sum(misfit * image / laps)", "sum(image * image / laps)").first()
        if not laps or left <= TOLERANCE ** 2 * laps:
            break
        length = left / along
        turn = max(left - 2 * length * mixed + length ** 2 * squared, 0.0) / left
        fit = (fit.withColumns({"effect": F.col("effect") + length * F.col("step"), "misfit": F.col("misfit") - length * F.col("image")})
               .withColumn("step", F.col("misfit") / F.col("laps") + turn * F.col("step")))
    else:
        raise ArithmeticError(f"the drivers' pace did not settle in {most_rounds} rounds")
    drivers = fit.where("once")
    means = drivers.groupBy("group_id").agg(F.avg("effect").alias("mean"))
    return drivers.join(means, "group_id").select("vehicle_id", "group_id", "races", "laps", (F.col("effect") - F.col("mean")).alias("pace_seconds"))
