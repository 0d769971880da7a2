"""Lap times from timing marks, and where a pit stop would put a car.

Windows run over one race, or one lap of it, so they are bounded by the grid
and the length of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.expressions import parse_duration
from pitwall.operators.laps import pitted_flag

LAP_KEYS = ["race_id", "NUMBER", "LAP_NUMBER"]


def mark_times(marks: DataFrame, laps: DataFrame) -> DataFrame:
    """Each car's lap times by its timing marks beside those of the lap analysis, with missing and repeated marks.

    Of repeated marks the one with the smallest ``mark_id`` counts. A ``lap_time``
    mark without a value gives the time since the lap's start.
    """
    start, end = F.col("meta_event") == "lap_start", F.col("meta_event") == "lap_time"
    first_end = F.when(end, F.col("mark_id"))
    marked = (marks.groupBy("race_id", F.col("vehicle_number").alias("NUMBER"), F.col("lap").alias("LAP_NUMBER"))
              .agg(F.count_if(start).alias("start_marks"), F.count_if(end).alias("time_marks"),
                   F.min_by("value", first_end).alias("_value"), F.min_by(F.unix_micros("timestamp"), first_end).alias("_end"),
                   F.min_by(F.unix_micros("timestamp"), F.when(start, F.col("mark_id"))).alias("_start")))
    analysed = laps.groupBy(*LAP_KEYS).agg(F.min(parse_duration("LAP_TIME")).alias("section_seconds"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("start_marks", "time_marks")}
    return (marked.join(analysed, LAP_KEYS, "full").withColumns(counts)
            .withColumn("mark_seconds", F.coalesce(F.col("_value") / 1000, (F.col("_end") - F.col("_start")) / 1_000_000))
            .select(*LAP_KEYS, "start_marks", "time_marks", F.expr("least(start_marks, time_marks) = 0").alias("missing_mark"),
                    F.expr("greatest(start_marks, time_marks) > 1").alias("repeated_mark"), "mark_seconds", "section_seconds",
                    F.round(F.col("mark_seconds") - F.col("section_seconds"), 3).alias("difference_seconds"),
                    F.coalesce("mark_seconds", "section_seconds").alias("lap_seconds")))


def rejoin_outlook(laps: DataFrame, pit_loss: float = 34.0) -> DataFrame:
    """For each lap without a stop, where the car would be if it had lost ``pit_loss`` seconds in the pits at its end.

    The other cars' crossings are taken as recorded: places are counted among
    crossings of the same lap, and the neighbours on track are the other cars that
    cross last before and first after the car rejoins, on whatever lap.
    """
    loss = int(pit_loss * 1_000_000)
    at = F.col("_at")
    crossings = laps.groupBy(*LAP_KEYS).agg(F.unix_micros(F.min("HOUR")).alias("_at"), F.bool_or(pitted_flag("PIT_TIME")).alias("_pitted"))
    same_lap = Window.partitionBy("race_id", "LAP_NUMBER").orderBy("_at")
    race = Window.partitionBy("race_id")

    def nearest(rows: DataFrame, name: str, time, beyond: int) -> DataFrame:
        """Add the other car that crossed last by ``time``, which runs backwards for the cars behind, up to ``beyond`` from each row."""
        order = race.orderBy(time, F.col("NUMBER").desc())
        previous = F.lag(F.struct(time.alias("time"), F.col("NUMBER").alias("car"))).over(order)
        rows = rows.withColumn("_previous", previous)
        # the last crossing before this one that another car made, carried along while one car crosses several times
        changed = F.when(F.col("_previous.car") != F.col("NUMBER"), F.col("_previous"))
        rows = rows.withColumn("_other", F.last(changed, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        crossing = F.struct(time.alias("time"), (-F.col("NUMBER")).alias("order"), F.col("NUMBER").alias("car"), F.col("_other").alias("other"))
        rows = rows.withColumn("_last", F.max(crossing).over(race.orderBy(time).rangeBetween(Window.unboundedPreceding, beyond)))
        own = F.col("_last.car") == F.col("NUMBER")
        return rows.withColumn(name, F.when(own, F.col("_last.other")).otherwise(F.struct("_last.time", "_last.car")))

    placed = (crossings.withColumn("position", F.rank().over(same_lap))
              .withColumn("rejoin_position", F.count("*").over(same_lap.rangeBetween(Window.unboundedPreceding, loss - 1)).cast("int")))
    near = nearest(nearest(placed, "_ahead", at, loss), "_behind", -at, -loss - 1)
    rejoin = at + loss
    return near.where("not _pitted").select(
        *LAP_KEYS, F.timestamp_micros(rejoin).alias("rejoin_at"), "position", "rejoin_position",
        (F.col("rejoin_position") - F.col("position")).alias("places_lost"),
        F.col("_ahead.car").alias("car_ahead"), ((rejoin - F.col("_ahead.time")) / 1_000_000).alias("gap_ahead_seconds"),
        F.col("_behind.car").alias("car_behind"), ((-F.col("_behind.time") - rejoin) / 1_000_000).alias("gap_behind_seconds"))
