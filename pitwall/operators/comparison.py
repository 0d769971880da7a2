"""Comparison of cars within a race: driving against the experts, laps against the fastest, and sensors against the other cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.schemas import CHANNELS

# Driving measures and the names of their gaps.
MEASURES = {"speed": "speed_gap", "throttle_position": "throttle_gap", "total_brake_pressure": "brake_gap", "Steering_Angle": "steering_gap"}
CAR = ["race_id", "vehicle_id"]


def coaching_trace(features: DataFrame, experts: DataFrame, segments: int = 100) -> DataFrame:
    """Per vehicle and stretch of the track, the medians of four driving measures and how far they are from the experts'.

    The expert value is the median over the race's expert vehicles, so each of
    them counts once, however many rows it logged.
    """
    on_track = features.where("lap_progress >= 0 and lap_progress < 1")
    driven = (on_track.groupBy(*CAR, F.floor(F.col("lap_progress") * segments).cast("int").alias("segment"))
              .agg(F.count("*").alias("rows"), *(F.median(m).alias(m) for m in MEASURES)))
    chosen = experts.where("is_expert").select(*CAR)
    by_experts = (driven.join(chosen, CAR, "left_semi").groupBy("race_id", "segment")
                  .agg(*(F.median(m).alias(f"_{m}") for m in MEASURES)))
    return (driven.join(by_experts, ["race_id", "segment"], "left")
            .select(*CAR, "segment", "rows", *MEASURES, *((F.col(m) - F.col(f"_{m}")).alias(gap) for m, gap in MEASURES.items())))


def sensor_distances(wide: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """How differently each car's sensors read from those of the race's other cars.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic: the largest
    difference between both shares of values up to any number. Between two
    neighbouring values of the car its own share stays and the others' share only
    rises, so the largest difference lies at one of the car's values or just before
    it, and no car is compared with another one by one. Equal values are counted
    before anything is sorted; sorting runs over a channel's distinct values in one race.
    """
    sensor, car = ["race_id", "channel"], [*CAR, "channel"]
    stacked = F.explode(F.array(*(F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in channels)))
    counted = wide.select(*CAR, stacked.alias("v")).groupBy(*CAR, "v.channel", "v.value").agg(F.count("*").alias("n"))
    counted = counted.checkpoint()
    values = counted.where("value is not null")

    def up_to(keys: list[str]):
        return F.sum("n").over(Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))

    in_race = values.groupBy(*sensor, "value").agg(F.sum("n").alias("n"))
    race = in_race.select(*sensor, "value", F.col("n").alias("race_n"), up_to(sensor).alias("race_upto"))
    totals = (counted.groupBy(*car).agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("readings"))
              .withColumn("other_readings", F.sum("readings").over(Window.partitionBy(*sensor)) - F.col("readings")))
    both = (values.withColumn("upto", up_to(car)).join(race, [*sensor, "value"]).join(totals, car)
            .withColumns({"below": F.col("upto") - F.col("n"), "others_upto": F.col("race_upto") - F.col("upto")})
            .withColumn("others_below", F.col("race_upto") - F.col("race_n") - F.col("below")))
    apart = (F.abs(F.col(own) / F.col("readings") - F.try_divide(others, "other_readings"))
             for own, others in (("upto", "others_upto"), ("below", "others_below")))
    # the middle ranks of the car's values and of the others', which are the same for an odd count
    middle = {f"{i}_{name}": F.floor((F.col(count) + i) / 2) + (1 - i) for name, count in (("own", "readings"), ("other", "other_readings"))
              for i in (0, 1)}
    both = both.withColumns(middle)
    own = (F.avg(F.when(F.col(f"{i}_own").between(F.col("below") + 1, F.col("upto")), F.col("value"))) for i in (0, 1))
    # Rank k of the others is rank k + c of the race, where the car has c values up to there.
    ranks = (F.any_value(f"{i}_other") + F.coalesce(F.max(F.when(F.col("others_below") < F.col(f"{i}_other"), F.col("upto"))), F.lit(0)) for i in (0, 1))
    distances = both.groupBy(*car).agg(F.max(F.greatest(*apart)).alias("distance"), (sum(own) / 2).alias("median"), F.array(*ranks).alias("ranks"))
    # in falling order, the last race value before a rank is the value that has it
    sought = distances.select(*car, F.explode("ranks").alias("race_upto"))
    order = Window.partitionBy(*sensor).orderBy(F.desc("race_upto"), F.desc_nulls_last("value")).rowsBetween(Window.unboundedPreceding, 0)
    others = (race.select(*sensor, "value", "race_upto").unionByName(sought, allowMissingColumns=True)
              .withColumn("value", F.last("value", ignorenulls=True).over(order)).where("vehicle_id is not null")
              .groupBy(*car).agg(F.avg("value").alias("others_median")))
    compared = F.col("other_readings") > 0
    return (totals.join(distances, car, "left").join(others, car, "left")
            .select(*car, "readings", "other_readings", F.when(compared, F.col("distance")).alias("distance"),
                    F.when(compared, F.col("median") - F.col("others_median")).alias("median_shift")))


def lap_deltas(features: DataFrame, marks: DataFrame, step: int = 5) -> DataFrame:
    """How long each lap took to every ``step`` percent of the track, and what it lost there against the race's fastest lap.

    A lap runs from its ``lap_start`` mark to its ``lap_time`` mark; of repeated marks the
    first counts. The time at which it reaches a percentage lies between two readings
    and is interpolated. Laps without both marks or without readings between are left out.
    """
    lap = [*CAR, "lap"]

    def marked(event: str):
        return F.min_by(F.unix_micros("timestamp"), F.when(F.col("meta_event") == event, F.col("mark_id")))

    bounds = marks.groupBy(*lap).agg(marked("lap_start").alias("start"), marked("lap_time").alias("end")).where("start < end")
    read = (features.where("lap_progress > 0 and lap_progress < 1").join(bounds, lap).withColumn("at", F.unix_micros("ts"))
            .where("start < at and at < end").select(*lap, "seq", (F.col("at") - F.col("start")).alias("time"), F.col("lap_progress").alias("progress")))
    ends = F.explode(F.array(F.struct(F.lit(0).cast("long").alias("time"), F.lit(0.0).alias("progress")),
                             F.struct((F.col("end") - F.col("start")).alias("time"), F.lit(1.0).alias("progress"))))
    points = read.unionByName(bounds.join(read.select(*lap).distinct(), lap, "left_semi").select(*lap, ends.alias("e")).select(*lap, "e.*"), True)

    order = Window.partitionBy(*lap).orderBy("time", "seq")
    so_far = F.max("progress").over(order.rowsBetween(Window.unboundedPreceding, -1))
    percents = F.array(*(F.lit(p) for p in range(step, 101, step)))
    reached = F.filter(percents, lambda p: (p / 100 > F.col("so_far")) & (p / 100 <= F.col("progress")))
    share = (F.col("percent") / 100 - F.col("progress_before")) / (F.col("progress") - F.col("progress_before"))
    times = (points.withColumns({"so_far": so_far, "time_before": F.lag("time").over(order), "progress_before": F.lag("progress").over(order)})
             .withColumn("percent", F.explode(reached))
             .select(*lap, "percent", ((F.col("time_before") + share * (F.col("time") - F.col("time_before"))) / 1_000_000).alias("elapsed_seconds")))
    fastest = (times.where("percent = 100").groupBy("race_id").agg(F.min(F.struct("elapsed_seconds", "vehicle_id", "lap")).alias("f"))
               .select("race_id", "f.vehicle_id", "f.lap"))
    benchmark = times.join(fastest, lap, "left_semi").select("race_id", "percent", F.col("elapsed_seconds").alias("best"))
    delta = F.col("elapsed_seconds") - F.col("best")
    before = F.lag("delta_seconds", 1, 0.0).over(Window.partitionBy(*lap).orderBy("percent"))
    return (times.join(benchmark, ["race_id", "percent"]).withColumn("delta_seconds", delta)
            .select(*lap, "percent", "elapsed_seconds", "delta_seconds", (F.col("delta_seconds") - before).alias("lost_seconds")))
