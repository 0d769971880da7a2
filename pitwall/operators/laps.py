"""Race results, lap analysis, expert rankings and lap-by-lap degradation.

Rankings are per race (a window partitioned by ``race_id`` over at most a
grid of cars), lap series are per car and race; neither ever orders a whole
table on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.expressions import parse_duration, strip_ws
from pitwall.operators.asof import latest_mark


def ranked_results(results: DataFrame) -> DataFrame:
    """Distinct result rows, fastest lap in seconds and the per-race rank (nulls last, ties by NUMBER)."""
    rows = results.dropDuplicates()
    w = Window.partitionBy("race_id").orderBy(F.col("fl_time_seconds").asc_nulls_last(),
                                              F.col("NUMBER").asc())
    return (rows.withColumn("fl_time_seconds", parse_duration("FL_TIME"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def expert_drivers(results: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` cars of each race by fastest lap."""
    return (ranked_results(results).where(F.col("rank") <= n)
            .select("race_id", "NUMBER", "rank", "fl_time_seconds"))


def expert_counts(results: DataFrame, n: int = 5) -> DataFrame:
    """Per race: how many expert drivers it has, the smaller of ``n`` and its distinct cars."""
    return (results.groupBy("race_id")
            .agg(F.least(F.count_distinct("NUMBER"), F.lit(n)).alias("k")))


def lap_analysis(laps: DataFrame) -> DataFrame:
    """Distinct lap-analysis rows with lap time in seconds and a pit flag."""
    source = ["race_id", "NUMBER", "LAP_NUMBER", "LAP_TIME", "S1_SECONDS", "S2_SECONDS",
              "S3_SECONDS", "POSITION", "FLAG_AT_FL", "PIT_TIME"]
    return (laps.select(*source).dropDuplicates()
            .select("race_id", "NUMBER", "LAP_NUMBER", "LAP_TIME",
                    parse_duration("LAP_TIME").alias("lap_seconds"),
                    "S1_SECONDS", "S2_SECONDS", "S3_SECONDS", "POSITION", "FLAG_AT_FL",
                    pitted_flag("PIT_TIME").alias("pitted")))


def pitted_flag(pit_time) -> F.Column:
    """True when the pit-lane time is present and not blank."""
    s = strip_ws(pit_time)
    return F.coalesce(s != F.lit(""), F.lit(False))


def best_lap_per_car(results: DataFrame, laps: DataFrame, n: int = 5) -> DataFrame:
    """Best parsed lap time and timed-lap count of each race's expert cars."""
    experts = expert_drivers(results, n).select("race_id", "NUMBER")
    timed = (laps.select("race_id", "NUMBER", "LAP_NUMBER",
                         parse_duration("LAP_TIME").alias("lap_seconds"))
             .where(F.col("lap_seconds").isNotNull()))
    return (timed.join(experts, ["race_id", "NUMBER"], "left_semi")
            .groupBy("race_id", "NUMBER")
            .agg(F.min("lap_seconds").alias("best_lap_seconds"),
                 F.count_distinct("LAP_NUMBER").alias("laps")))


def lap_degradation(laps: DataFrame) -> DataFrame:
    """Lap time change, lap count, rolling 5-lap mean and sector loss against the best of the last 3.

    Rows of one lap (repeats and corrected re-sends) collapse to the smallest
    non-null times first, so a re-send never adds a lap.
    """
    per_lap = (laps.groupBy("race_id", "NUMBER", "LAP_NUMBER")
               .agg(F.min(parse_duration("LAP_TIME")).alias("lap_seconds"),
                    F.min("S1_SECONDS").alias("S1_SECONDS"),
                    F.min("S2_SECONDS").alias("S2_SECONDS"),
                    F.min("S3_SECONDS").alias("S3_SECONDS")))
    w = Window.partitionBy("race_id", "NUMBER").orderBy("LAP_NUMBER")
    out = (per_lap
           .withColumn("lap_time_delta", F.col("lap_seconds") - F.lag("lap_seconds").over(w))
           .withColumn("cumulative_laps", F.row_number().over(w).cast("int"))
           .withColumn("rolling_avg_lap_time", F.avg("lap_seconds").over(w.rowsBetween(-4, 0))))
    for i in (1, 2, 3):
        s = f"S{i}_SECONDS"
        out = out.withColumn(f"s{i}_degradation",
                             F.col(s) - F.min(s).over(w.rowsBetween(-2, 0)))
    return out.select("race_id", "NUMBER", "LAP_NUMBER", "lap_seconds", "lap_time_delta",
                      "cumulative_laps", "rolling_avg_lap_time", "s1_degradation",
                      "s2_degradation", "s3_degradation")


def vehicle_speed_stats(wide: DataFrame) -> DataFrame:
    """Mean and maximum non-null speed of each (race, vehicle) with its car number."""
    return (wide.groupBy("race_id", "vehicle_id")
            .agg(F.max("vehicle_number").alias("vehicle_number"),
                 F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed")))


def expert_vehicles(wide: DataFrame, results: DataFrame, n: int = 5) -> DataFrame:
    """Vehicles ranked per race by mean speed; the top k are experts, k from the race's expert drivers."""
    stats = vehicle_speed_stats(wide)
    w = Window.partitionBy("race_id").orderBy(F.col("avg_speed").desc_nulls_last(),
                                              F.col("vehicle_id").asc())
    ranked = stats.withColumn("speed_rank", F.row_number().over(w).cast("int"))
    return (ranked.join(expert_counts(results, n), "race_id", "left")
            .withColumn("is_expert", F.col("speed_rank") <= F.coalesce(F.col("k"), F.lit(0)))
            .select("race_id", "vehicle_id", "vehicle_number", "avg_speed", "max_speed",
                    "speed_rank", "is_expert"))


def sector_driving_profile(features: DataFrame, experts: DataFrame) -> DataFrame:
    """Mean speed, throttle, brake pressure and steering consistency of expert vehicles per sector."""
    chosen = experts.where(F.col("is_expert")).select("race_id", "vehicle_id")
    return (features.where(F.col("sector").isNotNull())
            .join(chosen, ["race_id", "vehicle_id"], "left_semi")
            .groupBy("race_id", "vehicle_id", "sector")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("speed").alias("avg_speed"),
                 F.avg("throttle_position").alias("avg_throttle"),
                 F.avg("total_brake_pressure").alias("avg_brake_pressure"),
                 F.avg("steering_consistency").alias("avg_steering_consistency")))


# The logger's lap number when it has lost count.
LOST_LAP = 32768


def repaired_laps(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Distinct readings with missing and glitched lap numbers replaced by the lap that the car's timing marks tell.

    Adds ``reported_lap`` and ``source``: 'reported', 'marks', or 'none' where no
    mark of the car lies at or before the reading.
    """
    known = F.col("lap").isNotNull() & (F.col("lap") != LOST_LAP)
    distinct = readings.dropDuplicates(["seq"]).withColumn("reported_lap", F.col("lap"))
    told = marks.where(F.col("meta_event").isin("lap_start", "lap_time")).select(
        "race_id", "vehicle_id", "timestamp", (F.col("lap") + (F.col("meta_event") == "lap_time").cast("int")).alias("marked_lap"))
    lost = latest_mark(distinct.where(~known), told, ["race_id", "vehicle_id"], "timestamp", "marked_lap")
    source = F.when(F.col("marked_lap").isNotNull(), "marks").otherwise("none")
    return (distinct.where(known).withColumn("source", F.lit("reported"))
            .unionByName(lost.withColumns({"lap": F.col("marked_lap"), "source": source}).drop("marked_lap")))


def sector_trend(laps: DataFrame) -> DataFrame:
    """Per car and race, how many seconds each sector time rises per lap under green flag (least squares)."""
    sectors = [f"S{i}_SECONDS" for i in (1, 2, 3)]
    times = (F.min(F.when(~F.isnan(c), F.col(c))).alias(c) for c in sectors)
    per_lap = laps.groupBy("race_id", "NUMBER", "LAP_NUMBER").agg(F.bool_and(F.col("FLAG_AT_FL") == "GF").alias("green"), *times)
    slopes = (F.regr_slope(F.when(F.col("green"), F.col(c)), F.col("LAP_NUMBER")).alias(f"s{i}_slope") for i, c in enumerate(sectors, 1))
    return per_lap.groupBy("race_id", "NUMBER").agg(F.count_if("green").alias("green_laps"), *slopes)
