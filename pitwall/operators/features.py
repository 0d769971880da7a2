"""Driving features of wide telemetry rows.

Row features are plain column arithmetic. Rolling statistics use one window
specification per series ``(race_id, vehicle_id, lap)`` ordered by
``(ts, seq)``: all three share one shuffle and one sort, and a series (one
lap of one car) is bounded by the length of a lap, so even the vehicle that
logs ten times faster keeps window partitions small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.expressions import sector_of
from pitwall.schemas import SECTOR_CUTS, SERIES_KEYS, SERIES_ORDER, TRACK_LENGTH

FEATURE_COLUMNS = ["race_id", "vehicle_id", "vehicle_number", "lap", "ts", "seq", "speed",
                   "Steering_Angle", "total_acceleration", "lateral_g", "longitudinal_g",
                   "throttle_position", "total_brake_pressure", "brake_balance", "lap_progress",
                   "sector", "speed_rolling_mean", "speed_rolling_std", "steering_consistency"]


def series_window(keys=SERIES_KEYS, order=SERIES_ORDER):
    return Window.partitionBy(*keys).orderBy(*order)


def row_features(wide: DataFrame, track_length: float = TRACK_LENGTH,
                 cuts=SECTOR_CUTS) -> DataFrame:
    """G-forces, throttle, brake, lap progress and sector; any null input gives null."""
    ax, ay = F.col("accx_can"), F.col("accy_can")
    front, rear = F.col("pbrake_f"), F.col("pbrake_r")
    progress = F.col("Laptrigger_lapdist_dls") / F.lit(float(track_length))
    return (wide
            .withColumn("total_acceleration", F.sqrt(ax * ax + ay * ay))
            .withColumn("lateral_g", F.abs(ay))
            .withColumn("longitudinal_g", F.abs(ax))
            .withColumn("throttle_position", F.col("aps") / F.lit(100.0))
            .withColumn("total_brake_pressure", front + rear)
            .withColumn("brake_balance", front / (front + rear + F.lit(1e-6)))
            .withColumn("lap_progress", progress)
            .withColumn("sector", sector_of("lap_progress", cuts)))


def rolling_features(df: DataFrame, rows: int = 10) -> DataFrame:
    """Trailing ``rows``-row mean and sample deviation of speed, and of steering angle.

    Frames count rows, not time; a null takes a slot but is skipped by the
    aggregate. Computed before any gap filling.
    """
    frame = series_window().rowsBetween(-(rows - 1), 0)
    return (df
            .withColumn("speed_rolling_mean", F.avg("speed").over(frame))
            .withColumn("speed_rolling_std", F.stddev_samp("speed").over(frame))
            .withColumn("steering_consistency", F.stddev_samp("Steering_Angle").over(frame)))


def driving_features(wide: DataFrame, track_length: float = TRACK_LENGTH) -> DataFrame:
    """Every wide row with its derived and rolling features (keys and ``seq`` kept)."""
    return rolling_features(row_features(wide, track_length)).select(*FEATURE_COLUMNS)
