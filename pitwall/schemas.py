"""Explicit schemas of the source tables and the fixed channel lists.

Reading with a declared schema keeps a job's types stable whatever the files
hold, and lets the Parquet reader prune to the declared columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Telemetry channels the feature jobs use, in their fixed output order.
CHANNELS = ["speed", "aps", "pbrake_f", "pbrake_r", "accx_can", "accy_can",
            "Steering_Angle", "nmot", "gear", "Laptrigger_lapdist_dls"]

# Track length in lap-distance units and the right-closed sector cuts on lap progress.
TRACK_LENGTH = 144672.0
SECTOR_CUTS = [("S1", 0.0, 0.28), ("S2", 0.28, 0.71), ("S3", 0.71, 1.0)]
SECTORS = ["S1", "S2", "S3"]

# Keys of one telemetry series (a vehicle's lap) and its row order.
SERIES_KEYS = ["race_id", "vehicle_id", "lap"]
SERIES_ORDER = ["ts", "seq"]

# Feature lists of the three training datasets.
IMITATION_STATES = ["speed", "lap_progress", "lateral_g", "longitudinal_g",
                    "sector_S1", "sector_S2", "sector_S3"]
IMITATION_ACTIONS = ["throttle_position", "total_brake_pressure", "Steering_Angle"]
SEQUENCE_FEATURES = ["speed", "total_acceleration", "throttle_position",
                     "total_brake_pressure", "lateral_g", "longitudinal_g"]
ANOMALY_FEATURES = ["speed", "Steering_Angle", "throttle_position", "total_brake_pressure",
                    "lateral_g", "longitudinal_g", "steering_consistency"]
COVERAGE_FEATURES = ["speed", "lap_progress", "lateral_g", "longitudinal_g",
                     "throttle_position", "total_brake_pressure", "Steering_Angle"]

TELEMETRY_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("race_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_number", T.LongType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("telemetry_name", T.StringType()),
    T.StructField("telemetry_value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RACE_RESULTS = T.StructType([
    T.StructField("race_id", T.StringType()),
    T.StructField("POSITION", T.IntegerType()),
    T.StructField("NUMBER", T.LongType()),
    T.StructField("STATUS", T.StringType()),
    T.StructField("LAPS", T.IntegerType()),
    T.StructField("TOTAL_TIME", T.StringType()),
    T.StructField("GAP_FIRST", T.StringType()),
    T.StructField("FL_LAPNUM", T.IntegerType()),
    T.StructField("FL_TIME", T.StringType()),
    T.StructField("FL_KPH", T.DoubleType()),
    T.StructField("CLASS", T.StringType()),
])

LAP_SECTIONS = T.StructType([
    T.StructField("race_id", T.StringType()),
    T.StructField("NUMBER", T.LongType()),
    T.StructField("DRIVER_NUMBER", T.IntegerType()),
    T.StructField("LAP_NUMBER", T.IntegerType()),
    T.StructField("LAP_TIME", T.StringType()),
    T.StructField("LAP_IMPROVEMENT", T.IntegerType()),
    T.StructField("S1", T.StringType()),
    T.StructField("S1_SECONDS", T.DoubleType()),
    T.StructField("S2", T.StringType()),
    T.StructField("S2_SECONDS", T.DoubleType()),
    T.StructField("S3", T.StringType()),
    T.StructField("S3_SECONDS", T.DoubleType()),
    T.StructField("KPH", T.DoubleType()),
    T.StructField("ELAPSED", T.StringType()),
    T.StructField("HOUR", T.TimestampType()),
    T.StructField("TOP_SPEED", T.DoubleType()),
    T.StructField("PIT_TIME", T.StringType()),
    T.StructField("FLAG_AT_FL", T.StringType()),
    T.StructField("POSITION", T.IntegerType()),
])

LAP_MARKS = T.StructType([
    T.StructField("mark_id", T.LongType()),
    T.StructField("race_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_number", T.LongType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("meta_event", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.LongType()),
])

POLICY_LOG = T.StructType([
    T.StructField("transition_id", T.LongType()),
    T.StructField("episode_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("race_id", T.StringType()),
    T.StructField("car_number", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("state", T.ArrayType(T.DoubleType())),
    T.StructField("action", T.ArrayType(T.DoubleType())),
    T.StructField("reward", T.DoubleType()),
    T.StructField("next_state", T.ArrayType(T.DoubleType())),
    T.StructField("done", T.BooleanType()),
    T.StructField("log_prob", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

LIVE_FEED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DRIVING_STATE = T.StructType([
    T.StructField("lateral_g", T.DoubleType()),
    T.StructField("longitudinal_g", T.DoubleType()),
    T.StructField("sector", T.StringType()),
])

RACE_STATE = T.StructType([
    T.StructField("lap", T.IntegerType()),
    T.StructField("lap_progress", T.DoubleType()),
    T.StructField("tire_age", T.DoubleType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("degradation", T.DoubleType()),
    T.StructField("pit_stops", T.IntegerType()),
])

ANALYSIS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("driving_state", DRIVING_STATE),
    T.StructField("race_state", RACE_STATE),
    T.StructField("telemetry_window", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("sector_times", T.MapType(T.StringType(), T.DoubleType())),
])

TABLE_SCHEMAS = {
    "telemetry_readings": TELEMETRY_READINGS,
    "race_results": RACE_RESULTS,
    "lap_sections": LAP_SECTIONS,
    "lap_marks": LAP_MARKS,
    "policy_log": POLICY_LOG,
    "live_feed": LIVE_FEED,
    "analysis_requests": ANALYSIS_REQUESTS,
}
