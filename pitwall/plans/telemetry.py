"""Telemetry jobs: ingest and pivot, car numbers, sampling, merging, driving features, experts.

Each job takes the folder holding the source tables and returns a DataFrame.
Jobs whose result is a stored table write it below the shared checkpoint
folder (partitioned by ``race_id``, re-runs replace a race's partition) and
return the table as written, which also cuts the lineage for later steps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import features as feat
from pitwall.operators import laps as lp
from pitwall.operators import reshape as rs
from pitwall.schemas import CHANNELS
from pitwall.session import output_path
from pitwall.sources.tables import read_table, read_written, stored_bytes, write_partitioned, write_table

# Parse rule of telemetry text shared by the SQL below: trimmed finite decimal number.
_TRIMMED = r"regexp_replace(telemetry_value, '^\s+|\s+$', '', 'g')"
_NUMBER_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_CHANNEL_LIST = ", ".join(f"'{c}'" for c in CHANNELS)
_PICKS = ",\n       ".join(f"arg_min(v, seq) FILTER (WHERE telemetry_name = '{c}') AS {c}"
                          for c in CHANNELS)
_CHANNEL_COLS = ", ".join(CHANNELS)

# Wide telemetry rows (DuckDB): parsed channel values pivoted per instant,
# earliest reading wins, car number is the largest reported for the pair.
WIDE_TELEMETRY_SQL = f"""
WITH vals AS (
  SELECT race_id, vehicle_id, lap, "timestamp" AS ts, seq, telemetry_name,
         CASE WHEN regexp_full_match({_TRIMMED}, '{_NUMBER_RE}')
              THEN TRY_CAST({_TRIMMED} AS DOUBLE) END AS v
  FROM telemetry_readings
  WHERE race_id IS NOT NULL AND vehicle_id IS NOT NULL AND lap IS NOT NULL
    AND "timestamp" IS NOT NULL AND telemetry_name IN ({_CHANNEL_LIST})
), ok AS (
  SELECT * FROM vals WHERE v IS NOT NULL AND isfinite(v)
), wide AS (
  SELECT race_id, vehicle_id, lap, ts, min(seq) AS seq,
       {_PICKS}
  FROM ok GROUP BY race_id, vehicle_id, lap, ts
), nums AS (
  SELECT race_id, vehicle_id, max(vehicle_number) AS vehicle_number
  FROM telemetry_readings GROUP BY race_id, vehicle_id
)
SELECT w.race_id, w.vehicle_id, n.vehicle_number, w.lap, w.ts, w.seq, {_CHANNEL_COLS}
FROM wide w LEFT JOIN nums n ON w.race_id = n.race_id AND w.vehicle_id = n.vehicle_id
"""

# Driving features (DuckDB) over the wide rows above.
DRIVING_FEATURES_SQL = f"""
WITH wide AS ({WIDE_TELEMETRY_SQL}), f AS (
  SELECT race_id, vehicle_id, vehicle_number, lap, ts, seq, speed, Steering_Angle,
         sqrt(accx_can * accx_can + accy_can * accy_can) AS total_acceleration,
         abs(accy_can) AS lateral_g, abs(accx_can) AS longitudinal_g,
         aps / 100.0 AS throttle_position, pbrake_f + pbrake_r AS total_brake_pressure,
         pbrake_f / (pbrake_f + pbrake_r + 1e-6) AS brake_balance,
         Laptrigger_lapdist_dls / 144672.0 AS lap_progress
  FROM wide
)
SELECT race_id, vehicle_id, vehicle_number, lap, ts, seq, speed, Steering_Angle,
       total_acceleration, lateral_g, longitudinal_g, throttle_position, total_brake_pressure,
       brake_balance, lap_progress,
       CASE WHEN lap_progress > 0.0::DOUBLE AND lap_progress <= 0.28::DOUBLE THEN 'S1'
            WHEN lap_progress > 0.28::DOUBLE AND lap_progress <= 0.71::DOUBLE THEN 'S2'
            WHEN lap_progress > 0.71::DOUBLE AND lap_progress <= 1.0::DOUBLE THEN 'S3' END AS sector,
       avg(speed) OVER w AS speed_rolling_mean,
       stddev_samp(speed) OVER w AS speed_rolling_std,
       stddev_samp(Steering_Angle) OVER w AS steering_consistency
FROM f
WINDOW w AS (PARTITION BY race_id, vehicle_id, lap ORDER BY ts, seq
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

# Car number per (race, vehicle) pair (DuckDB).
VEHICLE_NUMBER_MAP_SQL = """
SELECT race_id, vehicle_id, max(vehicle_number) AS vehicle_number,
       count(DISTINCT vehicle_number) AS numbers_seen, count(*) AS readings
FROM telemetry_readings GROUP BY race_id, vehicle_id
"""

# Vehicles ranked by mean speed per race, experts flagged (DuckDB).
EXPERT_VEHICLES_SQL = f"""
WITH wide AS ({WIDE_TELEMETRY_SQL}), stats AS (
  SELECT race_id, vehicle_id, max(vehicle_number) AS vehicle_number,
         avg(speed) AS avg_speed, max(speed) AS max_speed
  FROM wide GROUP BY race_id, vehicle_id
), k AS (
  SELECT race_id, least(count(DISTINCT NUMBER), 5) AS k FROM race_results GROUP BY race_id
), ranked AS (
  SELECT s.*, CAST(row_number() OVER (PARTITION BY race_id
                   ORDER BY avg_speed DESC NULLS LAST, vehicle_id) AS INTEGER) AS speed_rank
  FROM stats s
)
SELECT r.race_id, r.vehicle_id, r.vehicle_number, r.avg_speed, r.max_speed, r.speed_rank,
       r.speed_rank <= coalesce(k.k, 0) AS is_expert
FROM ranked r LEFT JOIN k ON r.race_id = k.race_id
"""

# Quarantined readings per race and first missing key (DuckDB).
READING_QUARANTINE_REPORT_SQL = """
WITH r AS (
  SELECT race_id, CASE WHEN race_id IS NULL THEN 'null_race_id' WHEN vehicle_id IS NULL THEN 'null_vehicle_id'
                       WHEN lap IS NULL THEN 'null_lap' WHEN "timestamp" IS NULL THEN 'null_timestamp'
                       WHEN telemetry_name IS NULL THEN 'null_telemetry_name' END AS reject_reason
  FROM telemetry_readings
)
SELECT race_id, reject_reason, count(*) AS readings FROM r WHERE reject_reason IS NOT NULL
GROUP BY race_id, reject_reason
"""

# Sector profile of each race's expert vehicles (DuckDB).
SECTOR_DRIVING_PROFILE_SQL = f"""
WITH feats AS ({DRIVING_FEATURES_SQL}), experts AS ({EXPERT_VEHICLES_SQL})
SELECT f.race_id, f.vehicle_id, f.sector, count(*) AS rows, avg(f.speed) AS avg_speed,
       avg(f.throttle_position) AS avg_throttle, avg(f.total_brake_pressure) AS avg_brake_pressure,
       avg(f.steering_consistency) AS avg_steering_consistency
FROM feats f JOIN experts e ON f.race_id = e.race_id AND f.vehicle_id = e.vehicle_id
WHERE e.is_expert AND f.sector IS NOT NULL
GROUP BY f.race_id, f.vehicle_id, f.sector
"""


def readings(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "telemetry_readings")


# Stored readings for each task that pivots them and derives their features, about 1.5 million.
TASK_BYTES = 16 << 20


def series_tasks(spark: SparkSession, source: str) -> int | None:
    """Tasks for the readings of ``source``, so that one's memory does not grow with the table; None if the session's shuffles have enough."""
    tasks = math.ceil(stored_bytes(spark, source, "telemetry_readings") / TASK_BYTES)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions", "200")) else None


def wide_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Wide rows of all readings in ``source`` (lazy, not stored)."""
    return rs.ingest_telemetry(readings(spark, source), tasks=series_tasks(spark, source))


def features_of(spark: SparkSession, source: str) -> DataFrame:
    """Driving features of all readings in ``source`` (lazy, not stored)."""
    return feat.driving_features(wide_telemetry(spark, source))


def ingest_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Pivot all readings into the stored wide table; quarantine readings without keys.

    Writes ``telemetry_wide`` partitioned by race (a re-run replaces the races
    it covers) and ``telemetry_quarantine`` with a reason per rejected reading.
    """
    raw = readings(spark, source)
    wide_path = output_path(spark, source, "telemetry_wide")
    write_partitioned(rs.ingest_telemetry(raw, tasks=series_tasks(spark, source)), wide_path)
    write_table(rs.quarantined_readings(raw), output_path(spark, source, "telemetry_quarantine"))
    return read_written(spark, wide_path, rs.WIDE_COLUMNS)


def vehicle_number_map(spark: SparkSession, source: str) -> DataFrame:
    """Car number per (race, vehicle), with how many numbers it reported and its readings."""
    return rs.vehicle_number_map(readings(spark, source)).select(
        "race_id", "vehicle_id", "vehicle_number", "numbers_seen", "readings")


def sample_readings(spark: SparkSession, source: str, fraction: float = 0.1,
                    seed: int = 42) -> DataFrame:
    """A repeatable 10% of sensor instants, each kept whole."""
    return rs.sample_readings(readings(spark, source), fraction, seed).select(*rs.READING_COLUMNS)


def driving_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive driving features of every wide row and store them partitioned by race."""
    path = output_path(spark, source, "driving_features")
    write_partitioned(features_of(spark, source), path)
    return read_written(spark, path, feat.FEATURE_COLUMNS)


def expert_vehicles(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Vehicles per race ranked by mean speed, as many flagged expert as the race has expert drivers."""
    return lp.expert_vehicles(wide_telemetry(spark, source),
                              read_table(spark, source, "race_results"), n)


def sector_driving_profile(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """How the fastest vehicles of each race drive each sector."""
    feats = features_of(spark, source)
    experts = lp.expert_vehicles(feats, read_table(spark, source, "race_results"), n)
    return lp.sector_driving_profile(feats, experts)


def reading_quarantine_report(spark: SparkSession, source: str) -> DataFrame:
    """Readings quarantined at ingest per race and reason, to monitor the quality of the feed."""
    return (rs.quarantined_readings(readings(spark, source))
            .groupBy("race_id", "reject_reason").agg(F.count(F.lit(1)).alias("readings")))
