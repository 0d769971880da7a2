"""Jobs that compare the cars of a race: coaching against the experts and sensor faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import comparison as cp
from pitwall.operators import laps as lp
from pitwall.plans.datasets import stored_features
from pitwall.plans.telemetry import DRIVING_FEATURES_SQL, EXPERT_VEHICLES_SQL, WIDE_TELEMETRY_SQL, wide_telemetry
from pitwall.schemas import CHANNELS
from pitwall.sources.tables import read_table

# Medians per percent of the lap, of each vehicle and over the experts (DuckDB).
DRIVER_COACHING_TRACE_SQL = f"""
WITH d AS (
  SELECT race_id, vehicle_id, CAST(floor(100 * lap_progress) AS INTEGER) AS segment, count(*) AS rows, {", ".join(f"median({m}) AS {m}" for m in cp.MEASURES)}
  FROM ({DRIVING_FEATURES_SQL}) WHERE lap_progress >= 0 AND lap_progress < 1 GROUP BY ALL
), e AS (
  SELECT race_id, segment, {", ".join(f"median({m}) AS {m}" for m in cp.MEASURES)}
  FROM d JOIN (SELECT race_id, vehicle_id FROM ({EXPERT_VEHICLES_SQL}) WHERE is_expert) USING (race_id, vehicle_id) GROUP BY ALL
)
SELECT d.*, {", ".join(f"d.{m} - e.{m} AS {gap}" for m, gap in cp.MEASURES.items())} FROM d LEFT JOIN e USING (race_id, segment)
"""

# Both distribution functions at every value of the race, for every car (DuckDB).
SENSOR_FAULT_CHECK_SQL = f"""
WITH w AS ({WIDE_TELEMETRY_SQL}),
v AS ({" UNION ALL ".join(f"SELECT race_id, vehicle_id, '{c}' AS channel, {c} AS value FROM w" for c in CHANNELS)}),
cars AS (SELECT race_id, vehicle_id, channel, count(value) AS readings FROM v GROUP BY ALL),
marked AS (
  SELECT c.race_id, c.vehicle_id, c.channel, v.value, c.vehicle_id = v.vehicle_id AS own, count(*) AS n
  FROM cars c JOIN v USING (race_id, channel) WHERE value IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, sum(n) FILTER (own) OVER upto AS own_upto, sum(n) FILTER (own) OVER every AS own_all,
         sum(n) FILTER (NOT own) OVER upto AS others_upto, sum(n) FILTER (NOT own) OVER every AS others_all
  FROM marked WINDOW every AS (PARTITION BY race_id, vehicle_id, channel),
                     upto AS (PARTITION BY race_id, vehicle_id, channel ORDER BY value RANGE UNBOUNDED PRECEDING)
), d AS (
  SELECT race_id, vehicle_id, channel, max(abs(coalesce(own_upto, 0) / own_all - coalesce(others_upto, 0) / others_all)) AS distance
  FROM shares GROUP BY ALL
), m AS (
  SELECT c.race_id, c.vehicle_id, c.channel, median(value) FILTER (c.vehicle_id = v.vehicle_id) - median(value) FILTER (c.vehicle_id <> v.vehicle_id)
         AS median_shift, count(value) FILTER (c.vehicle_id <> v.vehicle_id) AS other_readings
  FROM cars c JOIN v USING (race_id, channel) GROUP BY ALL
)
SELECT race_id, vehicle_id, channel, readings, other_readings, distance, median_shift
FROM cars JOIN m USING (race_id, vehicle_id, channel) LEFT JOIN d USING (race_id, vehicle_id, channel)
"""

# The first reading at or beyond each percentage of each lap, and the one before it (DuckDB).
LAP_DELTA_TRACE_SQL = f"""
WITH b AS (
  SELECT race_id, vehicle_id, lap, epoch_us(arg_min("timestamp", mark_id) FILTER (meta_event = 'lap_start')) AS started,
         epoch_us(arg_min("timestamp", mark_id) FILTER (meta_event = 'lap_time')) AS ended
  FROM lap_marks GROUP BY ALL
), r AS (
  SELECT race_id, vehicle_id, lap, epoch_us(ts) - started AS t, seq, lap_progress AS progress FROM ({DRIVING_FEATURES_SQL}) JOIN b USING (race_id, vehicle_id, lap)
  WHERE epoch_us(ts) > started AND epoch_us(ts) < ended AND lap_progress > 0 AND lap_progress < 1
), p AS (
  SELECT * FROM r UNION ALL
  SELECT race_id, vehicle_id, lap, unnest([0, ended - started]), -1, unnest([0.0::DOUBLE, 1.0::DOUBLE]) FROM b SEMI JOIN r USING (race_id, vehicle_id, lap)
), o AS (
  SELECT *, lag(t) OVER w AS t0, lag(progress) OVER w AS progress0, row_number() OVER w AS n
  FROM p WINDOW w AS (PARTITION BY race_id, vehicle_id, lap ORDER BY t, seq)
), e AS (
  SELECT race_id, vehicle_id, lap, percent, (t0 + (percent / 100.0::DOUBLE - progress0) / (progress - progress0) * (t - t0)) / 1e6::DOUBLE AS elapsed_seconds
  FROM o JOIN (SELECT unnest(range(5, 101, 5)) AS percent) ON progress >= percent / 100.0::DOUBLE
  QUALIFY row_number() OVER (PARTITION BY race_id, vehicle_id, lap, percent ORDER BY n) = 1
), f AS (
  SELECT race_id, vehicle_id, lap FROM e WHERE percent = 100
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY elapsed_seconds, vehicle_id, lap) = 1
), d AS (
  SELECT e.*, e.elapsed_seconds - x.elapsed_seconds AS delta_seconds
  FROM e JOIN (SELECT e.* FROM e SEMI JOIN f USING (race_id, vehicle_id, lap)) x USING (race_id, percent)
)
SELECT *, delta_seconds - lag(delta_seconds, 1, 0) OVER (PARTITION BY race_id, vehicle_id, lap ORDER BY percent) AS lost_seconds FROM d
"""


def driver_coaching_trace(spark: SparkSession, source: str) -> DataFrame:
    """Where on the track each driver's speed, throttle, braking and steering differ from the race's experts."""
    features = stored_features(spark, source)
    return cp.coaching_trace(features, lp.expert_vehicles(features, read_table(spark, source, "race_results")))


def sensor_fault_check(spark: SparkSession, source: str) -> DataFrame:
    """Cars whose sensors read differently from the other cars of the same race."""
    return cp.sensor_distances(wide_telemetry(spark, source))


def lap_delta_trace(spark: SparkSession, source: str) -> DataFrame:
    """Where on the track every lap lost or gained time against the fastest lap of its race."""
    return cp.lap_deltas(stored_features(spark, source), read_table(spark, source, "lap_marks"))
