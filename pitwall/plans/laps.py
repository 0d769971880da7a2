"""Timing jobs: race results, expert drivers, lap analysis, lap markers and lap degradation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import laps as lp
from pitwall.operators import timing
from pitwall.session import output_path
from pitwall.sources.tables import read_table, read_written, table_path, write_partitioned, write_table

# Timing text to seconds (DuckDB), the same rule as ``parse_duration``:
# trimmed; a number, M:S or H:M:S; anything else null.
def _duration_sql(col: str) -> str:
    t = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    num = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
    field = r"(\d+(\.\d*)?|\.\d+)"
    return f"""(CASE
      WHEN regexp_full_match({t}, '{num}') THEN TRY_CAST({t} AS DOUBLE)
      WHEN regexp_full_match({t}, '{field}:{field}')
        THEN TRY_CAST(split_part({t}, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part({t}, ':', 2) AS DOUBLE)
      WHEN regexp_full_match({t}, '{field}:{field}:{field}')
        THEN TRY_CAST(split_part({t}, ':', 1) AS DOUBLE) * 3600
           + TRY_CAST(split_part({t}, ':', 2) AS DOUBLE) * 60 + TRY_CAST(split_part({t}, ':', 3) AS DOUBLE)
      END)"""


FL_SECONDS = _duration_sql("FL_TIME")
LAP_SECONDS = _duration_sql("LAP_TIME")

# Ranked distinct results (DuckDB).
RACE_RESULTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM race_results), p AS (
  SELECT *, {FL_SECONDS} AS fl_time_seconds FROM d
)
SELECT race_id, NUMBER, STATUS, LAPS, CLASS, fl_time_seconds,
       CAST(row_number() OVER (PARTITION BY race_id
            ORDER BY fl_time_seconds ASC NULLS LAST, NUMBER) AS INTEGER) AS rank
FROM p
"""

EXPERT_DRIVERS_SQL = f"""
SELECT race_id, NUMBER, rank, fl_time_seconds FROM ({RACE_RESULTS_SQL}) r WHERE rank <= 5
"""

BEST_LAP_PER_CAR_SQL = f"""
WITH e AS ({EXPERT_DRIVERS_SQL}), t AS (
  SELECT race_id, NUMBER, LAP_NUMBER, {LAP_SECONDS} AS s FROM lap_sections
)
SELECT t.race_id, t.NUMBER, min(s) AS best_lap_seconds, count(DISTINCT LAP_NUMBER) AS laps
FROM t JOIN e ON t.race_id = e.race_id AND t.NUMBER = e.NUMBER
WHERE s IS NOT NULL GROUP BY t.race_id, t.NUMBER
"""

LAP_ANALYSIS_SQL = f"""
WITH d AS (
  SELECT DISTINCT race_id, NUMBER, LAP_NUMBER, LAP_TIME, S1_SECONDS, S2_SECONDS, S3_SECONDS,
         POSITION, FLAG_AT_FL, PIT_TIME FROM lap_sections
)
SELECT race_id, NUMBER, LAP_NUMBER, LAP_TIME, {LAP_SECONDS} AS lap_seconds,
       S1_SECONDS, S2_SECONDS, S3_SECONDS, POSITION, FLAG_AT_FL,
       coalesce(regexp_replace(PIT_TIME, '^\\s+|\\s+$', '', 'g') <> '', false) AS pitted
FROM d
"""

LAP_MARKERS_SQL = """
SELECT mark_id, race_id, vehicle_id, vehicle_number, lap, meta_event, "timestamp", value
FROM lap_marks
"""

LAP_DEGRADATION_SQL = f"""
WITH l AS (
  SELECT race_id, NUMBER, LAP_NUMBER, min({LAP_SECONDS}) AS lap_seconds,
         min(S1_SECONDS) AS s1, min(S2_SECONDS) AS s2, min(S3_SECONDS) AS s3
  FROM lap_sections GROUP BY race_id, NUMBER, LAP_NUMBER
)
SELECT race_id, NUMBER, LAP_NUMBER, lap_seconds,
       lap_seconds - lag(lap_seconds) OVER w AS lap_time_delta,
       CAST(row_number() OVER w AS INTEGER) AS cumulative_laps,
       avg(lap_seconds) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg_lap_time,
       s1 - min(s1) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s1_degradation,
       s2 - min(s2) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s2_degradation,
       s3 - min(s3) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3_degradation
FROM l WINDOW w AS (PARTITION BY race_id, NUMBER ORDER BY LAP_NUMBER)
"""

# Each reading's lap: as reported, or that of the car's latest timing mark (DuckDB).
LAP_NUMBER_REPAIR_SQL = """
WITH marks AS (
  SELECT race_id, vehicle_id, "timestamp" AS marked, max(lap + CAST(meta_event = 'lap_time' AS INTEGER)) AS marked_lap
  FROM lap_marks WHERE meta_event IN ('lap_start', 'lap_time') GROUP BY ALL
), readings AS (SELECT DISTINCT ON (seq) * FROM telemetry_readings)
SELECT seq, r.race_id, r.vehicle_id, r."timestamp", lap AS reported_lap,
       CASE WHEN lap <> 32768 THEN lap ELSE marked_lap END AS lap,
       CASE WHEN lap <> 32768 THEN 'reported' WHEN marked_lap IS NOT NULL THEN 'marks' ELSE 'none' END AS source
FROM readings r ASOF LEFT JOIN marks m
  ON r.race_id = m.race_id AND r.vehicle_id = m.vehicle_id AND r."timestamp" >= m.marked
"""

# Slope of each sector time on the lap number over green laps (DuckDB).
SECTOR_TIME_TREND_SQL = """
WITH l AS (
  SELECT race_id, NUMBER, LAP_NUMBER, bool_and(FLAG_AT_FL = 'GF') AS green,
         min(S1_SECONDS) FILTER (NOT isnan(S1_SECONDS)) AS s1, min(S2_SECONDS) FILTER (NOT isnan(S2_SECONDS)) AS s2,
         min(S3_SECONDS) FILTER (NOT isnan(S3_SECONDS)) AS s3
  FROM lap_sections GROUP BY ALL
)
SELECT race_id, NUMBER, count(*) FILTER (green) AS green_laps, regr_slope(s1, LAP_NUMBER) FILTER (green) AS s1_slope,
       regr_slope(s2, LAP_NUMBER) FILTER (green) AS s2_slope, regr_slope(s3, LAP_NUMBER) FILTER (green) AS s3_slope
FROM l GROUP BY ALL
"""

# Lap times by timing marks beside those of the lap analysis (DuckDB).
LAP_MARK_TIMES_SQL = f"""
WITH m AS (
  SELECT race_id, vehicle_number AS NUMBER, lap AS LAP_NUMBER, count(*) FILTER (meta_event = 'lap_start') AS starts,
         count(*) FILTER (meta_event = 'lap_time') AS times, arg_min_null(value, mark_id) FILTER (meta_event = 'lap_time') AS ms,
         epoch_us(arg_min_null("timestamp", mark_id) FILTER (meta_event = 'lap_time')) AS ended,
         epoch_us(arg_min_null("timestamp", mark_id) FILTER (meta_event = 'lap_start')) AS started
  FROM lap_marks GROUP BY ALL
), s AS (SELECT race_id, NUMBER, LAP_NUMBER, min({LAP_SECONDS}) AS section_seconds FROM lap_sections GROUP BY ALL),
b AS (
  SELECT race_id, NUMBER, LAP_NUMBER, coalesce(starts, 0) AS start_marks, coalesce(times, 0) AS time_marks,
         coalesce(ms / 1000.0::DOUBLE, (ended - started) / 1e6::DOUBLE) AS mark_seconds, section_seconds
  FROM m FULL JOIN s USING (race_id, NUMBER, LAP_NUMBER)
)
SELECT *, start_marks = 0 OR time_marks = 0 AS missing_mark, start_marks > 1 OR time_marks > 1 AS repeated_mark,
       round(mark_seconds - section_seconds, 3) AS difference_seconds, coalesce(mark_seconds, section_seconds) AS lap_seconds
FROM b
"""

# Each lap against all crossings of the other cars, as if it ended with a pit stop (DuckDB).
PIT_REJOIN_OUTLOOK_SQL = r"""
WITH l AS (
  SELECT race_id, NUMBER, LAP_NUMBER, epoch_us(min(HOUR)) AS crossed,
         bool_or(coalesce(regexp_replace(PIT_TIME, '^\s+|\s+$', '', 'g') <> '', false)) AS pitted
  FROM lap_sections GROUP BY ALL
), q AS (SELECT *, crossed + 34000000 AS rejoined FROM l WHERE NOT pitted),
p AS (
  SELECT q.race_id, q.NUMBER, q.LAP_NUMBER, q.rejoined,
         1 + count(*) FILTER (o.LAP_NUMBER = q.LAP_NUMBER AND o.crossed < q.crossed) AS position,
         1 + count(*) FILTER (o.LAP_NUMBER = q.LAP_NUMBER AND o.crossed < q.rejoined) AS rejoin_position,
         max({'at': o.crossed, 'car': -o.NUMBER}) FILTER (o.crossed <= q.rejoined) AS ahead,
         min({'at': o.crossed, 'car': o.NUMBER}) FILTER (o.crossed > q.rejoined) AS behind
  FROM q LEFT JOIN l o ON o.race_id = q.race_id AND o.NUMBER <> q.NUMBER GROUP BY ALL
)
SELECT race_id, NUMBER, LAP_NUMBER, make_timestamp(rejoined) AS rejoin_at, position, rejoin_position, rejoin_position - position AS places_lost,
       -ahead.car AS car_ahead, (rejoined - ahead.at) / 1e6::DOUBLE AS gap_ahead_seconds,
       behind.car AS car_behind, (behind.at - rejoined) / 1e6::DOUBLE AS gap_behind_seconds
FROM p
"""

REPAIR_COLUMNS = ["seq", "race_id", "vehicle_id", "timestamp", "reported_lap", "lap", "source"]
RESULT_COLUMNS = ["race_id", "NUMBER", "STATUS", "LAPS", "CLASS", "fl_time_seconds", "rank"]
LAP_COLUMNS = ["race_id", "NUMBER", "LAP_NUMBER", "LAP_TIME", "lap_seconds", "S1_SECONDS",
               "S2_SECONDS", "S3_SECONDS", "POSITION", "FLAG_AT_FL", "pitted"]


def ingest_race_results(spark: SparkSession, source: str) -> DataFrame:
    """Distinct results with fastest lap in seconds and per-race rank; stored as a table."""
    ranked = lp.ranked_results(read_table(spark, source, "race_results")).select(*RESULT_COLUMNS)
    path = output_path(spark, source, "race_results_ranked")
    write_table(ranked, path)
    return read_written(spark, path, RESULT_COLUMNS)


def expert_drivers(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The ``n`` car numbers with the fastest laps in each race."""
    return lp.expert_drivers(read_table(spark, source, "race_results"), n)


def best_lap_per_car(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Each expert driver's best recorded lap time per race."""
    return lp.best_lap_per_car(read_table(spark, source, "race_results"),
                               read_table(spark, source, "lap_sections"), n)


def ingest_lap_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Distinct lap-analysis rows with lap seconds and pit flag; stored partitioned by race."""
    path = output_path(spark, source, "lap_analysis")
    write_partitioned(lp.lap_analysis(read_table(spark, source, "lap_sections")), path)
    return read_written(spark, path, LAP_COLUMNS)


def scan_lap_markers(spark: SparkSession, source: str) -> DataFrame:
    """Lap start and lap time marks as stored, read with the declared schema."""
    return read_table(spark, source, "lap_marks")


def lap_degradation_features(spark: SparkSession, source: str) -> DataFrame:
    """Per car and lap: lap time change, lap count, rolling mean and sector losses."""
    return lp.lap_degradation(read_table(spark, source, "lap_sections"))


def lap_number_repair(spark: SparkSession, source: str) -> DataFrame:
    """Every reading with its true lap; the whole readings are stored as a table that ``ingest_telemetry`` can read."""
    repaired = lp.repaired_laps(read_table(spark, source, "telemetry_readings"), read_table(spark, source, "lap_marks"))
    path = table_path(output_path(spark, source, "repaired_readings"), "telemetry_readings")
    write_partitioned(repaired, path)
    return read_written(spark, path, REPAIR_COLUMNS)


def sector_time_trend(spark: SparkSession, source: str) -> DataFrame:
    """How fast each car's sector times rise through a race, an indicator of tire wear."""
    return lp.sector_trend(read_table(spark, source, "lap_sections"))


def lap_mark_times(spark: SparkSession, source: str) -> DataFrame:
    """Every car's lap times by timing marks, reconciled with the lap analysis."""
    return timing.mark_times(read_table(spark, source, "lap_marks"), read_table(spark, source, "lap_sections"))


def pit_rejoin_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Places that a pit stop after each lap would have cost, and the cars just ahead and behind."""
    return timing.rejoin_outlook(read_table(spark, source, "lap_sections"))
