"""Strategy jobs over recorded laps and the logged policy transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import pace
from pitwall.operators import strategy as st
from pitwall.plans.laps import LAP_SECONDS
from pitwall.sources.tables import read_table

# Recorded laps with logged aggression, stint tire age, stops and modelled time (DuckDB).
_STINT_BASE_SQL = r"""
WITH laps AS (
  SELECT race_id, NUMBER, LAP_NUMBER,
         bool_or(coalesce(regexp_replace(PIT_TIME, '^\s+|\s+$', '', 'g') <> '', false)) AS pitted,
         min(POSITION) AS POSITION
  FROM lap_sections GROUP BY race_id, NUMBER, LAP_NUMBER
), agg AS (
  SELECT race_id, car_number AS NUMBER, step AS LAP_NUMBER,
         arg_min(action[2], transition_id) AS a
  FROM policy_log GROUP BY race_id, car_number, step
), s AS (
  SELECT l.race_id, l.NUMBER, l.LAP_NUMBER, l.pitted, l.POSITION,
         coalesce(CASE WHEN a.a IS NULL THEN NULL WHEN a.a < 0 THEN 0.0 WHEN a.a > 1 THEN 1.0
                       ELSE a.a END, 0.5) AS aggression,
         CAST(sum(CAST(l.pitted AS INTEGER)) OVER (PARTITION BY l.race_id, l.NUMBER ORDER BY l.LAP_NUMBER
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS stops
  FROM laps l LEFT JOIN agg a
    ON l.race_id = a.race_id AND l.NUMBER = a.NUMBER AND l.LAP_NUMBER = a.LAP_NUMBER
), u AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY race_id, NUMBER, stops - CAST(pitted AS INTEGER)
                 ORDER BY LAP_NUMBER) AS INTEGER) AS tire_age
  FROM s
), v AS (
  SELECT *, CAST(97 AS DOUBLE) + CAST(0.5 AS DOUBLE) * tire_age - CAST(2 AS DOUBLE) * (1 - aggression)
            + CASE WHEN pitted THEN CAST(34 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS model_lap_time
  FROM u
)
SELECT race_id, NUMBER, LAP_NUMBER, pitted, aggression, tire_age, stops, model_lap_time,
       sum(model_lap_time) OVER (PARTITION BY race_id, NUMBER ORDER BY LAP_NUMBER
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_time, POSITION
FROM v
"""

STINT_COST_SQL = f"""
SELECT race_id, NUMBER, LAP_NUMBER, pitted, aggression, tire_age, stops, model_lap_time, running_time
FROM ({_STINT_BASE_SQL}) c
"""

LAP_REWARDS_SQL = f"""
WITH c AS ({_STINT_BASE_SQL}), r AS (
  SELECT *, lag(POSITION) OVER w AS prev_pos, lead(LAP_NUMBER) OVER w IS NULL AS is_last
  FROM c WINDOW w AS (PARTITION BY race_id, NUMBER ORDER BY LAP_NUMBER)
)
SELECT race_id, NUMBER, LAP_NUMBER,
       0.1::DOUBLE - CASE WHEN pitted THEN 5.0::DOUBLE ELSE 0.0::DOUBLE END
       + CASE WHEN aggression > 0.7::DOUBLE
              THEN CASE WHEN POSITION > prev_pos THEN -5.0::DOUBLE ELSE 2.0::DOUBLE END
              ELSE 0.5::DOUBLE END
       + CASE WHEN is_last THEN 10.0::DOUBLE * (26 - POSITION) - running_time / 10.0::DOUBLE
              ELSE 0.0::DOUBLE END AS reward,
       is_last
FROM r
"""

RACE_STATE_FEATURES_SQL = f"""
WITH c AS ({_STINT_BASE_SQL})
SELECT race_id, NUMBER, LAP_NUMBER,
       [LAP_NUMBER / 30.0::DOUBLE, 0.0::DOUBLE, tire_age / 20.0::DOUBLE, POSITION / 25.0::DOUBLE,
        0.0::DOUBLE, (stops - CAST(pitted AS INTEGER)) / 3.0::DOUBLE] AS state
FROM c
"""

# Discounted returns, gamma 0.99, cut at done, open tails bootstrapped from 0 (DuckDB).
DISCOUNTED_RETURNS_SQL = """
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transition_id) AS k FROM policy_log) WHERE k = 1
), s AS (
  SELECT *, coalesce(sum(CAST(done AS INTEGER)) OVER (PARTITION BY episode_id ORDER BY step, transition_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM t
), i AS (
  SELECT *, row_number() OVER (PARTITION BY episode_id, seg ORDER BY step, transition_id) - 1 AS idx
  FROM s
)
SELECT transition_id, episode_id, step, reward, done,
       sum(pow(0.99, idx) * reward) OVER (PARTITION BY episode_id, seg ORDER BY step DESC, transition_id DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / pow(0.99, idx) AS return
FROM i
"""

EPISODE_REWARDS_SQL = """
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transition_id) AS k FROM policy_log) WHERE k = 1
), e AS (
  SELECT episode_id, sum(reward) AS total_reward, count(*) AS steps FROM t GROUP BY episode_id
), r AS (
  SELECT *, CAST(floor((row_number() OVER (ORDER BY episode_id) - 1) / 100) AS BIGINT) AS block FROM e
)
SELECT episode_id, total_reward, steps, block,
       CASE WHEN count(*) OVER (PARTITION BY block) = 100
            THEN avg(total_reward) OVER (PARTITION BY block) END AS block_mean
FROM r
"""

ADVANTAGES_SQL = f"""
WITH d AS ({DISCOUNTED_RETURNS_SQL}), v AS (
  SELECT d.transition_id, d.return, d.return - p.value AS raw_advantage
  FROM d JOIN (SELECT DISTINCT transition_id, value FROM policy_log) p
    ON d.transition_id = p.transition_id
), m AS (SELECT avg(raw_advantage) AS m, coalesce(stddev_samp(raw_advantage), 0) AS s FROM v)
SELECT transition_id, return, raw_advantage, (raw_advantage - m.m) / (m.s + 1e-8) AS advantage
FROM v CROSS JOIN m
"""

# One slope of lap time on tire age per race, an intercept per car, and the median loss of pitted laps (DuckDB).
STRATEGY_CALIBRATION_SQL = f"""
WITH t AS (
  SELECT c.race_id, c.NUMBER, c.LAP_NUMBER, c.pitted, c.tire_age, s.seconds,
         s.seconds IS NOT NULL AND s.green AND NOT c.pitted AND c.LAP_NUMBER > 1 AS clean
  FROM ({_STINT_BASE_SQL}) c JOIN (
    SELECT race_id, NUMBER, LAP_NUMBER, min({LAP_SECONDS}) AS seconds, bool_and(FLAG_AT_FL = 'GF') AS green
    FROM lap_sections GROUP BY ALL) s USING (race_id, NUMBER, LAP_NUMBER)
), d AS (
  SELECT *, avg(tire_age) FILTER (clean) OVER w AS mean_age, avg(seconds) FILTER (clean) OVER w AS mean_seconds
  FROM t WINDOW w AS (PARTITION BY race_id, NUMBER)
), r AS (
  SELECT race_id, sum((tire_age - mean_age) * (seconds - mean_seconds)) FILTER (clean)
                  / nullif(sum(pow(tire_age - mean_age, 2)) FILTER (clean), 0) AS slope
  FROM d GROUP BY race_id
)
SELECT race_id, avg(seconds - slope * tire_age) FILTER (clean) AS base_lap_seconds, any_value(slope) AS tire_seconds_per_lap,
       median(seconds - mean_seconds - slope * (tire_age - mean_age)) FILTER (pitted) AS pit_loss_seconds,
       count(*) FILTER (clean) AS clean_laps, count(*) FILTER (pitted AND seconds IS NOT NULL AND mean_age IS NOT NULL) AS pit_laps
FROM d JOIN r USING (race_id) GROUP BY race_id
"""

STINT_COLUMNS = ["race_id", "NUMBER", "LAP_NUMBER", "pitted", "aggression", "tire_age", "stops",
                 "model_lap_time", "running_time"]
RETURN_COLUMNS = ["transition_id", "episode_id", "step", "reward", "done", "return"]
SAMPLE_COLUMNS = ["transition_id", "episode_id", "step", "logged_at", "state", "action", "reward",
                  "done", "log_prob"]


def _costs(spark: SparkSession, source: str) -> DataFrame:
    return st.stint_cost(read_table(spark, source, "lap_sections"),
                         read_table(spark, source, "policy_log"))


def transitions(spark: SparkSession, source: str) -> DataFrame:
    return st.distinct_transitions(read_table(spark, source, "policy_log"))


def stint_cost(spark: SparkSession, source: str) -> DataFrame:
    """Per recorded lap: tire age, modelled lap time with pit loss, running time and stops."""
    return _costs(spark, source).select(*STINT_COLUMNS)


def lap_rewards(spark: SparkSession, source: str) -> DataFrame:
    """Strategy reward of every recorded lap."""
    return st.lap_rewards(_costs(spark, source))


def race_state_features(spark: SparkSession, source: str) -> DataFrame:
    """Normalized six-value race state of every recorded lap."""
    return st.race_state_features(_costs(spark, source))


def discounted_returns(spark: SparkSession, source: str) -> DataFrame:
    """Discounted return of each logged transition within its episode."""
    return st.discounted_returns(transitions(spark, source)).select(*RETURN_COLUMNS)


def episode_rewards(spark: SparkSession, source: str) -> DataFrame:
    """Reward per logged episode and the mean over each complete block of 100 episodes."""
    return st.episode_rewards(transitions(spark, source))


def advantages(spark: SparkSession, source: str) -> DataFrame:
    """Normalized advantages of logged transitions from returns and logged value estimates."""
    return (st.advantages(st.discounted_returns(transitions(spark, source)))
            .select("transition_id", "return", "raw_advantage", "advantage"))


def recent_transition_sample(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """A repeatable batch of 64 transitions from the 10,000 most recent."""
    return st.recent_transition_sample(transitions(spark, source), seed=seed).select(*SAMPLE_COLUMNS)


def strategy_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Each race's measured base lap time, tire wear per lap and pit stop loss."""
    return st.calibration(read_table(spark, source, "lap_sections"))


def season_pace_rating(spark: SparkSession, source: str) -> DataFrame:
    """Every driver's pace over the season, comparable between drivers who never met."""
    return pace.season_pace(pace.driven_races(read_table(spark, source, "lap_sections"), read_table(spark, source, "lap_marks")))
