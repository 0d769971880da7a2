"""Dataset jobs: anomaly, imitation and sequence datasets and their companions.

Datasets are stored partitioned by ``race_id`` below the shared checkpoint
folder with a JSON manifest of their columns, so a training job reads them
back without recomputing the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import datasets as ds
from pitwall.operators import laps as lp
from pitwall.operators.impute import gap_fill
from pitwall.operators.stats import approx_medians
from pitwall.plans.telemetry import DRIVING_FEATURES_SQL, EXPERT_VEHICLES_SQL, features_of, series_tasks
from pitwall.schemas import ANOMALY_FEATURES, SEQUENCE_FEATURES
from pitwall.session import output_path
from pitwall.sources.models import exists
from pitwall.sources.tables import read_table, read_written, write_partitioned, write_table


def _fill_sql(cols: list[str], keys: str, source: str) -> str:
    """Within-series gap fill, then table-wide median (0 when all null), in DuckDB."""
    gap = ",\n  ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY race_id, vehicle_id, lap "
        f"ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY race_id, vehicle_id, lap "
        f"ORDER BY ts, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
        for c in cols)
    med = ", ".join(f"coalesce(median({c}), 0) AS m_{c}" for c in cols)
    fill = ", ".join(f"coalesce(g.{c}, m.m_{c}) AS {c}" for c in cols)
    return f"""
  gapped AS (SELECT {keys},
  {gap}
  FROM {source}),
  meds AS (SELECT {med} FROM gapped),
  filled AS (SELECT g.* EXCLUDE ({", ".join(cols)}), {fill} FROM gapped g CROSS JOIN meds m)"""


_ANOMALY_KEYS = "race_id, vehicle_id, vehicle_number, lap, ts, seq"
_SEQ_KEYS = "race_id, vehicle_id, lap, ts, seq"

# Anomaly dataset over all car numbers (DuckDB).
ANOMALY_DATASET_SQL = f"""
WITH feats AS ({DRIVING_FEATURES_SQL}),{_fill_sql(ANOMALY_FEATURES, _ANOMALY_KEYS, "feats")}
SELECT {_ANOMALY_KEYS}, {", ".join(ANOMALY_FEATURES)} FROM filled
"""

_LAGS = ", ".join(f"lag(v, {i}) OVER w" for i in range(10, 0, -1))
SEQUENCE_DATASET_SQL = f"""
WITH feats AS ({DRIVING_FEATURES_SQL}),{_fill_sql(SEQUENCE_FEATURES, _SEQ_KEYS, "feats")},
  arr AS (SELECT {_SEQ_KEYS}, speed, [{", ".join(SEQUENCE_FEATURES)}] AS v FROM filled),
  win AS (SELECT race_id, vehicle_id, lap, ts AS target_ts, seq AS target_seq,
                 lag(v, 10) OVER w AS first_row, [{_LAGS}] AS "window", speed AS target
          FROM arr WINDOW w AS (PARTITION BY race_id, vehicle_id, lap ORDER BY ts, seq))
SELECT race_id, vehicle_id, lap, target_ts, target_seq, "window", target FROM win
WHERE first_row IS NOT NULL
"""

LATEST_WINDOW_SQL = f"""
WITH feats AS ({DRIVING_FEATURES_SQL}), r AS (
  SELECT race_id, vehicle_id, ts, seq, [{", ".join(SEQUENCE_FEATURES)}] AS v,
         row_number() OVER (PARTITION BY race_id, vehicle_id ORDER BY ts DESC, seq DESC) AS rn
  FROM feats
)
SELECT race_id, vehicle_id, list(v ORDER BY ts, seq) AS "window", CAST(count(*) AS INTEGER) AS rows
FROM r WHERE rn <= 10 GROUP BY race_id, vehicle_id HAVING count(*) = 10
"""

_COVERAGE_UNION = "\nUNION ALL\n".join(
    f"SELECT race_id, '{c}' AS feature, count({c}) AS non_null, count(*) AS total_rows "
    f"FROM feats GROUP BY race_id"
    for c in ["speed", "lap_progress", "lateral_g", "longitudinal_g", "throttle_position",
              "total_brake_pressure", "Steering_Angle"])
FEATURE_COVERAGE_SQL = f"""
WITH feats AS ({DRIVING_FEATURES_SQL}), c AS ({_COVERAGE_UNION})
SELECT race_id, feature, non_null, total_rows, 100.0 * non_null / total_rows AS percent,
       100.0 * non_null / total_rows > 10 AS kept
FROM c
"""

_STD_UNION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) AS rows, avg({c}) AS mean, "
    f"CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM ds"
    for c in ANOMALY_FEATURES)
STANDARDIZE_FEATURES_SQL = f"""
WITH ds AS ({ANOMALY_DATASET_SQL}) {_STD_UNION}
"""

_STATES = ["speed", "lap_progress", "lateral_g", "longitudinal_g"]
_ACTIONS = ["throttle_position", "total_brake_pressure", "Steering_Angle"]

# Imitation dataset (DuckDB); the coverage cut is evaluated in SQL too.
IMITATION_DATASET_SQL = f"""
WITH feats AS ({DRIVING_FEATURES_SQL}), ev AS ({EXPERT_VEHICLES_SQL}),
  chosen AS (SELECT f.* FROM feats f WHERE
    (SELECT count(*) FROM ev WHERE is_expert) = 0
    OR EXISTS (SELECT 1 FROM ev WHERE ev.is_expert AND ev.race_id = f.race_id
               AND ev.vehicle_id = f.vehicle_id)),
  cov AS (SELECT count(*) AS n, {", ".join(f"count({c}) AS n_{c}" for c in _STATES + _ACTIONS)} FROM chosen),
  masked AS (SELECT race_id, vehicle_id, lap, ts, seq,
    {", ".join(f"CASE WHEN (SELECT n_{c} FROM cov) > 0.1 * (SELECT n FROM cov) THEN {c} END AS {c}" for c in _STATES + _ACTIONS)},
    CASE WHEN sector = 'S1' THEN 1.0 ELSE 0.0 END AS sector_S1,
    CASE WHEN sector = 'S2' THEN 1.0 ELSE 0.0 END AS sector_S2,
    CASE WHEN sector = 'S3' THEN 1.0 ELSE 0.0 END AS sector_S3
    FROM chosen),{_fill_sql(_STATES + _ACTIONS, "race_id, vehicle_id, lap, ts, seq, sector_S1, sector_S2, sector_S3", "masked")}
SELECT race_id, vehicle_id, lap, ts, seq,
  CASE WHEN (SELECT n_speed FROM cov) > 0.1 * (SELECT n FROM cov) THEN speed END AS speed,
  CASE WHEN (SELECT n_lap_progress FROM cov) > 0.1 * (SELECT n FROM cov) THEN lap_progress END AS lap_progress,
  CASE WHEN (SELECT n_lateral_g FROM cov) > 0.1 * (SELECT n FROM cov) THEN lateral_g END AS lateral_g,
  CASE WHEN (SELECT n_longitudinal_g FROM cov) > 0.1 * (SELECT n FROM cov) THEN longitudinal_g END AS longitudinal_g,
  sector_S1, sector_S2, sector_S3,
  CASE WHEN (SELECT n_throttle_position FROM cov) > 0.1 * (SELECT n FROM cov) THEN throttle_position END AS throttle_position,
  CASE WHEN (SELECT n_total_brake_pressure FROM cov) > 0.1 * (SELECT n FROM cov) THEN total_brake_pressure END AS total_brake_pressure,
  CASE WHEN (SELECT n_Steering_Angle FROM cov) > 0.1 * (SELECT n FROM cov) THEN Steering_Angle END AS Steering_Angle
FROM filled
"""

SPLIT_COLUMNS = ["race_id", "vehicle_id", "lap", "rows", "split"]


def stored_features(spark: SparkSession, source: str) -> DataFrame:
    """Driving features of all readings, derived and stored at first use."""
    path = output_path(spark, source, "training", "driving_features")
    if not exists(spark, path):
        write_partitioned(features_of(spark, source), path)
    return spark.read.parquet(path)


def write_manifest(spark: SparkSession, path: str, **entries) -> None:
    """Write a one-row JSON manifest (lists of names and numbers)."""
    row = spark.createDataFrame([tuple(entries.values())], list(entries.keys()))
    row.coalesce(1).write.mode("overwrite").json(path)


def anomaly_dataset_name(driver: int | None = None) -> str:
    return "anomaly_dataset" if driver is None else f"anomaly_dataset_car{driver}"


def anomaly_dataset(spark: SparkSession, source: str, driver: int | None = None) -> DataFrame:
    """Gap-filled anomaly rows of all cars (or one car number), stored partitioned by race."""
    data = ds.anomaly_dataset(features_of(spark, source), driver)
    path = output_path(spark, source, anomaly_dataset_name(driver))
    write_partitioned(data, path)
    return read_written(spark, path, ds.ANOMALY_COLUMNS)


def imitation_dataset(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Expert state-action rows, stored with a manifest of experts and kept columns."""
    feats = stored_features(spark, source)
    return store_imitation_dataset(spark, source, feats, lp.expert_vehicles(feats, read_table(spark, source, "race_results"), n), n)


def store_imitation_dataset(spark: SparkSession, source: str, feats: DataFrame, experts: DataFrame, n: int = 5) -> DataFrame:
    """Build the imitation dataset from driving features and rated vehicles, and store it with its manifest."""
    data, states, actions, coverage = ds.imitation_dataset(feats, experts, tasks=series_tasks(spark, source))
    path = output_path(spark, source, "imitation_dataset")
    write_partitioned(data, path)
    write_table(experts.where(F.col("is_expert")).select("race_id", "vehicle_id", "vehicle_number"),
                output_path(spark, source, "imitation_manifest", "expert_vehicles"))
    write_table(lp.expert_drivers(read_table(spark, source, "race_results"), n),
                output_path(spark, source, "imitation_manifest", "expert_drivers"))
    write_manifest(spark, output_path(spark, source, "imitation_manifest", "columns"),
                   states=states, actions=actions)
    cov_rows = [(c, int(nn), int(t), 100.0 * nn / t) for c, (nn, t) in coverage.items()]
    write_table(spark.createDataFrame(cov_rows, "feature string, non_null long, total_rows long, percent double"),
                output_path(spark, source, "imitation_manifest", "coverage"))
    return read_written(spark, path, ds.IMITATION_COLUMNS)


def imitation_columns(spark: SparkSession, source: str) -> tuple[list[str], list[str]]:
    """Kept state and action columns of the stored imitation dataset."""
    row = spark.read.json(output_path(spark, source, "imitation_manifest", "columns")).first()
    return list(row["states"]), list(row["actions"])


def sequence_dataset(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Ten-step windows with next-row speed as target, stored with a manifest."""
    data = ds.sequence_dataset(features_of(spark, source), size, series_tasks(spark, source))
    path = output_path(spark, source, "sequence_dataset")
    write_partitioned(data, path)
    write_manifest(spark, output_path(spark, source, "sequence_manifest"),
                   features=list(SEQUENCE_FEATURES), window_size=size)
    return read_written(spark, path, ds.SEQUENCE_COLUMNS)


def latest_window(spark: SparkSession, source: str, size: int = 10, pad: bool = False) -> DataFrame:
    """Per vehicle and race, the last ten feature rows as one window."""
    return ds.latest_window(features_of(spark, source), size, pad)


def feature_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per race and training feature: presence and whether it passes the 10% cut."""
    return ds.feature_coverage(features_of(spark, source))


def train_val_split(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Training or validation for each series, repeatably, about 80/20."""
    return ds.train_val_split(features_of(spark, source), seed)


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Z-score scaler of the anomaly features, stored as a parameter table."""
    scaler = ds.standardize(anomaly_dataset(spark, source), ANOMALY_FEATURES)
    path = output_path(spark, source, "models", "anomaly_scaler")
    write_table(scaler, path)
    return read_written(spark, path, ["feature", "rows", "mean", "scale"])


def approx_median_impute(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median fill values of the anomaly features, for very large inputs."""
    feats = features_of(spark, source)
    keys = ["race_id", "vehicle_id", "lap", "ts", "seq"]
    filled = gap_fill(feats.select(*keys, *ANOMALY_FEATURES), ANOMALY_FEATURES)
    medians = approx_medians(filled, ANOMALY_FEATURES)
    return medians.select("feature", "non_null",
                          F.when(F.col("non_null") == 0, F.lit(0.0))
                          .otherwise(F.col("fill_value")).alias("fill_value"))
