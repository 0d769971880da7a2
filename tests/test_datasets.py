"""Training datasets and their companions against DuckDB and hand-worked cases."""

from __future__ import annotations

from frames import assert_same_rows, duckdb_frame

from pitwall.operators.impute import gap_fill
from pitwall.plans import datasets as dp
from pitwall.plans import telemetry
from pitwall.schemas import ANOMALY_FEATURES

SERIES = ["race_id", "vehicle_id", "lap"]


def test_anomaly_dataset(spark, sf_small):
    assert_same_rows(dp.anomaly_dataset(spark, sf_small),
                     duckdb_frame(dp.ANOMALY_DATASET_SQL, sf_small), SERIES + ["ts"])


def test_sequence_dataset(spark, sf_small):
    assert_same_rows(dp.sequence_dataset(spark, sf_small),
                     duckdb_frame(dp.SEQUENCE_DATASET_SQL, sf_small), SERIES + ["target_ts"])


def test_imitation_dataset(spark, sf_small):
    assert_same_rows(dp.imitation_dataset(spark, sf_small),
                     duckdb_frame(dp.IMITATION_DATASET_SQL, sf_small), SERIES + ["ts"])
    states, actions = dp.imitation_columns(spark, sf_small)
    assert "lateral_g" in states and "throttle_position" in actions


def test_latest_window(spark, sf_small):
    assert_same_rows(dp.latest_window(spark, sf_small),
                     duckdb_frame(dp.LATEST_WINDOW_SQL, sf_small), ["race_id", "vehicle_id"])


def test_feature_coverage(spark, sf_small):
    assert_same_rows(dp.feature_coverage(spark, sf_small),
                     duckdb_frame(dp.FEATURE_COVERAGE_SQL, sf_small), ["race_id", "feature"])


def test_standardize(spark, sf_small):
    assert_same_rows(dp.standardize_features(spark, sf_small),
                     duckdb_frame(dp.STANDARDIZE_FEATURES_SQL, sf_small), ["feature"])


def test_split_is_stable_and_whole(spark, sf_small):
    a = dp.train_val_split(spark, sf_small).toPandas()
    b = dp.train_val_split(spark, sf_small).toPandas()
    assert a.sort_values(SERIES).reset_index(drop=True).equals(b.sort_values(SERIES).reset_index(drop=True))
    assert set(a["split"]) <= {"train", "validation"}
    assert not a.duplicated(SERIES).any()


def test_approx_median_within_rank_error(spark, sf_small):
    import numpy as np

    from pitwall.operators.impute import gap_fill
    from pitwall.schemas import ANOMALY_FEATURES

    got = dp.approx_median_impute(spark, sf_small).toPandas().set_index("feature")
    keys = ["race_id", "vehicle_id", "lap", "ts", "seq"]
    filled = gap_fill(dp.features_of(spark, sf_small).select(*keys, *ANOMALY_FEATURES),
                      ANOMALY_FEATURES).toPandas()
    for c in ANOMALY_FEATURES:
        vals = np.sort(filled[c].dropna().to_numpy())
        n = len(vals)
        assert got.loc[c, "non_null"] == n
        v = got.loc[c, "fill_value"]
        lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
        tol = max(1, 0.001 * n)
        assert lo <= hi and (lo - tol <= n / 2 <= hi + tol), c


def test_gap_fill_edge_case(spark):
    from pitwall.operators.impute import gap_fill

    rows = [("R", "V", 1, i, i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "race_id string, vehicle_id string, lap int, ts long, seq long, x double")
    got = [r.x for r in gap_fill(df, ["x"]).orderBy("ts").collect()]
    assert got == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_windows_per_series_length(spark):
    from pitwall.operators.datasets import sliding_windows

    rows = []
    for lap, n in enumerate([9, 10, 11, 12]):
        rows += [("R", "V", lap, i, i, float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "race_id string, vehicle_id string, lap int, ts long, seq long, speed double")
    got = {r.lap: r.n for r in sliding_windows(df, ["speed"]).groupBy("lap").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == {2: 1, 3: 2}
    first = sliding_windows(df, ["speed"]).where("lap = 3").orderBy("target_ts").first()
    assert [w[0] for w in first.window] == [float(i) for i in range(10)] and first.target == 10.0


def test_exact_median_matches_numpy(spark):
    import numpy as np

    from pitwall.operators import stats

    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 2001).astype(float).tolist()
    df = spark.createDataFrame([(v, v if i % 2 else None) for i, v in enumerate(vals)], "a double, b double")
    old = stats.READ_LIMIT
    stats.READ_LIMIT = 100  # force the bracketing passes on a small table
    try:
        got = stats.exact_medians(df, ["a", "b"])
    finally:
        stats.READ_LIMIT = old
    assert got["a"] == float(np.median(vals))
    assert got["b"] == float(np.median([v for i, v in enumerate(vals) if i % 2]))


def test_gap_fill_sorts_each_series_once(spark, sf_small):
    """All columns are filled in the order of the rolling features, so a task holds its rows once."""
    filled = gap_fill(dp.features_of(spark, sf_small), ANOMALY_FEATURES)
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_series_are_spread_over_more_tasks_as_the_readings_grow(spark, sf_small, monkeypatch):
    expected = dp.sequence_dataset(spark, sf_small).toPandas()
    monkeypatch.setattr(telemetry, "TASK_BYTES", 20_000)
    tasks = telemetry.series_tasks(spark, sf_small)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert telemetry.features_of(spark, sf_small).rdd.getNumPartitions() == tasks
    assert_same_rows(dp.sequence_dataset(spark, sf_small), expected, SERIES + ["target_ts"])
