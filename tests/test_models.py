"""Model checks: gradients, learning a planted signal, planted outliers, save and load."""

from __future__ import annotations

import numpy as np
import pytest
from pitwall.operators import mlp


def _numeric_grad(f, params, k, idx, eps=1e-6):
    p_plus = [p.copy() for p in params]
    p_minus = [p.copy() for p in params]
    p_plus[k][idx] += eps
    p_minus[k][idx] -= eps
    return (f(p_plus) - f(p_minus)) / (2 * eps)


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = mlp.init_params([4, 5, 3, 2], 1)
    x, y = rng.normal(size=(7, 4)), rng.normal(size=(7, 2))

    def loss(p):
        return float(((mlp.predict(p, x) - y) ** 2).mean())

    out, acts = mlp.forward(params, x)
    grads = mlp.backward(params, acts, 2 * (out - y) / y.size)
    for k in range(len(params)):
        idx = tuple(rng.integers(0, s) for s in params[k].shape)
        assert grads[k][idx] == pytest.approx(_numeric_grad(loss, params, k, idx), rel=1e-4, abs=1e-7)


def test_distributed_fit_learns_planted_signal(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2000, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]))[:, None] + 0.05 * rng.normal(size=(2000, 1))
    rows = [([float(v) for v in a], [float(b[0])], "train" if i % 5 else "validation")
            for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x array<double>, y array<double>, split string").repartition(4)
    params, history = mlp.fit(df, [3, 16, 1], rounds=30, patience=10, batch=64, lr=0.01)
    val = np.array([r[0] for r in rows if r[2] == "validation"])
    target = np.array([r[1][0] for r in rows if r[2] == "validation"])
    mse = float(((mlp.predict(params, val)[:, 0] - target) ** 2).mean())
    assert mse < 0.1 * float(target.var())
    assert history[-1][2] <= history[0][2]


def test_lower_percentile_flags_at_most_the_share(spark):
    from pitwall.plans.models import lower_percentile

    for n in (10, 15, 101, 1005):
        df = spark.createDataFrame([(float(v),) for v in np.random.default_rng(n).normal(size=n)], "score double")
        cut = lower_percentile(df, "score", 0.1)
        below = df.where(df.score < cut).count()
        assert below <= 0.1 * n


def test_fatigue_report_relations(spark):
    from pitwall.plans.models import fatigue_report

    from datetime import datetime, timedelta

    scores = [-0.4] * 50 + [-0.6] * 10
    start = datetime(2026, 3, 1, 10, 0, 0)
    # rows spread over several minutes, given out of order, with two rows sharing an instant
    rows = [("R", "V", start + timedelta(seconds=7 * i - (1 if i == 30 else 0)), i, s, -1 if s < -0.5 else 1)
            for i, s in enumerate(scores)]
    rows = rows[::-1]
    df = spark.createDataFrame(rows, "race_id string, vehicle_id string, ts timestamp, seq long, score double, "
                                     "prediction int").repartition(3)
    r = fatigue_report(df).first()
    assert r.rows == 60 and r.n_anomalies == 10
    assert r.overall_consistency == pytest.approx(-0.5) and r.consistency_std == pytest.approx(0.1)
    assert r.threshold == pytest.approx(float(np.percentile(scores, 10)))
    assert r.is_fatigue == (r.anomaly_rate > 0.15 or r.avg_anomaly_score < r.threshold)


def test_ordered_position_matches_global_order(spark):
    from datetime import datetime, timedelta

    from pitwall.plans.models import ordered_position

    start = datetime(2026, 3, 1)
    rows = [("R", "V" if i % 3 else "W", start + timedelta(seconds=(i * 37) % 600), i) for i in range(300)]
    df = spark.createDataFrame(rows, "race_id string, vehicle_id string, ts timestamp, seq long")
    got = {(r.vehicle_id, r.seq): r._pos for r in ordered_position(df, ["race_id", "vehicle_id"]).collect()}
    for v in ("V", "W"):
        mine = sorted([r for r in rows if r[1] == v], key=lambda r: (r[2], r[3]))
        assert [got[(v, r[3])] for r in mine] == list(range(len(mine)))


def test_params_round_trip(spark, tmp_path):
    from pitwall.sources import models as store

    params = mlp.init_params([3, 4, 2], 5)
    store.save_params(spark, str(tmp_path / "p"), params)
    back = store.load_params(spark, str(tmp_path / "p"))
    assert all(np.array_equal(a, b) for a, b in zip(params, back))
    with pytest.raises(store.ModelNotFound):
        store.load_params(spark, str(tmp_path / "missing"))


def test_group_percentile_matches_numpy(spark):
    from pitwall.operators.stats import group_percentile

    rng = np.random.default_rng(9)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 15), ("d", 4000)):
        rows += [(g, float(v)) for v in rng.normal(size=n)]
    rows += [("e", 1.0)] * 50 + [("e", 2.0)] * 3 + [("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.p for r in group_percentile(df, ["g"], "v", 0.1, "p").collect()}
    for g in "abcde":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(float(np.percentile(vals, 10)), abs=1e-12)


def test_fits_beat_the_mean_on_validation_rows(spark, sf_small):
    from pitwall.plans import models

    imitation = {r.split: r for r in models.imitation_fit(spark, sf_small).collect()}
    assert imitation["validation"].mse < imitation["validation"].baseline_mse
    sequence = {r.split: r for r in models.sequence_fit(spark, sf_small).collect()}
    assert sequence["validation"].mae < sequence["validation"].baseline_mae


def test_forest_of_one_car_number(spark, sf_small):
    from pitwall.plans import models

    everyone = models.anomaly_data(spark, sf_small)
    number = everyone.where("vehicle_number is not null").groupBy("vehicle_number").count().orderBy("vehicle_number").first()
    report = models.isolation_forest_fit(spark, sf_small, driver=number.vehicle_number).collect()
    assert report and {r["rows"] for r in report} == {number["count"]}
    assert all(0 < r.anomaly_count <= 0.1 * number["count"] for r in report)


def test_equal_windows_are_fitted_in_several_tasks(spark):
    from pyspark.sql import functions as F

    from pitwall.operators import regression as rg

    # made-up windows: a parked car's equal ones, and rising ones whose next value follows from the window
    rows = [("R", f"car{i % 9}", i % 5, i, [[0.0, 1.0]] * 4 if i % 2 else [[(i % 50 + k) / 50, 1.0] for k in range(4)]) for i in range(1500)]
    data = (spark.createDataFrame(rows, "race_id string, vehicle_id string, lap int, target_ts int, window array<array<double>>")
            .withColumn("target", F.expr("window[3][0] + (window[3][0] - window[2][0])")))
    model, metrics = rg.fit_sequence(data, ["speed", "g"], 4, (8,), (8,), rounds=25, lr=1e-2)
    found = {r.split: r for r in metrics.collect()}
    assert found["validation"].mae < 0.3 * found["validation"].baseline_mae
    spread = data.repartition(rg.train_partitions(data), "race_id", "vehicle_id", "lap", "target_ts").where("vehicle_id = 'car1'")
    assert spread.select(F.spark_partition_id()).distinct().count() > 1
    forecast = data.select(model.forecast(F.col("window"), spark).alias("f"), "target").where("f is not null")
    assert forecast.count() == 1500


def test_a_stopped_policy_fit_goes_on_as_if_it_had_not(spark, sf_small, tmp_path, monkeypatch):
    import os

    from pitwall.operators import mlp
    from pitwall.plans import policy

    # made-up first weights instead of fitted ones, the same for both fits
    weights = mlp.init_params([6, 8, 2], 3)
    monkeypatch.setattr(policy, "fit_policy_start", lambda data: [*weights, np.zeros((8, 2)), np.log([0.4, 0.5])])
    monkeypatch.setattr(policy, "fit_value_start", lambda data: mlp.init_params([6, 8, 1], 4))
    fits = []
    for name, stops in (("whole", [3]), ("stopped", [1, 3])):
        (tmp_path / name).mkdir()
        os.symlink(os.path.join(sf_small, "policy_log.parquet"), tmp_path / name / "policy_log.parquet")
        for rounds in stops:
            report = policy.policy_fit(spark, str(tmp_path / name), rounds=rounds).orderBy("round").toPandas()
        fits.append((report, policy.policy_model(spark, str(tmp_path / name))))
    np.testing.assert_allclose(fits[0][0].to_numpy(float), fits[1][0].to_numpy(float), rtol=1e-7)
    for one, other in zip(fits[0][1][0] + fits[0][1][1], fits[1][1][0] + fits[1][1][1]):
        np.testing.assert_allclose(one, other, rtol=1e-7, atol=1e-12)
