"""Values of scoring jobs under small models with known weights, and of reports over made-up scores."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from pitwall.operators import regression as rg
from pitwall.plans import models, policy

# made-up driving rows: speed, lateral_g, throttle and steering of two series
DRIVEN = [("R", "a", 1, 100.0, 0.5, 60.0, 4.0), ("R", "a", 1, 120.0, -0.5, 80.0, -2.0), ("R", "b", 3, 90.0, 1.0, 20.0, None)]


class LastSpeed:
    """Forecasts the last speed of each window."""

    def forecast(self, window, spark):
        return window[2][0]


@pytest.fixture
def known_regressors(spark, monkeypatch):
    start = datetime(2026, 3, 1)
    rows = [(*r[:3], start + timedelta(seconds=i), *r[3:]) for i, r in enumerate(DRIVEN)]
    driven = spark.createDataFrame(rows, "race_id string, vehicle_id string, lap int, ts timestamp, speed double, lateral_g double, "
                                         "throttle_position double, Steering_Angle double")
    windows = spark.createDataFrame([("R", "a", 1, start, [[1.0], [2.0], [4.0]], 7.0), ("R", "a", 1, start, [[5.0], [5.0], [5.0]], 4.0)],
                                    "race_id string, vehicle_id string, lap int, target_ts timestamp, window array<array<double>>, target double")
    # throttle = 50 + 10 (s + 2 g), steering = 3 (1 - s) with s = (speed - 100) / 10 and g the lateral force
    model = rg.ImitationModel([np.array([[1.0, -1.0], [2.0, 0.0]]), np.array([0.0, 1.0])], ["speed", "lateral_g"],
                              ["throttle_position", "Steering_Angle"], [("speed", 100.0, 10.0), ("lateral_g", 0.0, 1.0)],
                              [("throttle_position", 50.0, 10.0), ("Steering_Angle", 0.0, 3.0)])
    monkeypatch.setattr(models, "imitation_data", lambda *_: driven)
    monkeypatch.setattr(models, "imitation_model", lambda *_: model)
    monkeypatch.setattr(models, "sequence_data", lambda *_: windows)
    monkeypatch.setattr(models, "sequence_model", lambda *_: LastSpeed())


def test_expert_actions_of_a_known_model(spark, known_regressors):
    found = models.imitation_predict(spark, "").orderBy("ts").collect()
    assert [(r.predicted_throttle, r.predicted_steering) for r in found] == [(60.0, 3.0), (60.0, -3.0), (60.0, 6.0)]


def test_errors_are_those_of_the_predictions(spark, known_regressors):
    assert [r.error for r in models.sequence_predict(spark, "").orderBy("forecast").collect()] == [-3.0, 1.0]
    found = {(r.model, r.vehicle_id): (r.rows, r.mse, r.mae) for r in models.regression_metrics(spark, "").collect()}
    # throttle is off by 0 and -20, steering by -1 and -1; the row without steering has no error
    assert found == {("imitation", "a"): (2, (0 + 1 + 400 + 1) / 4, (0 + 1 + 20 + 1) / 4), ("sequence", "a"): (2, 5.0, 2.0)}


def test_policy_objective_and_values_of_known_networks(spark, monkeypatch):
    # one hidden unit passes on the first value of the state
    body = [np.eye(6)[:, :1], np.zeros(1)]
    actor = [*body, np.array([[0.5, -1.0]]), np.array([0.1, 0.2]), np.zeros((1, 2)), np.log([0.5, 0.25])]
    critic = [*body, np.array([[3.0]]), np.array([1.0])]
    monkeypatch.setattr(policy, "policy_model", lambda *_: (actor, critic))
    # made-up transitions: first state value, action, logged density, advantage and return
    logged = [(1, 0.4, [0.2, 0.1], -0.5, 1.0, 2.0), (2, 0.0, [0.3, 0.2], 0.9, -2.0, 0.5), (3, 1.0, [-0.9, 0.5], -1.0, 0.5, 5.0)]
    rows = [(i, [s, 0.0, 0.0, 0.0, 0.0, 0.0], *rest) for i, s, *rest in logged]
    data = spark.createDataFrame(rows, "transition_id long, state array<double>, action array<double>, log_prob double, advantage double, return double")
    monkeypatch.setattr(policy, "transitions_with_advantages", lambda *_: data)

    def density(value, action):
        means = math.tanh(0.5 * value + 0.1), math.tanh(-value + 0.2)
        return sum(-0.5 * ((a - m) / s) ** 2 - math.log(s) - 0.5 * math.log(2 * math.pi) for a, m, s in zip(action, means, (0.5, 0.25)))

    ratios = [math.exp(density(s, action) - old) for _, s, action, old, _, _ in logged]
    gains = [min(r * row[4], min(max(r, 0.8), 1.2) * row[4]) for r, row in zip(ratios, logged)]
    entropy = sum(0.5 + 0.5 * math.log(2 * math.pi) + math.log(s) for s in (0.5, 0.25))
    found = policy.policy_objective(spark, "").first().asDict()
    assert found == pytest.approx({
        "rows": 3, "policy_loss": -sum(gains) / 3 - 0.01 * entropy, "entropy": entropy, "mean_ratio": sum(ratios) / 3,
        "value_loss": sum((3 * row[1] + 1 - row[5]) ** 2 for row in logged) / 3, "clip_fraction": sum(not 0.8 <= r <= 1.2 for r in ratios) / 3})

    monkeypatch.setattr(policy, "read_table", lambda *_: data)
    monkeypatch.setattr(policy.st, "distinct_transitions", lambda rows: rows)
    assert [r.value_estimate for r in policy.value_score(spark, "").orderBy("transition_id").collect()] == pytest.approx([2.2, 1.0, 4.0])


def test_features_that_separate_anomalies(spark):
    # made-up labels: speed doubles in anomalies, the force stays
    rows = [(10.0, 1.0, 1), (10.0, 3.0, 1), (20.0, 2.0, -1), (None, 2.0, -1)]
    found = models.feature_contributions(spark.createDataFrame(rows, "speed double, force double, prediction int"), ["force", "speed"])
    first, second = found.orderBy("rank").collect()
    assert (first.feature, first.normal_mean, first.anomaly_mean, first.anomaly_count, first["rows"]) == ("speed", 10.0, 20.0, 2, 4)
    assert (second.feature, second.normal_mean, second.anomaly_mean, second.contribution) == ("force", 2.0, 2.0, 0.0)


def test_consistency_blocks_add_up_to_the_fatigue_report(spark):
    start = datetime(2026, 3, 1)
    # made-up scores; each pair of rows has one time, so that seq decides
    rows = [("R", car, start + timedelta(seconds=i // 2 * 7), i, ((i * 37) % 11) / 11, 1) for car, n in (("a", 120), ("b", 50), ("c", 3)) for i in range(n)]
    scored = spark.createDataFrame(rows, "race_id string, vehicle_id string, ts timestamp, seq long, score double, prediction int").repartition(5)
    found = {(r.vehicle_id, r.block): r for r in models.score_blocks(scored, ["race_id", "vehicle_id"]).collect()}
    report = {r.vehicle_id: r for r in models.fatigue_report(scored).collect()}
    assert sorted(found) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]
    for (car, block), r in found.items():
        part = [row for row in rows if row[1] == car][50 * (block - 1):50 * block]
        assert (r["rows"], r.first_ts, r.last_ts) == (len(part), part[0][2], part[-1][2])
        assert r.consistency == pytest.approx(sum(row[4] for row in part) / len(part))
    for car, r in report.items():
        means = [b.consistency for (c, _), b in found.items() if c == car]
        assert r.overall_consistency == pytest.approx(np.mean(means)) and r.consistency_std == pytest.approx(np.std(means))
