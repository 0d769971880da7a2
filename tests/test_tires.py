"""The tire wear forecast beats the mean on unseen cars and keeps to what a lap's end tells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators import tires
from pitwall.plans import tires as tire_plans
from pitwall.session import output_path


def test_forecast_of_unseen_cars(spark, sf_small):
    found = tire_plans.tire_wear_forecast(spark, sf_small)
    assert found.count() == found.select("race_id", "NUMBER", "LAP_NUMBER").distinct().count() > 0
    errors = {r.split: r for r in spark.read.parquet(output_path(spark, sf_small, "models", "tire_wear", "errors")).collect()}
    assert errors["validation"].mae < errors["validation"].baseline_mae
    assert found.groupBy("race_id", "NUMBER").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()
    advised = found.where("forecast_loss is not null").select((F.col("pit_gain_seconds") > 0).alias("gains"), "recommendation").distinct().collect()
    assert {tuple(r) for r in advised} <= {(True, "pit"), (False, "continue")}


def test_losses_of_a_short_race(spark):
    # made-up laps: a stop on lap 3, a yellow flag on lap 6, lap 8 missing
    times = {1: "92.0", 2: "91.0", 3: "120.0", 4: None, 5: "90.0", 6: "99.0", 7: "90.5", 9: "93.0"}
    rows = [("R", 5, lap, t, "20" if lap == 3 else None, "FCY" if lap == 6 else "GF", 1) for lap, t in times.items()]
    laps = spark.createDataFrame(rows, "race_id string, NUMBER long, LAP_NUMBER int, LAP_TIME string, PIT_TIME string, FLAG_AT_FL string, POSITION int")
    forces = spark.createDataFrame([("R", 5, 1, 1.5, 0.5)], "race_id string, NUMBER long, LAP_NUMBER int, lateral_g double, longitudinal_g double")
    found = {r.LAP_NUMBER: r for r in tires.wear_rows(laps, forces).collect()}
    assert {lap: r.next_lap_loss for lap, r in found.items()} == {
        1: pytest.approx(-1.0), 2: None, 3: None, 4: None, 5: None, 6: pytest.approx(0.5), 7: None, 9: None}
    assert found[4].best is None and found[1].lateral_g == 1.5 and found[2].lateral_g == 0.0
