"""Comparison of cars within a race against DuckDB, and sensors of made-up cars."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from frames import assert_same_rows, duckdb_frame

from pitwall.operators.comparison import lap_deltas, sensor_distances
from pitwall.plans import comparison as comparison_plans


def test_driver_coaching_trace(spark, sf_small):
    assert_same_rows(comparison_plans.driver_coaching_trace(spark, sf_small), duckdb_frame(comparison_plans.DRIVER_COACHING_TRACE_SQL, sf_small),
                     ["race_id", "vehicle_id", "segment"])


def test_sensor_fault_check(spark, sf_tiny, sf_small):
    for source in (sf_tiny, sf_small):
        assert_same_rows(comparison_plans.sensor_fault_check(spark, source), duckdb_frame(comparison_plans.SENSOR_FAULT_CHECK_SQL, source),
                         ["race_id", "vehicle_id", "channel"])


def test_sensors_of_separate_equal_silent_and_lone_cars(spark):
    readings = {("R", "low"): [1.0, 2.0, 2.0], ("R", "high"): [7.0, 8.0, 9.0, 9.0], ("R", "silent"): [None],
                ("S", "a"): [3.0, 5.0], ("S", "b"): [5.0, 3.0], ("T", "alone"): [4.0]}
    rows = [(*car, value) for car, values in readings.items() for value in values]
    found = sensor_distances(spark.createDataFrame(rows, "race_id string, vehicle_id string, speed double"), ["speed"])
    assert {r.vehicle_id: tuple(r)[3:] for r in found.collect()} == {
        "low": (3, 4, 1.0, -6.5), "high": (4, 3, 1.0, 6.5), "silent": (0, 7, None, None),
        "a": (2, 2, 0.0, 0.0), "b": (2, 2, 0.0, 0.0), "alone": (1, 0, None, None)}


def test_lap_delta_trace(spark, sf_small):
    found = comparison_plans.lap_delta_trace(spark, sf_small)
    assert_same_rows(found, duckdb_frame(comparison_plans.LAP_DELTA_TRACE_SQL, sf_small), ["race_id", "vehicle_id", "lap", "percent"])
    assert not found.isEmpty()


def test_times_along_laps_with_jumps_and_steps_back(spark):
    start = datetime(2026, 3, 1)
    # made-up progress by second; the first lap goes back once, and the third has no end mark
    laps = {1: ({2: 0.2, 4: 0.6, 5: 0.5, 8: 0.8}, 10), 2: ({10: 0.5}, 20), 3: ({1: 0.5}, None)}
    rows = [("R", "a", lap, start + timedelta(seconds=100 * lap + s), 10 * lap + s, p) for lap, (read, _) in laps.items() for s, p in read.items()]
    marks = [(2 * lap + i, "R", "a", lap, event, start + timedelta(seconds=100 * lap + s))
             for lap, (_, end) in laps.items() for i, (event, s) in enumerate((("lap_start", 0), ("lap_time", end))) if s is not None]
    found = lap_deltas(spark.createDataFrame(rows, "race_id string, vehicle_id string, lap int, ts timestamp, seq long, lap_progress double"),
                       spark.createDataFrame(marks, "mark_id long, race_id string, vehicle_id string, lap int, meta_event string, timestamp timestamp"), 25)
    times = {(r.lap, r.percent): (r.elapsed_seconds, r.delta_seconds, r.lost_seconds) for r in found.collect()}
    assert set(times) == {(lap, p) for lap in (1, 2) for p in (25, 50, 75, 100)}
    assert times[1, 25] == pytest.approx((2.25, 0, 0)) and times[1, 50] == pytest.approx((3.5, 0, 0)) and times[1, 75] == pytest.approx((7.5, 0, 0))
    assert times[2, 25] == pytest.approx((5, 2.75, 2.75)) and times[2, 50] == pytest.approx((10, 6.5, 3.75)) and times[2, 100] == pytest.approx((20, 10, 2.5))
