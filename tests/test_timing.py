"""Lap times by timing marks and the outlook of pit stops against DuckDB."""

from __future__ import annotations

from datetime import datetime, timedelta

from frames import assert_same_rows, duckdb_frame

from pitwall.operators.timing import rejoin_outlook
from pitwall.plans import laps as lap_plans

LAP = ["race_id", "NUMBER", "LAP_NUMBER"]


def test_lap_mark_times(spark, sf_small):
    assert_same_rows(lap_plans.lap_mark_times(spark, sf_small), duckdb_frame(lap_plans.LAP_MARK_TIMES_SQL, sf_small), LAP)


def test_pit_rejoin_outlook(spark, sf_small):
    found = lap_plans.pit_rejoin_outlook(spark, sf_small)
    assert_same_rows(found, duckdb_frame(lap_plans.PIT_REJOIN_OUTLOOK_SQL, sf_small), LAP)
    assert not found.where("places_lost > 0").isEmpty() and found.where("places_lost < 0").isEmpty()


def test_neighbours_when_one_car_crosses_several_times(spark):
    start = datetime(2026, 3, 1, 12)
    # car, lap and seconds of each crossing; cars 4 and 5 cross at one instant
    crossings = [(9, 1, 0), (7, 1, 5), (7, 2, 15), (7, 3, 25), (5, 1, 60), (4, 1, 60), (7, 4, 61)]
    rows = [("R", car, lap, start + timedelta(seconds=s), None) for car, lap, s in crossings]
    laps = spark.createDataFrame(rows, "race_id string, NUMBER long, LAP_NUMBER int, HOUR timestamp, PIT_TIME string")
    found = {(r.NUMBER, r.LAP_NUMBER): (r.car_ahead, r.gap_ahead_seconds, r.car_behind, r.gap_behind_seconds) for r in rejoin_outlook(laps).collect()}
    assert found[7, 1] == (9, 39.0, 4, 21.0) and found[7, 3] == (9, 59.0, 4, 1.0)
    assert found[9, 1] == (7, 9.0, 4, 26.0) and found[4, 1] == (7, 33.0, None, None) and found[7, 4] == (4, 35.0, None, None)
