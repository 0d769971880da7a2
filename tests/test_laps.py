"""Results ranking, expert drivers, lap analysis and degradation against DuckDB."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from frames import assert_same_rows, duckdb_frame

from pitwall.operators.asof import latest_mark
from pitwall.plans import laps as lap_plans
from pitwall.plans import telemetry as telemetry_plans


def test_race_results(spark, sf_small):
    assert_same_rows(lap_plans.ingest_race_results(spark, sf_small),
                     duckdb_frame(lap_plans.RACE_RESULTS_SQL, sf_small), ["race_id", "NUMBER"])


def test_expert_drivers(spark, sf_small):
    assert_same_rows(lap_plans.expert_drivers(spark, sf_small),
                     duckdb_frame(lap_plans.EXPERT_DRIVERS_SQL, sf_small), ["race_id", "NUMBER"])


def test_best_lap_per_car(spark, sf_small):
    assert_same_rows(lap_plans.best_lap_per_car(spark, sf_small),
                     duckdb_frame(lap_plans.BEST_LAP_PER_CAR_SQL, sf_small), ["race_id", "NUMBER"])


def test_lap_analysis(spark, sf_small):
    keys = ["race_id", "NUMBER", "LAP_NUMBER", "LAP_TIME", "S1_SECONDS", "S2_SECONDS", "POSITION"]
    assert_same_rows(lap_plans.ingest_lap_analysis(spark, sf_small),
                     duckdb_frame(lap_plans.LAP_ANALYSIS_SQL, sf_small), keys)


def test_lap_markers_unchanged(spark, sf_small):
    assert_same_rows(lap_plans.scan_lap_markers(spark, sf_small),
                     duckdb_frame(lap_plans.LAP_MARKERS_SQL, sf_small), ["mark_id"])


def test_lap_degradation(spark, sf_small):
    assert_same_rows(lap_plans.lap_degradation_features(spark, sf_small),
                     duckdb_frame(lap_plans.LAP_DEGRADATION_SQL, sf_small),
                     ["race_id", "NUMBER", "LAP_NUMBER"])


def test_duration_parsing(spark):
    from pyspark.sql import functions as F

    from pitwall.functions import parse_duration

    rows = [("1:37.428",), ("97.4",), ("",), (None,), ("1:02:03",), ("abc",), (" 1:37.428",),
            ("--",), ("1.2.3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(parse_duration(F.col("t"))).collect()]
    assert got == [97.428, 97.4, None, None, 3723.0, None, 97.428, None, None]


def test_degradation_edge_case(spark):
    from pitwall.operators.laps import lap_degradation

    rows = [("R", 1, i + 1, f"1:3{i}.000", float(v), 40.0, 30.0)
            for i, v in enumerate([30, 29, 31, 32, 33])]
    df = spark.createDataFrame(rows, "race_id string, NUMBER long, LAP_NUMBER int, LAP_TIME string, "
                                     "S1_SECONDS double, S2_SECONDS double, S3_SECONDS double")
    got = [r.s1_degradation for r in lap_degradation(df).orderBy("LAP_NUMBER").collect()]
    assert got == [0.0, 0.0, 2.0, 3.0, 2.0]


def test_semicolon_csv_with_padded_headers(spark, tmp_path):
    from pitwall.operators.laps import lap_analysis
    from pitwall.sources.tables import read_csv_table

    # a small lap-analysis export made up for the test: headers start with spaces
    text = (" race_id; NUMBER; LAP_NUMBER; LAP_TIME; S1_SECONDS; PIT_TIME; POSITION\n"
            "R1;7;1;1:37.428;26.5;;3\n"
            "R1;7;2; 97.4;abc; 31.2;2\n")
    path = tmp_path / "laps.csv"
    path.write_text(text)
    df = read_csv_table(spark, str(path), "lap_sections", sep=";")
    assert df.schema["NUMBER"].dataType.simpleString() == "bigint"
    rows = lap_analysis(df).orderBy("LAP_NUMBER").collect()
    assert [r.lap_seconds for r in rows] == [97.428, 97.4]
    assert [r.pitted for r in rows] == [False, True]
    assert rows[1].S1_SECONDS is None and rows[0].S2_SECONDS is None


def test_tables_are_read_from_csv_exports(spark, sf_tiny, tmp_path):
    from pitwall.sources.tables import read_table

    for name, separator in (("race_results", ";"), ("lap_sections", ";"), ("telemetry_readings", ",")):
        stored = read_table(spark, sf_tiny, name)
        stored.write.option("header", True).option("sep", separator).csv(str(tmp_path / f"{name}.csv"))
        exported = read_table(spark, str(tmp_path), name)
        assert exported.schema.simpleString() == stored.schema.simpleString()
        assert exported.count() == stored.count()
        assert exported.select(exported.columns[0]).distinct().count() == stored.select(stored.columns[0]).distinct().count()


def test_latest_mark_equals_a_plain_search(spark):
    rng = random.Random(3)
    start = datetime(2026, 3, 1)
    times = [start + timedelta(milliseconds=500 * rng.randrange(2000)) for _ in range(700)]
    # most events belong to one car; some have no time, some cars no marks
    events = [(i, "hot" if i % 10 else f"car{i % 30}", None if i % 97 == 5 else t) for i, t in enumerate(times)]
    marks = [("hot" if i % 3 else "car10", t, rng.randrange(50)) for i, t in enumerate(times[:40] + times[:5])]
    marks += [("hot", None, 99)]
    found = latest_mark(spark.createDataFrame(events, "id int, car string, at timestamp"),
                        spark.createDataFrame(marks, "car string, at timestamp, lap int"), ["car"], "at", "lap", seconds=60).collect()
    expected = {}
    for i, car, at in events:
        before = [(t, lap) for c, t, lap in marks if at and t and c == car and t <= at]
        expected[i] = max(before)[1] if before else None
    assert len(found) == len(events) and {r.id: r.lap for r in found} == expected


def test_lap_numbers_are_repaired(spark, sf_small):
    found = lap_plans.lap_number_repair(spark, sf_small)
    assert_same_rows(found, duckdb_frame(lap_plans.LAP_NUMBER_REPAIR_SQL, sf_small), ["seq"])
    assert {r.source for r in found.select("source").distinct().collect()} >= {"reported", "marks"}


def test_repaired_readings_can_be_ingested(spark, sf_tiny):
    from pitwall.session import output_path

    lap_plans.lap_number_repair(spark, sf_tiny)
    wide = telemetry_plans.ingest_telemetry(spark, output_path(spark, sf_tiny, "repaired_readings"))
    assert wide.count() > 0 and wide.where("lap = 32768").isEmpty()


def test_sector_time_trend(spark, sf_small):
    assert_same_rows(lap_plans.sector_time_trend(spark, sf_small), duckdb_frame(lap_plans.SECTOR_TIME_TREND_SQL, sf_small), ["race_id", "NUMBER"])
