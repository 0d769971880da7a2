"""Telemetry ingest, car numbers, features and expert vehicles against DuckDB."""

from __future__ import annotations

from frames import assert_same_rows, duckdb_frame

from pitwall.plans import telemetry as tp


def test_ingest_telemetry_matches_sql(spark, sf_small):
    got = tp.ingest_telemetry(spark, sf_small)
    exp = duckdb_frame(tp.WIDE_TELEMETRY_SQL, sf_small)
    assert_same_rows(got, exp, ["race_id", "vehicle_id", "lap", "ts"])


def test_vehicle_number_map_matches_sql(spark, sf_small):
    got = tp.vehicle_number_map(spark, sf_small)
    exp = duckdb_frame(tp.VEHICLE_NUMBER_MAP_SQL, sf_small)
    assert_same_rows(got, exp, ["race_id", "vehicle_id"])


def test_driving_features_matches_sql(spark, sf_small):
    got = tp.driving_features(spark, sf_small)
    exp = duckdb_frame(tp.DRIVING_FEATURES_SQL, sf_small)
    assert_same_rows(got, exp, ["race_id", "vehicle_id", "lap", "ts"])


def test_expert_vehicles_matches_sql(spark, sf_small):
    got = tp.expert_vehicles(spark, sf_small)
    exp = duckdb_frame(tp.EXPERT_VEHICLES_SQL, sf_small)
    assert_same_rows(got, exp, ["race_id", "vehicle_id"])


def test_sector_driving_profile_matches_sql(spark, sf_small):
    got = tp.sector_driving_profile(spark, sf_small)
    exp = duckdb_frame(tp.SECTOR_DRIVING_PROFILE_SQL, sf_small)
    assert len(exp) > 0
    assert_same_rows(got, exp, ["race_id", "vehicle_id", "sector"])


def test_sampling_keeps_whole_instants(spark, sf_small):
    from pyspark.sql import functions as F

    kept = tp.sample_readings(spark, sf_small, 0.1, 7)
    again = tp.sample_readings(spark, sf_small, 0.1, 7)
    assert kept.exceptAll(again).count() == 0
    keys = ["race_id", "vehicle_id", "lap", "timestamp"]
    all_rows = tp.readings(spark, sf_small).dropna(subset=keys)
    kept_instants = kept.select(*keys).distinct()
    # every reading of a kept instant is kept
    assert all_rows.join(kept_instants, keys, "left_semi").count() == kept.count()
    share = kept_instants.count() / all_rows.select(*keys).distinct().count()
    assert abs(share - 0.1) < 0.02
    assert tp.sample_readings(spark, sf_small, 1.0).count() == all_rows.count()
    assert kept.where(F.col("lap").isNull()).count() == 0
