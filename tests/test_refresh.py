"""Features brought up to date batch by batch equal those of all readings at once."""

from __future__ import annotations

from frames import assert_same_rows
from pyspark.sql import functions as F

from pitwall.operators import features as feat
from pitwall.operators import reshape as rs
from pitwall.plans import refresh
from pitwall.sources.tables import read_table

KEYS = ["race_id", "vehicle_id", "lap", "ts"]


def test_refreshed_features_equal_those_of_all_readings(spark, sf_tiny, tmp_path):
    store = str(tmp_path / "store")
    readings = read_table(spark, sf_tiny, "telemetry_readings")
    middle = readings.agg(F.percentile_approx("seq", 0.6)).first()[0]
    # late readings of an early lap, and of one car a larger number than before
    car = readings.where("vehicle_id is not null and vehicle_number is not null").agg(F.min("vehicle_id")).first()[0]
    number = F.when((F.col("vehicle_id") == car) & (F.col("seq") > middle), 9999).otherwise(F.col("vehicle_number"))
    readings = readings.withColumn("vehicle_number", number).checkpoint()
    later = (F.col("seq") > middle) | (F.col("seq") % 997 == 0)
    refresh.refresh_features(spark, store, readings.where(~later), readings.where(~later), 0)
    before = {tuple(r) for r in refresh.refreshed_features(spark, store).select(*KEYS[:3]).distinct().collect()}
    touched = {tuple(r) for r in rs.parsed_channel_values(readings.where(later)).where("value is not null").select(*KEYS[:3]).distinct().collect()}
    expected = feat.driving_features(rs.ingest_telemetry(readings)).toPandas()
    for _ in range(2):
        refresh.refresh_features(spark, store, readings, readings.where(later), 1)
        assert_same_rows(refresh.refreshed_features(spark, store), expected, KEYS)
        report = {tuple(r)[:3]: r for r in refresh.refresh_report(spark, store, 1).collect()}
        assert set(report) == before | touched and sum(r["rows"] for r in report.values()) == len(expected)
        for series, r in report.items():
            assert r.status == ("kept" if series not in touched else "rebuilt" if series in before else "new")
    assert {r.status for r in report.values()} >= {"kept", "rebuilt"}
