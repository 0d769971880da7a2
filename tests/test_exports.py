"""Delimited text exports are loaded without loss."""

from __future__ import annotations

import csv

import pytest

from pitwall.plans.exports import import_exports
from pitwall.sources.tables import read_table

# made-up values that careless readers change
ODD_TEXTS = [" padded ", "a;b,c", 'say "hi"', '"', "two\nlines", "two\r\nlines", "back\\slash", "NaN", "#comment", "é🎉", "'", None, "", "x" * 5000]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_odd_values_and_batches(spark, tmp_path, line_end):
    full = ["seq", "race_id", "vehicle_id", "vehicle_number", "lap", "timestamp", "telemetry_name", "telemetry_value", "received_at"]
    some = ["telemetry_value", "seq", "race_id"]
    for name, columns in (("full", full), ("some", some)):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow(columns)
            for i, text in enumerate(ODD_TEXTS):
                row = {"seq": i, "race_id": "R", "vehicle_id": text, "lap": "", "timestamp": "2026-03-01T10:00:00.123456Z", "telemetry_value": text}
                writer.writerow([row.get(c) for c in columns])
    batches = {"telemetry_readings": [str(tmp_path / "full.csv"), str(tmp_path / "some.csv")]}
    report = {r.column_name: (r.rows, r.non_null) for r in import_exports(spark, batches, str(tmp_path / "tables")).collect()}
    loaded = read_table(spark, str(tmp_path / "tables"), "telemetry_readings").collect()
    assert len(loaded) == 2 * len(ODD_TEXTS)
    for row in loaded:
        text = ODD_TEXTS[row.seq] or None
        assert row.telemetry_value == (text.replace("\r\n", "\n") if text and line_end == "\r\n" else text)
    timed = [r for r in loaded if r.timestamp]
    assert len(timed) == len(ODD_TEXTS) and {r.timestamp.microsecond for r in timed} == {123456}
    assert report["seq"] == (28, 28) and report["telemetry_value"] == (28, 24) and report["vehicle_id"] == (28, 12) and report["lap"] == (28, 0)
