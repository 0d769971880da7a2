"""Long sensor readings to wide rows, car numbers, sampling and merging.

Readings arrive one channel value per row. The pivot groups them by instant
``(race_id, vehicle_id, lap, timestamp)`` with one conditional aggregate per
channel: a single hash aggregation instead of the two shuffles of
``pivot()``, over readings already partitioned by series so that the
feature windows need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.expressions import parse_number
from pitwall.schemas import CHANNELS, SERIES_KEYS

INSTANT_KEYS = ["race_id", "vehicle_id", "lap", "timestamp"]
READING_KEYS = INSTANT_KEYS + ["telemetry_name"]
READING_COLUMNS = ["seq", "race_id", "vehicle_id", "vehicle_number", "lap", "timestamp",
                   "telemetry_name", "telemetry_value", "received_at"]


def reject_reason(keys=READING_KEYS) -> Column:
    """First null key of a reading, as ``null_<key>``; null for a usable reading."""
    expr = None
    for key in keys:
        cond = F.col(key).isNull()
        label = F.lit(f"null_{key}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Readings that cannot be placed in an instant, with the reason."""
    return (readings.withColumn("reject_reason", reject_reason())
            .where(F.col("reject_reason").isNotNull()))


def parsed_channel_values(readings: DataFrame, channels=CHANNELS) -> DataFrame:
    """Usable readings of the wanted channels with ``value``, the parsed number or null."""
    keys_present = F.lit(True)
    for key in READING_KEYS:
        keys_present = keys_present & F.col(key).isNotNull()
    return (readings.where(keys_present & F.col("telemetry_name").isin(list(channels)))
            .select(*INSTANT_KEYS, "seq", "telemetry_name",
                    parse_number("telemetry_value").alias("value")))


def pivot_readings(values: DataFrame, channels=CHANNELS) -> DataFrame:
    """One row per instant with a parsed value; each channel holds its parsed value with the smallest ``seq``.

    ``min_by(value, seq)`` over the instant's parsed readings of that channel
    (the ordering is null for every other row, and null orderings are skipped)
    keeps the earliest reading, so re-deliveries (same ``seq``) change nothing
    and the result does not depend on row order. All aggregates have
    fixed-width buffers, so Spark plans a hash aggregation with a map-side
    partial step.
    """
    parsed = F.col("value").isNotNull()
    picks = [F.min_by("value", F.when(parsed & (F.col("telemetry_name") == F.lit(c)), F.col("seq"))).alias(c)
             for c in channels]
    wide = (values.groupBy(*INSTANT_KEYS).agg(F.min(F.when(parsed, F.col("seq"))).alias("seq"), *picks)
            .where(F.col("seq").isNotNull()))
    return wide.select("race_id", "vehicle_id", "lap", F.col("timestamp").alias("ts"), "seq", *channels)


def vehicle_number_map(readings: DataFrame) -> DataFrame:
    """Per (race_id, vehicle_id): largest reported car number, count of numbers seen, readings.

    A partial aggregation: each task reduces its rows to one per pair before the
    shuffle, so the hot vehicle costs no more to shuffle than any other.
    """
    return (readings.groupBy("race_id", "vehicle_id")
            .agg(F.max("vehicle_number").alias("vehicle_number"),
                 F.count_distinct("vehicle_number").alias("numbers_seen"),
                 F.count(F.lit(1)).alias("readings")))


def attach_vehicle_number(wide: DataFrame, number_map: DataFrame) -> DataFrame:
    """Left join of wide rows with the per-pair car number.

    The map has one row per (race, vehicle) pair, thousands of times fewer than
    the readings, so it is broadcast: the wide rows stay partitioned by series
    and no vehicle's whole race is gathered in one task.
    """
    return wide.join(F.broadcast(number_map.select("race_id", "vehicle_id", "vehicle_number")),
                     ["race_id", "vehicle_id"], "left")


WIDE_COLUMNS = ["race_id", "vehicle_id", "vehicle_number", "lap", "ts", "seq", *CHANNELS]


def by_series(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """``rows`` with each series whole in one of ``tasks`` partitions, by default as many as the session's shuffles have."""
    return rows.repartition(*SERIES_KEYS) if tasks is None else rows.repartition(tasks, *SERIES_KEYS)


def ingest_telemetry(readings: DataFrame, channels=CHANNELS, tasks: int | None = None) -> DataFrame:
    """Long readings to one typed wide row per instant with the car number attached.

    Readings are hash-partitioned once by series ``(race_id, vehicle_id,
    lap)`` (key and channel filters and column pruning still reach the scan):
    the pivot (grouped by instant, a finer key) and the series windows
    downstream both reuse that partitioning, so the readings cross the
    network once, and parsing runs after the shuffle on all tasks whatever
    the number of input files. A series is one lap of one car, so even the
    vehicle that logs most is spread over one task per lap.
    """
    wide = pivot_readings(parsed_channel_values(by_series(readings, tasks), channels), channels)
    out = attach_vehicle_number(wide, vehicle_number_map(readings))
    return out.select("race_id", "vehicle_id", "vehicle_number", "lap", "ts", "seq", *channels)


def union_batches(*batches: DataFrame) -> DataFrame:
    """All rows of several reading batches (UNION ALL), columns aligned by name, missing ones null."""
    out = batches[0]
    for more in batches[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def instant_hash_fraction(seed: int, keys=INSTANT_KEYS) -> Column:
    """Uniform value in [0, 1) from the instant's key values and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def sample_readings(readings: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep a repeatable share of instants, each with all its readings.

    The keep decision hashes the instant's key values, so it is the same on
    every run and partitioning and never splits an instant.
    """
    keyed = readings
    for key in INSTANT_KEYS:
        keyed = keyed.where(F.col(key).isNotNull())
    if fraction >= 1.0:
        return keyed
    return keyed.where(instant_hash_fraction(seed) < F.lit(float(fraction)))
