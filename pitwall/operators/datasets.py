"""Training datasets: anomaly rows, imitation state-action rows, sliding sequences.

Also their checks and helpers: feature coverage, series split, latest window
and the z-score scaler. All per-row work is in series windows; table-wide
statistics (coverage, medians, means) are single aggregations whose results
are a handful of numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.expressions import sector_flag
from pitwall.operators.impute import fill_with, gap_fill, median_fill_values, persist_for_passes
from pitwall.operators.reshape import by_series
from pitwall.schemas import (ANOMALY_FEATURES, COVERAGE_FEATURES, IMITATION_ACTIONS,
                             IMITATION_STATES, SECTORS, SEQUENCE_FEATURES, SERIES_KEYS)

ANOMALY_COLUMNS = ["race_id", "vehicle_id", "vehicle_number", "lap", "ts", "seq",
                   *ANOMALY_FEATURES]
IMITATION_COLUMNS = ["race_id", "vehicle_id", "lap", "ts", "seq",
                     *IMITATION_STATES, *IMITATION_ACTIONS]
SEQUENCE_COLUMNS = ["race_id", "vehicle_id", "lap", "target_ts", "target_seq", "window", "target"]


class DatasetError(ValueError):
    """A dataset cannot be built from the given rows."""


def filled_features(features: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Select ``keys`` and ``columns`` and gap-fill the columns within their series."""
    return gap_fill(features.select(*keys, *columns), columns)


def median_filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill what gap filling left with each column's exact median over ``df`` (0 if all null)."""
    stored = persist_for_passes(df)
    return fill_with(stored, median_fill_values(stored, columns))


def anomaly_dataset(features: DataFrame, driver: int | None = None) -> DataFrame:
    """Gap-filled rows of the seven anomaly features, optionally for one car number.

    Features that are not yet partitioned by series are best passed through ``by_series``.
    """
    rows = features if driver is None else features.where(F.col("vehicle_number") == F.lit(driver))
    keys = ["race_id", "vehicle_id", "vehicle_number", "lap", "ts", "seq"]
    filled = median_filled(filled_features(rows, ANOMALY_FEATURES, keys), ANOMALY_FEATURES)
    return filled.na.drop(how="all", subset=ANOMALY_FEATURES).select(*ANOMALY_COLUMNS)


def with_sector_flags(df: DataFrame, sectors=SECTORS) -> DataFrame:
    for s in sectors:
        df = df.withColumn(f"sector_{s}", sector_flag("sector", s))
    return df


def coverage_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(c)).alias(c) for c in columns]).first().asDict()
    return row


def imitation_dataset(features: DataFrame, experts: DataFrame, min_share: float = 0.1, tasks: int | None = None):
    """Expert state-action rows with coverage check, gap and median filling.

    Returns ``(dataset, kept_states, kept_actions, coverage)``; ``coverage``
    maps every candidate feature to its non-null count and the row total.
    ``tasks`` is the number of partitions that the series are filled in.
    """
    chosen = experts.where(F.col("is_expert")).select("race_id", "vehicle_id")
    has_experts = chosen.limit(1).count() > 0
    rows = features.join(chosen, ["race_id", "vehicle_id"], "left_semi") if has_experts else features
    rows = with_sector_flags(rows).select(*IMITATION_COLUMNS)
    rows = persist_for_passes(rows)
    candidates = IMITATION_STATES + IMITATION_ACTIONS
    counts = coverage_counts(rows, candidates)
    total = counts["__rows"]
    if total == 0:
        raise DatasetError("no telemetry rows for the imitation dataset")
    kept = [c for c in candidates if counts[c] > min_share * total]
    if not kept:
        raise DatasetError("no feature is present in more than 10% of the rows")
    for c in candidates:
        if c not in kept:
            rows = rows.withColumn(c, F.lit(None).cast("double"))
    fill_cols = [c for c in kept if not c.startswith("sector_")]
    out = median_filled(gap_fill(by_series(rows, tasks), fill_cols), fill_cols)
    required = [c for c in ("speed", "lap_progress") if c in kept]
    if required:
        out = out.na.drop(how="any", subset=required)
    kept_states = [c for c in IMITATION_STATES if c in kept]
    kept_actions = [c for c in IMITATION_ACTIONS if c in kept]
    coverage = {c: (counts[c], total) for c in candidates}
    return out.select(*IMITATION_COLUMNS), kept_states, kept_actions, coverage


def sliding_windows(filled: DataFrame, features: list[str], size: int = 10,
                    target: str = "speed") -> DataFrame:
    """Stride-1 windows of ``size`` rows per series; the target is the next row's ``target``.

    The window is the ``size`` rows before each row, so the row itself is the
    target row; a series of n rows gives max(0, n - size) windows.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("ts", "seq")
    return (filled
            .withColumn("window", F.collect_list(F.array(*[F.col(c) for c in features]))
                        .over(w.rowsBetween(-size, -1)))
            .where(F.size("window") == size)
            .select("race_id", "vehicle_id", "lap", F.col("ts").alias("target_ts"),
                    F.col("seq").alias("target_seq"), "window",
                    F.col(target).alias("target")))


def sequence_dataset(features: DataFrame, size: int = 10, tasks: int | None = None) -> DataFrame:
    """Ten-step windows of the six sequence features with the next row's speed as target, made in ``tasks`` partitions."""
    keys = ["race_id", "vehicle_id", "lap", "ts", "seq"]
    filled = median_filled(filled_features(features, SEQUENCE_FEATURES, keys), SEQUENCE_FEATURES)
    return sliding_windows(by_series(filled, tasks), SEQUENCE_FEATURES, size).select(*SEQUENCE_COLUMNS)


def latest_window(features: DataFrame, size: int = 10, pad: bool = False,
                  columns=SEQUENCE_FEATURES) -> DataFrame:
    """The last ``size`` rows of each (race, vehicle), oldest first, as arrays of the six features.

    ``row_number() <= size`` is planned as a group limit that runs before the
    shuffle, so each task sends at most ``size`` rows per vehicle.
    """
    w = Window.partitionBy("race_id", "vehicle_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    top = (features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= size)
           .select("race_id", "vehicle_id", "ts", "seq",
                   F.array(*[F.col(c) for c in columns]).alias("v")))
    grouped = (top.groupBy("race_id", "vehicle_id")
               .agg(F.sort_array(F.collect_list(F.struct("ts", "seq", "v"))).alias("items")))
    out = (grouped.withColumn("window", F.transform("items", lambda x: x["v"]))
           .withColumn("rows", F.size("window").cast("int")))
    if pad:
        zeros = F.array(*[F.lit(0.0) for _ in columns])
        out = out.withColumn("window", F.concat(
            F.array_repeat(zeros, F.greatest(F.lit(size) - F.col("rows"), F.lit(0))),
            F.col("window")))
    else:
        out = out.where(F.col("rows") == size)
    return out.select("race_id", "vehicle_id", "window", "rows")


def feature_coverage(features: DataFrame, columns=COVERAGE_FEATURES,
                     min_percent: float = 10.0) -> DataFrame:
    """Per race and feature: non-null count, row total, percent and whether it passes the cut."""
    per_race = features.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count(F.col(c)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = per_race.selectExpr("race_id", "total_rows",
                               f"stack({len(columns)}, {stack}) AS (feature, non_null)")
    return (long.withColumn("percent", F.lit(100.0) * F.col("non_null") / F.col("total_rows"))
            .withColumn("kept", F.col("percent") > F.lit(float(min_percent)))
            .select("race_id", "feature", "non_null", "total_rows", "percent", "kept"))


def split_of(seed: int = 42, validation_share: float = 0.2, keys=SERIES_KEYS):
    """'validation' for a repeatable share of series keys, else 'train'."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 30))
    frac = h.cast("double") / float(1 << 30)
    return F.when(frac < F.lit(float(validation_share)), F.lit("validation")).otherwise(F.lit("train"))


def train_val_split(features: DataFrame, seed: int = 42, validation_share: float = 0.2) -> DataFrame:
    """One row per series with its row count and split."""
    return (features.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("split", split_of(seed, validation_share))
            .select("race_id", "vehicle_id", "lap", "rows", "split"))


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Z-score scaler: one row per feature with rows, mean and population deviation (1 if 0)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`" for c in columns)
    long = df.agg(*aggs).selectExpr("__rows AS rows", f"stack({len(columns)}, {stack}) AS (feature, mean, std)")
    scale = F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    return long.select("feature", "rows", "mean", scale.alias("scale"))
