"""Model jobs: fit, store, load and apply the imitation, sequence and anomaly models.

Models live below the shared checkpoint folder next to the datasets they were
fitted on. A scoring job loads the stored model; when the folder holds none
yet it fits one first from the same tables, exactly as the fit job would.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import forest as fr
from pitwall.operators import regression as rg
from pitwall.operators.datasets import split_of, standardize
from pitwall.operators.stats import group_percentile, kth_smallest
from pitwall.plans import datasets as dataset_plans
from pitwall.schemas import ANOMALY_FEATURES, SEQUENCE_FEATURES
from pitwall.session import output_path
from pitwall.sources import models as store
from pitwall.sources.tables import write_table

# State of a driving request: the g-forces and the sector flags.
SERVING_STATES = ["lateral_g", "longitudinal_g", "sector_S1", "sector_S2", "sector_S3"]

IMITATION_HIDDEN = (64, 64, 32)


def _model_dir(spark: SparkSession, source: str, name: str) -> str:
    return output_path(spark, source, "models", name)


def _dataset(spark: SparkSession, source: str, name: str, build) -> DataFrame:
    path = output_path(spark, source, name)
    if store.exists(spark, path):
        return spark.read.parquet(path)
    return build(spark, source)


def imitation_data(spark: SparkSession, source: str) -> DataFrame:
    return _dataset(spark, source, "imitation_dataset", dataset_plans.imitation_dataset)


def sequence_data(spark: SparkSession, source: str) -> DataFrame:
    return _dataset(spark, source, "sequence_dataset", dataset_plans.sequence_dataset)


def anomaly_data(spark: SparkSession, source: str, driver: int | None = None) -> DataFrame:
    return _dataset(spark, source, dataset_plans.anomaly_dataset_name(driver),
                    lambda session, folder: dataset_plans.anomaly_dataset(session, folder, driver))


def save_imitation(spark: SparkSession, path: str, model: rg.ImitationModel) -> None:
    store.save_params(spark, f"{path}/params", model.params)
    store.save_scaler(spark, f"{path}/scaler", {"state": model.state_scaler, "action": model.action_scaler})
    store.save_metadata(spark, f"{path}/meta", {"states": model.states, "actions": model.actions,
                                                 **model.meta})


def load_imitation(spark: SparkSession, path: str) -> rg.ImitationModel:
    meta = store.load_metadata(spark, f"{path}/meta")
    scalers = store.load_scaler(spark, f"{path}/scaler")
    return rg.ImitationModel(store.load_params(spark, f"{path}/params"), meta["states"], meta["actions"],
                             scalers.get("state", []), scalers.get("action", []), meta)


def _fit_imitation(spark: SparkSession, source: str, name: str, states: list[str] | None):
    data = imitation_data(spark, source)
    kept_states, kept_actions = dataset_plans.imitation_columns(spark, source)
    use = kept_states if states is None else [s for s in states if s in kept_states]
    model, metrics = rg.fit_imitation(data, use, kept_actions, IMITATION_HIDDEN)
    path = _model_dir(spark, source, name)
    save_imitation(spark, path, model)
    write_table(metrics, f"{path}/metrics")
    return model, spark.read.parquet(f"{path}/metrics")


def imitation_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit the expert-action model on the kept states; report error per split."""
    _, metrics = _fit_imitation(spark, source, "imitation", None)
    return metrics.select("split", "rows", "mse", "baseline_mse")


def imitation_model(spark: SparkSession, source: str) -> rg.ImitationModel:
    path = _model_dir(spark, source, "imitation")
    if store.exists(spark, f"{path}/meta"):
        return load_imitation(spark, path)
    return _fit_imitation(spark, source, "imitation", None)[0]


def driving_model(spark: SparkSession, source: str) -> rg.ImitationModel:
    """The imitation model on the request state (g-forces and sector flags) used for advice."""
    path = _model_dir(spark, source, "driving")
    if store.exists(spark, f"{path}/meta"):
        return load_imitation(spark, path)
    return _fit_imitation(spark, source, "driving", SERVING_STATES)[0]


def imitation_predictions(model: rg.ImitationModel, data: DataFrame) -> DataFrame:
    pred = model.predict(data)

    def action(name):
        return F.col(f"pred_{name}") if name in model.actions else F.lit(None).cast("double")

    return pred.select("race_id", "vehicle_id", "lap", "ts",
                       action("throttle_position").alias("predicted_throttle"),
                       action("Steering_Angle").alias("predicted_steering"))


def imitation_predict(spark: SparkSession, source: str) -> DataFrame:
    """Predicted expert throttle and steering for every imitation-dataset row."""
    return imitation_predictions(imitation_model(spark, source), imitation_data(spark, source))


def save_sequence(spark: SparkSession, path: str, model: rg.SequenceModel) -> None:
    store.save_params(spark, f"{path}/params", model.params)
    store.save_scaler(spark, f"{path}/scaler", {"feature": model.feature_scaler,
                                                 "target": model.target_scaler})
    store.save_metadata(spark, f"{path}/meta", {"features": model.features, "window": model.window,
                                                 **model.meta})


def load_sequence(spark: SparkSession, path: str) -> rg.SequenceModel:
    meta = store.load_metadata(spark, f"{path}/meta")
    scalers = store.load_scaler(spark, f"{path}/scaler")
    return rg.SequenceModel(store.load_params(spark, f"{path}/params"), meta["features"],
                            int(meta["window"]), scalers["feature"], scalers["target"], meta)


def _fit_sequence(spark: SparkSession, source: str):
    model, metrics = rg.fit_sequence(sequence_data(spark, source), list(SEQUENCE_FEATURES))
    path = _model_dir(spark, source, "sequence")
    save_sequence(spark, path, model)
    write_table(metrics, f"{path}/metrics")
    return model, spark.read.parquet(f"{path}/metrics")


def sequence_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit the next-speed forecaster on ten-step windows; report error per split."""
    return _fit_sequence(spark, source)[1].select("split", "rows", "mse", "mae", "baseline_mae")


def sequence_model(spark: SparkSession, source: str) -> rg.SequenceModel:
    path = _model_dir(spark, source, "sequence")
    if store.exists(spark, f"{path}/meta"):
        return load_sequence(spark, path)
    return _fit_sequence(spark, source)[0]


def sequence_predict(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the next speed of every stored window with the fitted forecaster."""
    model = sequence_model(spark, source)
    data = sequence_data(spark, source)
    return (data.withColumn("forecast", model.forecast(F.col("window"), spark))
            .select("race_id", "vehicle_id", "lap", "target_ts", "forecast",
                    (F.col("forecast") - F.col("target")).alias("error")))


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Error of both regressors by model, split, race and vehicle in original units."""
    im = imitation_model(spark, source)
    data = imitation_data(spark, source)
    pred = im.predict(data).withColumn("split", split_of())
    sq_err = None
    ab_err = None
    n_act = F.lit(0)
    for a in im.actions:
        p, y = F.col(f"pred_{a}"), F.col(a)
        se, ae = F.pow(p - y, 2), F.abs(p - y)
        sq_err = se if sq_err is None else sq_err + se
        ab_err = ae if ab_err is None else ab_err + ae
        n_act = n_act + F.lit(1)
    present = F.lit(True)
    for a in im.actions:
        present = present & F.col(f"pred_{a}").isNotNull() & F.col(a).isNotNull()
    imitation = (pred.where(present)
                 .select(F.lit("imitation").alias("model"), "split", "race_id", "vehicle_id",
                         (sq_err / n_act).alias("se"), (ab_err / n_act).alias("ae")))
    sm = sequence_model(spark, source)
    seq = (sequence_data(spark, source)
           .withColumn("forecast", sm.forecast(F.col("window"), spark))
           .withColumn("split", split_of())
           .where(F.col("forecast").isNotNull() & F.col("target").isNotNull())
           .select(F.lit("sequence").alias("model"), "split", "race_id", "vehicle_id",
                   F.pow(F.col("forecast") - F.col("target"), 2).alias("se"),
                   F.abs(F.col("forecast") - F.col("target")).alias("ae")))
    return (imitation.unionByName(seq)
            .groupBy("model", "split", "race_id", "vehicle_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("se").alias("mse"), F.avg("ae").alias("mae")))


# ---------------------------------------------------------------- anomalies

def save_forest(spark: SparkSession, path: str, forest: fr.Forest) -> None:
    store.save_table(spark.createDataFrame(forest.nodes, fr.NODE_SCHEMA), f"{path}/nodes")
    store.save_scaler(spark, f"{path}/scaler", {"feature": forest.scaler})
    store.save_metadata(spark, f"{path}/meta", {"features": forest.features,
                                                 "max_samples": forest.max_samples,
                                                 "cutoff": forest.cutoff})


def load_forest(spark: SparkSession, path: str) -> fr.Forest:
    meta = store.load_metadata(spark, f"{path}/meta")
    nodes = spark.read.parquet(f"{path}/nodes").toPandas()
    scaler = store.load_scaler(spark, f"{path}/scaler")["feature"]
    return fr.Forest(nodes, meta["features"], scaler, int(meta["max_samples"]), meta["cutoff"])


def lower_percentile(scores: DataFrame, column: str, q: float) -> float:
    """The k-th smallest value with k = floor(q * (n - 1)) + 1: at most a share q lies strictly below it."""
    n = scores.where(F.col(column).isNotNull()).count()
    k = int(np.floor(q * (n - 1))) + 1
    return kth_smallest(scores, {column: [k]})[column][k]


def _forest_dir(spark: SparkSession, source: str, driver: int | None = None) -> str:
    return _model_dir(spark, source, "forest" if driver is None else f"forest_car{driver}")


def _fit_forest(spark: SparkSession, source: str, driver: int | None = None, n_trees: int = 100,
                contamination: float = 0.1, seed: int = 42) -> tuple[fr.Forest, DataFrame]:
    """Fit and store the forest; returns it with its rows' features, scores and predictions."""
    data = anomaly_data(spark, source, driver)
    scaler_df = standardize(data, ANOMALY_FEATURES).toPandas()
    scaler = [(r.feature, float(r.mean), float(r.scale)) for r in scaler_df.itertuples()]
    forest = fr.fit_forest(data, ANOMALY_FEATURES, scaler, n_trees, 256, seed)
    scored = fr.score_rows(forest, data).select(*ANOMALY_FEATURES, "score").checkpoint(eager=True)
    forest.cutoff = float(lower_percentile(scored, "score", contamination))
    save_forest(spark, _forest_dir(spark, source, driver), forest)
    return forest, fr.label_rows(scored, forest.cutoff)


def forest_model(spark: SparkSession, source: str) -> fr.Forest:
    path = _forest_dir(spark, source)
    if store.exists(spark, f"{path}/meta"):
        return load_forest(spark, path)
    return _fit_forest(spark, source)[0]


def feature_contributions(labelled: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: mean of normal and of anomalous rows, relative gap, rank; empty without anomalies."""
    aggs = [F.count_if(F.col("prediction") == -1).alias("anomaly_count"), F.count(F.lit(1)).alias("rows")]
    for c in features:
        aggs.append(F.avg(F.when(F.col("prediction") == 1, F.col(c))).alias(f"{c}__normal"))
        aggs.append(F.avg(F.when(F.col("prediction") == -1, F.col(c))).alias(f"{c}__anomaly"))
    stack = ", ".join(f"'{c}', `{c}__normal`, `{c}__anomaly`" for c in features)
    long = labelled.agg(*aggs).selectExpr(
        "anomaly_count", "rows", f"stack({len(features)}, {stack}) AS (feature, normal_mean, anomaly_mean)")
    contrib = F.abs(F.col("anomaly_mean") - F.col("normal_mean")) / (F.abs(F.col("normal_mean")) + F.lit(1e-6))
    w = Window.orderBy(F.col("contribution").desc(), F.col("feature"))
    # one row per feature: the ranking window holds seven rows
    return (long.where(F.col("anomaly_count") > 0).withColumn("contribution", contrib)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("feature", "normal_mean", "anomaly_mean", "contribution", "rank",
                    "anomaly_count", "rows"))


def isolation_forest_fit(spark: SparkSession, source: str, driver: int | None = None) -> DataFrame:
    """Fit the forest, set the cut-off, store it, and report what separates anomalies.

    With ``driver`` only that car number's rows are used, and its forest is stored apart.
    """
    _, labelled = _fit_forest(spark, source, driver)
    report = feature_contributions(labelled, ANOMALY_FEATURES)
    path = _forest_dir(spark, source, driver)
    write_table(report, f"{path}/contributions")
    out = spark.read.parquet(f"{path}/contributions")
    out.where(F.col("rank") <= 5).coalesce(1).write.mode("overwrite").json(f"{path}/top_features")
    (out.groupBy().agg(F.max("anomaly_count").alias("anomalies"), F.max("rows").alias("rows"))
     .withColumn("share", F.col("anomalies") / F.col("rows"))
     .coalesce(1).write.mode("overwrite").json(f"{path}/anomaly_rate"))
    return out


def isolation_forest_score(spark: SparkSession, source: str) -> DataFrame:
    """Score and label every anomaly-dataset row with the stored forest."""
    forest = forest_model(spark, source)
    return (fr.score_rows(forest, anomaly_data(spark, source))
            .select("race_id", "vehicle_id", "lap", "ts", "score", "prediction"))


def ordered_position(rows: DataFrame, keys: list[str], bucket: str = "minute") -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within ``keys`` in (ts, seq) order.

    Rows are numbered within (keys, time bucket) windows, which stay small
    even for the vehicle that logs most, and each bucket is offset by the
    row counts of the key's earlier buckets (a small table of one row per
    bucket), so no task has to sort a whole vehicle's race.
    """
    b = rows.withColumn("_bucket", F.date_trunc(bucket, F.col("ts")))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy("ts", "seq")) - 1
    return (b.join(offsets, [*keys, "_bucket"]).withColumn("_pos", F.col("_off") + local)
            .drop("_bucket", "_off"))


def score_blocks(scored: DataFrame, keys: list[str], block: int = 50) -> DataFrame:
    """Mean score (``consistency``) of each ``block`` consecutive rows in (ts, seq) order, numbered from 1; the last may be shorter."""
    return (ordered_position(scored.select(*keys, "ts", "seq", "score"), keys)
            .groupBy(*keys, (F.floor(F.col("_pos") / F.lit(block)) + 1).alias("block"))
            .agg(F.count("*").alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.avg("score").alias("consistency")))


def fatigue_report(scored: DataFrame, block: int = 50, q: float = 0.1, rate_limit: float = 0.15) -> DataFrame:
    """Per (race, vehicle): anomaly count and rate, mean score, its interpolated percentile,
    fatigue flag, and consistency over consecutive blocks of ``block`` rows in (ts, seq) order."""
    keys = ["race_id", "vehicle_id"]
    blocks = (score_blocks(scored, keys, block).groupBy(*keys)
              .agg(F.avg("consistency").alias("overall_consistency"), F.stddev_pop("consistency").alias("consistency_std")))
    per = (scored.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("prediction") == -1).alias("n_anomalies"),
                F.avg("score").alias("avg_anomaly_score"))
           .join(group_percentile(scored, keys, "score", q, "threshold"), keys, "left"))
    fatigue = ((F.col("n_anomalies") / F.col("rows") > F.lit(rate_limit))
               | (F.col("avg_anomaly_score") < F.col("threshold")))
    return (per.join(blocks, keys)
            .withColumn("anomaly_rate", F.col("n_anomalies") / F.col("rows"))
            .withColumn("is_fatigue", fatigue)
            .withColumn("recommendation", F.when(F.col("is_fatigue"), F.lit("rest")).otherwise(F.lit("continue")))
            .select("race_id", "vehicle_id", "rows", "n_anomalies", "anomaly_rate", "avg_anomaly_score",
                    "threshold", "is_fatigue", "overall_consistency", "consistency_std", "recommendation"))


def consistency_blocks(spark: SparkSession, source: str) -> DataFrame:
    """How steadily each vehicle is driven through a race: the mean score of every 50 rows, higher is steadier."""
    scored = fr.score_rows(forest_model(spark, source), anomaly_data(spark, source))
    # the scores are read for the rows' numbers and for their means
    return score_blocks(scored.select("race_id", "vehicle_id", "ts", "seq", "score").checkpoint(eager=True), ["race_id", "vehicle_id"])


def driver_fatigue_report(spark: SparkSession, source: str) -> DataFrame:
    """Fatigue, consistency and rest advice per vehicle and race from the stored forest's scores."""
    forest = forest_model(spark, source)
    # score every row once; the report's several aggregations read the stored scores
    scored = (fr.score_rows(forest, anomaly_data(spark, source))
              .select("race_id", "vehicle_id", "ts", "seq", "score", "prediction").checkpoint(eager=True))
    return fatigue_report(scored)
