"""Imitation (state -> action) and sequence (window -> next speed) regressors.

Scalers are fitted on training rows only with the population deviation
(scale 1 for a constant column); inputs and outputs are bound to columns by
name. Splits are per series, so no series straddles training and validation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators import mlp
from pitwall.operators.datasets import split_of
from pitwall.operators.recurrent import Recurrent
from pitwall.schemas import SERIES_KEYS


class ModelInputError(ValueError):
    """Input columns or shapes do not match the fitted model."""


Scaler = list  # [(feature, mean, scale), ...]


def fit_scaler(df: DataFrame, columns: list[str]) -> Scaler:
    """Mean and population deviation of each column (scale 1 when the deviation is 0 or undefined)."""
    if not columns:
        return []
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first().asDict()
    out = []
    for c in columns:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        out.append((c, 0.0 if m is None else float(m),
                    1.0 if (s is None or s == 0 or np.isnan(s)) else float(s)))
    return out


def scaled(columns: list[str], scaler: Scaler) -> Column:
    by_name = {f: (m, s) for f, m, s in scaler}
    missing = [c for c in columns if c not in by_name]
    if missing:
        raise ModelInputError(f"columns not in the fitted scaler: {missing}")
    return F.array(*[(F.col(c) - F.lit(by_name[c][0])) / F.lit(by_name[c][1]) for c in columns])


def unscaled(out: Column, scaler: Scaler, i: int) -> Column:
    _, m, s = scaler[i]
    value = F.get(out, i)
    return F.when(~F.isnan(value), value * F.lit(s) + F.lit(m))


@dataclass
class ImitationModel:
    params: list
    states: list[str]
    actions: list[str]
    state_scaler: Scaler
    action_scaler: Scaler
    meta: dict = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add one ``pred_<action>`` column per action, in original units, not clamped."""
        missing = [c for c in self.states if c not in df.columns]
        if missing:
            raise ModelInputError(f"state columns missing from the input: {missing}")
        out = mlp.apply(self.params, scaled(self.states, self.state_scaler), df.sparkSession)
        with_out = df.withColumn("_out", out)
        for i, a in enumerate(self.actions):
            with_out = with_out.withColumn(f"pred_{a}", unscaled(F.col("_out"), self.action_scaler, i))
        return with_out.drop("_out")


def with_split(df: DataFrame, seed: int = 42, validation_share: float = 0.2) -> DataFrame:
    return df.withColumn("split", split_of(seed, validation_share))


def fit_imitation(dataset: DataFrame, states: list[str], actions: list[str],
                  hidden=(64, 64, 32), rounds: int = 50, patience: int = 10,
                  batch: int = 256, lr: float = 1e-3, seed: int = 42, dropout: float = 0.0):
    """Fit the imitation regressor; returns the model and per-split metrics."""
    data = with_split(dataset.select("race_id", "vehicle_id", "lap", "ts", *states, *actions), seed)
    train = data.where(F.col("split") == "train")
    state_scaler = fit_scaler(train, states)
    action_scaler = fit_scaler(train, actions)
    # by row, not by value: the equal rows of a parked car are spread over tasks
    spread = data.repartition(train_partitions(data), *SERIES_KEYS, "ts")
    rows = spread.select(scaled(states, state_scaler).alias("x"),
                         scaled(actions, action_scaler).alias("y"), "split").checkpoint(eager=True)
    sizes = [len(states), *hidden, len(actions)]
    params, history = mlp.fit(rows, sizes, rounds, patience, 1, batch, lr, seed, dropout)
    model = ImitationModel(params, states, actions, state_scaler, action_scaler,
                           {"sizes": sizes, "rounds": len(history)})
    metrics = regression_split_metrics(rows, params)
    return model, metrics


def train_partitions(df: DataFrame) -> int:
    """Training tasks of a round: as many as the session's shuffles have, which is set by the size of the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def regression_split_metrics(rows: DataFrame, params) -> DataFrame:
    """Per split: rows, mse of the model and of predicting the training mean (0 in scaled units)."""
    pred = rows.withColumn("p", mlp.apply(params, F.col("x"), rows.sparkSession))
    err = F.aggregate(F.zip_with("p", "y", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    base = F.aggregate(F.transform("y", lambda b: b * b), F.lit(0.0), lambda s, v: s + v)
    return (pred.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.sum(err) / F.sum(F.size("y"))).alias("mse"),
                 (F.sum(base) / F.sum(F.size("y"))).alias("baseline_mse")))


@dataclass
class SequenceModel:
    params: list
    features: list[str]
    window: int
    feature_scaler: Scaler
    target_scaler: Scaler
    meta: dict = field(default_factory=dict)

    @property
    def network(self):
        """The network that ``params`` belong to."""
        return Recurrent(len(self.features), tuple(self.meta["units"]), tuple(self.meta["dense"]))

    def scaled_window(self, window: Column) -> Column:
        stats = [(m, s) for _, m, s in self.feature_scaler]
        width = len(stats)
        ok = (F.size(window) == self.window) & F.forall(window, lambda r: F.size(r) == width)
        flat = F.flatten(F.transform(window, lambda r: F.array(
            *[(F.get(r, i) - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(stats)])))
        return F.when(ok, flat).otherwise(F.raise_error(F.lit(
            f"sequence windows must be {self.window} rows of {width} values")))

    def forecast(self, window: Column, spark) -> Column:
        out = mlp.apply(self.params, self.scaled_window(window), spark, self.network)
        return unscaled(out, self.target_scaler, 0)


def sequence_scalers(train: DataFrame, features: list[str]):
    """Feature scaler over every row of every training window, and the target scaler."""
    rows = train.select(F.explode("window").alias("r")).select(
        *[F.get(F.col("r"), i).alias(f) for i, f in enumerate(features)])
    return fit_scaler(rows, features), fit_scaler(train, ["target"])


def fit_sequence(dataset: DataFrame, features: list[str], window: int = 10, units=(32,), dense=(32,),
                 rounds: int = 50, patience: int = 10, batch: int = 64, lr: float = 1e-3,
                 seed: int = 42, clip_norm: float = 1.0):
    """Fit the recurrent next-step forecaster; returns the model and per-split metrics.

    ``units`` are the sizes of its recurrent layers and ``dense`` those of the layers after them.
    """
    data = with_split(dataset, seed)
    feat_scaler, target_scaler = sequence_scalers(data.where(F.col("split") == "train"), features)
    model = SequenceModel([], features, window, feat_scaler, target_scaler, {"units": list(units), "dense": list(dense)})
    tm, ts = target_scaler[0][1], target_scaler[0][2]
    # by row, not by value: the equal windows of a parked car are spread over tasks
    spread = data.repartition(train_partitions(data), *SERIES_KEYS, "target_ts")
    rows = spread.select(model.scaled_window(F.col("window")).alias("x"),
                       F.array((F.col("target") - F.lit(tm)) / F.lit(ts)).alias("y"),
                       "split", "target")
    rows = rows.checkpoint(eager=True)
    params, history = mlp.fit(rows.select("x", "y", "split"), [], rounds, patience, 1, batch, lr, seed, 0.0, clip_norm,
                              model.network.init_params(seed), model.network)
    model.params = params
    model.meta["rounds"] = len(history)
    pred = rows.withColumn("p", mlp.apply(params, F.col("x"), rows.sparkSession, model.network))
    forecast = F.get(F.col("p"), 0) * F.lit(ts) + F.lit(tm)
    metrics = (pred.groupBy("split")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.avg(F.pow(F.get(F.col("p"), 0) - F.get(F.col("y"), 0), 2)).alias("mse"),
                    F.avg(F.abs(forecast - F.col("target"))).alias("mae"),
                    F.avg(F.abs(F.lit(tm) - F.col("target"))).alias("baseline_mae")))
    return model, metrics
