"""Strategy policy jobs: offline fitting, scoring, value estimates and the objective.

Fitting stores the policy and value parameters and both optimisers after every
round in their own folder; a restarted fit goes on after the last complete
round as if it had not stopped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import mlp
from pitwall.operators import policy as pl
from pitwall.operators import strategy as st
from pitwall.operators.regression import train_partitions
from pitwall.session import output_path
from pitwall.sources import models as store
from pitwall.sources.tables import read_table

HIDDEN = (64, 64)
ROUND_COLUMNS = ["round", "batch_rows", "policy_loss", "value_loss", "mean_ratio"]


def _dir(spark: SparkSession, source: str) -> str:
    return output_path(spark, source, "models", "policy")


def transitions_with_advantages(spark: SparkSession, source: str) -> DataFrame:
    """Distinct logged transitions with discounted return, raw and normalized advantage."""
    trans = st.distinct_transitions(read_table(spark, source, "policy_log"))
    return st.advantages(st.discounted_returns(trans))


def fit_value_start(data: DataFrame, hidden=HIDDEN, rounds: int = 30, seed: int = 11) -> list[np.ndarray]:
    """Value model fitted by regression of the return on the state over all transitions.

    Fitted on standardized returns; the scale is then folded into the output
    layer so the model predicts returns directly.
    """
    m, s = data.agg(F.avg("return"), F.stddev_pop("return")).first()
    m = float(m or 0.0)
    s = float(s) if s else 1.0
    rows = data.repartition(train_partitions(data), "transition_id").select(
                       F.col("state").alias("x"),
                       F.array((F.col("return") - F.lit(m)) / F.lit(s)).alias("y"),
                       F.lit("train").alias("split"))
    params, _ = mlp.fit(rows, [6, *hidden, 1], rounds=rounds, patience=10, batch=64, seed=seed)
    params = [p.copy() for p in params]
    params[-2] = params[-2] * s
    params[-1] = params[-1] * s + m
    return params


def fit_policy_start(data: DataFrame, hidden=HIDDEN, rounds: int = 20, seed: int = 7) -> list[np.ndarray]:
    """Policy started near the logging policy (behaviour cloning of the logged actions).

    The mean network is a regression of atanh(action) on the state, so that
    tanh of its output follows the logged actions; the log-deviation head
    starts at the spread of the logged actions around that mean. Clipped-ratio
    updates are only sound close to the policy that logged the data.
    """
    rows = data.repartition(train_partitions(data), "transition_id").select(
                       F.col("state").alias("x"),
                       F.transform("action", lambda a: F.atanh(F.least(F.greatest(a, F.lit(-0.995)),
                                                                        F.lit(0.995)))).alias("y"),
                       F.lit("train").alias("split"))
    params, _ = mlp.fit(rows, [6, *hidden, 2], rounds=rounds, patience=10, batch=64, seed=seed)
    mean = F.transform(mlp.apply(params, F.col("state"), data.sparkSession), lambda z: F.tanh(z))
    spread = data.select(*[F.get(F.col("action"), i) - F.get(mean, i) for i in range(2)]).toDF("e0", "e1")
    s0, s1 = spread.agg(F.stddev_pop("e0"), F.stddev_pop("e1")).first()
    std = np.clip(np.array([s0 or 0.5, s1 or 0.5], dtype=np.float64), pl.STD_MIN, pl.STD_MAX)
    ws = np.zeros((hidden[-1], 2))
    return [*params[:-2], params[-2], params[-1], ws, np.log(std)]


def _stored_rounds(spark: SparkSession, base: str) -> list[int]:
    done = []
    r = 1
    while store.exists(spark, f"{base}/round={r}/metrics"):
        done.append(r)
        r += 1
    return done


def policy_fit(spark: SparkSession, source: str, rounds: int = 10, batch: int = 64,
               epochs: int = 10) -> DataFrame:
    """Clipped-ratio updates of the policy and value model on logged transitions, one row per round."""
    base = _dir(spark, source)
    data = transitions_with_advantages(spark, source).checkpoint(eager=True)
    done = _stored_rounds(spark, base)
    if done:
        last = f"{base}/round={done[-1]}"
        policy = store.load_params(spark, f"{last}/policy")
        value = store.load_params(spark, f"{last}/value")
    else:
        policy = fit_policy_start(data)
        value = fit_value_start(data)
        store.save_params(spark, f"{base}/start/policy", policy)
        store.save_params(spark, f"{base}/start/value", value)
    opt_pi, opt_v = pl.Adam(policy), pl.Adam(value)
    if done:
        opt_pi.resume(store.load_params(spark, f"{last}/policy_optimiser"))
        opt_v.resume(store.load_params(spark, f"{last}/value_optimiser"))
    for r in range(len(done) + 1, rounds + 1):
        sample = st.recent_transition_sample(data, batch=batch, seed=r).toPandas()
        if len(sample) < batch:
            raise ValueError(f"fewer than {batch} transitions to sample from")
        policy, value, (p_loss, v_loss, ratio) = pl.update_round(policy, value, opt_pi, opt_v, sample, epochs)
        folder = f"{base}/round={r}"
        store.save_params(spark, f"{folder}/policy", policy)
        store.save_params(spark, f"{folder}/value", value)
        store.save_params(spark, f"{folder}/policy_optimiser", opt_pi.state())
        store.save_params(spark, f"{folder}/value_optimiser", opt_v.state())
        spark.createDataFrame([(r, len(sample), float(p_loss), float(v_loss), float(ratio))],
                              "round int, batch_rows long, policy_loss double, value_loss double, "
                              "mean_ratio double").coalesce(1).write.mode("overwrite").parquet(f"{folder}/metrics")
    paths = [f"{base}/round={r}/metrics" for r in range(1, rounds + 1)]
    return spark.read.parquet(*paths).select(*ROUND_COLUMNS)


def policy_model(spark: SparkSession, source: str):
    """Latest stored (policy, value) parameters; fits them first when none are stored."""
    base = _dir(spark, source)
    done = _stored_rounds(spark, base)
    if not done:
        policy_fit(spark, source)
        done = _stored_rounds(spark, base)
    last = f"{base}/round={done[-1]}"
    return store.load_params(spark, f"{last}/policy"), store.load_params(spark, f"{last}/value")


def policy_score(spark: SparkSession, source: str, deterministic: bool = True, seed: int = 0) -> DataFrame:
    """The stored policy applied to every logged state."""
    policy, _ = policy_model(spark, source)
    trans = st.distinct_transitions(read_table(spark, source, "policy_log"))
    return (pl.score_policy(policy, trans.select("transition_id", "state"), deterministic, seed)
            .select("transition_id", "mean", "std", F.col("action_out").alias("action"),
                    F.col("log_prob_out").alias("log_prob")))


def value_score(spark: SparkSession, source: str) -> DataFrame:
    """Expected return of every logged state under the stored value model."""
    _, value = policy_model(spark, source)
    trans = st.distinct_transitions(read_table(spark, source, "policy_log"))
    est = mlp.apply(value, F.col("state"), spark)
    return trans.select("transition_id", F.get(est, 0).alias("value_estimate"))


def policy_objective(spark: SparkSession, source: str, clip: float = 0.2, ent_coef: float = 0.01) -> DataFrame:
    """Clipped surrogate loss, entropy bonus and value loss of the stored policy on all logged transitions."""
    policy, value = policy_model(spark, source)
    data = transitions_with_advantages(spark, source)
    cols = pl.objective_columns(policy, value, spark)(F.col("state"), F.col("action"))
    scored = data.withColumn("_o", cols)
    ratio = F.exp(F.col("_o.new_log_prob") - F.col("log_prob"))
    adv = F.coalesce(F.col("advantage"), F.lit(0.0))
    clipped = F.least(F.greatest(ratio, F.lit(1 - clip)), F.lit(1 + clip))
    term = F.least(ratio * adv, clipped * adv)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        (-F.avg(term) - F.lit(ent_coef) * F.avg("_o.entropy")).alias("policy_loss"),
        F.avg("_o.entropy").alias("entropy"),
        F.avg(F.pow(F.col("_o.value_estimate") - F.col("return"), 2)).alias("value_loss"),
        F.avg(ratio).alias("mean_ratio"),
        F.avg(F.when((ratio < F.lit(1 - clip)) | (ratio > F.lit(1 + clip)), 1.0).otherwise(0.0))
        .alias("clip_fraction"))


def policy_backtest(spark: SparkSession, source: str) -> DataFrame:
    """What return the stored policy would have earned in each logged race."""
    policy, value = policy_model(spark, source)
    density = pl.objective_columns(policy, value, spark)(F.col("state"), F.col("action"))["new_log_prob"]
    return st.backtest(st.distinct_transitions(read_table(spark, source, "policy_log")).withColumn("new_log_prob", density))
