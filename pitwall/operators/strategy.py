"""Strategy tables over recorded laps and logged policy transitions.

Lap rules (tire age, modelled lap time, rewards, normalized race state) run
over a car's laps in one race; returns and advantages over one episode (one
car in one race). Both are window partitions bounded by the race length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.expressions import clip, parse_duration
from pitwall.operators.laps import pitted_flag



def car_laps():
    """A car's laps in one race, in lap order."""
    return Window.partitionBy("race_id", "NUMBER").orderBy("LAP_NUMBER")


def recorded_laps(laps: DataFrame) -> DataFrame:
    """One row per (race, car, lap): pitted if any row has a pit time, best running position."""
    return (laps.groupBy("race_id", "NUMBER", "LAP_NUMBER")
            .agg(F.bool_or(pitted_flag("PIT_TIME")).alias("pitted"),
                 F.min("POSITION").alias("POSITION")))


def with_stints(rows: DataFrame) -> DataFrame:
    """Recorded laps with the pit stops up to each, the stint it belongs to and the tires' age in laps."""
    pitted = F.col("pitted").cast("int")
    stops = F.sum(pitted).over(car_laps().rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    stint = Window.partitionBy("race_id", "NUMBER", "stint").orderBy("LAP_NUMBER")
    return (rows.withColumn("stops", stops).withColumn("stint", F.col("stops") - pitted)
            .withColumn("tire_age", F.row_number().over(stint).cast("int")))


def lap_aggression(policy_log: DataFrame, default: float = 0.5) -> DataFrame:
    """Logged aggression per (race, car, step): action[1] of the lowest transition id, clipped to [0, 1]."""
    picked = (policy_log.groupBy("race_id", "car_number", "step")
              .agg(F.min_by(F.get(F.col("action"), 1), F.col("transition_id")).alias("a")))
    return picked.select(F.col("race_id"), F.col("car_number").alias("NUMBER"),
                         F.col("step").alias("LAP_NUMBER"), clip(F.col("a"), 0.0, 1.0).alias("aggression"))


def stint_cost(laps: DataFrame, policy_log: DataFrame, base: float = 97.0, wear: float = 0.5,
               push_gain: float = 2.0, pit_loss: float = 34.0, default_aggression: float = 0.5) -> DataFrame:
    """Per lap: stint tire age, stop count, modelled lap time with pit loss and running race time."""
    rows = (recorded_laps(laps)
            .join(lap_aggression(policy_log), ["race_id", "NUMBER", "LAP_NUMBER"], "left")
            .withColumn("aggression", F.coalesce(F.col("aggression"), F.lit(float(default_aggression)))))
    model = (F.lit(base) + F.lit(wear) * F.col("tire_age")
             - F.lit(push_gain) * (F.lit(1.0) - F.col("aggression"))
             + F.when(F.col("pitted"), F.lit(pit_loss)).otherwise(F.lit(0.0)))
    return (with_stints(rows)
            .withColumn("model_lap_time", model)
            .withColumn("running_time", F.sum("model_lap_time").over(
                car_laps().rowsBetween(Window.unboundedPreceding, 0)))
            .select("race_id", "NUMBER", "LAP_NUMBER", "pitted", "aggression", "tire_age", "stops",
                    "model_lap_time", "running_time", "POSITION"))


def lap_rewards(costs: DataFrame, field_size: int = 26) -> DataFrame:
    """Strategy reward of each recorded lap, with the finishing bonus on a car's last lap."""
    prev_pos = F.lag("POSITION").over(car_laps())
    lost_place = F.coalesce(F.col("POSITION") > prev_pos, F.lit(False))
    pushing = F.when(lost_place, F.lit(-5.0)).otherwise(F.lit(2.0))
    is_last = F.lead("LAP_NUMBER").over(car_laps()).isNull()
    reward = (F.lit(0.1) - F.when(F.col("pitted"), F.lit(5.0)).otherwise(F.lit(0.0))
              + F.when(F.col("aggression") > F.lit(0.7), pushing).otherwise(F.lit(0.5)))
    bonus = (F.lit(10.0) * (F.lit(field_size) - F.col("POSITION"))
             - F.col("running_time") / F.lit(10.0))
    return (costs.withColumn("is_last", is_last)
            .withColumn("reward", reward + F.when(F.col("is_last"), bonus).otherwise(F.lit(0.0)))
            .select("race_id", "NUMBER", "LAP_NUMBER", "reward", "is_last"))


def race_state_features(costs: DataFrame) -> DataFrame:
    """Six-value normalized race state of each lap: lap, progress 0, tire age, position, degradation 0, stops."""
    prior = F.col("stops") - F.col("pitted").cast("int")
    state = F.array(F.col("LAP_NUMBER") / F.lit(30.0), F.lit(0.0), F.col("tire_age") / F.lit(20.0),
                    F.col("POSITION") / F.lit(25.0), F.lit(0.0), prior / F.lit(3.0))
    return costs.select("race_id", "NUMBER", "LAP_NUMBER", state.alias("state"))


def distinct_transitions(policy_log: DataFrame) -> DataFrame:
    """One row per transition id (replayed rows are identical copies)."""
    return policy_log.dropDuplicates(["transition_id"])


def discounted_returns(transitions: DataFrame, gamma: float = 0.99, next_value: float = 0.0) -> DataFrame:
    """Backward discounted return per transition, cut at ``done``; an open tail starts from ``next_value``.

    A segment runs from just after a ``done`` to the next ``done`` (or the
    episode end). Within it, G_t = sum_j gamma^(j-t) r_j, computed as a
    reverse running sum of gamma^i r_i divided by gamma^i, with i counted from
    the segment start (episodes last one race, so gamma^i stays far from
    underflow).
    """
    order = Window.partitionBy("episode_id").orderBy("step", "transition_id")
    done = F.col("done").cast("int")
    seg = transitions.withColumn(
        "_seg", F.coalesce(F.sum(done).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    seg_w = Window.partitionBy("episode_id", "_seg")
    seg_order = seg_w.orderBy("step", "transition_id")
    g = F.lit(float(gamma))
    seg = (seg.withColumn("_i", (F.row_number().over(seg_order) - 1).cast("double"))
           .withColumn("_n", F.count(F.lit(1)).over(seg_w).cast("double"))
           .withColumn("_closed", F.max(done).over(seg_w) == 1))
    tail_sum = F.sum(F.pow(g, F.col("_i")) * F.col("reward")).over(
        seg_w.orderBy(F.col("step").desc(), F.col("transition_id").desc())
        .rowsBetween(Window.unboundedPreceding, 0))
    ret = tail_sum / F.pow(g, F.col("_i"))
    bootstrap = F.when(F.col("_closed"), F.lit(0.0)).otherwise(
        F.lit(float(next_value)) * F.pow(g, F.col("_n") - F.col("_i")))
    return (seg.withColumn("return", ret + bootstrap)
            .drop("_seg", "_i", "_n", "_closed"))


def episode_rewards(transitions: DataFrame, block: int = 100) -> DataFrame:
    """Reward sum and length of each episode; mean over complete blocks of ``block`` episodes."""
    from pitwall.operators.stats import global_index

    per_ep = (transitions.groupBy("episode_id")
              .agg(F.sum("reward").alias("total_reward"), F.count(F.lit(1)).alias("steps")))
    ranked = global_index(per_ep, ["episode_id"], "_rank").withColumn(
        "block", F.floor(F.col("_rank") / F.lit(block)).cast("long"))
    blocks = ranked.groupBy("block").agg(F.avg("total_reward").alias("_mean"),
                                         F.count(F.lit(1)).alias("_n"))
    return (ranked.join(blocks, "block")
            .withColumn("block_mean", F.when(F.col("_n") == block, F.col("_mean")))
            .select("episode_id", "total_reward", "steps", "block", "block_mean"))


def advantages(returns: DataFrame, value_col: str = "value") -> DataFrame:
    """Return minus value estimate, normalized by the table's mean and sample deviation."""
    raw = returns.withColumn("raw_advantage", F.col("return") - F.col(value_col))
    m, s = raw.agg(F.avg("raw_advantage"), F.stddev_samp("raw_advantage")).first()
    m = 0.0 if m is None else float(m)
    s = 0.0 if s is None else float(s)
    return raw.withColumn("advantage", (F.col("raw_advantage") - F.lit(m)) / F.lit(s + 1e-8))


def pool_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("transition_id"))


def recent_transition_sample(transitions: DataFrame, pool_size: int = 10_000, batch: int = 64,
                             seed: int = 42) -> DataFrame:
    """``batch`` transitions drawn without replacement from the ``pool_size`` most recent.

    Both steps are top-k selections (each task keeps its own top k before
    the merge), so no task or the driver holds more than the pool.
    """
    pool = (transitions.orderBy(F.col("logged_at").desc(), F.col("transition_id").desc())
            .limit(pool_size))
    drawn = pool.orderBy(pool_hash(seed), F.col("transition_id")).limit(batch)
    if pool.count() < batch:
        return drawn.limit(0)
    return drawn


def timed_laps(laps: DataFrame) -> DataFrame:
    """Recorded laps with stints, their time in ``seconds`` and whether they were ``green`` throughout."""
    facts = laps.groupBy("race_id", "NUMBER", "LAP_NUMBER").agg(F.min(parse_duration("LAP_TIME")).alias("seconds"),
                                                                F.bool_and(F.col("FLAG_AT_FL") == "GF").alias("green"))
    return with_stints(recorded_laps(laps)).join(facts, ["race_id", "NUMBER", "LAP_NUMBER"])


def clean_lap() -> Column:
    """True for timed laps under green flag without a stop, but for the first of a race."""
    return F.col("seconds").isNotNull() & F.col("green") & ~F.col("pitted") & (F.col("LAP_NUMBER") > 1)


def calibration(laps: DataFrame) -> DataFrame:
    """Each race's base lap time, tire wear per lap and pit stop loss, by least squares.

    Clean laps of a race share one slope
    of lap time on tire age, and each car has its own intercept. The slope needs only
    sums per car. A stop's loss is what a pitted lap took beyond its car's fitted time;
    the race's median counts. Estimates are null where no car has clean laps at two tire ages.
    """
    timed = timed_laps(laps)
    clean = clean_lap()
    age, seconds = F.when(clean, F.col("tire_age")), F.when(clean, F.col("seconds"))
    cars = timed.groupBy("race_id", "NUMBER").agg(
        F.count(age).alias("n"), F.avg(age).alias("mean_age"), F.avg(seconds).alias("mean_seconds"),
        F.var_pop(age).alias("spread"), F.covar_pop(age, seconds).alias("shared"))
    races = cars.groupBy("race_id").agg(
        (F.sum(F.col("n") * F.col("shared")) / F.nullif(F.sum(F.col("n") * F.col("spread")), F.lit(0.0))).alias("slope"),
        F.sum("n").alias("clean_laps"), F.sum(F.col("n") * F.col("mean_age")).alias("ages"), F.sum(F.col("n") * F.col("mean_seconds")).alias("times"))
    fitted = F.col("mean_seconds") + F.col("slope") * (F.col("tire_age") - F.col("mean_age"))
    stops = (timed.where("pitted and seconds is not null").join(cars.where("n > 0"), ["race_id", "NUMBER"]).join(races.select("race_id", "slope"), "race_id")
             .groupBy("race_id").agg(F.median(F.col("seconds") - fitted).alias("pit_loss_seconds"), F.count("*").alias("pit_laps")))
    return races.join(stops, "race_id", "left").select(
        "race_id", ((F.col("times") - F.col("slope") * F.col("ages")) / F.col("clean_laps")).alias("base_lap_seconds"),
        F.col("slope").alias("tire_seconds_per_lap"), "pit_loss_seconds", "clean_laps", F.coalesce("pit_laps", F.lit(0)).alias("pit_laps"))


def backtest(transitions: DataFrame, gamma: float = 0.99) -> DataFrame:
    """What return a policy would have earned in each race, from logged episodes weighted by how likely it was to act so.

    ``transitions`` are distinct, with ``new_log_prob``, the policy's log-density of
    the logged action. An episode counts up to its first ``done``. Weights are kept as
    logarithms until a race's largest is taken off, so that extreme ones stay finite.
    """
    steps = Window.partitionBy("episode_id").orderBy("step", "transition_id")
    before = steps.rowsBetween(Window.unboundedPreceding, -1)
    played = (transitions.withColumns({"over": F.coalesce(F.max(F.col("done")).over(before), F.lit(False)), "at": F.row_number().over(steps) - 1}).where("not over"))
    episodes = played.groupBy("race_id", "episode_id").agg(
        F.sum(F.col("reward") * F.pow(F.lit(gamma), "at")).alias("earned"), F.sum(F.col("new_log_prob") - F.col("log_prob")).alias("log_weight"))
    weight = F.exp(F.col("log_weight") - F.max("log_weight").over(Window.partitionBy("race_id")))
    weighted = episodes.withColumn("weight", weight)
    mean = F.sum(F.col("weight") * F.col("earned")) / F.sum("weight")
    effective = F.pow(F.sum("weight"), 2) / F.sum(F.col("weight") * F.col("weight"))
    # rounding may not carry a mean beyond its values
    return weighted.groupBy("race_id").agg(
        F.count("*").alias("episodes"), F.avg("earned").alias("logged_return"),
        F.greatest(F.min("earned"), F.least(F.max("earned"), mean)).alias("policy_return"),
        F.greatest(F.lit(1.0), F.least(F.count("*").cast("double"), effective)).alias("effective_episodes"))
