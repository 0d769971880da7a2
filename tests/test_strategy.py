"""Strategy tables against DuckDB and hand-worked returns."""

from __future__ import annotations

import math

import pytest
from frames import assert_same_rows, duckdb_frame

from pitwall.operators import strategy as st
from pitwall.plans import strategy as sp

LAP_KEY = ["race_id", "NUMBER", "LAP_NUMBER"]


def test_stint_cost(spark, sf_small):
    assert_same_rows(sp.stint_cost(spark, sf_small), duckdb_frame(sp.STINT_COST_SQL, sf_small), LAP_KEY,
                     sp.STINT_COLUMNS)


def test_lap_rewards(spark, sf_small):
    assert_same_rows(sp.lap_rewards(spark, sf_small), duckdb_frame(sp.LAP_REWARDS_SQL, sf_small), LAP_KEY)


def test_race_state_features(spark, sf_small):
    assert_same_rows(sp.race_state_features(spark, sf_small),
                     duckdb_frame(sp.RACE_STATE_FEATURES_SQL, sf_small), LAP_KEY)


def test_discounted_returns(spark, sf_small):
    assert_same_rows(sp.discounted_returns(spark, sf_small),
                     duckdb_frame(sp.DISCOUNTED_RETURNS_SQL, sf_small), ["transition_id"])


def test_episode_rewards(spark, sf_small):
    assert_same_rows(sp.episode_rewards(spark, sf_small),
                     duckdb_frame(sp.EPISODE_REWARDS_SQL, sf_small), ["episode_id"])


def test_advantages(spark, sf_small):
    assert_same_rows(sp.advantages(spark, sf_small), duckdb_frame(sp.ADVANTAGES_SQL, sf_small),
                     ["transition_id"])


def test_returns_hand_worked(spark):
    from pitwall.operators.strategy import discounted_returns

    rows = [(1, 1, 1, 1.0, False), (2, 1, 2, 2.0, True), (3, 1, 3, 3.0, False)]
    df = spark.createDataFrame(rows, "transition_id long, episode_id long, step int, reward double, done boolean")
    got = [r["return"] for r in discounted_returns(df, next_value=10.0).orderBy("step").collect()]
    assert [round(x, 6) for x in got] == [2.98, 2.0, 12.9]


def test_episode_blocks_over_many_partitions(spark):
    from pitwall.operators.strategy import episode_rewards

    rows = [(t, t // 3, t % 3, 1.0, False) for t in range(750)]
    df = spark.createDataFrame(rows, "transition_id long, episode_id long, step int, reward double, done boolean")
    got = episode_rewards(df.repartition(7)).orderBy("episode_id").toPandas()
    assert got["block"].tolist() == [i // 100 for i in range(250)]
    assert got["block_mean"].head(200).eq(3.0).all() and got["block_mean"].tail(50).isna().all()


def test_recent_sample(spark, sf_small):
    a = sp.recent_transition_sample(spark, sf_small, seed=1)
    b = sp.recent_transition_sample(spark, sf_small, seed=1)
    ids = [r.transition_id for r in a.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.transition_id for r in b.collect())
    n = sp.transitions(spark, sf_small).count()
    assert len(ids) == (64 if n >= 64 else 0)


def test_strategy_calibration(spark, sf_small):
    assert_same_rows(sp.strategy_calibration(spark, sf_small), duckdb_frame(sp.STRATEGY_CALIBRATION_SQL, sf_small), ["race_id"])


def test_calibration_finds_the_values_that_made_the_laps(spark):
    # made-up laps: 90 s and a car's own pace, 0.3 s of wear a lap, 25 s for a stop on lap 6
    rows = [("R", car, lap, f"{90 + car + 0.3 * (lap if lap < 7 else lap - 6) + (25 if lap == 6 else 0)}", "20.1" if lap == 6 else None, "GF", 1)
            for car in (0, 3) for lap in range(1, 13)]
    rows += [("S", 1, 2, "95.0", None, "GF", 1), ("S", 1, 3, None, " ", "GF", 1), ("S", 2, 2, "95.0", "3", "FCY", 1)]
    laps = spark.createDataFrame(rows, "race_id string, NUMBER long, LAP_NUMBER int, LAP_TIME string, PIT_TIME string, FLAG_AT_FL string, POSITION int")
    found = {r.race_id: tuple(r)[1:] for r in st.calibration(laps).collect()}
    assert found["R"] == pytest.approx((91.5, 0.3, 25.0, 20, 2))
    assert found["S"] == (None, None, None, 1, 0)


def test_backtest_of_extreme_weights(spark):
    # made-up episodes: (race, episode, step, reward, done, log_prob, new_log_prob)
    rows = [("A", 1, 1, 1.0, False, 0.0, 4000.0), ("A", 1, 2, 1.0, True, 0.0, 0.0), ("A", 1, 3, 50.0, False, 0.0, 0.0), ("A", 2, 1, 5.0, False, 0.0, -4000.0),
            ("B", 3, 1, 1.0, False, -1.0, -1.0), ("B", 4, 1, 4.0, False, -2.0, -2.0), ("C", 5, 1, 2.0, True, 0.0, math.log(3)), ("C", 6, 1, 6.0, True, 0.0, 0.0)]
    log = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "transition_id long, race_id string, episode_id long, step int, reward double, "
                                                                      "done boolean, log_prob double, new_log_prob double")
    found = {r.race_id: tuple(r)[1:] for r in st.backtest(log).collect()}
    assert found["A"] == pytest.approx((2, (1.99 + 5) / 2, 1.99, 1.0))
    assert found["B"] == pytest.approx((2, 2.5, 2.5, 2.0))
    assert found["C"] == pytest.approx((2, 4.0, 3.0, 1.6))
